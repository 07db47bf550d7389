"""Groups of spelling variants: frequent words one letter apart, each led to the most frequent form.

Two words one edit apart have nearly the same letters.  A word's letters are read as a binary vector with one
dimension for each first, second, third ... occurrence of a letter.  A replaced letter changes two dimensions, an
inserted or deleted one changes one.  The dimensions are dealt to ``PARTS`` parts, and a word is signed once for
every choice of parts that could hold the difference, by its vector outside them.  Words within the distance always
have a signature in common, so an equi-join finds them all, and the edit distance settles the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import cut_lineage
from marquee.llm.words import BYTE_STEP, WORD_STEP, mix

#: A run of Latin letters; the range also has the two signs between the accented letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: More parts make signatures more telling and more numerous: one for each part and one for each two parts.
PARTS = 7
MIN_LENGTH, MIN_COUNT = 6, 5
#: How many times more frequent a word must be than its variants.
LEAD = 5


def letter_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)``: every run of Latin letters of every text, with A-Z in lower case.  A null text has none."""
    text = F.translate(F.col("text").cast("string"), UPPER, LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def frequent_words(words: DataFrame) -> DataFrame:
    """``(word, n)``: the words of at least ``MIN_LENGTH`` letters with at least ``MIN_COUNT`` rows."""
    return words.where(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: a row for each signature of each word.

    A signature also holds the length that two words one edit apart agree on: their own if a letter was replaced,
    else the shorter one's.  ``longer`` tells the two sides of an inserted letter apart and is null for a replaced one.
    """
    for batch in batches:
        words = batch.column("word").to_pylist()
        if not words:
            continue
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        size = np.array([len(w) for w in words])
        owner, begin = np.repeat(np.arange(len(words)), size), np.cumsum(size) - size
        letters = letters[np.lexsort((letters, owner))]
        first = np.ones(len(letters), bool)
        first[1:] = (letters[1:] != letters[:-1]) | (owner[1:] != owner[:-1])
        place = np.arange(len(letters))
        occurrence = (place - np.maximum.accumulate(np.where(first, place, 0))).astype(np.uint64)
        dimension = mix(letters * BYTE_STEP + occurrence * WORD_STEP)
        part = dimension % np.uint64(PARTS)
        sums = [np.bitwise_xor.reduceat(np.where(part == p, dimension, np.uint64(0)), begin) for p in range(PARTS)]
        whole = np.bitwise_xor.reduce(sums)

        def sign(left_out: tuple[int, ...], length: np.ndarray) -> np.ndarray:
            rest = whole ^ np.bitwise_xor.reduce([sums[p] for p in left_out])
            kind = np.full(len(rest), sum(1 << p for p in left_out), np.uint64)
            return mix(rest + length.astype(np.uint64) * BYTE_STEP + kind * WORD_STEP).view(np.int64)

        signed = [(sign(two, size), None) for two in combinations(range(PARTS), 2)]
        signed += [(sign((p,), size - longer), bool(longer)) for p in range(PARTS) for longer in (0, 1)]
        for signature, longer in signed:
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.array([longer] * len(words), pa.bool_()), pa.array(signature)], names=["word", "longer", "signature"]
            )


def near_words(words: DataFrame) -> DataFrame:
    """``(a, b)``: each pair of words once that differ by exactly one edited letter."""
    signed = words.select("word").mapInArrow(signatures, "word string, longer boolean, signature long")
    side = lambda kind, name: signed.where(kind).select("signature", F.col("word").alias(name))
    replaced = side("longer is null", "a").join(side("longer is null", "b"), "signature").where("a < b")
    inserted = side("not longer", "a").join(side("longer", "b"), "signature")
    return replaced.unionByName(inserted).where(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct()


def spelling_forms(words: DataFrame) -> DataFrame:
    """The form and root of each word of ``(word, n)``, with columns ``word, form, root, n, n_near, form_n``.

    ``n_near`` is the number of words that differ by one inserted, deleted or replaced letter.  ``form`` is the most
    frequent of them, the first in code-point order if several are, where it is at least ``LEAD`` times as frequent
    as the word; else null.  ``root`` is where following the forms ends, the word itself if it has none.
    """
    pairs = cut_lineage(near_words(words))
    both = pairs.toDF("word", "near").unionByName(pairs.toDF("near", "word")).join(words.toDF("near", "near_n"), "near")
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))).alias("best"))
    leads = F.expr(f"-best.less >= {LEAD} * n")
    forms = cut_lineage(words.join(near, "word", "left").select(
        "word", F.when(leads, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("best.less")).alias("form_n"),
    ))
    # Counts grow LEAD-fold from form to form, which bounds the steps to the root; each join doubles those taken.
    most = forms.agg(F.max("n")).first()[0] or 1
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, math.log(most, LEAD)))) if most > 1 else 0):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = cut_lineage(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return forms.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

