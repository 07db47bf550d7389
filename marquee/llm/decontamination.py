"""Benchmark decontamination: which test items stand, in whole or nearly so, inside a document.

A test item is short and a document may be long, so the search is for containment: the share of the item's
distinct word 5-grams that the document has.  Each item is represented by its MinHash values, the smallest
hashes of its 5-grams.  How many it takes depends on its size: with a quarter of the set plus one, a document that
contains three quarters of the item has at least one of them for certain.  All items are looked up at once; those
too large for the document are left out, and the others are verified on the full sets of 5-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.shared import in_small_batches
from marquee.llm.words import slices, split, windows
from marquee.sources.tables import read_table

NGRAM, PERCENT = 5, 75
#: Test items are searched for in blocks of so many, each in one pass over the documents.
ITEMS_AT_ONCE = 20_000
FILTER_BITS = 20
MATCHES = "array<struct<item_id: long, containment: double>>"


class Index(NamedTuple):
    """MinHash values of some items in order, the item of each, and all items' 5-gram sets.

    ``short`` has the items of fewer than five words: by number of words, then by the hash of the words.
    """

    hashes: np.ndarray
    owner: np.ndarray
    needed: np.ndarray
    sets: list[np.ndarray]
    ids: list[int | None]
    short: dict[int, dict[int, list[int]]]


def build_index(items: list[tuple[int | None, str | None]]) -> Index:
    words = split(pa.array([text for _, text in items], pa.string()), lower=True)
    codes, bounds = windows(words.codes, words.bounds, NGRAM, whole=True)
    counts, short = np.diff(words.bounds), {}
    for n in sorted(set(counts[(counts > 0) & (counts < NGRAM)].tolist())):
        own, begin = windows(words.codes, words.bounds, n, whole=False)
        for i in np.flatnonzero(counts == n).tolist():
            short.setdefault(n, {}).setdefault(int(own[begin[i]]), []).append(i)
    sets = [np.unique(codes[a:b]) if n >= NGRAM else codes[:0] for a, b, n in zip(bounds[:-1], bounds[1:], counts)]
    sizes = np.array([len(s) for s in sets], np.int64)
    needed = -(-sizes * PERCENT // 100)
    hashes = np.concatenate([*(s[: len(s) - n + 1] for s, n in zip(sets, needed) if len(s)), np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), np.where(sizes > 0, sizes - needed + 1, 0))
    order = np.argsort(hashes, kind="stable")
    return Index(hashes[order], owner[order], needed, sets, [i for i, _ in items], short)


def find_items(index: Index, texts: pa.Array, maybe: np.ndarray) -> Iterator[list[dict]]:
    """The items that each text contains."""
    words = split(texts, lower=True)
    codes, bounds = windows(words.codes, words.bounds, NGRAM, whole=True)
    at = np.flatnonzero(maybe[codes >> np.uint64(64 - FILTER_BITS)])
    low, high = (np.searchsorted(index.hashes, codes[at], side=side) for side in ("left", "right"))
    hits = np.repeat(at, high - low)
    entry = np.arange(len(hits)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
    text, item = np.searchsorted(bounds, hits, side="right") - 1, index.owner[entry]
    fits = np.diff(bounds)[text] >= index.needed[item]
    found: dict[int, list[dict]] = {}
    for t, i in sorted(set(zip(text[fits].tolist(), item[fits].tolist()))):
        both = int(np.isin(index.sets[i], codes[bounds[t] : bounds[t + 1]]).sum())
        if both >= index.needed[i]:
            found.setdefault(t, []).append({"item_id": index.ids[i], "containment": both / len(index.sets[i])})
    for n, items in index.short.items():
        codes, bounds = windows(words.codes, words.bounds, n, whole=False)
        at = np.flatnonzero(np.isin(codes, np.array(list(items), np.uint64)))
        text = np.searchsorted(bounds, at, side="right") - 1
        for t, code in sorted(set(zip(text.tolist(), codes[at].tolist()))):
            found.setdefault(t, []).extend({"item_id": index.ids[i], "containment": 1.0} for i in items[code])
    return (found.get(t, []) for t in range(len(texts)))


def matcher(index: Index):
    """A column function from text to the items of one block that it contains."""

    @F.arrow_udf(MATCHES)
    def match(texts: pa.Array) -> pa.Array:
        maybe = np.zeros(1 << FILTER_BITS, bool)
        maybe[index.hashes >> np.uint64(64 - FILTER_BITS)] = True
        parts = slices(iter([pa.record_batch([texts], names=["text"])]), "text")
        rows = [row for part in parts for row in find_items(index, part.column("text"), maybe)]
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))

    return match


def contained_items(items: DataFrame, text: Column) -> Column:
    """The test items (columns ``item_id`` and ``text``) that a text contains, as an array of id and containment.

    Words are compared in lower case.  An item of one to four words is found where a text has the same words
    in a row.  Items without words are never found; a null or empty text contains none.  Repeated items are
    each reported.  Items are fetched and searched for in blocks, so their number is not limited.
    """
    blocks, held = [], []
    for row in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        held.append((row.item_id, row.text))
        if len(held) == ITEMS_AT_ONCE:
            blocks.append(build_index(held))
            held = []
    blocks.append(build_index(held))
    return F.concat(*[matcher(index)(text.cast("string")) for index in blocks])


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, containment)``: one row for each document and test item that it contains."""
    found = contained_items(items, F.col("text"))
    return in_small_batches(docs).select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")


def contaminated_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the stored documents."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no test item."""
    return in_small_batches(docs).where(F.size(contained_items(items, F.col("text"))) == 0)
