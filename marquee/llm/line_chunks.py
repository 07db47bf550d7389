"""Removal of multi-line passages that repeat across the corpus, by overlapping chunks of two lines.

Every two neighbouring lines are a chunk with a rolling hash, so any repeated run of two or more lines has all its
chunks in common with the earlier text, wherever it stands.  Chunks that occurred before grow, line by line, into
runs that follow one earlier text.  A run is compared byte by byte with that text, which stays, and is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.shared import cut_lineage, in_small_batches
from marquee.llm.words import BYTE_STEP, IS_SPACE, WORD_STEP, mix, slices, span_codes, split, text_bytes, windows
from marquee.sources.tables import read_table

CHUNKS = "doc_id long, text_hash long, start int, stop int, code long"
#: Documents count as near copies from this share of equal sketch places on.  It is below the similarity of 0.75 that near
#: duplicates have, by over twice the standard deviation of so many places.
NEAR, PLACES, NGRAM = 0.65, 128, 5


def line_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: every two neighbouring lines, as byte ranges of their text.

    Blank lines do not count as lines; those between two others belong to the chunk.
    """
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        filled = np.flatnonzero(np.diff(offsets))
        if not len(filled):
            continue
        breaks = np.flatnonzero(data == 10)
        starts = np.union1d(offsets[filled], breaks[breaks + 1 < len(data)] + 1)
        stops = np.append(starts[1:], len(data))
        stops = stops - (data[stops - 1] == 10)
        seen = np.concatenate([[0], np.cumsum(~IS_SPACE[data])])
        spoken = seen[stops] > seen[starts]
        starts, stops = starts[spoken], stops[spoken]
        text = np.searchsorted(offsets[filled], starts, side="right") - 1

        first = np.flatnonzero(text[1:] == text[:-1])
        codes, between = span_codes(data, starts, stops), span_codes(data, stops[first], starts[first + 1])
        chunk = mix(codes[first] + codes[first + 1] * WORD_STEP + between * BYTE_STEP)
        row = filled[text[first]]
        at = pa.array(row, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(at), batch.column("text_hash").take(at),
             pa.array(starts[first] - offsets[row], pa.int32()), pa.array(stops[first + 1] - offsets[row], pa.int32()),
             pa.array(chunk.view(np.int64))],
            names=["doc_id", "text_hash", "start", "stop", "code"],
        )


def repeated_runs(chunks: DataFrame) -> DataFrame:
    """Runs of lines that stand earlier too: ``doc_id``, ``text_hash``, ``start``, ``stop`` and the same of the ``source``.

    The earliest occurrence of a chunk has the smallest ``doc_id``, then the smallest ``start``.  A chunk that
    overlaps its own earliest occurrence is no repetition.
    """
    place = F.struct("doc_id", "start", "text_hash", "stop")
    repeated = chunks.groupBy("code").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n")
    overlaps = "doc_id = first.doc_id and text_hash = first.text_hash and start < first.stop"
    later = chunks.join(repeated, "code").where(f"not ({overlaps})").select(
        "doc_id", "text_hash", "start", "stop", F.col("first.doc_id").alias("source_id"),
        F.col("first.text_hash").alias("source_hash"), F.expr("start - first.start").alias("shift"),
    )
    one_source = ["doc_id", "text_hash", "source_id", "source_hash", "shift"]
    in_order = Window.partitionBy(*one_source).orderBy("start")
    begins = F.coalesce(F.col("start") >= F.lag("stop").over(in_order), F.lit(True)).cast("int")
    runs = later.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_order))
    return runs.groupBy(*one_source, "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).select(
        "doc_id", "text_hash", "start", "stop", "source_id", "source_hash",
        F.expr("start - shift").alias("source_start"), F.expr("stop - shift").alias("source_stop"),
    )


def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: the least hash of each text's word n-grams in each of ``PLACES`` ranges."""
    for batch in slices(batches, "text"):
        words = split(batch.column("text"), lower=True)
        codes, bounds = windows(words.codes, words.bounds, NGRAM, whole=True)
        least = np.full((batch.num_rows, PLACES), np.iinfo(np.uint32).max, np.uint32)
        row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        np.minimum.at(least, (row, (codes % np.uint64(PLACES)).astype(np.int64)), (codes >> np.uint64(32)).astype(np.uint32))
        sketch = pa.array([own.tobytes() for own in least], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), sketch], names=["doc_id", "text_hash", "sketch"])


def near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: those pairs of documents whose sketches are alike."""
    for batch in batches:
        own, source = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, PLACES) for c in ("sketch", "source_sketch"))
        filled = (np.minimum(own, source) < np.iinfo(np.uint32).max).sum(1)
        near = ((own == source) & (own < np.iinfo(np.uint32).max)).sum(1) >= NEAR * np.maximum(filled, 1)
        yield batch.select(PAIR).filter(pa.array(near))


PAIR = ["doc_id", "text_hash", "source_id", "source_hash"]


def without_near_copies(runs: DataFrame, read: DataFrame) -> DataFrame:
    """The runs but for those that a document shares with one that it is a near copy of.  Exact copies keep all."""
    known = cut_lineage(read.mapInArrow(sketches, "doc_id long, text_hash long, sketch binary"))
    pairs = runs.select(*PAIR).distinct().join(known, PAIR[:2]).join(known.toDF("source_id", "source_hash", "source_sketch"), PAIR[2:])
    near = pairs.mapInArrow(near_pairs, ", ".join(f"{name} long" for name in PAIR))
    exact = runs.where("text_hash = source_hash").select(*PAIR[:2]).distinct()
    return runs.join(near.join(exact, PAIR[:2], "left_anti"), PAIR, "left_anti")


def without_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """What is left of each text without those runs that equal their source, and the number of lines removed."""
    left, removed = [], []
    for text, found in zip(texts.cast(pa.large_binary()).to_pylist(), runs.to_pylist()):
        parts, at, lines = [], 0, 0
        for run in sorted(found or [], key=lambda r: (r["start"], r["stop"])):
            start, stop = max(run["start"], at), run["stop"]
            if stop < at or text[run["start"] : stop] != run["passage"]:
                continue
            parts.append(text[at:start])
            lines += text.count(b"\n", start, stop) + 1
            at = stop + 1
        left.append(None if text is None else b"".join([*parts, text[at:]]).decode())
        removed.append(lines)
    return pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(removed, pa.int64())], names=["text", "removed_lines"])


def without_repeated_chunks(docs: DataFrame, spare_near_copies: bool = False) -> DataFrame:
    """The documents with repeated runs of lines cut from ``text``, and ``removed_lines``, their number of lines.

    Needs columns ``doc_id`` and ``text``; all columns are kept.  A line goes when, together with the line before or
    after it, it also stands in a document with a smaller ``doc_id`` or earlier in its own.  Every line that goes
    is still left somewhere before.  A line that repeats without a neighbour is never removed.  Rows without an id are
    returned unchanged, as is a null or empty text.  Rows that repeat both id and text count as one document.
    A column named ``removed_lines`` is replaced.

    ``spare_near_copies``: lines that a document shares with one that it is a near copy of stay, so that both can still be
    recognised and one of them be dropped whole.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "removed_lines")]
    # A struct has at least one field; fields are found by position, whatever they are called.
    held = F.struct(F.lit(0).alias("_0"), *[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(others, 1)])
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), held.alias("others"))
    read = in_small_batches(keyed).where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "text_hash")
    runs = cut_lineage(repeated_runs(cut_lineage(read.mapInArrow(line_chunks, CHUNKS))))
    if spare_near_copies:
        runs = cut_lineage(without_near_copies(runs, read))

    source = ["source_id", "source_hash", "source_start", "source_stop"]
    wanted = runs.select(*source).distinct().groupBy("source_id", "source_hash").agg(
        F.collect_list(F.struct("source_start", "source_stop")).alias("ranges")
    )
    passage = lambda r: r.withField(
        "passage", F.substring(F.col("text").cast("binary"), r["source_start"] + 1, r["source_stop"] - r["source_start"])
    )
    passages = (
        read.withColumnsRenamed({"doc_id": "source_id", "text_hash": "source_hash"}).join(wanted, ["source_id", "source_hash"])
        .select("source_id", "source_hash", F.explode(F.transform("ranges", passage)).alias("r"))
        .select("source_id", "source_hash", "r.*").dropDuplicates(source)
    )
    found = runs.join(passages, source).groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("start", "stop", "passage")).alias("runs")
    )
    # Declared nondeterministic so that a filter on the result does not make Spark evaluate it twice.
    cut = F.arrow_udf(without_runs, "text string, removed_lines long").asNondeterministic()
    left = cut(F.when(F.col("runs").isNotNull(), F.col("text").cast("string")), F.col("runs"))
    return (
        keyed.join(found, ["doc_id", "text_hash"], "left").withColumn("left", left)
        .select("doc_id", F.coalesce("left.text", "text").alias("text"), *(F.col(f"others._{i}").alias(c) for i, c in enumerate(others, 1)), "left.removed_lines")
    )


def line_chunks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored documents without repeated passages: id, number of removed lines and the text that is left."""
    return without_repeated_chunks(read_table(spark, data_dir, "documents")).select("doc_id", "removed_lines", "text")


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages; ``n_chars`` is renewed.

    Those of which only white space is left are dropped.  So an exact copy of several lines goes
    whole.  A near copy stays whole: what would be left of it no longer shows what it is, so it is for a search for
    near-duplicates to drop.
    """
    left = without_repeated_chunks(docs, spare_near_copies=True).where((F.col("removed_lines") == 0) | F.col("text").rlike(r"(?U)\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return left.select(*[f"`{c}`" for c in docs.columns])
