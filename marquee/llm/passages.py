"""Removal of repeated word sequences inside documents, by relative Lempel-Ziv parsing.

Every document is parsed relative to the documents with smaller ids.  An index of all windows of 13 words, dealt
over column blocks by hash, names the first document in which each window starts.  The parse takes a window's
reference and greedily extends the factor for as long as the next windows occur there first as well.  Where one
factor ends, the windows that reach over the boundary may still occur in a third document, so they are looked up
too and continue the duplicate span.  No word outside such a window is touched.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.shared import column_blocks, in_small_batches
from marquee.llm.words import code_blocks, column_tiles, mix, slices, split, text_bytes, windows
from marquee.sources.tables import read_table

WINDOW = 13
#: Windows that a task gathers before it deals them into blocks.
TILE_WINDOWS = 1_000_000
TILES = "block int, docs binary, sizes binary, codes binary"
HITS = "bucket int, block int, docs binary, places binary, sources binary"
MARKS = "doc_id long, blocks binary, places binary, sources binary"
PARSED = "doc_id long, n_words long, n_removed long, kept string, factors array<struct<start: long, words: long, source: long>>"


def window_tiles(blocks: int):
    """For ``mapInArrow``: all windows of the documents, dealt into blocks."""

    def cut(held: list[tuple]) -> pa.RecordBatch:
        rows = column_tiles(*(np.concatenate(x) for x in zip(*held)), blocks)
        columns = list(zip(*rows)) or [[], [], [], []]
        types = [pa.int32(), *[pa.binary()] * 3]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, types)], names=["block", "docs", "sizes", "codes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries = [], 0
        for batch in slices(batches, "text"):
            words = split(batch.column("text"))
            codes, bounds = windows(words.codes, words.bounds, WINDOW, whole=False)
            held.append((np.asarray(batch.column("doc_id"), np.int64), np.diff(bounds), codes))
            entries += len(codes)
            if entries >= TILE_WINDOWS:
                yield cut(held)
                held, entries = [], 0
        if held:
            yield cut(held)

    return run


def earlier_windows(buckets: int):
    """For ``applyInArrow`` over one block: the windows that also start in a document with a smaller id.

    They leave packed by bucket of documents, so that their rows do not grow in number with the documents.
    ``places`` counts a document's windows in this block, in text order.
    """

    def run(tiles: pa.Table) -> pa.Table:
        docs, sizes, codes = (
            np.frombuffer(b"".join(tiles[c].to_pylist()), kind) for c, kind in (("docs", np.int64), ("sizes", np.int32), ("codes", np.uint64))
        )
        owner = np.repeat(docs, sizes)
        order = np.argsort(codes)
        ordered = codes[order]
        begin = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))[: len(codes)]
        first = np.empty(len(codes), np.int64)
        if len(codes):
            first[order] = np.repeat(np.minimum.reduceat(owner[order], begin), np.diff(np.append(begin, len(codes))))
        place = (np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
        hit = np.flatnonzero(first < owner)
        bucket = mix(owner[hit].view(np.uint64)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        hit, edge = hit[order], np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        some = np.flatnonzero(np.diff(edge))
        pieces = lambda values: pa.array([values[edge[i] : edge[i + 1]].tobytes() for i in some], pa.binary())
        block = np.full(len(some), tiles["block"][0].as_py(), np.int32)
        return pa.table(
            {"bucket": some.astype(np.int32), "block": block, "docs": pieces(owner[hit]), "places": pieces(place[hit]), "sources": pieces(first[hit])}
        )

    return run


def by_document(hits: pa.Table) -> pa.Table:
    """For ``applyInArrow`` over one bucket: one row per document with its windows from all blocks."""
    docs, places, sources = (
        np.frombuffer(b"".join(hits[c].to_pylist()), kind) for c, kind in (("docs", np.int64), ("places", np.int32), ("sources", np.int64))
    )
    held = np.array([len(d) // 8 for d in hits["docs"].to_pylist()])
    blocks = np.repeat(np.asarray(hits["block"], np.int32), held)
    order = np.argsort(docs, kind="stable")
    ids, start = np.unique(docs[order], return_index=True)
    edge = np.append(start, len(docs))
    pieces = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(edge[:-1], edge[1:])], pa.binary())
    return pa.table({"doc_id": ids, "blocks": pieces(blocks[order]), "places": pieces(places[order]), "sources": pieces(sources[order])})


def parse(blocks: int):
    """For ``mapInArrow``: documents with their marked windows to factors and the words that stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            words = split(batch.column("text"))
            codes, bounds = windows(words.codes, words.bounds, WINDOW, whole=False)
            counts, removed, kept, factors = np.diff(words.bounds), [], [], []
            marks = zip(*(batch.column(c).to_pylist() for c in ("blocks", "places", "sources")))
            for i, (at_block, place, found) in enumerate(marks):
                first, last = words.bounds[i : i + 2]
                source = np.full(last - first, -1, np.int64)
                marked = np.zeros(last - first + 1, np.int64)
                if at_block:
                    block = code_blocks(codes[bounds[i] : bounds[i + 1]], blocks)
                    order = np.argsort(block, kind="stable")
                    at_block = np.frombuffer(at_block, np.int32)
                    at = np.searchsorted(block[order], at_block) + np.frombuffer(place, np.int32)
                    # Places of another text under the same id may lie outside this one.
                    own = at < np.searchsorted(block[order], at_block, side="right")
                    at = order[at[own]]
                    source[at] = np.frombuffer(found, np.int64)[own]
                    marked[at] = 1
                hits = np.flatnonzero(marked)
                cover = np.zeros(last - first + 1, np.int64)
                np.add.at(cover, hits, 1)
                np.add.at(cover, hits + WINDOW, -1)
                gone = np.cumsum(cover)[:-1] > 0
                new = np.ones(len(hits), bool)
                new[1:] = (np.diff(hits) > 1) | (source[hits[1:]] != source[hits[:-1]])
                begin = np.flatnonzero(new)
                length = np.diff(np.append(begin, len(hits))) + WINDOW - 1
                factors.append([{"start": int(hits[b]), "words": int(n), "source": int(source[hits[b]])} for b, n in zip(begin, length)])
                removed.append(int(gone.sum()))
                spoken = data[offsets[i] : offsets[i + 1]].tobytes().split()
                kept.append(b" ".join(compress(spoken, ~gone) if removed[-1] else spoken).decode())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64()), ("source", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()), pa.array(factors, kind)],
                names=["doc_id", "n_words", "n_removed", "kept", "factors"],
            )

    return run


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents (columns ``doc_id``, ``text``) without the words that an earlier document has in the same sequence.

    A word goes when some window of 13 consecutive words around it also starts in a document with a smaller
    ``doc_id``.  Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the words that stay, joined by spaces) and
    ``factors``: start, length in words and reference document of each duplicate factor.  A null text has no words;
    texts of fewer than 13 words keep them all.  Rows without an id are parsed against nothing and keep their
    words.  Ids are expected to be unique; rows that repeat both id and text are treated alike.
    """
    blocks = column_blocks(docs.sparkSession)
    read = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    tiles = read.where("doc_id is not null").mapInArrow(window_tiles(blocks), TILES)
    hits = tiles.groupBy("block").applyInArrow(earlier_windows(blocks // 2), HITS)
    marks = hits.groupBy("bucket").applyInArrow(by_document, MARKS)
    return read.join(marks, "doc_id", "left").select("doc_id", "text", "blocks", "places", "sources").mapInArrow(parse(blocks), PARSED)


def passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of words, number of removed words and digest of what stays, for all stored documents."""
    parsed = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return parsed.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
