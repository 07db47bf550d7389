"""Best-fit packing of tokenized documents into fixed-length training sequences, by minimum bin slack.

Which pieces share a sequence depends only on how many pieces there are of each length.  So the documents are
tokenized and cut where they lie, the lengths are counted (one number per length up to the capacity), and bins
are planned on those counts: subset sums over the available lengths, kept as the bits of one integer, give the
fullest combination, which is taken as often as the counts allow.  Pieces then find their place in the plan by
their rank among the pieces of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.shared import column_blocks, cut_lineage, in_small_batches
from marquee.llm.words import IS_SPACE, LOWER, Words, by_byte, distinct, slices, split_bytes, text_bytes
from marquee.sources.tables import read_table

CAPACITY = 2048
END_OF_TEXT = 0
#: Distinct words whose token ids a worker remembers; it starts anew beyond that.
REMEMBERED_WORDS = 2_000_000
#: Words that are remembered at once, and those of them that are encoded in one call, with a separator between them that is
#: a token of its own.  Longer calls take more time for each word.
WORDS_AT_ONCE, WORDS_IN_CALL, SEPARATOR = 20_000, 200, "\0"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: ASCII letters are kind 1 and ASCII punctuation, but for the apostrophe, kind 2: the tokenizer always ends a
#: token where the two meet, so that ``word`` and ``word,`` are looked up as the same word.
KINDS = np.array([chr(b).isalpha() + 2 * (33 <= b < 127 and b != 39 and not chr(b).isalnum()) if b < 128 else 0 for b in range(256)], np.uint8)

class WordTokens:
    """Token ids of the words that a worker process has met, in flat arrays ordered by word hash."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.separator = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.clear()

    def clear(self) -> None:
        self.codes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.start = self.size = np.zeros(0, np.int64)

    def encode(self, spans: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all spans in turn and their number for each span."""
        if len(self.separator) == 1 and not any(SEPARATOR in s for s in spans):
            ids = []
            for at in range(0, len(spans), WORDS_IN_CALL):
                ids += self.tokenizer.encode(f" {SEPARATOR} ".join(spans[at : at + WORDS_IN_CALL]), add_special_tokens=False).ids + self.separator
            ids = np.array(ids, np.uint32)
            gaps = np.flatnonzero(ids == self.separator[0])
            if len(gaps) == len(spans):
                return np.delete(ids, gaps), np.diff(gaps, prepend=-1) - 1
        each = [x.ids for x in self.tokenizer.encode_batch(spans, add_special_tokens=False)]
        return np.array([i for x in each for i in x], np.uint32), np.array([len(x) for x in each], np.int64)

    def look_up(self, codes: np.ndarray, span) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each word start in ``ids``, and how many they are; ``span(i)`` is the i-th word."""
        if len(self.codes) > REMEMBERED_WORDS:
            self.clear()
        new = np.arange(len(codes))
        if len(self.codes):
            near = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            new = np.flatnonzero(self.codes[near] != codes)
        for at in range(0, len(new), WORDS_AT_ONCE):
            part = new[at : at + WORDS_AT_ONCE]
            ids, size = self.encode([span(i) for i in part.tolist()])
            place = np.searchsorted(self.codes, codes[part])
            self.codes = np.insert(self.codes, place, codes[part])
            self.start = np.insert(self.start, place, len(self.ids) + np.cumsum(size) - size)
            self.size = np.insert(self.size, place, size)
            self.ids = np.concatenate([self.ids, ids])
        found = np.searchsorted(self.codes, codes)
        return self.start[found], self.size[found]


@cache
def word_tokens(path: str) -> WordTokens:
    """The worker's memory of one tokenizer."""
    return WordTokens(path)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """The path of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words_of(texts: pa.Array, path: str, kinds: np.ndarray | None = KINDS) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of all texts; where each one's ids start in ``word_tokens(path).ids``, and their number.

    Made for tokenizers that ignore letter case and never join tokens across white space: every distinct word
    is encoded once per worker process.
    """
    known = word_tokens(path)
    data, offsets = text_bytes(texts)
    data = by_byte(LOWER, data)
    raw = data.tobytes()
    words = split_bytes(data, offsets, IS_SPACE, None if any(s in raw for s in known.specials) else kinds)
    codes, first, word = distinct(words.codes)
    starts, ends = words.starts[first], words.ends[first]
    start, size = known.look_up(codes, lambda i: raw[starts[i] : ends[i]].decode())
    return words, start[word], size[word]


def encode(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in turn, and each text's bounds among them."""
    words, start, counts = words_of(texts, path)
    before = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(before[-1]) + np.repeat(start - before[:-1], counts)
    return word_tokens(path).ids[place], before[words.bounds]


def cut_pieces(path: str, capacity: int):
    """For ``mapInArrow``: documents to pieces of at most ``capacity`` tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, bounds = encode(batch.column("text"), path)
            lengths = np.diff(bounds) + 1
            pieces = -(-lengths // capacity)
            piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            size = np.minimum(np.repeat(lengths, pieces) - piece * capacity, capacity)
            end, sums, raw = np.array([END_OF_TEXT], "<u4").tobytes(), [], memoryview(ids).cast("B") if len(ids) else b""
            for a, n in zip(bounds[:-1].tolist(), lengths.tolist()):
                for at in range(0, n, capacity):
                    stop = min(at + capacity, n - 1)
                    crc = zlib.crc32(raw[4 * (a + at) : 4 * (a + stop)])
                    sums.append(zlib.crc32(end, crc) if at + capacity >= n else crc)
            yield pa.RecordBatch.from_arrays(
                [pa.array(batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(lengths)), pieces)))),
                 pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(size), pa.array(sums, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return run


def fullest(counts: dict[int, int], capacity: int) -> list[int]:
    """The available lengths that fill ``capacity`` best, the longest one always among them.

    Bit ``s`` of ``sums`` is set when some choice of pieces adds up to ``s``.
    """
    order = sorted((n for n, c in counts.items() if c), reverse=True)
    room = capacity - order[0]
    mask, sums, steps = (1 << room + 1) - 1, 1, []
    for n in order:
        most, take = min(counts[n] - (n == order[0]), room // n), 1
        while most > 0 and not sums >> room & 1:
            take = min(take, most)
            steps.append((n, take, sums))
            sums |= sums << n * take & mask
            most, take = most - take, 2 * take
    left, chosen = sums.bit_length() - 1, [order[0]]
    for n, take, before in reversed(steps):
        if not before >> left & 1:
            chosen += [n] * take
            left -= n * take
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Bins for pieces counted by length: rows ``(length, first rank, per bin, first bin, bins, offset)``.

    The pieces of one length with ranks from ``first rank`` go to ``bins`` consecutive bins, ``per bin`` in each.
    There are at most a few rows for each length, however many pieces there are.
    """
    counts, used, plan, bins = dict(counts), dict.fromkeys(counts, 0), [], 0
    while any(counts.values()):
        chosen = fullest(counts, capacity)
        need = {n: chosen.count(n) for n in chosen}
        times, offset = min(counts[n] // c for n, c in need.items()), 0
        for n, c in need.items():
            plan.append((n, used[n], c, bins, times, offset))
            counts[n] -= c * times
            used[n] += c * times
            offset += n * c
        bins += times
    return plan


def placed(plan: list[tuple], capacity: int):
    """For ``mapInArrow``: pieces with their rank among equal lengths to their bin and offset."""
    table = np.array(sorted(plan), np.int64).reshape(-1, 6)
    most = int((table[:, 1] + table[:, 2] * table[:, 4]).max(initial=0)) + 1
    keys = table[:, 0] * most + table[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = np.asarray(batch.column("length")), np.asarray(batch.column("rank"))
            length_, start, each, bins, _, offset = table[np.searchsorted(keys, length * most + rank, side="right") - 1].T
            rank = rank - start
            kept = batch.drop_columns(["rank"])
            kept = kept.append_column("sequence_id", pa.array(bins + rank // each))
            yield kept.append_column("offset", pa.array(offset + rank % each * length))

    return run


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents, each with its training sequence and its place there.

    Takes columns ``doc_id`` and ``text``; others are ignored.  A document is its text's token ids and an end
    token; a null or empty text is that token alone.  Documents longer than ``capacity`` are cut into full
    pieces and a rest.  Returns ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``; the pieces of
    a sequence follow one another from offset 0 without gaps.  Null and repeated ids are packed like others.
    """
    read = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = cut_lineage(read.mapInArrow(cut_pieces(tokenizer, capacity), PIECES))
    # Equal lengths are ranked in several tasks: by a bucket of the document first, then inside the bucket.
    bucket = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(column_blocks(docs.sparkSession))).cast("int")
    pieces = pieces.withColumn("bucket", bucket)
    counts = cut_lineage(pieces.groupBy("length", "bucket").agg(F.count("*").alias("n")))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    plan = plan_bins({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    inside = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        pieces.withColumn("place", F.row_number().over(inside) - 1)
        .join(starts, ["length", "bucket"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("place")).alias("rank"))
    )
    return ranked.mapInArrow(placed(plan, capacity), f"{PIECES}, sequence_id long, offset long")


def pack_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored documents packed into sequences of 2048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_file())
