"""How often the tokens of two tokenizers stand for the same text, across a corpus.

Both tokenizers read each text.  Where a token of either ends, the text so far is cut, and the tokens between two cuts
are linked, all of one side with all of the other.  For every linked pair of ids, an inverted index holds the
documents that have it as compressed bitmaps:

1. A task turns its documents into tiles.  A tile has one bitmap per pair over its documents, and further bitmaps, one for
   each binary digit of how often a document has the pair beyond once.  A bitmap is stored as bits where many
   documents have the pair, as a list of places where few do.
2. The set bits are counted.  Only those counts are shuffled, by the first id of the pair, and added up over all
   tiles.  So a pair found in every document costs no more than one number per tile.
3. The corpus-wide counts return to each tile that has the pair, and its bitmaps say which documents they belong to.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.packing import tokenizer_file
from marquee.llm.shared import column_blocks, cut_lineage, in_small_batches
from marquee.llm.words import slices, span_codes, text_bytes
from marquee.sources.tables import read_table

#: Distinct spans of text whose tokens a worker remembers; it starts anew beyond that.
REMEMBERED_SPANS = 600_000
#: Spans that are encoded in one call; the tokenizers take more time for each in longer strings.
SPANS_AT_ONCE = 2_000
#: Pairs of a document that a tile holds before it is closed, and its most documents.
TILE_ENTRIES, TILE_DOCS = 1_000_000, 8_192
#: A bitmap's key is its pair of ids, then its digit: 0 for "has the pair", k + 1 for digit k of the occurrences after the first.
DIGIT_BITS, ID_BITS = 6, 28

FACTS = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
TILES = ", ".join(f"{f} array<long>" for f in FACTS) + ", digests array<string>, keys binary, sizes binary, places binary, bits binary"
SCORES = ", ".join(f"{f} long" for f in [*FACTS, "n_best", "count_sum"]) + ", groups_sha256 string"


class ByteTokens:
    """A byte-level BPE vocabulary, from a file of ranks."""

    #: Where text is cut before its bytes are merged.
    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = Encoding("byte tokens", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.bytes = sorted(ranks, key=ranks.get)


class PieceTokens:
    """A sentence-piece vocabulary, which puts a space before every text by itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        piece = lambda i: bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i) else self.model.id_to_piece(i).replace("▁", " ").encode()
        self.bytes = [piece(i) for i in range(self.model.get_piece_size())]

        #: The model puts no space before nothing, so a lone space at the end of a text is read after a letter.
        self.lone_space = self.model.encode("a ")[len(self.model.encode("a")) :]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text[1:]) or self.lone_space


class Aligned:
    """Groups and links of the spans of text that a worker process has met.

    A span starts with a space after a visible character.  Neither tokenizer joins tokens there, so the tokens of a
    text are those of its spans in turn.
    """

    def __init__(self, first: str, second: str):
        self.sides = ByteTokens(first), PieceTokens(second)
        self.sizes = [np.array([len(b) for b in side.bytes]) for side in self.sides]
        #: Every id as text with each of the marks that can follow it.
        self.written = [f"{i}{mark}".encode() for i in range(max(map(len, self.sizes))) for mark in ",|;"]
        self.clear()

    def clear(self) -> None:
        self.at: dict[int, int] = {}
        self.texts: list[bytes] = []
        self.facts = np.zeros((0, 5), np.int32)
        self.links, self.link_ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def look_up(self, codes: np.ndarray, span) -> np.ndarray:
        """The places of spans in this memory, by their hashes; ``span(i)`` is the i-th one as bytes."""
        if len(self.texts) + len(codes) > REMEMBERED_SPANS:
            self.clear()
        names = codes.tolist()
        new = [i for i, c in enumerate(names) if c not in self.at]
        self.at.update(zip([names[i] for i in new], range(len(self.texts), len(self.texts) + len(new))))
        learned = [self.learn([span(i) for i in new[k : k + SPANS_AT_ONCE]]) for k in range(0, len(new), SPANS_AT_ONCE)]
        if learned:
            facts, links = map(np.concatenate, zip(*learned))
            self.facts = np.concatenate([self.facts, facts], dtype=np.int32)
            self.links = np.concatenate([self.links, links])
            self.link_ends = np.concatenate([self.link_ends, self.link_ends[-1] + np.cumsum(facts[:, 3])])
        return np.array([self.at[c] for c in names], np.int64)

    def encode(self, spans: list[bytes]) -> list[list[int]] | None:
        """The ids of both sides for all spans as one text, unless a side does not give back its bytes."""
        raw = b"".join(spans)
        ids = [side.encode(raw.decode()) for side in self.sides]
        return ids if all(b"".join(map(side.bytes.__getitem__, i)) == raw for side, i in zip(self.sides, ids)) else None

    def learn(self, spans: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Groups and links of new spans, in one text if that gives the same as one by one."""
        good = np.ones(len(spans), bool)
        # White space at the end of a span could join that of the next one.
        ids = None if any(s.decode()[-1].isspace() for s in spans) else self.encode(spans)
        if ids is None:
            each = [self.encode([s]) for s in spans]
            good = np.array([i is not None for i in each])
            ids = [[i for own in each if own for i in own[side]] for side in (0, 1)]
        return self.cut(ids, np.cumsum(np.where(good, [len(s) for s in spans], 0)), good)

    def cut(self, ids: list[list[int]], span_ends: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cut both token sequences where tokens of both end: each span's numbers, and all links in turn."""
        tokens = [np.array(i, np.int64) for i in ids]
        ends = [np.cumsum(size[own]) for size, own in zip(self.sizes, tokens)]
        cuts = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(cuts, e) for e in ends]
        count = [np.bincount(g, minlength=len(cuts)) for g in group]
        edge = np.concatenate([[0], np.searchsorted(cuts, span_ends, side="right")])
        sums = lambda per_group: np.diff(np.concatenate([[0], np.cumsum(per_group)])[edge])
        facts = np.stack([sums(count[0]), sums(count[1]), np.diff(edge), sums(count[0] * count[1]), good], 1)

        # The groups as text: first side, bar, second side, semicolon.
        side, place = np.repeat([0, 1], [len(t) for t in tokens]), np.concatenate(group)
        order = np.argsort(2 * place + side, kind="stable")
        turn = (2 * place + side)[order]
        last = np.append(turn[1:] != turn[:-1], True)[: len(turn)]
        parts = list(map(self.written.__getitem__, (3 * np.concatenate(tokens)[order] + last * (1 + turn % 2)).tolist()))
        at = np.searchsorted(turn, 2 * edge).tolist()
        self.texts += [b"".join(parts[a:b]) for a, b in zip(at[:-1], at[1:])]

        # Every token of the first side meets all tokens of its group on the second side.
        times, begin = count[1][group[0]], (np.cumsum(count[1]) - count[1])[group[0]]
        partner = np.arange(times.sum()) + np.repeat(begin - np.cumsum(times) + times, times)
        return facts, (np.repeat(tokens[0], times) << ID_BITS) | tokens[1][partner]


@cache
def aligned(first: str, second: str) -> Aligned:
    """The worker's memory of two tokenizers."""
    return Aligned(first, second)


def spans_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A space and each text as bytes, the spans' starts and ends, and each text's bounds among them."""
    nothing, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
    data, offsets = text_bytes(pc.binary_join_element_wise(nothing, texts.cast(pa.large_string()).fill_null(nothing), space))
    # A span may begin after a visible ASCII character or a letter of two bytes; further ones may be white space.
    before, lead = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    before[1:], lead[2:] = data[:-1], data[:-2]
    begins = (data == 32) & (((before > 32) & (before < 127)) | ((before >= 128) & (lead >= 0xC3) & (lead < 0xE0)))
    begins[offsets[:-1]] = True
    starts = np.flatnonzero(begins)
    return data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


def align_documents(first: str, second: str):
    """For ``mapInArrow``: documents to tiles with their facts and the bitmaps of their pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, entries, docs = aligned(first, second), [], 0, 0
        for batch in slices(batches, "text"):
            data, starts, ends, bounds = spans_of(batch.column("text"))
            raw = data.tobytes()
            codes, at, word = np.unique(span_codes(data, starts, ends), return_index=True, return_inverse=True)
            place = known.look_up(codes, lambda i: raw[starts[at[i]] : ends[at[i]]])[word]

            texts = np.diff(bounds)
            row = np.repeat(np.arange(len(texts)), texts)
            sums = np.add.reduceat(known.facts[place], bounds[:-1], dtype=np.int64)
            empty = (np.asarray(pc.binary_length(batch.column("text")).fill_null(0)) == 0) | (sums[:, 4] < texts)
            sums[empty] = 0
            parts = known.texts
            digest = [
                "" if none else hashlib.sha256(b"".join([parts[p] for p in place[a:b].tolist()])[:-1]).hexdigest()
                for none, a, b in zip(empty.tolist(), bounds[:-1], bounds[1:])
            ]
            place, row = place[~empty[row]], row[~empty[row]]
            spans, times = np.unique(row * len(known.texts) + place, return_counts=True)
            row, place = spans // len(known.texts), spans % len(known.texts)
            size = known.link_ends[place + 1] - known.link_ends[place]
            link = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - known.link_ends[place], size)
            pair = known.links[link]
            row, times = np.repeat(row, size), np.repeat(times, size)
            order = np.lexsort((row, pair))
            pair, row, times = pair[order], row[order], times[order]
            new = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (row[1:] != row[:-1])]))[: len(pair)]
            times = np.add.reduceat(times, new) if len(new) else times
            held.append((np.asarray(batch.column("doc_id"), np.int64), sums, digest, pair[new], row[new] + docs, times))
            entries, docs = entries + len(new), docs + len(texts)
            if entries >= TILE_ENTRIES or docs >= TILE_DOCS:
                yield tile(held)
                held, entries, docs = [], 0, 0
        if held:
            yield tile(held)

    return run


def tile(held: list[tuple]) -> pa.RecordBatch:
    """One row with the documents' facts and one bitmap for each pair and digit."""
    ids, sums, digests, pair, row, times = zip(*held)
    ids, sums, pair, row, times = (np.concatenate(x) for x in (ids, sums, pair, row, times))
    keys, places, more, digit = [pair << DIGIT_BITS], [row], times - 1, 1
    while more.any():
        odd = more & 1 == 1
        keys.append(pair[odd] << DIGIT_BITS | digit)
        places.append(row[odd])
        pair, row, more = pair[more > 1], row[more > 1], more[more > 1] >> 1
        digit += 1
    sizes, places, bits = packed(np.concatenate(keys), np.concatenate(places), len(ids))
    lists = [pa.array([x], pa.list_(pa.int64())) for x in (ids, *sums[:, :4].T)]
    blobs = [pa.array([x.tobytes()], pa.binary()) for x in (sizes[0], sizes[1], places, bits)]
    return pa.RecordBatch.from_arrays(
        [*lists, pa.array([[d for part in digests for d in part]], pa.list_(pa.string())), *blobs], names=[*FACTS, "digests", "keys", "sizes", "places", "bits"]
    )


def packed(keys: np.ndarray, rows: np.ndarray, n: int) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray, np.ndarray]:
    """Bitmaps over ``n`` rows: ``(keys, set bits)``, then the rows of the sparse ones and the bits of the dense ones."""
    order = np.lexsort((rows, keys))
    keys, rows = keys[order], rows[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[: len(keys)]
    size = np.diff(np.append(first, len(keys))).astype(np.uint32)
    dense = is_dense(size, n)
    which = np.repeat(dense, size)
    bits = np.zeros((int(dense.sum()), n), bool)
    bits[np.repeat(np.arange(len(bits)), size[dense]), rows[which]] = True
    return (keys[first], size), rows[~which].astype(np.uint32 if n > 65536 else np.uint16), np.packbits(bits, axis=1)


def is_dense(size: np.ndarray, n: int) -> np.ndarray:
    """Whether ``n`` bits take less room than a list of the set ones."""
    return size.astype(np.int64) * 16 > n


def unpacked(size: np.ndarray, places: bytes, bits: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``packed``: for each set bit, the number of its bitmap and its row."""
    dense = is_dense(size, n)
    number, row = np.nonzero(np.unpackbits(np.frombuffer(bits, np.uint8).reshape(int(dense.sum()), -(-n // 8)), axis=1, count=n)) if dense.any() else (np.zeros(0, np.int64),) * 2
    sparse = np.flatnonzero(~dense)
    listed = np.frombuffer(places, np.uint32 if n > 65536 else np.uint16).astype(np.int64)
    return np.concatenate([np.flatnonzero(dense)[number], np.repeat(sparse, size[sparse])]), np.concatenate([row, listed])


def count_bits(blocks: int):
    """For ``mapInArrow``: each tile's pairs and their numbers of documents, dealt to blocks by the pair's first id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile_id, keys, size in zip(*(batch.column(c).to_pylist() for c in ("tile", "keys", "sizes"))):
                keys, size = np.frombuffer(keys, np.int64), np.frombuffer(size, np.uint32)
                has = keys & ((1 << DIGIT_BITS) - 1) == 0
                pair, size = keys[has] >> DIGIT_BITS, size[has]
                block = (pair >> ID_BITS) % blocks
                order = np.argsort(block, kind="stable")
                pair, size, edge = pair[order], size[order], np.searchsorted(block[order], np.arange(blocks + 1))
                some = np.flatnonzero(np.diff(edge)).tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some, pa.int32()), pa.array([tile_id] * len(some), pa.int64()), pa.array([pair[edge[b] : edge[b + 1]].tobytes() for b in some], pa.binary()),
                     pa.array([size[edge[b] : edge[b + 1]].astype(np.int64).tobytes() for b in some], pa.binary())],
                    names=["block", "tile", "pairs", "counts"],
                )

    return run


def add_counts(block: pa.Table) -> pa.Table:
    """For ``applyInArrow`` over one block: the same rows with corpus-wide counts, negative if the first id has a more frequent pair."""
    pairs = [np.frombuffer(p, np.int64) for p in block["pairs"].to_pylist()]
    every, number = np.unique(np.concatenate(pairs), return_inverse=True)
    counts = np.frombuffer(b"".join(block["counts"].to_pylist()), np.int64)
    total = np.zeros(len(every), np.int64)
    np.add.at(total, number, counts)
    owner = every >> ID_BITS
    first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    most = np.repeat(np.maximum.reduceat(total, first), np.diff(np.append(first, len(every))))
    signed = np.where(total == most, total, -total)[number]
    edge = np.cumsum([0] + [len(p) for p in pairs])
    back = pa.array([signed[a:b].tobytes() for a, b in zip(edge[:-1], edge[1:])], pa.binary())
    return pa.table({"tile": block["tile"], "pairs": block["pairs"], "counts": back})


def score_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: tiles with the counts of their pairs to one row per document."""
    for batch in batches:
        for t in batch.to_pylist():
            n = len(t["doc_id"])
            keys, size = np.frombuffer(t["keys"], np.int64), np.frombuffer(t["sizes"], np.uint32)
            pairs = np.frombuffer(b"".join(r["pairs"] for r in t["found"] or []), np.int64)
            counts = np.frombuffer(b"".join(r["counts"] for r in t["found"] or []), np.int64)
            order = np.argsort(pairs)
            count = counts[order][np.searchsorted(pairs[order], keys >> DIGIT_BITS)] if len(keys) else counts
            digit = keys & ((1 << DIGIT_BITS) - 1)
            times = np.where(digit == 0, 1, 1 << np.maximum(digit - 1, 0))
            number, row = unpacked(size, t["places"], t["bits"], n)
            total, best = np.zeros((2, n), np.int64)
            np.add.at(total, row, (np.abs(count) * times)[number])
            np.add.at(best, row, ((count > 0) * times)[number])
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(t[f], pa.int64()) for f in FACTS), pa.array(best), pa.array(total), pa.array(t["digests"], pa.string())],
                names=[*FACTS, "n_best", "count_sum", "groups_sha256"],
            )


def aligned_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document, judged by the whole corpus.

    ``first`` is the path of a file with the ranks of a byte-level BPE, ``second`` of a sentence-piece model.  Needs columns ``doc_id`` and
    ``text``; others are ignored.  Returns per row with an id: ``n_a`` and ``n_b``, its tokens; ``n_groups``, the
    stretches between places where tokens of both end; ``n_links``, the pairs of token occurrences that share a
    stretch; ``count_sum``, over those pairs, the number of documents that have the same pair of ids linked;
    ``n_best``, the pairs whose number is the highest of their first id; and ``groups_sha256``, of the ids as
    ``a1,a2|b1;a3|b2``.  A null or empty text, or one that either tokenizer does not give back unchanged, has zeros
    and an empty digest.  Rows that repeat an id count as documents of their own.
    """
    spark = docs.sparkSession
    read = in_small_batches(docs).where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    tiles = cut_lineage(read.mapInArrow(align_documents(first, second), TILES)).withColumn("tile", F.monotonically_increasing_id())
    counted = tiles.select("tile", "keys", "sizes").mapInArrow(count_bits(column_blocks(spark) // 2), "block int, tile long, pairs binary, counts binary")
    counts = counted.groupBy("block").applyInArrow(add_counts, "tile long, pairs binary, counts binary")
    found = counts.groupBy("tile").agg(F.collect_list(F.struct("pairs", "counts")).alias("found"))
    return tiles.join(found, "tile", "left").drop("tile").mapInArrow(score_documents, SCORES)


def aligned_tokens_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of a byte-level and a sentence-piece tokenizer over all stored documents."""
    docs = read_table(spark, data_dir, "documents")
    return aligned_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
