"""Words and word windows of whole text columns, as numpy arrays over Arrow buffers.

A word is a run of bytes other than space and the control characters 9 to 13.  Every byte of a multi-byte
UTF-8 character is above 127, so words can be cut on bytes.  Words and windows are represented by 64-bit
hashes; all functions work on a whole batch of texts at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
#: Masks that keep the first 0 to 8 bytes of a little-endian integer.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Longer byte ranges are hashed one by one.
LONG_SPAN = 512
BYTE_STEP, WORD_STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Words of a batch of texts: byte ranges, hashes, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None or not data.size:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def by_byte(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """``table[data]`` for 256 one-byte values, several times faster."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit codes over all bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * BYTE_STEP
    codes = (codes ^ (codes >> np.uint64(29))) * WORD_STEP
    return codes ^ (codes >> np.uint64(32))


def powers(step: np.uint64, n: int) -> np.ndarray:
    out = np.full(max(n, 1), step, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, np.uint64, buffer=padded, strides=(1,))
    left = ends - starts
    codes = (left.astype(np.uint64) + np.uint64(1)) * WORD_STEP
    long = np.flatnonzero(left > LONG_SPAN)
    for i in long:
        codes[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
    which = np.flatnonzero(left <= LONG_SPAN)
    at, left = starts[which], left[which]
    while len(which):
        code = (codes[which] ^ (eight[at] & FIRST_BYTES[np.minimum(left, 8)])) * BYTE_STEP
        codes[which] = code ^ (code >> np.uint64(29))
        more = left > 8
        which, at, left = which[more], at[more] + 8, left[more] - 8
    return mix(codes)


def distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes in order, where each occurs first, and each code's place among them.

    The same as ``np.unique`` with both indexes, but repeats are found by hashing and only distinct codes are sorted.
    """
    found = pa.array(codes).dictionary_encode()
    every, number = found.dictionary.to_numpy(), found.indices.to_numpy()
    first = np.empty(len(every), np.int64)
    first[number[::-1]] = np.arange(len(codes) - 1, -1, -1)
    order = np.argsort(every)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return every[order], first[order], rank[number]


def split(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """All words of a string column."""
    data, offsets = text_bytes(texts)
    if lower:
        data = by_byte(LOWER, data)
    return split_bytes(data, offsets, IS_SPACE)


def split_bytes(data: np.ndarray, offsets: np.ndarray, is_gap: np.ndarray, kinds: np.ndarray | None = None) -> Words:
    """Runs of bytes that are no gap; no run crosses an offset.

    ``kinds``: where bytes of kind 1 and 2 meet, one run ends and the next begins.
    """
    inside = ~by_byte(is_gap, data)
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    if kinds is not None:
        kind = by_byte(kinds, data)
        meet = np.flatnonzero(kind[1:] * kind[:-1] == 2) + 1
        before[meet] = False
        after[meet] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, starts, ends, span_codes(data, starts, ends), np.searchsorted(starts, offsets))


def windows(codes: np.ndarray, bounds: np.ndarray, n: int, whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n`` consecutive words of one text, in order, and each text's bounds among them.

    ``whole``: a text of fewer than ``n`` words, but at least one, has its whole word sequence as one window.
    """
    counts = np.diff(bounds)
    steps = powers(WORD_STEP, n + 1)
    total = codes.copy()
    for k in range(1, n):
        total[:-k] += codes[k:] * steps[k]
    inside = np.ones(len(codes), bool)
    for k in range(1, n):
        last = bounds[1:] - k
        inside[last[last >= bounds[:-1]]] = False
    kept = np.maximum(counts - n + 1, 0)
    if whole:
        for size in range(1, n):
            at = bounds[:-1][counts == size]
            total[at] = sum((codes[at + k] * steps[k] for k in range(size)), np.uint64(size))
            inside[at] = True
            kept[counts == size] = 1
    return mix(total[inside]), np.concatenate([[0], np.cumsum(kept)])


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each piece has about ``most`` bytes in a text or binary column, or one longer value."""
    for batch in batches:
        offsets = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column(text)).fill_null(0), dtype=np.int64)])
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def column_tiles(docs: np.ndarray, sizes: np.ndarray, codes: np.ndarray, blocks: int) -> list[tuple[int, bytes, bytes, bytes]]:
    """Deal the codes of some documents into blocks by their hash.

    Returns ``(block, documents, number of codes of each, codes)`` with the arrays as bytes; a document's codes keep
    their order inside a block.
    """
    block = code_blocks(codes, blocks)
    order = np.argsort(block, kind="stable")
    block, codes, row = block[order], codes[order], np.repeat(np.arange(len(docs)), sizes)[order]
    run = np.flatnonzero(np.concatenate([[True], (block[1:] != block[:-1]) | (row[1:] != row[:-1])]))[: len(codes)]
    length = np.diff(np.append(run, len(codes))).astype(np.int32)
    ids, at = docs[row[run]], np.searchsorted(block[run], np.arange(blocks + 1))
    edge = np.append(run, len(codes))[at]
    return [
        (b, ids[at[b] : at[b + 1]].tobytes(), length[at[b] : at[b + 1]].tobytes(), codes[edge[b] : edge[b + 1]].tobytes())
        for b in np.flatnonzero(np.diff(at)).tolist()
    ]


def code_blocks(codes: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each code."""
    return ((codes >> np.uint64(40)) % np.uint64(blocks)).astype(np.uint16 if blocks < 65536 else np.uint32)
