"""Token counts that follow edits without tokenizing a document again.

A document is a row of words, each with the white space after it.  A segment tree over them holds how many
characters and how many tokens lie below each node.  An edit finds its words by descending the tree; only they, and
the next word where the edit removed the white space between, are encoded anew, and the sums above are updated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.packing import word_tokens, words_of
from marquee.llm.shared import in_small_batches
from marquee.llm.words import slices, text_bytes

SPACES = " \t\n\v\f\r"
COUNTS = "doc_id long, n_tokens long, edited_tokens long, encoded_chars long"
EDITS = "array<struct<start: int, length: int, replacement: string>>"


class TokenTree:
    """Sums of characters and tokens over the words of one text, and the text of changed words."""

    def __init__(self, text: str, chars: np.ndarray, tokens: np.ndarray, count):
        self.text, self.count, self.encoded = text, count, 0
        self.leaves = 1 << max(len(chars) - 1, 0).bit_length()
        self.sums = np.zeros((2 * self.leaves, 2), np.int64)
        self.sums[self.leaves : self.leaves + len(chars)] = np.stack([chars, tokens], 1)
        level = self.leaves
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level : 2] + self.sums[level + 1 : 2 * level : 2]
            level //= 2
        self.starts = np.concatenate([[0], np.cumsum(chars)])
        self.changed: dict[int, str] = {}

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, at: int) -> tuple[int, int]:
        """The word that holds the character at this place, and the place inside it; past the end, the last word."""
        node, at = 1, min(at, int(self.sums[1, 0]))
        while node < self.leaves:
            left = int(self.sums[2 * node, 0])
            node, at = (2 * node + 1, at - left) if at >= left and self.sums[2 * node + 1, 0] else (2 * node, at)
        return node - self.leaves, at

    def word(self, leaf: int) -> str:
        if leaf in self.changed or leaf + 1 >= len(self.starts):
            return self.changed.get(leaf, "")
        return self.text[self.starts[leaf] : self.starts[leaf + 1]]

    def put(self, leaf: int, text: str, tokens: int) -> None:
        self.changed[leaf] = text
        node = leaf + self.leaves
        step = np.array([len(text), tokens]) - self.sums[node]
        while node:
            self.sums[node] += step
            node //= 2

    def edit(self, start: int, length: int, replacement: str) -> None:
        """Replace ``length`` characters from ``start`` on; both are cut to the text as it is now."""
        size = int(self.sums[1, 0])
        start = min(max(start, 0), size)
        stop = min(start + max(length, 0), size)
        first, before = self.find(start)
        last, after = self.find(stop)
        text = self.word(first)[:before] + replacement + self.word(last)[after:]
        while text and text[-1] not in SPACES and last + 1 < self.leaves:
            last += 1
            text += self.word(last)
        for leaf in range(first + 1, last + 1):
            if self.sums[leaf + self.leaves, 0]:
                self.put(leaf, "", 0)
        self.encoded += len(text)
        self.put(first, text, self.count(text))


def count_edited(path: str):
    """For ``mapInArrow``: documents with their edits to token counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokens(path).tokenizer
        count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            words, _, tokens = words_of(batch.column("text"), path, None)
            chars_before = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
            rows = []
            for i, edits in enumerate(batch.column("edits").to_pylist()):
                a, b = words.bounds[i : i + 2]
                edges = np.concatenate([offsets[i : i + 1], words.starts[a + 1 : b], offsets[i + 1 : i + 2]])
                own = tokens[a:b] if b > a else np.zeros(1, np.int64)
                tree = TokenTree(data[offsets[i] : offsets[i + 1]].tobytes().decode(), np.diff(chars_before[edges]), own, count)
                whole = tree.tokens
                for edit in edits or []:
                    if edit and edit["start"] is not None:
                        tree.edit(edit["start"], edit["length"] or 0, edit["replacement"] or "")
                rows.append((whole, tree.tokens, tree.encoded))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_tokens", "edited_tokens", "encoded_chars"])

    return run


def edited_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts of ``text`` before and after ``edits``, and how many characters were encoded for the edits.

    ``edits`` is an array of ``(start, length, replacement)`` in characters, applied one after the other, each to the
    text that the ones before have left.  Places past the end mean the end.  A null text is empty; null edits, or
    edits without a start, change nothing.  Rows are counted one by one, whatever their id; other columns are ignored.
    """
    read = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("edits").cast(EDITS))
    return read.mapInArrow(count_edited(tokenizer), COUNTS)
