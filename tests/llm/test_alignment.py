"""Token alignment against whole-text encoding and plain counting."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from marquee.llm import alignment
from marquee.llm.packing import tokenizer_file

FIRST, SECOND = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def groups_of(text: str | None, sides: tuple) -> list[tuple[list[int], list[int]]]:
    """The ids between places where tokens of both sides end, or nothing if a side changes the text."""
    whole = f" {text}".encode()
    ids = [side.encode(whole.decode()) for side in sides] if text else [[], []]
    if any(b"".join(side.bytes[i] for i in own) != whole for side, own in zip(sides, ids)):
        return []
    groups, open_ids, read, at = [], ([], []), [0, 0], [0, 0]
    while at[0] < len(ids[0]) or at[1] < len(ids[1]):
        k = int(read[0] > read[1])
        token = ids[k][at[k]]
        open_ids[k].append(token)
        read[k] += len(sides[k].bytes[token])
        at[k] += 1
        if read[0] == read[1]:
            groups.append(open_ids)
            open_ids = ([], [])
    return groups


def counted(texts: list[str | None]) -> list[tuple]:
    sides = alignment.ByteTokens(tokenizer_file(FIRST)), alignment.PieceTokens(tokenizer_file(SECOND))
    groups = [groups_of(t, sides) for t in texts]
    links = [Counter((a, b) for first, second in g for a in first for b in second) for g in groups]
    docs = Counter(pair for own in links for pair in own)
    best = Counter()
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    written = [";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g) for g in groups]
    return [
        (i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), own.total(), sum(n for p, n in own.items() if docs[p] == best[p[0]]),
         sum(n * docs[p] for p, n in own.items()), hashlib.sha256(w.encode()).hexdigest() if g else "")
        for i, (g, own, w) in enumerate(zip(groups, links, written))
    ]


def test_alignment_equals_whole_texts(spark):
    rng = random.Random(3)
    parts = ["the", "tokenizer's", "Größe", "élan", "naïve,", "don't", "12,345", "##", "\n", "  ", "\t", "日本語", "🙂", " ", "é", "<|endoftext|>", "</s>", "▁", "ﬁ", " \n ", " "]
    texts = [" ".join(rng.choices(parts[:10], k=rng.randint(1, 60))) for _ in range(300)]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 8))) for _ in range(400)]
    texts += [None, "", " ", "\n", "the", "the", "a" * 30_000, "the élan " * 20_000]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, tile long").repartition(3)
    found = alignment.aligned_tokens(docs, tokenizer_file(FIRST), tokenizer_file(SECOND))
    assert sorted(map(tuple, found.collect())) == counted(texts)
    assert alignment.aligned_tokens(docs.limit(0), tokenizer_file(FIRST), tokenizer_file(SECOND)).count() == 0


def test_ranks_are_the_ids_of_the_byte_level_file():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    text = " It's 1999,  and\n\tGrößen <|endoftext|> don't … 🙂"
    assert alignment.ByteTokens(tokenizer_file(FIRST)).encode(text) == whole.encode(text, add_special_tokens=False).ids
