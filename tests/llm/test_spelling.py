"""Spelling variants against a brute-force comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from marquee.llm import spelling


def edits_away(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def compared(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and edits_away(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= spelling.LEAD * counts[w] else None for w, b in best.items()}
    found = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        found.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return found


def test_forms_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    stems = ["".join(rng.choices("aeinrst", k=rng.randint(6, 9))) for _ in range(60)]
    words = {w: rng.choice([5, 24, 25, 26, 125, 700, 4000]) for w in stems}
    for stem in stems * 4:
        at, letter = rng.randrange(len(stem)), rng.choice("aeinrsté")
        for near in (stem[:at] + stem[at + 1 :], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1 :]):
            words[near] = rng.choice([5, 24, 25, 26, 125, 700, 4000])
    words |= {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "aaaaaaaaa": 625, "x" * 5000: 7, "x" * 5001: 35}
    found = {tuple(r) for r in spelling.spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert found == compared(words)
    assert any(form and root != form for _, form, root, *_ in found)


@pytest.mark.parametrize("texts", [[], [None, "", " 12 !"], ["short ones only"]])
def test_texts_without_frequent_words_have_no_forms(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert spelling.spelling_forms(spelling.frequent_words(spelling.letter_runs(docs))).count() == 0


def test_runs_of_latin_letters_are_counted(spark):
    texts = ["Éclairé naïveté×two NAÏVETÉ, Remember-remember the_windows " * (i % 5 + 1) for i in range(40)] + [None, ""]
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    docs = spark.createDataFrame([(None if i == 7 else i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = {r.word: r.n for r in spelling.frequent_words(spelling.letter_runs(docs)).collect()}
    assert found == {w: n for w, n in Counter(runs).items() if len(w) >= spelling.MIN_LENGTH and n >= spelling.MIN_COUNT}
    assert len(found) == 5
