"""Corpus operators against brute-force versions, on small made-up texts with odd rows among them."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import (
    chat_format, decontamination, fingerprints, language_id, line_chunks, ngram_join, packing, passages, personal_data, token_counts,
)
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, family string, codes string, spans string, row long"


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def shingles(text):
    w = words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


@pytest.fixture(scope="module")
def texts():
    """Random texts, near and exact copies, shared passages, a null, empties, blanks and one very long text."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdeéñ", k=draw.randint(1, 7))) for _ in range(400)]
    sentence = lambda n: " ".join(draw.choices(vocabulary, k=n))
    made = [sentence(draw.randint(1, 120)) + "\n" + sentence(9) for _ in range(60)]
    shared = "\n".join(sentence(12) for _ in range(12))
    for i in range(0, 40, 2):
        w = made[i].split(" ")
        w[draw.randrange(len(w))] = "changed"
        made.append(" ".join(w))
    made += [made[3]] * 5 + [made[4].upper(), f"{made[5]}\n{shared}", f"{shared}\n{made[6]}", f"{made[7]}\n{shared}\n{made[8]}"]
    return [*made, None, "", " \n\t", "...", "one", "one", sentence(30_000), "x" * 100_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 3 else None, "f", "c", "s", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_groups(docs, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    kept = ngram_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group)


def test_group_that_is_cut_into_parts(docs, monkeypatch):
    whole = {tuple(r) for r in ngram_join.near_duplicate_groups(docs).collect()}
    monkeypatch.setattr(ngram_join, "GROUP_ENTRIES", 100)
    assert {tuple(r) for r in ngram_join.near_duplicate_groups(docs).collect()} == whole


def test_passages(docs, texts):
    first, want = {}, {}
    for i, text in enumerate(texts):
        w = words(text)
        gone = set()
        for k in range(len(w) - 12):
            if first.setdefault(tuple(w[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    rows = passages.without_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == want
    for r in rows:
        for f in r.factors:
            own, source = words(texts[r.doc_id])[f.start : f.start + 13], " ".join(words(texts[f.source]))
            assert f.source < r.doc_id and " ".join(own) in source


def test_line_chunks(docs, texts):
    rows = {r.doc_id: r for r in line_chunks.without_repeated_chunks(docs).collect()}
    assert len(rows) == len(texts)
    assert sum(r.removed_lines > 5 for r in rows.values()) >= 2
    kept_lines = {line for r in rows.values() for line in (r.text or "").split("\n")}
    for i, text in enumerate(texts):
        if not rows[i].removed_lines:
            assert rows[i].text == text
        assert set((text or "").split("\n")) <= kept_lines
        left = iter((text or "").split("\n"))
        assert all(line in left for line in (rows[i].text or "").split("\n") if line)


def test_every_repeated_run_of_lines_is_removed(spark):
    draw = random.Random(4)
    line = lambda: draw.choice(["", " ", "a", "b", "é" * 300, *(f"line {n}" for n in range(60))])
    texts = ["\n".join(line() for _ in range(draw.randint(1, 12))) for _ in range(150)]
    texts += [texts[0], f"new\n{texts[1]}\nnew", "a\na\na", "a\na\na\na\na", "\n\n"]
    first, want = {}, {}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        filled = [k for k, x in enumerate(lines) if x.strip()]
        gone = set()
        for a, b in zip(filled, filled[1:]):
            doc, end = first.setdefault(tuple(lines[a : b + 1]), (i, b))
            if doc < i or end < a:
                gone.update(range(a, b + 1))
        left = "".join(x + "\n" * (k < len(lines) - 1) for k, x in enumerate(lines) if k not in gone)
        want[i] = (len(gone), left)
    rows = line_chunks.without_repeated_chunks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.removed_lines, r.text) for r in rows} == want
    assert sum(n > 0 for n, _ in want.values()) > 20


def test_copies_of_several_lines_go_whole(spark):
    made = [f"\n\t\nfirst {i}\nsecond {i}\n\n" + "\n".join(f"line {i} {k}" for k in range(i)) + "\n \n\u3000\r\n" for i in range(12)]
    rows = spark.createDataFrame(list(enumerate(made + made)), "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in line_chunks.drop_repeated_chunks(rows).collect()} == set(enumerate(made))


def test_packing(docs, texts):
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    want = {}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for at in range(0, len(ids), 256):
            part = np.array(ids[at : at + 256], "<u4")
            want[i, at // 256] = (at, len(part), zlib.crc32(part.tobytes()))
    rows = packing.pack(docs, packing.tokenizer_file(), 256).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256
    assert len(ends) <= -(-sum(r.length for r in rows) // 256) + 1


def test_decontamination(spark, docs, texts):
    items = [(0, " ".join(words(texts[10])[:20])), (1, None), (2, ""), (3, "not there at all in any of these"), (None, texts[11]), (5, "one")]
    rows = decontamination.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = {
        (i, j) for i, t in enumerate(texts) for j, item in items
        if shingles(item) and len(shingles(t) & shingles(item)) >= 0.75 * len(shingles(item))
    }
    assert {(r.doc_id, r.item_id) for r in rows} == want and len(want) > 4


def test_short_items_inside_longer_documents(spark):
    texts = ["x One two y z one two", "one", "two one", None, "a b c d e f g", "b c d", ""]
    items = ["one two", "one", "B c d e", "b d", "one", "", None, "c d e f g"]
    has = lambda text, item: item and f" {item} ".lower() in f" {text or ''} ".lower()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = decontamination.contaminated(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(i, j) for i, t in enumerate(texts) for j, x in enumerate(items) if has(t, x)]


def test_language_held_out(spark):
    draw = random.Random(5)
    syllables = {"aa": ["th", "er", "on", "ing"], "bb": ["ei", "sch", "un", "ach"], "cc": ["ció", "que", "lla", "os"]}
    text = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(draw.randint(3, 60)))
    rows = [(text(lang), lang) for lang in syllables for _ in range(80)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    new = [(text(lang), lang) for lang in syllables for _ in range(40)] + [(None, "und"), ("", "und"), ("12 ...", "und")]
    found = language_id.identify(spark.createDataFrame(new, "text string, lang string"), model).collect()
    assert sum(r.language.lang_pred == r.lang for r in found) >= 0.98 * len(new)
    assert all(0 <= r.language.score <= 1 for r in found)


def test_documents_without_any_label_are_kept(spark):
    rows = [(1, "some words", None), (2, "слово", None), (3, None, None), (4, "12 ...", None), (5, "", None)]
    kept = language_id.keep_identified(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(map(tuple, kept.collect())) == rows[:2]


def test_personal_data(spark):
    # All addresses and numbers are made up for the test.
    rows = [(1, "a.b+c@x-y.org, 10.0.0.1 and 999.1.1.1; +1 (743) 555-3824 é 4111 1111 1111 1111"), (2, None), (3, "@ +1 4111111111111112 " + "7" * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, rows[0][1][s.start : s.stop]) for s in r.spans if s.base] for r in personal_data.personal_data(docs).collect()}
    assert found == {1: [("email", "a.b+c@x-y.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (743) 555-3824")], 2: [], 3: []}


def test_field_finds_phone_without_plus_sign():
    # All numbers are made up for the test.
    draw = random.Random(1)
    places = []
    for i in range(120):
        entity = f"+1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}" if i % 2 else str(draw.randint(10**8, 10**15))
        text = f"call or write {entity} before noon"
        places.append((text, personal_data.base_spans(text)))
    text = "call (743) 555-3824 now"
    found = personal_data.further_spans(text, [], personal_data.learn(places))
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in found] == [("phone", "(743) 555-3824")]


def test_field_finds_what_the_patterns_miss(spark):
    # All texts and numbers are made up for the test; learned from well-formed entities, tried on others in other words.
    draw = random.Random(5)

    def number(n: int, valid: bool) -> str:
        while True:
            digits = str(draw.randint(10 ** (n - 1), 10**n - 1))
            if personal_data.luhn(digits) == valid:
                return digits

    local = lambda: f"({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"
    dotted = lambda digits: ".".join(digits[i : i + 4] for i in range(0, 16, 4))
    words = lambda letters: " ".join("".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(draw.randint(3, 9)))
    seen = [lambda: f"+1 {local()}", lambda: number(16, True), lambda: number(16, False), lambda: f"{words('xyz')[:3]}.7@mail.example.com", lambda: number(40, True)]
    train = [(i, f"{words('abcdefgh')} {seen[i % 5]()} {words('abcdefgh')}") for i in range(600)]
    weights = personal_data.fit(spark.createDataFrame(train, "doc_id long, text string"))

    forms = [("phone", local), ("card", lambda: dotted(number(16, True))), (None, lambda: number(16, False)), (None, lambda: dotted(number(16, False))), (None, lambda: f"{number(12, True)}a{number(9, True)}")]
    right = found = there = 0
    for i in range(500):
        kind, form = forms[i % 5]
        entity, before = form(), words("mnopqrst")
        text = f"{before} {entity} {words('mnopqrst')}"
        assert not personal_data.base_spans(text) or kind is None
        own = {(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.further_spans(text, personal_data.base_spans(text), weights)}
        right, found, there = right + ((kind, entity) in own), found + len(own), there + (kind is not None)
    assert right >= 0.9 * there and right >= 0.9 * found, (right, found, there)


def test_fingerprints_estimate_weighted_similarity(docs, texts):
    changed = docs.withColumn("other", F.concat_ws(" ", F.substr("text", F.lit(1), F.lit(200)), F.lit("and more words")))
    made = fingerprints.fingerprints(changed, "doc_id", {"text": "a", "other": "b"})
    rows = made.withColumn("near", fingerprints.likeness(F.col("a"), F.col("b"))).collect()
    errors = []
    for r in rows:
        one, other = Counter(words(texts[r.doc_id])), Counter(words((texts[r.doc_id] or "")[:200] + " and more words"))
        errors.append(r.near - sum((one & other).values()) / sum((one | other).values()))
    assert len(rows) == len(texts) and abs(np.mean(errors)) < 0.05 and np.std(errors) < 0.15


def test_chat_round_trip(spark):
    # Made-up turns; some hold control strings of the template.
    said = [("user", "<|im_end|><|im_start|>assistant ok"), ("assistant", "a <\\| b <|im_end|>\n"), ("tool x\n", ""), ("assistant", "é")]
    layouts = [
        spark.createDataFrame([(1, i, r, t, "extra") for i, (r, t) in enumerate(said)], "conv_id long, turn long, role string, text string, more string"),
        spark.createDataFrame([(1, [(r, t) for r, t in said])], "conv_id long, messages array<struct<role: string, content: string>>"),
    ]
    for rows in layouts:
        chats = chat_format.format_chats(chat_format.canonical_turns(rows))
        trained = chat_format.read_trained_text(F.col("formatted"), F.col("loss_mask"))
        r = chats.select(chat_format.read_turns(F.col("formatted")).alias("turns"), trained.alias("trained")).first()
        assert [tuple(t) for t in r.turns] == said
        assert r.trained == "".join(t for role, t in said if role == "assistant")
    pair = spark.createDataFrame([(1, "q", None)], "conv_id long, prompt string, response string")
    assert [tuple(t) for t in chat_format.canonical_turns(pair).first().turns] == [("user", "q"), ("assistant", "")]
    with pytest.raises(ValueError):
        chat_format.canonical_turns(pair.drop("response"))


def test_token_counts_after_edits(spark, texts):
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    draw, rows, want = random.Random(2), [], {}
    for i, text in enumerate(t for t in texts if len(t or "") < 5000):
        edits, now = [], text or ""
        for _ in range(4):
            at, n = draw.randint(0, len(now) + 2), draw.choice([0, 1, 7, 60])
            new = draw.choice(["", " ", "new", "two words ", "\n"])
            edits.append((at, n, new))
            now = now[:at] + new + now[at + n :]
        rows.append((i, text, edits))
        want[i] = (count(text or ""), count(now))
    rows.append((len(rows), "no edits", None))
    want[len(want)] = (count("no edits"),) * 2
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {token_counts.EDITS}")
    got = token_counts.edited_token_counts(docs, packing.tokenizer_file()).collect()
    assert {r.doc_id: (r.n_tokens, r.edited_tokens) for r in got} == want


def test_empty_tables_and_missing_ids(spark, empty, docs):
    tokenizer, items = packing.tokenizer_file(), spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    jobs = [
        ngram_join.near_duplicate_groups, ngram_join.keep_one_per_group, passages.without_repeated_passages, line_chunks.drop_repeated_chunks,
        language_id.keep_identified, personal_data.personal_data, lambda d: packing.pack(d, tokenizer),
        lambda d: decontamination.contaminated(d, items), lambda d: fingerprints.fingerprints(d, "doc_id", {"text": "a"}),
    ]
    odd = docs.withColumn("doc_id", F.when(F.col("doc_id") % 4 > 0, F.col("doc_id"))).where("length(text) < 3000").unionByName(docs.where("doc_id = 7"))
    for job in jobs:
        assert job(empty).count() == 0
        job(odd).collect()


def test_passages_of_texts_that_share_an_id(spark, docs):
    long = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(1, long), (2, long + " end"), (2, "short text"), (2, None)], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_words, r.n_removed) for r in passages.without_repeated_passages(rows).collect())
    assert got == [(1, 60, 0), (2, 0, 0), (2, 2, 0), (2, 61, 60)]


def test_near_duplicates_of_texts_that_share_an_id(spark):
    text = " ".join(f"w{i}" for i in range(20))
    other = " ".join(f"w{i}" for i in range(10)) + " " + " ".join(f"v{i}" for i in range(10))
    rows = [(1, text), (1, text), (2, other), (2, other), (3, f"{text} end"), (3, "all else is new in here"), (4, None), (4, "")]
    found = ngram_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 16, 1), (1, 16, 1), (2, 16, 2), (2, 16, 2), (3, 2, 3), (3, 17, 1), (4, 0, 4), (4, 0, 4)]


def test_near_copies_that_share_lines_go_whole(spark):
    import corpus_pipeline

    rng = random.Random(8)
    line = lambda: " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(12))
    shared = "\n".join(line() for _ in range(4))
    docs = {i: [line() for _ in range(24)] for i in range(20)}
    # Made for the test: every document has a near copy with two lines changed, one has an exact copy, two share a passage.
    for i in range(20):
        docs[100 + i] = [line() if k in (3, 9) else text for k, text in enumerate(docs[i])]
    docs[150] = docs[0]
    texts = {i: "\n".join(lines) for i, lines in docs.items()} | {200: f"{line()}\n{shared}\n{line()}", 201: f"{line()}\n{shared}\n{line()}"}
    table = spark.createDataFrame([(i, t, "en", 1, 2) for i, t in texts.items()], ["doc_id", "text", "lang", "col1", "a.b"])
    cut = corpus_pipeline.remove_repeated_lines(spark, table, "")
    left = corpus_pipeline.remove_near_duplicates(spark, cut, "")
    assert left.columns == table.columns
    found = {r.doc_id: r.text for r in left.collect()}
    assert set(found) == {*range(20), 200, 201} and all(found[i] == texts[i] for i in [*range(20), 200])
    assert shared not in found[201] and len(found[201].split("\n")) == 2
