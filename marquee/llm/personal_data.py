"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

The patterns find well-formed e-mail and IP addresses, payment cards and phone numbers.  The field learns from them
what whole spans of each kind look like and scores candidate spans in the rest of the text, such as a phone number
without its plus sign.  It would learn to reject just those if it saw only what the patterns find, so it also learns from
places where the cues that the patterns need are hidden.  A dynamic program over entities of bounded length picks
boundaries and kinds together.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.shared import in_small_batches
from marquee.llm.words import slices
from marquee.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: The second part keeps the search from starting inside a run of digits.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SPANS = "array<struct<kind: string, start: long, stop: long, base: boolean>>"

#: Texts to draw places with digits or at signs from, places taken from each text, and places to learn from.
SAMPLE_TEXTS, PLACES_PER_TEXT, SAMPLE_PLACES = 4000, 4, 400
#: The longest entity in tokens, and the characters looked at on either side of a place to learn from.
ENTITY_TOKENS, CONTEXT = 14, 60
#: How much more likely an entity must be than none.
MARGIN = 1.0
TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
#: Text that could hold an entity: an at sign, or at least seven digits close together.
PLACE = re.compile(r"[@0-9](?:(?<=@)|(?:[^\w\n]{0,3}[0-9]){6})")


def luhn(digits: str) -> bool:
    """Whether a number's last digit checks the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_CHARS))
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, stop)`` of all well-formed entities, by kind, then start."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(0, a, b) for a, b in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(int(p[-9:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split("."))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 16 and 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]
    return found


def span_features(span: str) -> list[float]:
    """What a whole candidate span looks like."""
    digits = [c for c in span if c.isdigit()]
    letters = sum(c.isalpha() for c in span)
    n = len(digits)
    groups = re.findall("[0-9]+", span)
    name, _, host = span.partition("@")
    return [
        1.0, span.count("@") == 1 and name != "" and "." in host.strip("."), "@" in span, letters > 0, n == 0, 1 <= n < 7, 7 <= n < 10,
        10 <= n < 14, 14 <= n < 16, 16 <= n < 20, n >= 20, len(groups) == 4 and span.count(".") == 3 and letters == 0,
        n > 0 and max(map(len, groups)) <= 4, len(groups) == 1, 2 <= len(groups) <= 5, len(groups) > 5, span[0] in "+(", "(" in span and ")" in span,
        span[0].isalnum() or span[0] in "+(", span[-1].isalnum(), " " in span, "-" in span, 16 <= n < 20 and letters == 0 and luhn("".join(digits)),
    ]


def candidates(text: str) -> tuple[list[int], list[int], list[tuple[int, int]], np.ndarray]:
    """Token starts and ends, and the token ranges that could be entities with their features."""
    starts, ends = zip(*[m.span() for m in TOKEN.finditer(text)] or [((), ())]) if TOKEN.search(text) else ((), ())
    ranges = []
    for i, a in enumerate(starts):
        if not (text[a].isalnum() or text[a] in "+("):
            continue
        for j in range(i, min(i + ENTITY_TOKENS, len(starts))):
            span = text[a : ends[j]]
            if "\n" in span or re.search(r"\s{2}", span):
                break
            if text[ends[j] - 1].isalnum() and ("@" in span or sum(c.isdigit() for c in span) >= 7):
                ranges.append((i, j + 1))
    features = np.array([span_features(text[starts[i] : ends[j - 1]]) for i, j in ranges], float).reshape(len(ranges), -1)
    return starts, ends, ranges, features


def log_sum(values: list[float]) -> float:
    """The logarithm of a sum of exponentials."""
    most = max(values)
    return most + math.log(sum(math.exp(v - most) for v in values)) if len(values) > 1 else most


def learn(places: list[tuple[str, list[tuple[int, int, int]]]], rounds: int = 40) -> np.ndarray | None:
    """Weights of the span features for each kind, by maximum conditional likelihood."""
    known = []
    for text, spans in places:
        starts, ends, ranges, features = candidates(text)
        if not ranges:
            continue
        gold = np.zeros((len(ranges), len(KINDS)))
        at = {(starts[i], ends[j - 1]): k for k, (i, j) in enumerate(ranges)}
        for kind, a, b in spans:
            if (a, b) in at:
                gold[at[a, b], kind] = 1
        ending: dict[int, list[tuple[int, int]]] = {}
        starting: dict[int, list[tuple[int, int]]] = {}
        for k, (i, j) in enumerate(ranges):
            ending.setdefault(j, []).append((k, i))
            starting.setdefault(i, []).append((k, j))
        known.append((len(starts), ranges, features, gold, ending, starting))
    if not any(gold.any() for _, _, _, gold, _, _ in known):
        return None
    weights = np.zeros((known[0][2].shape[1], len(KINDS)))
    squares = np.full_like(weights, 1e-6)
    for _ in range(rounds):
        slope = -0.01 * weights
        for n, ranges, features, gold, ending, starting in known:
            scores = features @ weights
            either = np.logaddexp.reduce(scores, axis=1).tolist()
            before, after = [0.0] * (n + 1), [0.0] * (n + 1)
            for j in range(1, n + 1):
                before[j] = log_sum([before[j - 1], *(before[i] + either[k] for k, i in ending.get(j, ()))])
            for i in range(n - 1, -1, -1):
                after[i] = log_sum([after[i + 1], *(after[j] + either[k] for k, j in starting.get(i, ()))])
            outside = np.array([before[i] + after[j] for i, j in ranges]) - before[n]
            slope += features.T @ (gold - np.exp(scores + outside[:, None]))
        squares += slope**2
        weights += 0.5 * slope / np.sqrt(squares)
    return weights


def best_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The most likely entities of a piece of text, by dynamic programming over its tokens."""
    starts, ends, ranges, features = candidates(text)
    if not ranges:
        return []
    scores = features @ weights - MARGIN
    kind, score = scores.argmax(1), scores.max(1)
    best, choice = np.zeros(len(starts) + 1), [-1] * (len(starts) + 1)
    ending: dict[int, list[int]] = {}
    for k, (_, j) in enumerate(ranges):
        ending.setdefault(j, []).append(k)
    for j in range(1, len(best)):
        best[j] = best[j - 1]
        for k in ending.get(j, ()):
            if best[ranges[k][0]] + score[k] > best[j]:
                best[j], choice[j] = best[ranges[k][0]] + score[k], k
    found, j = [], len(starts)
    while j:
        k = choice[j]
        if k >= 0:
            found.append((int(kind[k]), starts[ranges[k][0]], ends[j - 1]))
        j = ranges[k][0] if k >= 0 else j - 1
    return found[::-1]


def further_spans(text: str, base: list[tuple[int, int, int]], weights: np.ndarray) -> list[tuple[int, int, int]]:
    """Entities between the base spans that the field finds."""
    found, free = [], 0
    for a, b in [*sorted((a, b) for _, a, b in base), (len(text), len(text))]:
        at = free
        while at < a and (m := PLACE.search(text, at, a)):
            left = max(at, text.rfind("\n", at, m.start()) + 1, m.start() - CONTEXT)
            right = min(a, m.end() + CONTEXT)
            spans = best_spans(text[left:right], weights)
            found += [(kind, left + i, left + j) for kind, i, j in spans]
            at = max([m.end(), *(s[2] for s in found[-1:])])
        free = max(free, b)
    return found


def hide_cues(text: str) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    """A place's phone numbers and cards written as the patterns miss them, each in a text of its own with all its spans.

    Numbers as long as a card's whose last digit is wrong are written in the same ways and stay no entity.
    """
    grouped = lambda number: [mark.join(re.findall("[0-9]{1,4}", re.sub("[^0-9]", "", number))) for mark in "./"]
    for m in re.finditer(r"\b[0-9]{16,19}\b", text):
        if not luhn(m[0]):
            for form in grouped(m[0]):
                changed = text[: m.start()] + form + text[m.end() :]
                yield changed, base_spans(changed)
    for kind, a, b in base_spans(text):
        own = text[a:b]
        if KINDS[kind] == "phone":
            forms = [own[1:], re.sub(r"^\+[0-9]{1,3}[ .-]+", "", own)]
        elif KINDS[kind] == "card":
            forms = grouped(own)
        else:
            continue
        for form in forms:
            changed = text[:a] + form + text[b:]
            hidden = (kind, a, a + len(form))
            yield changed, [s for s in base_spans(changed) if s[2] <= a or s[1] >= hidden[2]] + [hidden]


def gather_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: some neighbourhoods with digits or at signs of each text."""
    for batch in batches:
        places = []
        for text in batch.column("text").to_pylist():
            for m in list(PLACE.finditer(text))[:PLACES_PER_TEXT]:
                places.append(text[max(0, m.start() - CONTEXT) : m.end() + CONTEXT])
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.string())], names=["place"])


def fit(docs: DataFrame) -> np.ndarray | None:
    """Learn from about ``SAMPLE_TEXTS`` texts, drawn by hash; None if the patterns find nothing in them."""
    share = min(1.0, SAMPLE_TEXTS / max(1, docs.count()))
    drawn = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) <= 1_000_003 * share)
    drawn = drawn.where(F.col("text").rlike("@|[0-9]"))
    places = drawn.mapInArrow(gather_places, "place string").distinct().orderBy(F.xxhash64("place")).limit(SAMPLE_PLACES)
    known = sorted(r.place for r in places.collect())
    return learn([(p, base_spans(p)) for p in known] + [changed for p in known for changed in hide_cues(p)])


def finder(weights: np.ndarray | None):
    """A column function from text to all its spans, by kind, then start."""
    kind_of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("base", pa.bool_())]))

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(iter([pa.record_batch([texts], names=["text"])]), "text"):
            rows = []
            for text in part.column("text").to_pylist():
                base = base_spans(text) if text else []
                more = further_spans(text, base, weights) if text and weights is not None else []
                spans = sorted([(*s, True) for s in base] + [(*s, False) for s in more])
                rows.append([{"kind": KINDS[k], "start": a, "stop": b, "base": own} for k, a, b, own in spans])
            parts.append(pa.array(rows, kind_of))
        return pa.concat_arrays(parts) if parts else pa.array([], kind_of)

    return find


def personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)``: kind, start and stop in characters, and whether a fixed pattern found the span.

    Spans are ordered by kind (e-mail, IP, card, phone), then start.  Spans of the patterns may overlap across
    kinds; those that the field adds overlap nothing.  A null or empty text has none.  Rows are searched one by
    one, whatever their id; columns other than ``doc_id`` and ``text`` are ignored.
    """
    return in_small_batches(docs).select("doc_id", finder(fit(docs))(F.col("text").cast("string")).alias("spans"))


def personal_data_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of well-formed entities of each kind and all spans, for all stored documents."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
