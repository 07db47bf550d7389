"""Language identification with string kernels.

Two texts are compared by the character n-grams (one to three letters) that both contain, whatever their number:
the blended-spectrum presence kernel, scaled to 1 for equal sets.  A sample of labelled texts serves as Nyström
landmarks; one-versus-rest kernel ridge regression on them gives one column of weights per language.  Texts are
scored in batches: presence matrix times landmark matrix gives the kernels, kernels times weights the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.shared import in_small_batches
from marquee.llm.words import slices, text_bytes
from marquee.sources.tables import read_table

LONGEST_GRAM = 3
#: n-grams are hashed to so many columns.
COLUMNS = 1 << 15
#: Labelled texts to learn from, shared out evenly among the languages, and how many of them are landmarks.
SAMPLE_TEXTS, LANDMARKS = 2000, 128
RIDGE = 0.01
UNKNOWN = "und"
#: Ranges of capitals whose small letters follow 32 places later: Latin, Latin-1, Greek, Cyrillic.
CAPITALS = ((0x41, 0x5A), (0xC0, 0xDE), (0x391, 0x3A9), (0x410, 0x42F))
ROWS_AT_ONCE = 256


class Model(NamedTuple):
    """Landmarks as packed presence bits, and the weight of each landmark for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


@cache
def small_letters() -> np.ndarray:
    """Every code point's small letter, or 0 for what is no letter."""
    table = np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)
    for first, last in CAPITALS:
        table[first : last + 1] += np.where(table[first : last + 1] > 0, 32, 0).astype(np.uint32)
    return table


def presence(texts: pa.Array) -> Iterator[np.ndarray]:
    """Which n-grams each text has, as boolean matrices of some rows each."""
    data, offsets = text_bytes(texts)
    letters = small_letters().take(np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32))
    begins = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])[offsets]
    for at in range(0, len(texts), ROWS_AT_ONCE):
        bounds = begins[at : at + ROWS_AT_ONCE + 1]
        text = letters[bounds[0] : bounds[-1]]
        # One gap stands for any run of characters that are no letters.
        kept = text > 0
        has_letter = np.diff(np.concatenate([[0], np.cumsum(kept)])[bounds - bounds[0]]) > 0
        kept[1:] |= kept[:-1].copy()
        starts = bounds[:-1][bounds[:-1] < bounds[-1]] - bounds[0]
        kept[starts] = text[starts] > 0
        ends = np.concatenate([[0], np.cumsum(kept)])[bounds - bounds[0]]
        text = text[kept]
        first_cell = np.repeat(np.arange(len(has_letter)) * COLUMNS, np.diff(ends))
        found = np.zeros(len(has_letter) * COLUMNS + 1, bool)
        code = np.zeros(len(text), np.uint32)
        for n in range(1, min(LONGEST_GRAM, len(text)) + 1):
            code = (code[: len(text) - n + 1] + text[n - 1 :] + np.uint32(1)) * np.uint32(0x9E3779B1)
            code ^= code >> np.uint32(15)
            cell = first_cell[: len(code)] + (code & np.uint32(COLUMNS - 1))
            for k in range(1, n):  # an n-gram that would reach into the next text goes to a spare cell
                reaching = ends[1:-1] - k
                cell[reaching[(reaching >= 0) & (reaching < len(cell))]] = len(found) - 1
            found[cell] = True
        found = found[:-1].reshape(-1, COLUMNS)
        found[~has_letter] = False
        yield found


def kernels(found: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel values between texts and landmarks, both given as presence rows."""
    norms = np.sqrt(np.maximum(found.sum(1), 1))[:, None] * np.sqrt(np.maximum(landmarks.sum(1), 1))[None, :]
    return found.astype(np.float32) @ landmarks.astype(np.float32).T / norms


def packed_presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = [np.packbits(r).tobytes() for found in presence(batch.column("text")) for r in found]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], names=["lang", "bits"])


def fit(labelled: DataFrame) -> Model | None:
    """Learn from columns ``text`` and ``lang``; None if no row has both.

    At most about ``SAMPLE_TEXTS`` texts are used, drawn by a hash of the text, evenly over the languages.
    What comes to the driver are their n-gram sets, of fixed size.
    """
    rows = in_small_batches(labelled).where("lang is not null and text is not null").select("lang", "text")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    each = max(4, SAMPLE_TEXTS // len(counts))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 1.2 * each / n))])
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
    sample: dict[str, set] = {}
    for r in drawn.mapInArrow(packed_presence, "lang string, bits binary").distinct().collect():
        if any(r.bits):
            sample.setdefault(r.lang, set()).add(bytes(r.bits))
    if not sample:
        return None
    languages = sorted(sample)
    pick = np.random.default_rng(1)
    chosen = {lang: [sorted(sample[lang])[i] for i in pick.permutation(len(sample[lang]))[:each]] for lang in languages}
    unpacked = lambda rows: np.unpackbits(np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1), axis=1)
    marks = unpacked([b for lang in languages for b in chosen[lang][: max(2, LANDMARKS // len(languages))]])
    texts = [b for lang in languages for b in chosen[lang]]
    target = np.repeat(np.arange(len(languages)), [len(chosen[lang]) for lang in languages])
    kernel = np.concatenate([kernels(unpacked(texts[i : i + 256]), marks) for i in range(0, len(texts), 256)]).astype(float)

    values, vectors = np.linalg.eigh(kernels(marks, marks).astype(float))
    good = values > 1e-6 * values.max()
    to_features = vectors[:, good] / np.sqrt(values[good])
    features = kernel @ to_features
    wanted = np.where(target[:, None] == np.arange(len(languages)), 1.0, -1.0)
    balance = (1 / np.bincount(target))[target][:, None]
    inner = features.T @ (features * balance) + RIDGE * np.eye(features.shape[1]) / len(languages)
    weights = to_features @ np.linalg.solve(inner, features.T @ (wanted * balance))
    return Model(languages, np.packbits(marks, axis=1), weights.astype(np.float32))


def predictor(model: Model | None):
    """A column function from text to ``(lang_pred, score)``.

    It is declared nondeterministic so that a filter on its result does not make Spark evaluate it twice.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        marks = model and np.unpackbits(model.landmarks, axis=1)
        used = model and np.flatnonzero(marks.any(0))
        for part in slices(iter([pa.record_batch([texts], names=["text"])]), "text"):
            for found in presence(part.column("text")):
                known = found.any(1)
                if model is None:
                    names += [UNKNOWN] * len(found)
                    scores.append(np.zeros(len(found)))
                    continue
                norms = np.sqrt(np.maximum(found.sum(1), 1))[:, None] * np.sqrt(marks.sum(1))[None, :]
                kernel = found[:, used].astype(np.float32) @ marks[:, used].astype(np.float32).T / norms
                outputs = kernel @ model.weights
                best = outputs.argmax(1)
                names += [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                scores.append(np.where(known, np.clip((outputs.max(1) + 1) / 2, 0, 1), 0.0))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate([*scores, []]), pa.float64())], names=["lang_pred", "score"]
        )

    return predict.asNondeterministic()


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with a struct column ``language`` of ``lang_pred`` and ``score`` (0 to 1), from ``text`` alone.

    A null text or one without a letter is ``und`` with score 0, and so is every text if there was nothing to
    learn from.  A column of that name is replaced.
    """
    return in_small_batches(docs).withColumn("language", predictor(model)(F.col("text").cast("string")))


def language_id_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of all stored documents, learned from the four fifths that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify(docs.select("doc_id", "text"), fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents in a language that can be told; a missing ``lang`` is filled in.

    Null texts and texts without a letter are dropped.  The model is learned from the labelled documents; where there
    is nothing to learn from, all other documents stay as they are.
    """
    model = fit(docs)
    if model is None:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    found = docs.withColumn("lang", F.struct("lang", predictor(model)(F.col("text").cast("string")).alias("found")))
    found = found.where(F.col("lang.found.lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang.lang", "lang.found.lang_pred"))
