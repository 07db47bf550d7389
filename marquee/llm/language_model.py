"""How likely every document is under a self-attention model trained on the corpus, beside its plain word frequencies.

1. Training documents are cut into subwords once; these are kept until the model is trained.  Every task counts which
   subword follows which in its documents; the counts are added up over the corpus.
2. The most frequent subwords get slots, slots with like neighbours a class, and the counts tell a class's members apart.
3. The attention model learns to predict classes from every training document.  Tasks train their own copies from the
   same start on their documents, and the copies are averaged.
4. All texts are scored in overlapping windows.  Each tile of documents also keeps its words.  Its distinct words
   meet those of other tiles to be counted, and the corpus-wide counts return to the tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import attention
from marquee.llm.attention import BATCH, CLASSES, CONTEXT, SLOTS, WINDOW, Attention, Trainer, framed, windows_of
from marquee.llm.packing import encode, tokenizer_file, word_tokens
from marquee.llm.shared import column_blocks, cut_lineage, in_small_batches
from marquee.llm.words import code_blocks, distinct, slices, split
from marquee.sources.tables import read_table

#: One document in so many is held out from everything that is learned.
HELD_OUT = 10
#: The subwords that the attention model reads at least; a small corpus is read repeatedly.
LEAST_READ = 4_000_000
#: How often the copies of the model are averaged.  Each training document belongs to one of the rounds.
ROUNDS = 2
#: Pairs of subwords that a task gathers before it adds them up.
GATHERED = 4_000_000
#: Words that a tile holds before it is closed, and its most documents.
TILE_WORDS, TILE_DOCS = 1_000_000, 8_192
#: A word's count is raised by this much in the word frequencies, so that unknown ones have a chance.
SMOOTH = 0.1

TILES = (
    "doc_id array<long>, held_out array<boolean>, score array<double>, words array<int>, trained_words long, trained_docs long, "
    "places binary, codes binary, trained binary"
)
RESULT = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


class Model(NamedTuple):
    """What scoring needs: each subword's slot, its chance within the slot, and the attention model's tables."""

    slot: np.ndarray
    rare: np.ndarray
    weights: np.ndarray
    label: np.ndarray
    members: np.ndarray


def added(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order and their summed counts."""
    every, number = np.unique(np.concatenate(codes), return_inverse=True)
    return every, np.bincount(number, np.concatenate(counts), len(every)).astype(np.int64)


def cut_texts(path: str, end: int):
    """For ``mapInArrow``: the subwords of each document, in the smallest integers that hold ``end``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, bounds = encode(batch.column("text"), path)
            ids = ids.astype(np.min_scalar_type(end))
            places = pa.py_buffer((bounds * ids.itemsize).astype(np.int32))
            ids = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, places, pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    return run


def subwords(batch: pa.RecordBatch, end: int) -> tuple[np.ndarray, np.ndarray]:
    """All subwords of documents from ``cut_texts``, and each one's bounds among them."""
    kept, kind = batch.column("ids").cast(pa.large_binary()), np.min_scalar_type(end)
    _, places, data = kept.buffers()
    places = np.frombuffer(places, np.int64)[kept.offset : kept.offset + len(kept) + 1] // kind.itemsize
    ids = np.frombuffer(data, kind, places[-1]) if places[-1] else np.zeros(0, kind)
    return ids[places[0] :], places - places[0]


def count_pairs(end: int, blocks: int):
    """For ``mapInArrow``: how often each subword follows another, dealt to blocks of pairs."""

    def deal(codes: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        block = codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) % np.uint64(blocks)
        for b in np.unique(block):
            own = block == b
            yield pa.RecordBatch.from_pydict({"block": [int(b)], "codes": [codes[own].tobytes()], "counts": [counts[own].tobytes()]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, gathered = [], [], 0
        for batch in slices(batches, "ids"):
            ids, bounds = subwords(batch, end)
            # An end before every text, and after the last.
            ids = np.insert(ids.astype(np.int64), bounds, end)
            pairs, number = np.unique(ids[:-1] << 32 | ids[1:], return_counts=True)
            codes.append(pairs)
            counts.append(number)
            gathered += len(pairs)
            if gathered > GATHERED:
                (merged, number), gathered = added(codes, counts), 0
                codes, counts = [merged], [number]
        if codes:
            yield from deal(*added(codes, counts))

    return run


def add_pairs(block: pa.Table) -> pa.Table:
    """For ``applyInArrow`` over one block of pairs."""
    pairs, counts = added(*([np.frombuffer(x, np.int64) for x in block[c].to_pylist()] for c in ("codes", "counts")))
    return pa.table({"before": pairs >> 32, "id": pairs & 0xFFFFFFFF, "n": counts})


def train_copy(end: int, model: Model, times: float):
    """For ``mapInArrow``: the weights after ``times`` passes over a task's documents, and how many windows taught them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, rng, taught = model.weights.copy(), np.random.default_rng(0), 0
        trainer = Trainer(weights, model.label)
        for batch in slices(batches, "ids"):
            ids, bounds = subwords(batch, end)
            slots, bounds = framed(model.slot[ids], bounds)
            starts, text = windows_of(bounds)
            padded = np.append(slots, np.zeros(WINDOW + 1, slots.dtype))
            order = np.concatenate([rng.permutation(len(starts)) for _ in range(int(np.ceil(times)))])[: int(np.ceil(times * len(starts)))]
            for at in range(0, len(order), BATCH):
                chosen = order[at : at + BATCH]
                place = starts[chosen, None] + np.arange(WINDOW + 1)
                trainer.step(padded[place], place[:, CONTEXT + 1 :] < bounds[text[chosen] + 1][:, None])
            taught += len(order)
        if taught:
            yield pa.RecordBatch.from_pydict({"weights": pa.array([weights], pa.list_(pa.float32())), "taught": [taught]})

    return run


def learn(training: DataFrame, path: str) -> Model:
    """Fit the model to documents with ``doc_id`` and ``text``."""
    spark, end = training.sparkSession, word_tokens(path).tokenizer.get_vocab_size()
    blocks = column_blocks(spark) // 2
    cut = training.mapInArrow(cut_texts(path, end), "doc_id long, ids binary").persist(StorageLevel.DISK_ONLY)
    counted = cut.mapInArrow(count_pairs(end, blocks), "block long, codes binary, counts binary")
    pairs = cut_lineage(counted.groupBy("block").applyInArrow(add_pairs, "before long, id long, n long"))

    # One row for each subword of the vocabulary at most, then one for each pair of slots.
    seen = pairs.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(end + 1)
    total[np.asarray(seen["id"])] = np.asarray(seen["n"])
    frequent = np.argsort(-total[:end], kind="stable")[: SLOTS - 2]
    slot = np.full(end + 1, SLOTS - 1, np.uint16)
    slot[frequent], slot[end] = np.arange(1, SLOTS - 1), 0
    others = np.where(slot == SLOTS - 1, total + SMOOTH, 0)
    rare = np.log(np.where(others > 0, others / max(others.sum(), SMOOTH), 1))
    named = spark.createDataFrame(pa.table({"id": np.arange(end + 1), "slot": slot.astype(np.int32)}))
    between = pairs.join(named, "id").join(named.toDF("before", "slot_before"), "before")
    between = between.groupBy("slot_before", "slot").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros((SLOTS, SLOTS), np.float32)
    table[np.asarray(between["slot_before"]), np.asarray(between["slot"])] = np.asarray(between["n"])
    label = attention.like_neighbours(table)
    weights = attention.first_weights(np.bincount(label, table.sum(0), CLASSES))
    model = Model(slot, rare, weights, label, attention.member_chances(table, label))

    times = max(1.0, LEAST_READ / max(total.sum(), 1))
    for turn in range(ROUNDS):
        own = cut.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn)
        copies = own.mapInArrow(train_copy(end, model, times), "weights array<float>, taught long")
        average = copies.select("taught", F.posexplode("weights").alias("at", "weight")).groupBy("at").agg(
            (F.sum(F.col("weight") * F.col("taught")) / F.sum("taught")).alias("weight")
        ).toArrow()
        if len(average):
            weights = np.zeros_like(weights)
            weights[np.asarray(average["at"])] = np.asarray(average["weight"])
            model = model._replace(weights=weights)
    cut.unpersist()
    return model


def score_texts(path: str, shared, blocks: int):
    """For ``mapInArrow``: documents to tiles with scores and words; ``held_out`` tells which taught nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        scorer, held, n_words, n_docs = Attention(model.weights, model.label), [], 0, 0
        for batch in slices(batches, "text"):
            words = split(batch.column("text"), lower=True)
            ids, bounds = encode(batch.column("text"), path)
            within = np.concatenate([[0], np.cumsum(model.rare[ids])])
            score = (scorer.scores(*framed(model.slot[ids], bounds), model.members) + np.diff(within[bounds])) / np.log(10)
            held.append((np.asarray(batch.column("doc_id")), np.asarray(batch.column("held_out")), score, np.diff(words.bounds), words.codes))
            n_words, n_docs = n_words + len(words.codes), n_docs + batch.num_rows
            if n_words >= TILE_WORDS or n_docs >= TILE_DOCS:
                yield tile(held, blocks)
                held, n_words, n_docs = [], 0, 0
        if held:
            yield tile(held, blocks)

    return run


def tile(held: list[tuple], blocks: int) -> pa.RecordBatch:
    """One row of documents, with their distinct words by block and each word's place among these."""
    docs, held_out, score, sizes, codes = map(np.concatenate, zip(*held))
    every, _, place = distinct(codes)
    taught = np.repeat(~held_out, sizes)
    trained = np.bincount(place[taught], minlength=len(every)).astype(np.uint32)
    order = np.argsort(code_blocks(every, blocks), kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    return pa.RecordBatch.from_pydict({
        "doc_id": [docs], "held_out": pa.array([held_out.tolist()], pa.list_(pa.bool_())), "score": [score], "words": pa.array([sizes.astype(np.int32)], pa.list_(pa.int32())),
        "trained_words": [int(taught.sum())], "trained_docs": [int((~held_out).sum())],
        "places": [rank[place].tobytes()], "codes": [every[order].tobytes()], "trained": [trained[order].tobytes()],
    })


def deal_words(blocks: int):
    """For ``mapInArrow``: the distinct words of each tile, a row for each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, trained = np.frombuffer(row["codes"], np.uint64), np.frombuffer(row["trained"], np.uint32)
                edge = np.searchsorted(code_blocks(codes, blocks), np.arange(blocks + 1))
                some = np.flatnonzero(np.diff(edge)).tolist()
                cut = lambda values: pa.array([values[edge[b] : edge[b + 1]].tobytes() for b in some], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some, pa.int32()), pa.array([row["tile"]] * len(some), pa.int64()), cut(codes), cut(trained)], names=["block", "tile", "codes", "trained"]
                )

    return run


def count_words(block: pa.Table) -> pa.Table:
    """For ``applyInArrow`` over one block: each tile's words with corpus-wide counts; one row also has the number of known words."""
    codes = [np.frombuffer(c, np.uint64) for c in block["codes"].to_pylist()]
    every, _, number = distinct(np.concatenate(codes))
    total = np.bincount(number, np.frombuffer(b"".join(block["trained"].to_pylist()), np.uint32), len(every)).astype(np.int64)
    edge = np.cumsum([0, *map(len, codes)])
    counts = pa.array([total[number[a:b]].tobytes() for a, b in zip(edge[:-1], edge[1:])], pa.binary())
    return pa.table({"block": block["block"], "tile": block["tile"], "counts": counts, "distinct": [int((total > 0).sum())] + [0] * (len(codes) - 1)})


def word_scores(tokens: int, distinct: int, docs: int):
    """For ``mapInArrow``: tiles with the counts of their words to one row per document."""
    least = np.log10(tokens + SMOOTH * (distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in batch.to_pylist():
                found = sorted(t["found"] or [], key=lambda r: r["block"])
                counts = np.frombuffer(b"".join(r["counts"] for r in found), np.int64)
                count = counts[np.frombuffer(t["places"], np.uint32)]
                sizes = np.array(t["words"], np.int64)
                row = np.repeat(np.arange(len(sizes)), sizes)
                base = np.bincount(row, np.log10(count + SMOOTH), len(sizes)) + np.log10(docs + SMOOTH) - (sizes + 1) * least
                known = np.bincount(row, count > 0, len(sizes)).astype(np.int64) + (docs > 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(t["doc_id"], pa.int64()), pa.array(t["held_out"], pa.bool_()), pa.array(sizes + 1), pa.array(known),
                     pa.array(np.full(len(sizes), tokens)), pa.array(base), pa.array(t["score"], pa.float64())],
                    names=[c.split()[0] for c in RESULT.split(", ")],
                )

    return run


def text_scores(docs: DataFrame, path: str) -> DataFrame:
    """Two logarithms (base 10) of the probability of each document with columns ``doc_id`` and ``text``.

    ``path`` is a tokenizer file.  Documents whose ``crc32`` of the id is a multiple of ``HELD_OUT`` are ``held_out``; nothing is
    learned from them.  A text's tokens are its words, with A-Z in lower case, and one end: ``n_tokens``, of which
    ``n_known`` also occur among the ``train_tokens`` of the training documents.  ``base_score`` takes each token by its
    smoothed frequency there, ``score`` is the attention model's.  A null text is an empty one.  Other columns are
    ignored, and rows without an id are left out.  Rows that repeat an id count as documents of their own.
    """
    spark = docs.sparkSession
    read = in_small_batches(docs).where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), (F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT == 0).alias("held_out")
    )
    model = learn(read.where("not held_out").drop("held_out"), path)
    blocks = column_blocks(spark) // 2
    tiles = cut_lineage(read.mapInArrow(score_texts(path, spark.sparkContext.broadcast(model), blocks), TILES)).withColumn("tile", F.monotonically_increasing_id())
    dealt = tiles.select("tile", "codes", "trained").mapInArrow(deal_words(blocks), "block int, tile long, codes binary, trained binary")
    counts = cut_lineage(dealt.groupBy("block").applyInArrow(count_words, "block int, tile long, counts binary, distinct long"))

    words, taught = tiles.agg(F.coalesce(F.sum("trained_words"), F.lit(0)), F.coalesce(F.sum("trained_docs"), F.lit(0))).first()
    distinct = (counts.agg(F.sum("distinct")).first()[0] or 0) + (taught > 0)
    found = counts.groupBy("tile").agg(F.collect_list(F.struct("block", "counts")).alias("found"))
    kept = tiles.join(found, "tile", "left").select("doc_id", "held_out", "score", "words", "places", "found")
    return kept.mapInArrow(word_scores(words + taught, distinct, taught), RESULT)


def text_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all stored documents."""
    return text_scores(read_table(spark, data_dir, "documents"), tokenizer_file())
