"""Near-duplicate documents by an exact Jaccard join of their word 5-gram sets.

The sets are the rows of a sparse document by n-gram matrix M, and the sizes of their intersections are the
entries of M Mᵀ.  The product is computed in blocks:

1. Every task cuts its documents' rows into column blocks (ranges of n-gram hashes).
2. The task that holds a column block counts the sets of each column and hands back only entries in columns
   that at least two different sets share; no other entry can add to an intersection.
3. A set is dropped when its shared entries are too few to reach the threshold with any partner.
4. The rest are grouped by their rarest shared n-grams: two sets that reach the threshold always share one of
   those.  Within a group, blocks of rows are multiplied with the whole group, and only the connected
   components of the pairs that reach the threshold leave the task.

Rows of M are named by a hash of their set, so that documents with equal sets are one row from step 2 on and
thousands of copies cost one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.shared import column_blocks, components, cut_lineage, in_small_batches
from marquee.llm.words import column_tiles, slices, split, windows
from marquee.sources.tables import read_table

NGRAM = 5
#: Entries of one group that a single task multiplies at once; larger groups are cut into pairs of parts.
GROUP_ENTRIES = 4_000_000
#: Entries that a task gathers before it cuts them into column blocks.
TILE_ENTRIES = 1_000_000

TILE_COLUMNS = ["block", "docs", "sets", "sizes", "codes"]
TILES = "block int, docs binary, sets binary, sizes binary, codes binary"
PACKED = "bucket int, docs binary, sets binary, sizes binary, codes binary"
ROWS = "doc_id long, set_id long, n_shingles long, codes array<long>"


def distinct_sets(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's codes, sorted and without repeats, and their number per document."""
    codes = codes.copy()
    for a, b in zip(bounds[:-1], bounds[1:]):
        codes[a:b].sort()
    new = np.ones(len(codes), bool)
    new[1:] = codes[1:] != codes[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    before = np.concatenate([[0], np.cumsum(new)])
    return codes[new], np.diff(before[bounds])


def matrix_tiles(blocks: int):
    """For ``mapInArrow``: documents to tiles of the set by n-gram matrix, one per column block.

    One more row for each batch of documents, without codes, names every document's set and its size.
    """

    def cut(held: list[tuple]) -> pa.RecordBatch:
        docs, sets, sizes, codes = (np.concatenate(x) for x in zip(*held))
        rows = [(block, None, *rest) for block, *rest in column_tiles(sets, sizes, codes, blocks)]
        rows.append((int(docs[0]) % blocks, docs.tobytes(), sets.tobytes(), sizes.astype(np.int32).tobytes(), None))
        types = [pa.int32(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names=TILE_COLUMNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries = [], 0
        for batch in slices(batches, "text"):
            words = split(batch.column("text"), lower=True)
            codes, sizes = distinct_sets(*windows(words.codes, words.bounds, NGRAM, whole=True))
            docs, ends = np.asarray(batch.column("doc_id"), np.int64), np.cumsum(sizes)
            names = [hashlib.blake2b(codes[e - n : e].tobytes(), digest_size=8).digest() for e, n in zip(ends, sizes)]
            # Empty sets take their document's id as a name, so that they do not all meet under one.
            held.append((docs, np.where(sizes > 0, np.frombuffer(b"".join(names), np.int64), docs), sizes, codes))
            entries += len(codes)
            if entries >= TILE_ENTRIES:
                yield cut(held)
                held, entries = [], 0
        if held:
            yield cut(held)

    return run


def joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """The numbers of all rows of a binary column."""
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))[: len(values)]


def shared_entries(buckets: int):
    """For ``applyInArrow`` over one column block: the entries of columns that several sets share.

    They leave packed by bucket of sets, so that their rows do not grow in number with the documents.  A code has the
    magnitude of its column's set count in the upper 6 bits and the n-gram's hash below, so that ascending order puts
    rare n-grams first.  A set's size travels with its entries as a negative code.
    """

    def run(tiles: pa.Table) -> pa.Table:
        own = tiles.filter(tiles["codes"].is_null())
        parts = tiles.filter(tiles["codes"].is_valid())
        owner, codes = np.repeat(joined(parts, "sets", np.int64), joined(parts, "sizes", np.int32)), joined(parts, "codes", np.uint64)
        order = np.lexsort((owner, codes))
        owner, codes = owner[order], codes[order]
        new = np.ones(len(codes), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
        owner, codes = owner[new], codes[new]
        count = np.diff(np.append(runs(codes), len(codes)))
        count = np.repeat(count, count)
        owner, codes, count = owner[count > 1], codes[count > 1], count[count > 1]
        codes = ((np.floor(np.log2(count)).astype(np.uint64) << np.uint64(57)) | (codes >> np.uint64(7))).view(np.int64)

        sets, first = np.unique(joined(own, "sets", np.int64), return_index=True)
        sizes = joined(own, "sizes", np.int32)[first].astype(np.int64)
        owner, codes = np.concatenate([owner, sets[sizes > 0]]), np.concatenate([codes, -sizes[sizes > 0]])
        order = np.argsort(owner.view(np.uint64), kind="stable")
        owner, codes = owner[order], codes[order]
        begin = runs(owner)
        length = np.diff(np.append(begin, len(owner))).astype(np.int32)
        bucket = ((owner[begin].view(np.uint64) >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        edge = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
        some = np.flatnonzero(np.diff(edge))
        ends = np.append(begin, len(owner))[edge]
        pieces = lambda values, at: pa.array([values[at[i] : at[i + 1]].tobytes() for i in some], pa.binary())
        packed = [some.astype(np.int32), pa.nulls(len(some), pa.binary()), pieces(owner[begin], edge), pieces(length, edge), pieces(codes, ends)]
        names = ["bucket", *TILE_COLUMNS[1:]]
        return pa.concat_tables([own.rename_columns(names), pa.table(packed, names=names)])

    return run


def by_set(percent: int):
    """For ``applyInArrow`` over one bucket: its documents, and the sets that could have a partner with their codes."""

    def run(packed: pa.Table) -> pa.Table:
        own = packed.filter(packed["codes"].is_null())
        parts = packed.filter(packed["codes"].is_valid())
        docs = joined(own, "docs", np.int64)
        known = [docs, joined(own, "sets", np.int64), joined(own, "sizes", np.int32).astype(np.int64), pa.nulls(len(docs), pa.list_(pa.int64()))]

        owner, codes = np.repeat(joined(parts, "sets", np.int64), joined(parts, "sizes", np.int32)), joined(parts, "codes", np.int64)
        order = np.lexsort((codes, owner))
        owner, codes = owner[order], codes[order]
        entry = codes >= 0
        begin = runs(owner)
        size = -codes[begin]
        shared = np.add.reduceat(entry, begin, dtype=np.int64) if len(begin) else size
        alive = 100 * shared >= percent * size
        entry &= np.repeat(alive, np.diff(np.append(begin, len(owner))))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(shared[alive])]), pa.int32()), pa.array(codes[entry]))
        found = [pa.nulls(len(lists), pa.int64()), owner[begin][alive], size[alive], lists]
        names = ["doc_id", "set_id", "n_shingles", "codes"]
        return pa.concat_tables([pa.table(known, names=names), pa.table(found, names=names)])

    return run


def linked(sizes: np.ndarray, counts: np.ndarray, codes: np.ndarray, percent: int) -> np.ndarray:
    """The smallest row that each row of a group is connected to by pairs of at least ``percent`` similarity.

    ``sizes`` are the rows' whole set sizes; ``codes`` holds ``counts`` shared entries of each row in turn.
    """
    n = len(sizes)
    column = np.unique(codes, return_inverse=True)[1]
    row = np.repeat(np.arange(n), counts)
    by_column = row[np.argsort(column, kind="stable")]
    frequency = np.bincount(column)
    start = np.cumsum(frequency) - frequency
    work = np.bincount(row, weights=frequency[column], minlength=n)
    first = np.cumsum(counts) - counts
    label = np.arange(n)

    def multiply(rows: np.ndarray) -> np.ndarray:
        """Which documents reach the threshold with each of these rows."""
        entries = np.concatenate([column[first[r] : first[r] + counts[r]] for r in rows])
        lengths = frequency[entries]
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        partner = by_column[place + np.repeat(start[entries], lengths)]
        cell = np.repeat(np.repeat(np.arange(len(rows)), counts[rows]), lengths) * n + partner
        overlap = np.bincount(cell, minlength=len(rows) * n).reshape(len(rows), n)
        return 100 * overlap >= percent * (sizes[rows][:, None] + sizes[None, :] - overlap)

    # Documents near the most typical one are one component with it; pairs among them need no look.
    hub = int(np.argmax(work / np.maximum(counts, 1)))
    near = multiply(np.array([hub]))[0]
    near[hub] = True
    label[near] = np.flatnonzero(near)[0]
    rest = np.flatnonzero(~near)
    steps = np.cumsum(work[rest] + n)
    for rows in np.split(rest, np.searchsorted(steps, np.arange(4e6, steps[-1], 4e6))) if len(rest) else []:
        if not len(rows):
            continue
        for r, links in zip(rows, multiply(rows)):
            links[r] = True
            meeting = np.unique(label[links])
            if len(meeting) > 1:
                label[np.isin(label, meeting)] = meeting[0]
    return label


def group_links(percent: int):
    """For ``applyInArrow``: edges from each set to the smallest one it is connected to in its group."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("set_id", "ascending")]).combine_chunks()
        family, sets, sizes = (np.asarray(table[c]) for c in ("family", "set_id", "n_shingles"))
        lists = table["codes"].combine_chunks()
        counts, codes = np.asarray(lists.value_lengths()), np.asarray(lists.flatten())
        at = np.concatenate([[0], np.cumsum(counts)])
        edge = np.append(np.flatnonzero(np.concatenate([[True], family[1:] != family[:-1]])), len(sets))
        root = sets.copy()
        for a, b in zip(edge[:-1], edge[1:]):
            root[a:b] = sets[a:b][linked(sizes[a:b], counts[a:b], codes[at[a] : at[b]], percent)]
        moved = root != sets
        return pa.table({"a": sets[moved], "b": root[moved]})

    return run


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of documents with columns ``doc_id`` and ``text``.

    Two documents are linked when ``100 * |A ∩ B| >= percent * |A ∪ B|`` for their sets of distinct lower-cased
    word 5-grams; a text of one to four words has its word sequence as its only element.  ``component_id`` is
    the smallest ``doc_id`` reachable by links.  A null or empty text, or one without words, has no elements and
    no links.  Other columns are ignored.  Rows without an id are left out, since no component can name them;
    rows that repeat an id are returned once each, with the component of their own text.
    """
    blocks = column_blocks(docs.sparkSession)
    read = in_small_batches(docs).where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    packed = read.mapInArrow(matrix_tiles(blocks), TILES).groupBy("block").applyInArrow(shared_entries(blocks // 2), PACKED)
    rows = cut_lineage(packed.groupBy("bucket").applyInArrow(by_set(percent), ROWS))
    known, alive = rows.where("doc_id is not null").drop("codes"), rows.where("doc_id is null").drop("doc_id")

    needed = F.ceil(F.col("n_shingles") * percent / 100).cast("int")
    rare = alive.select("set_id", F.explode(F.slice("codes", F.lit(1), F.size("codes") - needed + 1)).alias("code"))
    least = rare.groupBy("code").agg(F.min("set_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    families = components(rare.join(least, "code").select(F.col("set_id").alias("a"), F.col("least").alias("b")))

    # Where each set is multiplied is settled on narrow rows; its codes join once, at the end.
    members = alive.select("set_id", F.size("codes").alias("entries")).join(families.withColumnRenamed("node", "set_id"), "set_id", "left")
    members = members.select("set_id", "entries", F.coalesce("component", "set_id").alias("family"))
    parts = members.groupBy("family").agg(
        F.count("*").alias("n"), F.ceil(F.sum("entries") / GROUP_ENTRIES).cast("int").alias("parts")
    )
    members = members.join(parts.where("n > 1"), "family").withColumn("part", F.pmod(F.xxhash64("set_id"), "parts").cast("int"))
    paired = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    small = F.col("parts") == 1
    places = paired.select(
        F.when(small, F.pmod(F.xxhash64("family"), F.lit(4 * blocks))).otherwise(F.col("family")).alias("task"),
        F.when(small, -1).otherwise(F.least("part", "other")).alias("i"),
        F.when(small, -1).otherwise(F.greatest("part", "other")).alias("j"),
        "family", "set_id",
    )
    groups = components(alive.join(places, "set_id").groupBy("task", "i", "j").applyInArrow(group_links(percent), "a long, b long"))

    sets = known.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    sets = sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = sets.join(sets.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("set_id", "component_id")
    return known.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without those that have a near-duplicate with a smaller ``doc_id``.

    Rows without an id and texts without words are kept.
    """
    later = near_duplicate_groups(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])
