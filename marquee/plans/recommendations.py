"""What to offer next: movies like a movie, and movies for a user."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.catalog_topic import valid_catalog_messages
from marquee.plans.catalog import numbered_lines
from marquee.sources.tables import read_table

TRAITS = ("Actor", "Director", "Genre", "Studio")
#: Item numbers that one task compares with as many others.
ITEM_BLOCK = 8192


def item_traits(dump: DataFrame) -> DataFrame:
    """``(item_id, trait)``: who made each movie of the catalog export and what kind it is, each trait once."""
    lines = numbered_lines(dump).where(~F.col("is_header") & F.col("key").isin(*TRAITS) & (F.col("attr_value") != ""))
    return lines.select("item_id", F.concat_ws("=", "key", "attr_value").alias("trait")).distinct()


def _closest(left: pd.DataFrame, right: pd.DataFrame, top: int) -> Iterator[tuple]:
    """The ``top`` items of ``right`` most like each item of ``left``: ``(item_id, similar_id, similarity)``."""
    codes, names = pd.factorize(pd.concat([left["trait"], right["trait"]]))
    others, place = np.unique(right["item_id"], return_inverse=True)
    weight_of = np.bincount(place, right["weight"], len(others))
    by_trait = np.argsort(codes[len(left):], kind="stable")
    holders = place[by_trait]
    first = np.searchsorted(codes[len(left):][by_trait], np.arange(len(names) + 1))
    for item, rows in left.assign(code=codes[: len(left)]).groupby("item_id"):
        shared = np.zeros(len(others))
        for code, weight in zip(rows["code"], rows["weight"]):
            shared[holders[first[code]:first[code + 1]]] += weight
        found = np.flatnonzero(shared)
        likeness = np.round(shared[found] / (rows["weight"].sum() + weight_of[found] - shared[found]), 6)
        keep = (likeness > 0) & (others[found] != item)
        found, likeness = found[keep], likeness[keep]
        for i in np.lexsort((others[found], -likeness))[:top]:
            yield item, others[found[i]], likeness[i]


def similar_movies(traits: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` movies most like each movie: ``item_id, rank, similar_id, similarity``.

    Similarity is the weight of the traits that two movies share over the weight of all traits they have; a trait counts
    the more the fewer movies have it.  Half the catalog may share a genre, so pairs are never rows: blocks of
    movies meet, and each task adds up one movie's likeness to a whole block at a time and sends on its best.
    """
    size = traits.agg(F.countDistinct("item_id").alias("total"), F.floor(F.max("item_id") / ITEM_BLOCK).cast("int").alias("last_block"))
    weights = traits.groupBy("trait").agg(F.count("*").alias("n")).join(F.broadcast(size)).select("trait", "last_block", F.ln(F.col("total") / F.col("n")).alias("weight"))
    weighted = traits.join(weights.where("weight > 0"), "trait").withColumn("own", F.floor(F.col("item_id") / ITEM_BLOCK).cast("int"))
    every = F.explode(F.sequence(F.lit(0), "last_block"))
    left = weighted.select(F.col("own").alias("a"), every.alias("b"), "item_id", "trait", "weight")
    right = weighted.select(every.alias("a"), F.col("own").alias("b"), "item_id", "trait", "weight").toDF(*left.columns)

    def compare(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = list(_closest(own, others, top)) if len(own) and len(others) else []
        return pd.DataFrame(found, columns=["item_id", "similar_id", "similarity"])

    best = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(compare, "item_id long, similar_id long, similarity double")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("similarity"), "similar_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select(
        F.col("item_id").cast("string").alias("item_id"), "rank", F.col("similar_id").cast("string").alias("similar_id"), "similarity"
    )


def similar_movies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_movies(item_traits(read_table(spark, data_dir, "catalog_dump")))


#: How much a view, a cart row and a purchase say about a user's taste.
VIEWED, ADDED, BOUGHT = 1.0, 3.0, 6.0
#: Users and movies whose factors meet in one task at most, and the fewest blocks of users.
USERS_AT_ONCE, ITEMS_AT_ONCE, USER_BLOCKS = 400_000, 262_144, 64
#: Users and movies that are multiplied at once, few enough for their scores to stay in the processor's cache.
SCORED_USERS, SCORED_ITEMS = 512, 512


def tastes(views: DataFrame, carts: DataFrame, checkouts: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(user_id, item_id, strength, bought)`` for every user and every item of ``catalog`` that they met."""
    sold = checkouts.select("cart_id").distinct().withColumn("bought", F.lit(True))
    added = carts.groupBy("user_id", "item_id", "cart_id").agg(F.count("*").alias("rows")).join(sold, "cart_id", "left")
    met = views.groupBy("user_id", "item_id").agg((F.count("*") * VIEWED).alias("strength")).withColumn("bought", F.lit(False)).unionByName(
        added.select("user_id", "item_id", (F.col("rows") * F.when(F.col("bought"), BOUGHT).otherwise(ADDED)).alias("strength"), F.coalesce("bought", F.lit(False)).alias("bought"))
    )
    known = catalog.select("item_id").distinct()
    return met.join(known, "item_id").groupBy("user_id", "item_id").agg(F.log1p(F.sum("strength")).alias("strength"), F.max("bought").alias("bought"))


def _numbered(ids: DataFrame, name: str, number: str, buckets: int = 1024) -> DataFrame:
    """Give each distinct id a number that fits an integer, the same on every run, without sorting all ids in one task."""
    bucket = F.pmod(F.xxhash64(name), F.lit(buckets))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(name))
    return ids.select(name).distinct().withColumn("bucket", bucket).select(name, ((place - 1) * buckets + F.col("bucket")).cast("int").alias(number))


def _first(row: np.ndarray, place: np.ndarray, score: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` entries of each row by score, then by place."""
    order = np.lexsort((place, -score, row))
    row = row[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < top
    return row[keep], place[order][keep], score[order][keep]


def _best_new(users: np.ndarray, items: np.ndarray, names: np.ndarray, bought: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """``(row, name, score)`` of each user's ``top`` items by the product of their factors.

    ``items`` come by falling length.  A product is at most that of both lengths, so a user is done once the items left
    are too short to enter the list.  ``bought`` has the sorted codes ``row * len(items) + place`` of what is left out.
    """
    lengths = [np.sqrt(np.einsum("ij,ij->i", x, x, dtype=np.float64)) for x in (users, items)]
    least = np.full(len(users), np.finfo(np.float32).min)
    kept, new, waiting = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32)), [], 0
    for at in range(0, len(items), SCORED_ITEMS):
        # A little more than the bound, since the products are rounded.
        open_rows = np.flatnonzero(lengths[0] * lengths[1][at] * 1.0001 + 1e-30 >= least)
        if not len(open_rows):
            break
        scores = users[open_rows] @ items[at : at + SCORED_ITEMS].T
        if at == 0:
            row, place = np.divmod(bought, len(items))
            scores[row[place < scores.shape[1]], place[place < scores.shape[1]]] = -np.inf
            if scores.shape[1] >= top:
                least = np.maximum(least, np.partition(scores, -top, 1)[:, -top])
        hit = np.flatnonzero(scores >= least[open_rows, None])
        row, place = np.divmod(hit, scores.shape[1])
        row, place, score = open_rows[row], place + at, scores.ravel()[hit]
        if len(bought):
            code = row * len(items) + place
            fresh = bought[np.minimum(np.searchsorted(bought, code), len(bought) - 1)] != code
            row, place, score = row[fresh], place[fresh], score[fresh]
        new.append((row, names[place], score))
        waiting += len(row)
        if waiting > len(users) * top or at + SCORED_ITEMS >= len(items):
            kept, new, waiting = _first(*map(np.concatenate, zip(kept, *new)), top), [], 0
            full = np.flatnonzero(np.bincount(kept[0], minlength=len(users)) == top)
            least[full] = kept[2][np.searchsorted(kept[0], full, "right") - 1]
    return _first(*map(np.concatenate, zip(kept, *new)), top)


def _offers(top: int):
    """For a cogrouped ``applyInArrow`` over a block of users and one of movies: each user's best movies of the block."""

    def run(users: pa.Table, items: pa.Table) -> pa.Table:
        factors = lambda t: np.asarray(pc.list_flatten(t["features"]), np.float32).reshape(len(t), -1)
        found = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))]
        if len(users) and len(items):
            of_users, of_items, ids, names = factors(users), factors(items), np.asarray(users["user"]), np.asarray(items["item"])
            order = np.lexsort((names, -np.einsum("ij,ij->i", of_items, of_items)))
            of_items, names = of_items[order], names[order]
            by_name = np.argsort(names)
            sold = np.asarray(pc.list_flatten(users["bought"]), np.int64)
            buyer = np.repeat(np.arange(len(users)), np.asarray(pc.list_value_length(users["bought"])))
            place = by_name[np.minimum(np.searchsorted(names, sold, sorter=by_name), len(names) - 1)]
            here = names[place] == sold
            bought = np.sort(buyer[here] * len(names) + place[here])
            for at in range(0, len(users), SCORED_USERS):
                low, high = np.searchsorted(bought, [at * len(names), (at + SCORED_USERS) * len(names)])
                row, name, score = _best_new(of_users[at : at + SCORED_USERS], of_items, names, bought[low:high] - at * len(names), top)
                found.append((ids[at + row], name.astype(np.int32), score))
        return pa.table(dict(zip(("user", "item", "score"), map(np.concatenate, zip(*found)))))

    return run


def best_offers(users: DataFrame, items: DataFrame, bought: DataFrame, top: int) -> DataFrame:
    """``(user, item, score, rank)``: the ``top`` items for each user by the product of their factors, without those in ``bought``.

    ``users`` and ``items`` have ``id`` and ``features``.  Blocks of users meet blocks of items, and only the best of each
    meeting go on.
    """
    user_blocks, item_blocks = max(USER_BLOCKS, -(-users.count() // USERS_AT_ONCE)), -(-items.count() // ITEMS_AT_ONCE)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    block = lambda n: F.pmod(F.hash("id"), F.lit(max(n, 1)))
    had = bought.groupBy(F.col("user").alias("id")).agg(F.collect_set("item").alias("bought"))
    left = users.join(had, "id", "left").select(
        block(user_blocks).alias("a"), every(item_blocks).alias("b"), F.col("id").alias("user"), "features", F.coalesce("bought", F.array().cast("array<int>")).alias("bought")
    )
    right = items.select(every(user_blocks).alias("a"), block(item_blocks).alias("b"), F.col("id").alias("item"), "features")
    # The number of partitions is given, as small blocks that would be put together take long all the same.
    dealt = [x.repartition(2 * user_blocks * max(item_blocks, 1), "a", "b").groupBy("a", "b") for x in (left, right)]
    found = dealt[0].cogroup(dealt[1]).applyInArrow(_offers(top), "user int, item int, score float")
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top)


def movie_recommendations(tastes: DataFrame, top: int = 10, factors: int = 16, rounds: int = 8) -> DataFrame:
    """The ``top`` movies for every user that they have not bought yet: ``user_id, rank, item_id, score``.

    Users and movies get factors by alternating least squares on implicit feedback, so a user is offered what users of
    like taste chose.
    """
    users, items = _numbered(tastes, "user_id", "user"), _numbered(tastes, "item_id", "item")
    ratings = tastes.join(users, "user_id").join(items, "item_id").select("user", "item", F.col("strength").cast("float").alias("strength"), "bought")
    als = ALS(rank=factors, maxIter=rounds, regParam=0.05, alpha=10.0, implicitPrefs=True, userCol="user", itemCol="item", ratingCol="strength", seed=1)
    model = als.fit(ratings.drop("bought"))
    best = best_offers(model.userFactors, model.itemFactors, ratings.where("bought").select("user", "item"), top)
    return best.join(users, "user").join(items, "item").select("user_id", "rank", "item_id", "score")


def movie_recommendations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    views, carts, checkouts, messages = (read_table(spark, data_dir, n) for n in ("item_views", "cart_adds", "checkouts", "catalog_messages"))
    return movie_recommendations(tastes(views, carts, checkouts, valid_catalog_messages(messages)))


SIMILAR_MOVIES_SQL = """
WITH l AS (SELECT sum(CASE WHEN starts_with(value, 'ITEM') THEN 1 ELSE 0 END) OVER (ORDER BY line_no) AS item, value FROM catalog_dump),
t AS (SELECT DISTINCT item, value AS trait FROM l WHERE NOT starts_with(value, 'ITEM') AND regexp_matches(value, '(?s)^(Actor|Director|Genre|Studio)=.')),
w AS (SELECT trait, ln((SELECT count(DISTINCT item) FROM t) / count(*)) AS weight FROM t GROUP BY trait),
s AS (SELECT item, trait, weight FROM t JOIN w USING (trait)),
own AS (SELECT item, sum(weight) AS weight FROM s GROUP BY item),
p AS (SELECT a.item AS a, b.item AS b, sum(a.weight) AS shared FROM s a JOIN s b ON a.trait = b.trait AND a.item <> b.item GROUP BY ALL HAVING sum(a.weight) > 0),
r AS (SELECT a, b, round(shared / (x.weight + y.weight - shared), 6) AS similarity FROM p JOIN own x ON x.item = a JOIN own y ON y.item = b),
o AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS rank FROM r WHERE similarity > 0)
SELECT CAST(CAST(a AS BIGINT) AS VARCHAR) AS item_id, CAST(rank AS INTEGER) AS rank, CAST(CAST(b AS BIGINT) AS VARCHAR) AS similar_id, similarity FROM o WHERE rank <= 10
"""
