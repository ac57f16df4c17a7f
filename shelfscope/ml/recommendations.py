"""Products that members have not bought yet, ranked by a model of their tastes.

Implicit-feedback matrix factorisation learns a vector for every member and
product from who bought what on how many receipts. A member's list takes the
best products by the product of both vectors, leaving out what the member has
bought. Blocks of members meet blocks of products, and products whose vectors
are too short to reach a member's list are not scored for them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.config import FOREST_SEED
from shelfscope.plans.workspace import save

#: Length of the taste vectors, rounds, and how strongly they are drawn to zero.
RANK, ROUNDS, REGULARISATION = 16, 10, 0.1
#: How much surer of a taste another receipt makes the model.
CONFIDENCE = 10.0
TOP = 10

#: The most members and products that meet in one group, and how many of them are scored at a time.
CELL_MEMBERS, CELL_PRODUCTS = 100_000, 250_000
CHUNK_MEMBERS, CHUNK_PRODUCTS, FIRST_PRODUCTS = 512, 4096, 64
#: Room for rounding when a score is ruled out by the lengths of its vectors.
ROUNDING = 1.0001
FOUND = pa.schema([("member", pa.int32()), ("product", pa.int32()), ("score", pa.float64())])


def purchases(lines: DataFrame) -> DataFrame:
    """(user_id, product_id, receipts): how many of the member's receipts hold the product."""
    return (lines.select("user_id", "product_id", "receipt_id").distinct()
            .groupBy("user_id", "product_id").agg(F.count("*").alias("receipts")))


def numbered(values: DataFrame, column: str, name: str) -> DataFrame:
    """Each distinct value with a whole number from 0, as the factorisation needs small ids."""
    parts = save(values.sparkSession, values.select(column).distinct().repartitionByRange(column)
                 .withColumn("part", F.spark_partition_id()), "numbered")
    before = parts.groupBy("part").agg(F.count("*").alias("n")).select(  # one row for each partition
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(column)) - 1
    return parts.withColumn("place", place).join(before, "part").select(
        column, (F.col("before") + F.col("place")).cast("int").alias(name))


def fit_tastes(bought: DataFrame, seed: int = FOREST_SEED) -> ALSModel:
    """Fit on (member, product, receipts), with whole numbers for both."""
    return ALS(rank=RANK, maxIter=ROUNDS, regParam=REGULARISATION, alpha=CONFIDENCE, implicitPrefs=True, seed=seed,
               userCol="member", itemCol="product", ratingCol="receipts").fit(bought)


def _vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The taste vectors, one a row, and their lengths."""
    vectors = rows["features"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    return vectors, np.linalg.norm(vectors, axis=1)


def _best_of_cell(members: pa.Table, products: pa.Table, top: int) -> pa.Table:
    """(member, product, score): the best of these products that each of these members has not bought.

    Products come longest vector first. No score exceeds the product of both
    lengths, so a member is done once that lies below the worst of a full list.
    """
    if not len(members) or not len(products):
        return FOUND.empty_table()
    vectors, lengths = _vectors(products)
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = products["product"].to_numpy()[order], vectors[order], lengths[order]
    by_id, found = np.argsort(ids), []
    for start in range(0, len(members), CHUNK_MEMBERS):
        some = members.slice(start, CHUNK_MEMBERS)
        (tastes, reach), own = _vectors(some), some["own"].combine_chunks()
        bought = own.flatten().to_numpy()
        place = by_id[np.minimum(np.searchsorted(ids, bought, sorter=by_id), len(ids) - 1)]
        known = ids[place] == bought
        buyer, place = np.repeat(np.arange(len(some)), own.value_lengths().to_numpy())[known], place[known]
        row, product, score = np.empty(0, int), np.empty(0, ids.dtype), np.empty(0, np.float32)
        worst, first, width = np.full(len(some), -np.inf, np.float32), 0, FIRST_PRODUCTS
        while first < len(ids):
            hopeful = reach * lengths[first] * ROUNDING >= worst
            if not hopeful.any():
                break
            scores = tastes[hopeful] @ vectors[first:first + width].T
            here = (place >= first) & (place < first + width) & hopeful[buyer]
            scores[(hopeful.cumsum() - 1)[buyer[here]], place[here] - first] = np.nan  # never at least the worst
            r, c = np.nonzero(scores >= worst[hopeful, None])
            row, product = np.append(row, np.flatnonzero(hopeful)[r]), np.append(product, ids[first + c])
            score = np.append(score, scores[r, c])
            best = np.lexsort((product, -score, row))
            rank = np.arange(len(row)) - np.searchsorted(row[best], row[best])
            best, rank = best[rank < top], rank[rank < top]
            row, product, score = row[best], product[best], score[best]
            worst[row[rank == top - 1]] = score[rank == top - 1]
            first, width = first + width, min(2 * width, CHUNK_PRODUCTS)
        found.append(pa.table([some["member"].to_numpy()[row], product, score.astype(float)], schema=FOUND))
    return pa.concat_tables(found)


def best_unbought(model: ALSModel, bought: DataFrame, top: int = TOP) -> DataFrame:
    """(member, product, score): the products of highest score that each member has not bought.

    Members and products are dealt to cells, so that every member meets every
    product in one of them. A member has at most `top` rows from each cell, and
    there is one for every CELL_PRODUCTS products.
    """
    members, products = model.userFactors.count(), model.itemFactors.count()
    tasks = 4 * bought.sparkSession.sparkContext.defaultParallelism
    across, down = 1 + max(members // CELL_MEMBERS, min(tasks, members // CHUNK_MEMBERS)), 1 + products // CELL_PRODUCTS
    own = bought.groupBy("member").agg(F.collect_list("product").alias("own"))
    tastes = model.userFactors.withColumnRenamed("id", "member").join(own, "member").select(
        "member", "features", "own", F.pmod("member", F.lit(across)).alias("across"),
        F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("down"))
    offers = model.itemFactors.withColumnRenamed("id", "product").select(
        "product", "features", F.pmod("product", F.lit(down)).alias("down"),
        F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("across"))
    left, right = (side.repartition(across * down, "across", "down").groupBy("across", "down") for side in (tastes, offers))
    return left.cogroup(right).applyInArrow(lambda a, b: _best_of_cell(a, b, top), "member int, product int, score double")


def recommendations(bought: DataFrame, top: int = TOP, seed: int = FOREST_SEED) -> DataFrame:
    """(user_id, rank, product_id, score) from (user_id, product_id, receipts); equal scores go by product_id.

    A member who has bought all but a few products gets a shorter list. No purchases, no lists.
    """
    spark = bought.sparkSession
    if bought.isEmpty():
        return spark.createDataFrame([], "user_id long, rank int, product_id long, score double")
    members, products = numbered(bought, "user_id", "member"), numbered(bought, "product_id", "product")
    coded = save(spark, bought.join(members, "user_id").join(products, "product_id")
                 .select("user_id", "product_id", "member", "product", "receipts"), "coded_purchases")
    pairs = coded.select("member", "product", F.col("receipts").cast("float").alias("receipts"))
    best = (best_unbought(fit_tastes(pairs, seed), pairs, top)
            .join(members, "member").join(products, "product"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id"))
    return (best.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
            .select("user_id", "rank", "product_id", "score"))


def hide_one(bought: DataFrame, seed: int = FOREST_SEED) -> tuple[DataFrame, DataFrame]:
    """Split purchases into one hidden product for each member with two or more, chosen by hash, and the rest."""
    order = Window.partitionBy("user_id").orderBy(F.xxhash64(F.lit(seed), "user_id", "product_id"), "product_id")
    placed = (bought.withColumn("place", F.row_number().over(order))
              .withColumn("of", F.count("*").over(Window.partitionBy("user_id"))))
    hidden = (F.col("place") == 1) & (F.col("of") > 1)
    return placed.where(hidden).select(bought.columns), placed.where(~hidden).select(bought.columns)


def recovery(bought: DataFrame, top: int = TOP, seed: int = FOREST_SEED) -> DataFrame:
    """One row: members with a hidden purchase, how many lists hold it, and how many random lists would."""
    spark = bought.sparkSession
    hidden, rest = (save(spark, part, "recovery_purchases") for part in hide_one(bought, seed))
    lists = recommendations(rest, top, seed).select("user_id", "product_id", F.lit(1).alias("found"))
    sold = rest.select(F.count_distinct("product_id")).first()[0]
    chance = F.least(F.lit(1.0), F.try_divide(F.lit(float(top)), F.lit(sold) - F.col("own")))
    own = rest.groupBy("user_id").agg(F.count("*").alias("own"))
    return hidden.join(lists, ["user_id", "product_id"], "left").join(own, "user_id").agg(
        F.count("*").alias("members"), F.count("found").alias("recovered"),
        F.coalesce(F.sum(chance), F.lit(0.0)).alias("expected_at_random"))
