"""Silhouette of a grouping of points, computed exactly without emitting pairs.

Euclidean: the points are laid out group by group and cut into B blocks, so
a block holds whole small groups or a part of a large one. Each (query block,
reference block) pair becomes one task: both blocks arrive through a
cogroup, the task computes the block's distances in NumPy and emits, per
query point, the distance sum and count for each group seen in the
reference block. A point gets one row for each group and each further block
that the group reaches into, never one for each other point, and every group in the shuffle holds at most two blocks,
so memory per task is bounded by the block size whatever the point count.

Squared Euclidean decomposes: the sum of squared distances from x to a
group C is n_C |x|^2 - 2 x.S_C + Q_C, with S_C the vector sum and Q_C the
sum of squared norms of C. One aggregation gives those per group; the group
table (one row per group) reaches every point as a scalar subquery, so the
cost is linear in the number of points.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 2048
_CHUNK = 64


def _score(a: F.Column, b: F.Column, own_count: F.Column) -> F.Column:
    """(b - a) / max(a, b); 0 for a point alone in its group, when a and b
    are both 0, or when no other group exists."""
    top = F.greatest(a, b)
    return (F.when(own_count <= 1, F.lit(0.0))
            .when(b.isNull(), F.lit(0.0))
            .when(top == 0, F.lit(0.0))
            .otherwise((b - a) / top))


def _block_sums(schema_group: str):
    def run(query: pd.DataFrame, ref: pd.DataFrame) -> pd.DataFrame:
        if query.empty or ref.empty:
            return pd.DataFrame({"pid": pd.Series([], dtype="int64"),
                                 "grp": pd.Series([], dtype=schema_group),
                                 "other": pd.Series([], dtype=schema_group),
                                 "dist_sum": pd.Series([], dtype="float64"),
                                 "cnt": pd.Series([], dtype="int64")})
        ref = ref.sort_values("rgrp", kind="stable")
        r = np.stack(ref["rx"].to_numpy()).astype(np.float64)
        groups, starts, counts = np.unique(ref["rgrp"].to_numpy(), return_index=True,
                                           return_counts=True)
        q = np.stack(query["x"].to_numpy()).astype(np.float64)
        sums = np.empty((len(q), len(groups)))
        for lo in range(0, len(q), _CHUNK):
            diff = q[lo:lo + _CHUNK, None, :] - r[None, :, :]
            dist = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
            sums[lo:lo + _CHUNK] = np.add.reduceat(dist, starts, axis=1)
        n_q, n_g = sums.shape
        return pd.DataFrame({
            "pid": np.repeat(query["pid"].to_numpy(), n_g),
            "grp": np.repeat(query["grp"].to_numpy(), n_g),
            "other": np.tile(groups, n_q),
            "dist_sum": sums.reshape(-1),
            "cnt": np.tile(counts, n_q).astype(np.int64),
        })
    return run


def euclidean_silhouette_points(points: DataFrame, id_col: str, group_col: str,
                                features: list[str], block_size: int = BLOCK_SIZE) -> DataFrame:
    """Per point: id, group and its Euclidean silhouette score."""
    group_type = dict(points.dtypes)[group_col]
    pandas_type = "int64" if group_type in ("int", "bigint") else "object"
    n = points.count()
    blocks = max(1, math.ceil(n / block_size))
    sizes = points.groupBy(F.col(group_col).alias("grp")).agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("grp").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
    place = F.col("offset") + F.pmod(F.xxhash64("pid"), F.col("size"))
    pts = points.select(
        F.col(id_col).cast("long").alias("pid"), F.col(group_col).alias("grp"),
        F.array(*[F.col(c).cast("double") for c in features]).alias("x")).join(offsets, "grp").select(
        "pid", "grp", "x", F.floor(place / block_size).cast("long").alias("blk"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
    queries = pts.select(F.col("blk").alias("qblk"), every_block.alias("rblk"),
                         "pid", "grp", "x")
    refs = pts.select(every_block.alias("qblk"), F.col("blk").alias("rblk"),
                      F.col("grp").alias("rgrp"), F.col("x").alias("rx"))
    schema = f"pid long, grp {group_type}, other {group_type}, dist_sum double, cnt long"
    partial = (queries.groupBy("qblk", "rblk")
               .cogroup(refs.groupBy("qblk", "rblk"))
               .applyInPandas(_block_sums(pandas_type), schema))
    per_group = (partial.groupBy("pid", "grp", "other")
                 .agg(F.sum("dist_sum").alias("dist_sum"), F.sum("cnt").alias("cnt")))
    per_point = (per_group.groupBy("pid", "grp")
                 .agg(F.sum(F.when(F.col("other") == F.col("grp"), F.col("dist_sum")))
                      .alias("own_sum"),
                      F.sum(F.when(F.col("other") == F.col("grp"), F.col("cnt")))
                      .alias("own_cnt"),
                      F.min(F.when(F.col("other") != F.col("grp"),
                                   F.col("dist_sum") / F.col("cnt"))).alias("b")))
    a = F.col("own_sum") / (F.col("own_cnt") - 1)
    return per_point.select(F.col("pid").alias(id_col), F.col("grp").alias(group_col),
                            _score(a, F.col("b"), F.col("own_cnt")).alias("score"))


def squared_silhouette_points(points: DataFrame, id_col: str, group_col: str,
                              features: list[str]) -> DataFrame:
    """Per point: id, group and its squared-Euclidean silhouette score, in
    linear time from per-group sums."""
    norm2 = sum((F.col(c).cast("double") * F.col(c).cast("double") for c in features),
                F.lit(0.0))
    stats = (points.groupBy(group_col)
             .agg(F.count(F.lit(1)).alias("n"), F.sum(norm2).alias("q"),
                  *[F.sum(F.col(c).cast("double")).alias(f"s{i}")
                    for i, c in enumerate(features)]))
    table = stats.select(F.collect_list(F.struct(
        F.col(group_col).alias("g"), "n", "q",
        *[F.col(f"s{i}") for i in range(len(features))]))).scalar()

    def total(s):
        dot = sum((s[f"s{i}"] * F.col(c).cast("double") for i, c in enumerate(features)),
                  F.lit(0.0))
        return s["n"] * norm2 - 2 * dot + s["q"]

    # The group table becomes a column first: higher-order functions may not
    # contain a subquery themselves.
    with_table = points.withColumn("_groups", table)
    groups = F.col("_groups")
    own = F.filter(groups, lambda s: s["g"] == F.col(group_col))[0]
    others = F.filter(groups, lambda s: s["g"] != F.col(group_col))
    a = total(own) / (own["n"] - 1)
    b = F.array_min(F.transform(others, lambda s: total(s) / s["n"]))
    return with_table.select(id_col, group_col, _score(a, b, own["n"]).alias("score"))


def mean_silhouette(scores: DataFrame) -> DataFrame:
    """One row: the mean score over all points."""
    return scores.agg(F.avg("score").alias("silhouette"))


def group_silhouettes(scores: DataFrame, group_col: str) -> DataFrame:
    """Per group: its point count and mean score."""
    return (scores.groupBy(group_col)
            .agg(F.count(F.lit(1)).alias("products"), F.avg("score").alias("silhouette")))
