"""Gradient-boosted purchase model, cross-validated so that nobody is scored by a model fitted on them.

Members are dealt to folds by a hash of their id. One model a fold is fitted on
all other folds. The models grow side by side: a pass over the members adds up
the split statistics of one tree level for all of them, so a tree of depth 3
costs three passes, however many folds there are. Members stay in executor
memory as one byte a trait, with their score under each model so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from operator import add

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.config import FOREST_SEED
from shelfscope.ml.propensity import MODEL_FEATURES, spread_by_member
from shelfscope.plans.workspace import shared_root

FOLDS, TREES, DEPTH, RATE = 5, 100, 3, 0.1
#: The first tree explains the labels 1 and -1, which are half the gradient at score 0.
FIRST_WEIGHT = 0.5

#: Members for each task. Boosting runs hundreds of passes, so small tables should not be spread thin.
TASK_ROWS = 10_000
#: Trees after which the members' scores are written, so that a lost executor costs few passes.
CHECKPOINT_TREES = 25
#: Each fold offers this many parts of all values and of those other than 0 to split at. Five folds fill a byte.
PARTS = 25


def with_fold(members: DataFrame, folds: int = FOLDS, seed: int = FOREST_SEED) -> DataFrame:
    """Adds fold, 0 to `folds` - 1, by a hash of (seed, user_id)."""
    return members.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.lit(folds)).cast("int"))


def candidate_cuts(rows: DataFrame, folds: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each trait the values to split at, ascending, and which of them each fold's model may use.

    They are quantiles of each fold. A model uses those of the other folds, so nothing of its own fold reaches it.
    """
    parts = max(2, PARTS * FOLDS // max(folds, FOLDS))
    shares = [k / parts for k in range(1, parts)]
    found = rows.groupBy("fold").agg(*[
        F.array_distinct(F.concat(*[F.coalesce(F.percentile_approx(values, shares, 1000), F.array().cast("array<double>"))
                                    for values in (F.col(c), F.nullif(F.col(c), F.lit(0.0)))])).alias(c)
        for c in MODEL_FEATURES]).collect()
    cuts = []
    for trait in MODEL_FEATURES:
        values = np.unique([v for r in found for v in r[trait]])
        of_fold = np.zeros((folds, len(values)), bool)
        for r in found:
            of_fold[r.fold] = np.isin(values, r[trait])
        cuts.append((values, np.array([np.delete(of_fold, fold, axis=0).any(axis=0) for fold in range(folds)])))
    return cuts


def _codes(frame: pd.DataFrame, cuts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """(trait, member): how many of the trait's cuts lie below the member's value."""
    return np.array([np.searchsorted(values, frame[trait].to_numpy(float)) for trait, (values, _) in zip(MODEL_FEATURES, cuts)],
                    np.uint8)


def _packed(frames: Iterator[pd.DataFrame], cuts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        if len(frame):
            yield pd.DataFrame({"fold": [frame["fold"].to_numpy(np.uint8).tobytes()],
                                "side": [(2 * frame["buy_or_not"].to_numpy(np.int8) - 1).tobytes()],
                                "codes": [_codes(frame, cuts).tobytes()]})


def _unpacked(row, folds: int) -> tuple[np.ndarray, ...]:
    """(fold, side, codes, scores) of some members; side is 1 for buyers and -1 for others."""
    fold = np.frombuffer(row.fold, np.uint8)
    return (fold, np.frombuffer(row.side, np.int8), np.frombuffer(row.codes, np.uint8).reshape(-1, len(fold)),
            np.zeros((folds, len(fold))))


class Trees:
    """One tree for each model: the trait and cut of every node, level by level, and the value of every leaf."""

    def __init__(self, folds: int):
        self.traits, self.cuts = np.zeros((folds, 2**DEPTH - 1), int), np.zeros((folds, 2**DEPTH - 1), int)
        self.leaves = np.zeros((folds, 2**DEPTH))

    def places(self, model: int, codes: np.ndarray, depth: int = DEPTH) -> np.ndarray:
        """Each member's node on the level `depth`."""
        place, members = np.zeros(codes.shape[1], int), np.arange(codes.shape[1])
        for level in range(depth):
            node = place + 2**level - 1
            place = 2 * place + (codes[self.traits[model][node], members] > self.cuts[model][node])
        return place

    def grow(self, level: int, statistics: np.ndarray, cuts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Split every node of a level where that lowers the variance of what is left to explain the most."""
        nodes = slice(2**level - 1, 2**(level + 1) - 1)
        members, sums = whole = statistics[..., :len(cuts[0][0]) + 1].sum(axis=-1)
        best, left = np.zeros(members.shape), whole.copy()
        self.cuts[:, nodes] = 255  # without a split, all go left
        start = 0
        for trait, (values, usable) in enumerate(cuts):
            n, s = below = statistics[..., start:start + len(values)].cumsum(axis=-1)
            start += len(values) + 1
            if not len(values):
                continue
            others, rest = members[..., None] - n, sums[..., None] - s
            gain = s**2 / np.maximum(n, 1) + rest**2 / np.maximum(others, 1) - (sums**2 / np.maximum(members, 1))[..., None]
            gain[~(usable[:, None] & (n > 0) & (others > 0))] = 0
            cut = gain.argmax(axis=-1)[..., None]
            top = np.take_along_axis(gain, cut, -1)[..., 0]
            better = top > best
            best[better] = top[better]
            self.traits[:, nodes][better], self.cuts[:, nodes][better] = trait, cut[..., 0][better]
            left[:, better] = np.take_along_axis(below, cut[None], -1)[..., 0][:, better]
        if level == DEPTH - 1:
            n, s = np.stack([left, whole - left], axis=-1)
            self.leaves = (s / np.maximum(n, 1)).reshape(self.leaves.shape)


def _statistics(chunk: tuple[np.ndarray, ...], trees: Trees, level: int, widths: list[int]) -> np.ndarray:
    """(members, sum of what is left to explain) for each model, node of the level and code of each trait."""
    fold, side, codes, scores = chunk
    nodes = 2**level
    out = np.empty((2, len(scores), nodes, sum(widths)))
    for model, score in enumerate(scores):
        left = 4 * side / (1 + np.exp(2 * side * score))
        place = np.where(fold == model, nodes, trees.places(model, codes, level)) * 256  # own members go to a node of no tree
        start = 0
        for code, width in zip(codes, widths):
            key = place + code
            for sums, weights in zip(out, (None, left)):
                sums[model, :, start:start + width] = np.bincount(key, weights, 256 * (nodes + 1)).reshape(-1, 256)[:nodes, :width]
            start += width
    return out


def _with_trees(chunk: tuple[np.ndarray, ...], trees: Trees, weight: float) -> tuple[np.ndarray, ...]:
    fold, side, codes, scores = chunk
    return fold, side, codes, scores + [weight * leaves[trees.places(model, codes)] for model, leaves in enumerate(trees.leaves)]


def boosted(rows: DataFrame, cuts: list[tuple[np.ndarray, np.ndarray]], folds: int, trees: int) -> list[tuple[float, Trees]]:
    """Fit `trees` trees for each fold on the members of all others, by the gradient of the logistic loss."""
    shared_root(rows.sparkSession)
    widths = [len(values) + 1 for values, _ in cuts]
    state = (rows.mapInPandas(partial(_packed, cuts=cuts), "fold binary, side binary, codes binary").rdd
             .map(partial(_unpacked, folds=folds)).persist(StorageLevel.MEMORY_AND_DISK))
    grown = []
    for tree in range(trees):
        new, before = Trees(folds), None
        if grown:
            before, state = state, state.map(partial(_with_trees, trees=grown[-1][1], weight=grown[-1][0]))
            state.persist(StorageLevel.MEMORY_AND_DISK)
            if tree % CHECKPOINT_TREES == 0:
                state.checkpoint()
        for level in range(DEPTH):
            new.grow(level, state.map(partial(_statistics, trees=new, level=level, widths=widths)).reduce(add), cuts)
            if before is not None:
                before.unpersist()
        grown.append((RATE if grown else FIRST_WEIGHT, new))
    state.unpersist()
    return grown


def _scored(frames: Iterator[pd.DataFrame], cuts: list[tuple[np.ndarray, np.ndarray]], grown: list[tuple[float, Trees]],
            only: dict[int, float]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        codes, fold, p = _codes(frame, cuts), frame["fold"].to_numpy(), np.zeros(len(frame))
        for model in np.unique(fold):
            own = fold == model
            score = sum(weight * trees.leaves[model][trees.places(model, codes[:, own])] for weight, trees in grown)
            p[own] = only[model] if model in only else 1 / (1 + np.exp(-2 * score))
        yield frame[["user_id", "fold", "buy_or_not"]].assign(probability=p, prediction=(p > 0.5).astype(np.int32))


def cross_validated(inputs: DataFrame, folds: int = FOLDS, trees: int = TREES, seed: int = FOREST_SEED) -> DataFrame:
    """(user_id, fold, buy_or_not, probability, prediction) of every member.

    `inputs` has user_id, the model's 49 inputs and buy_or_not. If the other
    folds hold one label only, that label is predicted, with certainty; if they
    hold nobody, 0 with probability 0.
    """
    rows = with_fold(inputs, folds, seed).select("user_id", "fold", "buy_or_not", *[F.col(c).cast("double") for c in MODEL_FEATURES])
    labels = {(r.fold, r.buy_or_not) for r in rows.select("fold", "buy_or_not").distinct().collect()}
    others = {fold: {label for other, label in labels if other != fold} for fold in range(folds)}
    only = {fold: float(max(found, default=0)) for fold, found in others.items() if len(found) < 2}
    cuts = candidate_cuts(rows, folds)
    grown = boosted(spread_by_member(rows, TASK_ROWS), cuts, folds, trees) if len(only) < folds else []
    return rows.mapInPandas(partial(_scored, cuts=cuts, grown=grown, only=only),
                            rows.select("user_id", "fold", "buy_or_not", F.lit(0.0).alias("probability"), F.lit(0).alias("prediction")).schema)


def fold_metrics(scored: DataFrame) -> DataFrame:
    """(fold, members, accuracy, precision, recall, f1); a measure with nothing to measure is null."""
    hit = (F.col("buy_or_not") == 1) & (F.col("prediction") == 1)
    hits, predicted, bought = F.count_if(hit), F.sum("prediction"), F.sum("buy_or_not")
    return scored.groupBy("fold").agg(
        F.count("*").alias("members"), F.avg((F.col("prediction") == F.col("buy_or_not")).cast("double")).alias("accuracy"),
        F.try_divide(hits, predicted).alias("precision"), F.try_divide(hits, bought).alias("recall"),
        F.try_divide(2 * hits, predicted + bought).alias("f1"))
