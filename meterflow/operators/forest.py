"""Isolation forest per series (Liu, Ting and Zhou, ICDM 2008).

MLlib has no isolation forest, so the model is built here, in three Spark steps:

1. **Collapse.** Readings become distinct feature points with a weight (repeats have equal
   features and equal scores), so a meter that repeats its hours shrinks before the shuffle.
2. **Fit.** One grouped pandas call per series grows 100 trees, each on ``min(256, n)``
   readings drawn without replacement from the whole series, split by random feature at a
   uniform point, to depth ``ceil(log2(m))``. Trees are grown level by level with NumPy
   across all trees at once.
3. **Score.** Each point gets its mean path length over the series' trees, and the 10th
   percentile of the weighted scores sets the cut-off, so about a tenth of each series is
   flagged.

Draws depend only on the series name and its points in order of their values, so results
do not depend on partitioning or input order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow import DEFAULT_KEYS
from meterflow.functions.series import dealt_by_series, join_on
from meterflow.operators.readings import FOREST_MIN_READINGS

# The grouped pandas functions below run on executors; shipping this module's
# code with them means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_TREES = 100
MAX_SAMPLES = 256
CONTAMINATION = 0.1
SEED = 42
EULER_GAMMA = 0.5772156649015329
_AT_ONCE = 8192
"""Paths followed at a time, few enough to stay in the processor's cache."""
FEATURE_COLUMNS = ("volume_z", "hour_z", "weekday_z")
_RAW = ["volume_m3", "hour", "day_of_week"]
_SCORED = [
    T.StructField("volume_m3", T.DoubleType()), T.StructField("hour", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()), T.StructField("anomaly_score", T.DoubleType()),
]
NODES_A_ROW = 1024
"""Nodes in one row of a stored model. Parquet readers take thousands of rows at once, so rows must stay small."""
_MODEL = {
    "part": T.IntegerType(), "feature": T.ArrayType(T.ByteType()), "threshold": T.ArrayType(T.FloatType()), "leaf_path": T.ArrayType(T.DoubleType()),
    "trees": T.IntegerType(), "mean": T.ArrayType(T.DoubleType()), "std": T.ArrayType(T.DoubleType()), "cut": T.DoubleType(), "sample_size": T.IntegerType(),
}


def average_path_length(n: np.ndarray) -> np.ndarray:
    """Expected path length of an unsuccessful search in a binary tree of ``n`` points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    nb = n[big]
    out[big] = 2.0 * (np.log(nb - 1.0) + EULER_GAMMA) - 2.0 * (nb - 1.0) / nb
    return out


def series_seed(seed: int, name: object) -> int:
    return (seed * 1_000_003 + zlib.crc32(repr(name).encode("utf-8"))) % (2**32)


def grow_forest(
    x: np.ndarray,
    rng: np.random.Generator,
    n_trees: int = N_TREES,
    max_samples: int = MAX_SAMPLES,
    weight: np.ndarray | None = None,
):
    """Grow ``n_trees`` isolation trees on the rows of ``x``; returns flat node arrays.

    ``weight`` says how many readings each row stands for (one by default); every tree draws its
    sample from all of these readings.

    Arrays: ``feature`` (-1 for a leaf), ``threshold``, ``left`` (the right child follows it),
    ``leaf_path`` (depth plus ``c(size)`` for leaves) and ``roots``.
    """
    last = np.cumsum(np.ones(x.shape[0], np.int64) if weight is None else weight.astype(np.int64))
    n = int(last[-1])
    m = min(max_samples, n)
    max_depth = int(math.ceil(math.log2(max(m, 2))))
    drawn = np.concatenate([rng.choice(n, size=m, replace=False) for _ in range(n_trees)])
    # the entries of a node that may still be split stay side by side, nodes in order of their numbers
    entries = np.ascontiguousarray(x[np.searchsorted(last, drawn, side="right")].T)
    counts = np.full(n_trees, m)
    levels = []
    made = n_trees
    for level in range(max_depth + 1):
        feature, threshold, left = np.full(counts.size, -1, np.int32), np.zeros(counts.size, np.float32), np.full(counts.size, -1, np.int32)
        levels.append((feature, threshold, left, level + average_path_length(counts)))
        open_ = np.flatnonzero(counts > 1)
        if level == max_depth or not open_.size:
            break
        sizes = counts[open_]
        starts = np.cumsum(sizes) - sizes
        lo = np.stack([np.minimum.reduceat(c, starts) for c in entries], axis=1)
        hi = np.stack([np.maximum.reduceat(c, starts) for c in entries], axis=1)
        varied = hi > lo
        draws = rng.random((open_.size, 2))
        n_varied = varied.sum(axis=1)
        can_split = n_varied > 0
        if not can_split.any():
            break
        pick = np.minimum((draws[:, 0] * np.maximum(n_varied, 1)).astype(np.int64), np.maximum(n_varied - 1, 0))
        chosen = np.argmax((np.cumsum(varied, axis=1) - 1 == pick[:, None]) & varied, axis=1)
        row = np.arange(open_.size)
        # thresholds are used just as they are stored, in single precision
        cut = (lo[row, chosen] + draws[:, 1] * (hi[row, chosen] - lo[row, chosen])).astype(np.float32)
        moving = np.flatnonzero(np.repeat(can_split, sizes))
        open_, sizes, chosen, cut = open_[can_split], sizes[can_split], chosen[can_split], cut[can_split]
        feature[open_], threshold[open_], left[open_] = chosen, cut, made + 2 * np.arange(open_.size)
        value = entries.reshape(-1).take(np.repeat(chosen * entries.shape[1], sizes) + moving)
        child = np.repeat(2 * np.arange(open_.size), sizes) + (value > np.repeat(cut, sizes))
        counts = np.bincount(child, minlength=2 * open_.size)
        # NumPy sorts short integers in linear time
        order = np.argsort(child.astype(np.uint16) if counts.size <= 65536 else child, kind="stable")
        entries = entries.take(moving[order[np.repeat(counts > 1, counts)]], axis=1)
        made += counts.size
    feature, threshold, left, path = (np.concatenate(part) for part in zip(*levels))
    return {
        "feature": feature,
        "threshold": threshold,
        "left": left,
        "leaf_path": np.where(feature < 0, path, 0.0),
        "roots": np.arange(n_trees, dtype=np.int32),
        "sample_size": m,
    }


def mean_path_length(forest: dict, points: np.ndarray) -> np.ndarray:
    """Mean over trees of each point's path length (leaf depth plus ``c(leaf size)``)."""
    n = len(points)
    inner = forest["feature"] >= 0
    # a leaf leads to itself, so that all paths can be followed for the same number of steps
    left = np.where(inner, forest["left"], np.arange(inner.size))
    threshold = np.where(inner, forest["threshold"], np.inf)
    column = np.where(inner, forest["feature"], 0) * n
    values, place = np.ascontiguousarray(points.T).reshape(-1), np.arange(n)
    paths = np.empty((n, len(forest["roots"])))
    some = max(1, _AT_ONCE // max(n, 1))
    for first in range(0, paths.shape[1], some):
        node = np.repeat(forest["roots"][first : first + some, None].astype(np.int64), n, axis=1)
        while True:
            after = left.take(node) + (values.take(column.take(node) + place) > threshold.take(node))
            if np.array_equal(after, node):
                break
            node = after
        paths[:, first : first + some] = forest["leaf_path"].take(node).T
    # one row per point: NumPy then adds its trees up in the same order, however many points there are
    return paths.mean(axis=1)


def weighted_standardize(values: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted mean and population std per column (std 0 becomes 1, so such a column scales to 0)."""
    n = weight.sum()
    mean = (weight[:, None] * values).sum(axis=0) / n
    std = np.sqrt((weight[:, None] * (values - mean) ** 2).sum(axis=0) / n)
    return mean, np.where(std > 0, std, np.inf)


def weighted_quantile(values: np.ndarray, weight: np.ndarray, q: float) -> float:
    """Linearly interpolated quantile of ``values`` repeated ``weight`` times, at position (n - 1) * q."""
    order = np.argsort(values, kind="stable")
    v, cw = values[order], np.cumsum(weight[order])
    pos = q * (cw[-1] - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    at = lambda k: v[np.searchsorted(cw, k + 1, side="left")]
    return float(at(lo) + (at(hi) - at(lo)) * (pos - lo))


def fit_model(
    values: np.ndarray, weight: np.ndarray, rng: np.random.Generator, n_trees: int, max_samples: int, contamination: float
) -> tuple[dict, np.ndarray]:
    """A forest with its scaling and the score below which ``contamination`` of the readings lie; and the scores of ``values``."""
    mean, std = weighted_standardize(values, weight)
    forest = grow_forest((values - mean) / std, rng, n_trees, max_samples, weight)
    model = {**forest, "mean": mean, "std": std, "cut": 0.0}
    scores = model_scores(model, values)
    cut = weighted_quantile(scores, weight, contamination)
    return {**model, "cut": cut}, scores - cut


def model_scores(model: dict, values: np.ndarray) -> np.ndarray:
    """How far each row lies above the model's cut-off; anomalies are below 0."""
    depth = mean_path_length(model, (values - model["mean"]) / model["std"])
    c = average_path_length(np.asarray([model["sample_size"]]))[0]
    return (-np.power(2.0, -depth / c) if c > 0 else np.full(len(values), -0.5)) - model["cut"]


def _model_rows(model: dict) -> pd.DataFrame:
    """A model as rows of ``NODES_A_ROW`` nodes, without what ``_model_of`` can derive."""
    rows = []
    for part, first in enumerate(range(0, model["feature"].size, NODES_A_ROW)):
        feature, threshold, path = (model[name][first : first + NODES_A_ROW] for name in ("feature", "threshold", "leaf_path"))
        shared = {name: model[name] for name in ("mean", "std", "cut", "sample_size")}
        nodes = {"feature": feature.astype(np.int8), "threshold": threshold[feature >= 0], "leaf_path": path[feature < 0]}
        rows.append({"part": part, **nodes, "trees": model["roots"].size, **shared})
    return pd.DataFrame(rows)


def _model_of(rows: pd.DataFrame) -> dict:
    """The model that ``_model_rows`` made the rows of. Children are numbered in the order of their parents."""
    rows = rows.sort_values("part")
    feature, inner_cuts, leaves = (np.concatenate([np.asarray(x) for x in rows[name]]) for name in ("feature", "threshold", "leaf_path"))
    feature = feature.astype(np.int64)
    inner, roots = feature >= 0, np.arange(rows["trees"].iloc[0])
    threshold, left, path = np.zeros(feature.size, np.float32), np.full(feature.size, -1), np.zeros(feature.size)
    threshold[inner], left[inner], path[~inner] = inner_cuts, roots.size + 2 * np.arange(inner.sum()), leaves
    shared = rows.iloc[0][["mean", "std", "cut", "sample_size"]].to_dict()
    return {"feature": feature, "threshold": threshold, "left": left, "leaf_path": path, "roots": roots, **shared}


def _weighted_points(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    return dealt_by_series(readings.groupBy(*keys, *_RAW).agg(F.count(F.lit(1)).alias("__w")), keys)


def _key_fields(readings: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [f for f in readings.schema.fields if f.name in keys]


def _fit_points(pts: pd.DataFrame, keys: Sequence[str], seed: int, *settings) -> tuple[dict, np.ndarray]:
    """The model of one series' weighted points, which must be in order of their values, and their scores."""
    rng = np.random.default_rng(series_seed(seed, tuple(pts.iloc[0][k] for k in keys)))
    return fit_model(pts[_RAW].to_numpy(dtype=float), pts["__w"].to_numpy(dtype=float), rng, *settings)


def isolation_scores(
    readings: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    n_trees: int = N_TREES,
    max_samples: int = MAX_SAMPLES,
    contamination: float = CONTAMINATION,
    seed: int = SEED,
) -> DataFrame:
    """Readings of series with 10+ readings plus ``anomaly_score`` and ``is_anomaly``.

    Spark collapses the readings to weighted distinct points; one grouped pandas
    call per series then standardises, fits, scores the points and sets the
    10th-percentile cut-off. Scores are joined back to the readings.
    """
    keys = list(keys)
    schema = T.StructType(_key_fields(readings, keys) + _SCORED)

    def fit_and_score(pts: pd.DataFrame) -> pd.DataFrame:
        if pts["__w"].sum() < FOREST_MIN_READINGS:
            return pd.DataFrame({f.name: pd.Series(dtype=object) for f in schema.fields})
        pts = pts.sort_values(_RAW)
        _, scores = _fit_points(pts, keys, seed, n_trees, max_samples, contamination)
        return pts[[*keys, *_RAW]].assign(anomaly_score=scores)

    scored = _weighted_points(readings, keys).groupBy(*keys).applyInPandas(fit_and_score, schema)
    out = join_on(readings, scored, [*keys, *_RAW])
    return out.withColumn("is_anomaly", F.col("anomaly_score") < 0)


def fit_models(
    readings: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    n_trees: int = N_TREES,
    max_samples: int = MAX_SAMPLES,
    contamination: float = CONTAMINATION,
    seed: int = SEED,
) -> DataFrame:
    """The model of each series with 10+ readings, in several rows, to be stored and used by ``score_with_models``."""
    keys = list(keys)
    schema = T.StructType(_key_fields(readings, keys) + [T.StructField(n, t) for n, t in _MODEL.items()])

    def fit(pts: pd.DataFrame) -> pd.DataFrame:
        if pts["__w"].sum() < FOREST_MIN_READINGS:
            return pd.DataFrame({f.name: pd.Series(dtype=object) for f in schema.fields})
        model, _ = _fit_points(pts.sort_values(_RAW), keys, seed, n_trees, max_samples, contamination)
        return _model_rows(model).assign(**{k: pts[k].iloc[0] for k in keys})[[f.name for f in schema.fields]]

    return _weighted_points(readings, keys).groupBy(*keys).applyInPandas(fit, schema)


def score_with_models(readings: DataFrame, models: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The readings of series that have a model, with ``anomaly_score`` and ``is_anomaly`` by that model."""
    keys = list(keys)
    schema = T.StructType(_key_fields(readings, keys) + _SCORED)

    def score(pts: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if pts.empty or model.empty:
            return pd.DataFrame({f.name: pd.Series(dtype=object) for f in schema.fields})
        return pts.assign(anomaly_score=model_scores(_model_of(model), pts[_RAW].to_numpy(dtype=float)))

    points = readings.select(*keys, *_RAW).distinct()
    scored = points.groupBy(*keys).cogroup(models.groupBy(*keys)).applyInPandas(score, schema)
    return join_on(readings, scored, [*keys, *_RAW]).withColumn("is_anomaly", F.col("anomaly_score") < 0)


def anomaly_summary(scores: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per eligible series: anomaly count and share, mean score and largest anomalous volume."""
    return scores.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("is_anomaly").alias("anomalies"),
        (100.0 * F.count_if("is_anomaly") / F.count(F.lit(1))).alias("anomaly_pct"),
        F.avg(F.when(F.col("is_anomaly"), F.col("anomaly_score"))).alias("mean_anomaly_score"),
        F.max(F.when(F.col("is_anomaly"), F.col("volume_m3"))).alias("max_anomaly_volume"),
    )
