"""Linear model training as a short series of distributed aggregates.

Each gradient step is one `agg` over the persisted training frame: the current
weights enter as literals, every row contributes r * x_j, and only d numbers
come back to the driver. Mini-batches select rows with a hash of the row key,
so a step's batch does not depend on partitioning. Cross-validation trains all
folds in the same passes: fold i's gradient sums only rows with fold != i.

Full-batch least-squares steps need no pass of their own: all of them follow from
the sums of x x' and y x, which one pass adds up for each fold.

Exact fits (ridge optimum, penalised logistic optimum) use the same pattern:
one pass returns a Gram matrix or a Newton system of size (d+1)^2, solved on
the driver with numpy.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscore.functions.hashing import unit_hash

MODEL_TYPES = ("linear-regression", "ridge-regression", "logistic-regression", "svm")
CLASSIFIERS = ("logistic-regression", "svm")

# Default step size, iterations and mini-batch fraction of the SGD trainers.
DEFAULT_PARAMS = {"numIterations": 3, "stepSize": 1.0, "minBatchFraction": 1.0}
# Default L2 penalty of the penalised trainers.
DEFAULT_REG = 0.01

# Models of more features are trained a step at a time, since their products are too many
# sums for one aggregate.
PRODUCT_FEATURES = 30

# An exact fit is refused if its last step still changed the weights by more than this share.
LARGEST_LAST_STEP = 1e-6


class NonFiniteWeights(ArithmeticError):
    """Training diverged: a weight became NaN or infinite."""


class NotConverged(ArithmeticError):
    """An exact fit was still moving when its iterations ended."""


@dataclass(frozen=True)
class TrainParams:
    model_type: str
    iterations: int = 3
    step: float = 1.0
    batch_fraction: float = 1.0
    reg: float = 0.0

    @staticmethod
    def for_type(model_type: str, params: dict[str, float] | None = None) -> "TrainParams":
        """Parameters of `model_type`, rejecting names the algorithm does not take."""
        if model_type not in MODEL_TYPES:
            raise ValueError(f"unknown model type {model_type!r}")
        allowed = {"numIterations", "stepSize", "minBatchFraction"}
        if model_type in ("ridge-regression", "svm"):
            allowed.add("regParam")
        params = dict(params or {})
        unknown = sorted(set(params) - allowed)
        if unknown:
            raise ValueError(f"{model_type} takes no parameter {unknown}")
        reg = DEFAULT_REG if model_type in ("ridge-regression", "svm") else 0.0
        return TrainParams(
            model_type=model_type,
            iterations=int(params.get("numIterations", DEFAULT_PARAMS["numIterations"])),
            step=float(params.get("stepSize", DEFAULT_PARAMS["stepSize"])),
            batch_fraction=float(params.get("minBatchFraction",
                                            DEFAULT_PARAMS["minBatchFraction"])),
            reg=float(params.get("regParam", reg)),
        )


def dot(weights: Sequence[float], features: Column, intercept: float = 0.0) -> Column:
    """w . x (+ b) unrolled over the array positions so it stays in generated code."""
    acc = F.lit(float(intercept))
    for j, w in enumerate(weights):
        acc = acc + F.lit(float(w)) * features[j]
    return acc


def residual(model_type: str, margin: Column, label: Column) -> Column:
    """d loss / d margin of one row for `model_type`."""
    if model_type in ("linear-regression", "ridge-regression"):
        return margin - label
    if model_type == "logistic-regression":
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)) - label
    if model_type == "svm":
        s = F.lit(2.0) * label - F.lit(1.0)
        return F.when(s * margin < F.lit(1.0), -s).otherwise(F.lit(0.0))
    raise ValueError(f"unknown model type {model_type!r}")


@dataclass(frozen=True)
class Products:
    """Row count and sums of x x', y x and y y over some rows."""
    n: int
    xx: np.ndarray
    xy: np.ndarray
    yy: float


def sum_products(df: DataFrame, n_features: int, fold: Column) -> dict[int, Products]:
    """The products of `features` and `label`, for each fold that has rows, in one pass."""
    x, y = F.col("features"), F.col("label")
    pairs = [(i, j) for i in range(n_features) for j in range(i, n_features)]
    rows = df.groupBy(fold.alias("fold")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(y * y).alias("yy"),
        *[F.sum(y * x[j]).alias(f"y{j}") for j in range(n_features)],
        *[F.sum(x[i] * x[j]).alias(f"x{i}_{j}") for i, j in pairs]).collect()
    out = {}
    for r in rows:
        xx = np.zeros((n_features, n_features))
        for i, j in pairs:
            xx[i, j] = xx[j, i] = r[f"x{i}_{j}"]
        xy = np.array([r[f"y{j}"] for j in range(n_features)])
        out[r["fold"]] = Products(r["n"], xx, xy, r["yy"])
    return out


def add_products(parts: Iterable[Products]) -> Products:
    parts = list(parts)
    return Products(sum(p.n for p in parts), sum(p.xx for p in parts), sum(p.xy for p in parts),
                    sum(p.yy for p in parts))


def descend(data: Products, params: TrainParams) -> list[float]:
    """The weights after all full-batch steps of a linear or ridge regression."""
    w = np.zeros(len(data.xy))
    for t in range(1, params.iterations + 1):
        eta = params.step / math.sqrt(t)
        w = w * (1.0 - eta * params.reg) - eta * (data.xx @ w - data.xy) / data.n
        _check(w)
    return [float(v) for v in w]


def cross_validated_error(folds: dict[int, Products], params: TrainParams) -> float:
    """Mean over the folds of the mean squared error of a model trained on the other folds.

    Infinite if a training diverges.
    """
    errors = []
    for fold, test in folds.items():
        others = [p for i, p in folds.items() if i != fold]
        try:
            w = np.array(descend(add_products(others), params) if others else [0.0] * len(test.xy))
        except NonFiniteWeights:
            return math.inf
        errors.append((w @ test.xx @ w - 2.0 * w @ test.xy + test.yy) / test.n)
    return float(np.mean(errors))


def _from_products(n_features: int, params: TrainParams) -> bool:
    return (params.model_type not in CLASSIFIERS and params.batch_fraction >= 1.0
            and n_features <= PRODUCT_FEATURES)


def _check(weights: Sequence[float]) -> None:
    if not all(math.isfinite(w) for w in weights):
        raise NonFiniteWeights(f"non-finite weights {list(weights)}")


def train_sgd(df: DataFrame, n_features: int, params: TrainParams,
              key: Column | None = None, persist: bool = True) -> list[float]:
    """Fixed-step (sub)gradient descent from w = 0, no intercept.

    For t = 1..iterations: eta = step / sqrt(t); the batch is every row, or the
    rows with u(42 + t, key) < fraction; w <- w (1 - eta reg) - eta mean(r x).
    An empty batch leaves w unchanged. `df` holds `label` and `features`.
    """
    if _from_products(n_features, params):
        found = sum_products(df, n_features, F.lit(0))
        return descend(found[0], params) if found else [0.0] * n_features
    data = df.select("label", "features", *([key.alias("__key")] if key is not None else []))
    if persist:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        w = [0.0] * n_features
        x = F.col("features")
        for t in range(1, params.iterations + 1):
            batch = data
            if params.batch_fraction < 1.0:
                if key is None:
                    raise ValueError("mini-batches need a row key")
                batch = data.where(unit_hash(42 + t, F.col("__key"))
                                   < F.lit(params.batch_fraction))
            r = residual(params.model_type, dot(w, x), F.col("label"))
            stepped = batch.withColumn("__r", r)
            row = stepped.agg(F.count(F.lit(1)).alias("n"),
                              *[F.sum(F.col("__r") * x[j]).alias(f"g{j}")
                                for j in range(n_features)]).collect()[0]
            n = row["n"]
            if n == 0:
                continue
            eta = params.step / math.sqrt(t)
            w = [w[j] * (1.0 - eta * params.reg) - eta * (row[f"g{j}"] / n)
                 for j in range(n_features)]
            _check(w)
        return w
    finally:
        if persist:
            data.unpersist()


def train_sgd_folds(df: DataFrame, n_features: int, params: TrainParams,
                    folds: int, fold_col: str = "fold",
                    key: Column | None = None) -> list[list[float]]:
    """Train one model per fold i on the rows with fold != i, all folds per pass.

    Each step is one aggregate with folds * n_features conditional sums, so the
    number of passes over the data does not grow with the number of folds.
    Mini-batches (fraction < 1) restrict step t to rows with u(42 + t, key) < fraction.
    """
    if params.batch_fraction < 1.0 and key is None:
        raise ValueError("mini-batches need a row key")
    if _from_products(n_features, params):
        found = sum_products(df, n_features, F.col(fold_col))
        others = [[p for f, p in found.items() if f != i] for i in range(folds)]
        return [descend(add_products(o), params) if o else [0.0] * n_features for o in others]
    extra = [key.alias("__key")] if key is not None else []
    data = df.select("label", "features", fold_col, *extra).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ws = [[0.0] * n_features for _ in range(folds)]
        x = F.col("features")
        y = F.col("label")
        fold = F.col(fold_col)
        for t in range(1, params.iterations + 1):
            aggs = []
            stepped = data
            if params.batch_fraction < 1.0:
                stepped = stepped.withColumn(
                    "__in", unit_hash(42 + t, F.col("__key")) < F.lit(params.batch_fraction))
            else:
                stepped = stepped.withColumn("__in", F.lit(True))
            for i in range(folds):
                inside = (fold != F.lit(i)) & F.col("__in")
                stepped = stepped.withColumn(
                    f"__r{i}", F.when(inside, residual(params.model_type, dot(ws[i], x), y)))
                aggs.append(F.count(f"__r{i}").alias(f"n_{i}"))
                aggs += [F.sum(F.col(f"__r{i}") * x[j]).alias(f"g_{i}_{j}")
                         for j in range(n_features)]
            row = stepped.agg(*aggs).collect()[0]
            eta = params.step / math.sqrt(t)
            for i in range(folds):
                n = row[f"n_{i}"]
                if n == 0:
                    continue
                ws[i] = [ws[i][j] * (1.0 - eta * params.reg)
                         - eta * (row[f"g_{i}_{j}"] / n) for j in range(n_features)]
                _check(ws[i])
        return ws
    finally:
        data.unpersist()


def _moments(df: DataFrame, n_features: int) -> tuple[int, np.ndarray, np.ndarray]:
    x = F.col("features")
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 *[F.avg(x[j]).alias(f"m{j}") for j in range(n_features)],
                 *[F.stddev_pop(x[j]).alias(f"s{j}") for j in range(n_features)]
                 ).collect()[0]
    mean = np.array([row[f"m{j}"] or 0.0 for j in range(n_features)])
    sd = np.array([row[f"s{j}"] or 0.0 for j in range(n_features)])
    sd[sd == 0.0] = 1.0
    return row["n"], mean, sd


def _scaled(x: Column, j: int, mean: np.ndarray, sd: np.ndarray) -> Column:
    return (x[j] - F.lit(float(mean[j]))) / F.lit(float(sd[j]))


def fit_ridge_exact(df: DataFrame, n_features: int, reg: float) -> tuple[list[float], float]:
    """(w, b) minimising mean((w.x + b - y)^2) + reg |w|^2, intercept unpenalised.

    One pass collects the Gram matrix of [1, standardised features] and its
    products with the label ((d+1)(d+2)/2 + d + 1 sums); the normal equations
    are solved on the driver.
    """
    data = df.select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, mean, sd = _moments(data, n_features)
        if n == 0:
            raise ValueError("no training rows")
        d = n_features
        x = F.col("features")
        z = [F.lit(1.0)] + [_scaled(x, j, mean, sd) for j in range(d)]
        y = F.col("label")
        aggs = [F.avg(z[i] * z[j]).alias(f"zz{i}_{j}")
                for i in range(d + 1) for j in range(i, d + 1)]
        aggs += [F.avg(z[j] * y).alias(f"zy{j}") for j in range(d + 1)]
        row = data.agg(*aggs).collect()[0]
    finally:
        data.unpersist()
    gram = np.zeros((d + 1, d + 1))
    for i in range(d + 1):
        for j in range(i, d + 1):
            gram[i, j] = gram[j, i] = row[f"zz{i}_{j}"]
    zy = np.array([row[f"zy{j}"] for j in range(d + 1)])
    # In scaled coordinates w_j = v_j / sd_j, so the penalty is reg sum (v_j / sd_j)^2.
    pen = np.concatenate([[0.0], reg / sd ** 2])
    v = np.linalg.solve(gram + np.diag(pen), zy)
    w = v[1:] / sd
    b = v[0] - float(np.dot(w, mean))
    _check(list(w) + [b])
    return [float(t) for t in w], float(b)


@dataclass(frozen=True)
class Moments:
    """Row count, means and centred sums of products of the features and, last, the label."""
    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @staticmethod
    def none(n_features: int) -> "Moments":
        return Moments(0, np.zeros(n_features + 1), np.zeros((n_features + 1, n_features + 1)))

    def __add__(self, other: "Moments") -> "Moments":
        """The moments of both sets of rows together."""
        n = self.n + other.n
        if not n:
            return self
        apart = other.mean - self.mean
        return Moments(n, self.mean + apart * (other.n / n), self.scatter + other.scatter
                       + np.outer(apart, apart) * (self.n * other.n / n))


def row_moments(df: DataFrame, n_features: int) -> Moments:
    """The moments of `features` and `label`, in one pass."""
    z = [*[F.col("features")[j] for j in range(n_features)], F.col("label")]
    pairs = [(i, j) for i in range(len(z)) for j in range(i, len(z))]
    row = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(z)],
                 *[F.covar_pop(z[i], z[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    if not row["n"]:
        return Moments.none(n_features)
    scatter = np.zeros((len(z), len(z)))
    for i, j in pairs:
        scatter[i, j] = scatter[j, i] = row[f"c{i}_{j}"] * row["n"]
    return Moments(row["n"], np.array([row[f"m{i}"] for i in range(len(z))]), scatter)


def ridge_from_moments(data: Moments, reg: float) -> tuple[list[float], float]:
    """(w, b) minimising mean((w.x + b - y)^2) + reg |w|^2, intercept unpenalised."""
    if not data.n:
        raise ValueError("no training rows")
    cov = data.scatter / data.n
    sd = np.sqrt(np.diag(cov)[:-1])
    sd[sd == 0.0] = 1.0
    v = np.linalg.solve(cov[:-1, :-1] / np.outer(sd, sd) + np.diag(reg / sd ** 2), cov[:-1, -1] / sd)
    w = v / sd
    b = data.mean[-1] - w @ data.mean[:-1]
    _check([*w, b])
    return [float(t) for t in w], float(b)


def fit_logistic_exact(df: DataFrame, n_features: int, reg: float,
                       tol: float = 1e-12, max_iter: int = 50) -> tuple[list[float], float]:
    """(w, b) minimising mean(log(1 + exp(-s (w.x + b)))) + reg |w|^2, s = 2y - 1.

    Newton's method in standardised coordinates: each iteration is one pass that
    returns the gradient and Hessian ((d+1)(d+2)/2 + d + 1 sums); the step is
    solved on the driver. The objective is strictly convex, so this converges to
    the unique minimiser in a handful of passes. `NotConverged` is raised if it hasn't.
    """
    data = df.select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, mean, sd = _moments(data, n_features)
        if n == 0:
            raise ValueError("no training rows")
        d = n_features
        x = F.col("features")
        scaled = data.select("label", *[_scaled(x, j, mean, sd).alias(f"__z{j + 1}")
                                        for j in range(d)]).persist(StorageLevel.MEMORY_AND_DISK)
        z = [F.lit(1.0)] + [F.col(f"__z{j + 1}") for j in range(d)]
        y = F.col("label")
        # In scaled coordinates v = (b', v_1..v_d): w_j = v_j / sd_j, penalty reg sum (v_j/sd_j)^2.
        pen = np.concatenate([[0.0], 2.0 * reg / sd ** 2])
        v = np.zeros(d + 1)
        for _ in range(max_iter):
            m = F.lit(0.0)
            for j in range(d + 1):
                m = m + F.lit(float(v[j])) * z[j]
            stepped = (scaled.withColumn("__p", F.lit(1.0) / (F.lit(1.0) + F.exp(-m)))
                             .withColumn("__h", F.col("__p") * (F.lit(1.0) - F.col("__p")))
                             .withColumn("__e", F.col("__p") - y))
            aggs = [F.avg(F.col("__e") * z[j]).alias(f"g{j}") for j in range(d + 1)]
            aggs += [F.avg(F.col("__h") * z[i] * z[j]).alias(f"h{i}_{j}")
                     for i in range(d + 1) for j in range(i, d + 1)]
            row = stepped.agg(*aggs).collect()[0]
            g = np.array([row[f"g{j}"] for j in range(d + 1)]) + pen * v
            hess = np.zeros((d + 1, d + 1))
            for i in range(d + 1):
                for j in range(i, d + 1):
                    hess[i, j] = hess[j, i] = row[f"h{i}_{j}"]
            hess += np.diag(pen)
            step = np.linalg.solve(hess, g)
            v = v - step
            if np.max(np.abs(step)) <= tol * max(1.0, np.max(np.abs(v))):
                break
        scaled.unpersist()
        if np.max(np.abs(step)) > LARGEST_LAST_STEP * max(1.0, np.max(np.abs(v))):
            raise NotConverged(f"the weights still change after {max_iter} iterations")
    finally:
        data.unpersist()
    w = v[1:] / sd
    b = v[0] - float(np.dot(w, mean))
    _check(list(w) + [b])
    return [float(t) for t in w], float(b)


def predict_column(model_type: str) -> Callable[[Column], Column]:
    """Hard prediction from the margin for `model_type`."""
    if model_type == "logistic-regression":
        return lambda m: F.when(F.lit(1.0) / (F.lit(1.0) + F.exp(-m)) > F.lit(0.5), 1.0) \
                          .otherwise(0.0)
    if model_type == "svm":
        return lambda m: F.when(m > F.lit(0.0), 1.0).otherwise(0.0)
    return lambda m: m
