"""Training, saving and evaluating the census models.

Two models are trained from the census records: the income classifier
(features age, workclass, education_num, sex, hours_per_week, capital_gain,
native_country; label probability) and the weekly-hours regression (features
age, education_num, sex, marital_status; label hours_per_week). Each job builds
its training set with one shared dictionary, quarantines unusable rows, writes
the kept rows as a table and then runs its passes over that table.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.cells import cell_number, strip_control
from tabscore.operators import encoding as E
from tabscore.operators import metrics as M
from tabscore.operators.scoring import bind_models, score_with
from tabscore.operators.training import (
    CLASSIFIERS,
    TrainParams,
    add_products,
    cross_validated_error,
    descend,
    dot,
    fit_logistic_exact,
    fit_ridge_exact,
    predict_column,
    sum_products,
    train_sgd,
)
from tabscore.operators.validation import cross_validate, fold_column, holdout_column
from tabscore.plans.census import INCOME_FEATURES, INCOME_LABEL, save_dictionary
from tabscore.plans.models import current_models
from tabscore.session import run_dir, work_dir
from tabscore.sources.models import read_model, write_model
from tabscore.sources.tables import CENSUS_ATTRIBUTES, census_rows

# Features and label of the weekly-hours regression, in table order.
HOURS_FEATURES = ["age", "education_num", "sex", "marital_status"]
HOURS_LABEL = "hours_per_week"

# Settings tried for the weekly-hours ridge regression. Ties go to the first in this order.
TUNED_PARAMS = [TrainParams("ridge-regression", iterations, step, reg=reg)
                for iterations in (10, 50) for step in (0.0001, 0.0002, 0.0005)
                for reg in (0.01, 1.0)]

# Training settings of the named census models.
INCOME_LR = TrainParams("logistic-regression", iterations=3, step=1.0)
INCOME_SVM = TrainParams("svm", iterations=3, step=1.0, reg=0.01)
HOURS_LINEAR = TrainParams("linear-regression", iterations=10, step=0.0005)
HOURS_RIDGE = TrainParams("ridge-regression", iterations=10, step=0.0005, reg=0.01)
INCOME_MINIBATCH = TrainParams("logistic-regression", iterations=8, step=1.0, batch_fraction=0.1)

# L2 penalties of the exact fits.
CONVERGED_LOGISTIC_REG = 0.005
OPTIMUM_RIDGE_REG = 0.01

# Equal-width probability bins of the calibration table.
CALIBRATION_BINS = 10

# Probability cut-offs of the threshold sweep: 0.05, 0.10, ..., 0.95.
SWEEP_THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


@dataclass
class TrainingSet:
    features: list[str]
    label: str
    task: str
    dictionary: E.Dictionary
    rows: DataFrame          # keys, label, features and carried columns of kept rows
    keys: list[str]


def keep_condition(task: str, label_num: Column, features: Column) -> Column:
    """Rows a trainer may use: a finite feature vector and a usable label."""
    if task == "classification":
        ok_label = label_num.isin(0.0, 1.0)
    else:
        ok_label = E.finite(label_num)
    return F.coalesce(ok_label, F.lit(False)) & E.all_finite(features)


def build_dictionary(spark: SparkSession, data: DataFrame, columns: Sequence[str],
                     path: str) -> E.Dictionary:
    """The shared dictionary of `columns`, written to `path`."""
    return save_dictionary(E.category_dictionary(data, list(columns)), path)


def encode_vectors(data: DataFrame, features: Sequence[str], label: str,
                   dictionary: E.Dictionary, keys: Sequence[str],
                   carry: Sequence[str] = ()) -> DataFrame:
    """keys, label, features and `__label_num` (the label cell read as a number)."""
    cols = [*features, label]
    enc = E.encode_cells(data.select(*keys, *cols, *[c for c in carry if c not in cols]),
                         cols, dictionary)
    return enc.select(*keys, F.col(f"__x_{label}").alias("label"),
                      F.array(*[F.col(f"__x_{c}") for c in features]).alias("features"),
                      cell_number(label).alias("__label_num"),
                      *[F.col(c).alias(f"__carry_{c}") for c in carry])


def prepare_training(spark: SparkSession, source: str, data: DataFrame,
                     features: Sequence[str], label: str, task: str, name: str,
                     keys: Sequence[str] = ("record_id",), carry: Sequence[str] = (),
                     dictionary: E.Dictionary | None = None) -> TrainingSet:
    """Encode `data`, set unusable rows apart and write both parts in one table.

    The dictionary covers the features and the label over all rows. Rows with a
    label the task cannot use or a non-finite feature land in the partition
    `status=quarantine` with their reason; the kept rows (`status=kept`) are
    reread, so later passes start from the written table instead of
    recomputing the encoding.
    """
    features = list(features)
    keys = list(keys)
    base = run_dir(spark, f"training/{name}", source)
    if dictionary is None:
        dictionary = build_dictionary(spark, data, [*features, label],
                                      os.path.join(base, "dictionary"))
    vec = encode_vectors(data, features, label, dictionary, keys, carry)
    finite_features = F.coalesce(E.all_finite(F.col("features")), F.lit(False))
    ok = keep_condition(task, F.col("__label_num"), F.col("features"))
    vec = vec.select("*", F.when(ok, "kept").otherwise("quarantine").alias("status"),
                     F.when(ok, F.lit(None).cast("string"))
                      .when(~finite_features, "non-finite feature")
                      .otherwise("unusable label").alias("reason"))
    rows_path = os.path.join(base, "rows")
    vec.drop("__label_num").write.mode("overwrite").partitionBy("status").parquet(rows_path)
    kept = spark.read.parquet(rows_path).where(F.col("status") == "kept").drop("status", "reason")
    for c in carry:
        kept = kept.withColumnRenamed(f"__carry_{c}", c)
    return TrainingSet(features, label, task, dictionary, kept, keys)


def income_set(spark: SparkSession, base: str, carry: Sequence[str] = ()) -> TrainingSet:
    return prepare_training(spark, base, census_rows(spark, base), INCOME_FEATURES,
                            INCOME_LABEL, "classification", "income", carry=carry)


def hours_set(spark: SparkSession, base: str) -> TrainingSet:
    return prepare_training(spark, base, census_rows(spark, base), HOURS_FEATURES,
                            HOURS_LABEL, "regression", "hours")


def weights_frame(spark: SparkSession, features: Sequence[str], weights: Sequence[float],
                  intercept: float | None = None) -> DataFrame:
    """(position, feature, weight) rows; the intercept, if given, at position -1."""
    rows = [(j, f, float(w)) for j, (f, w) in enumerate(zip(features, weights))]
    if intercept is not None:
        rows = [(-1, "(intercept)", float(intercept))] + rows
    return spark.createDataFrame(rows, "position int, feature string, weight double")


def model_record(name: str, ts: TrainingSet, params: TrainParams, weights: Sequence[float],
                 intercept: float = 0.0, threshold: float = 0.5) -> dict:
    """The stored-model fields of a trained model, without its dictionary."""
    classifier = params.model_type in ("logistic-regression", "svm")
    return {
        "modelName": name, "numFeatures": len(weights), "intercept": float(intercept),
        "weights": [float(w) for w in weights],
        "binThreshold": float(threshold), "numClasses": 2 if classifier else 0,
        "modelType": params.model_type, "featureNames": list(ts.features),
        "labelName": ts.label,
    }


def model_path(spark: SparkSession, base: str, name: str) -> str:
    return os.path.join(work_dir(spark, "models", base), name)


def save_model(spark: SparkSession, base: str, ts: TrainingSet, params: TrainParams,
               weights: Sequence[float], name: str) -> str:
    """Write the model file `name` with its dictionary; returns its path."""
    path = model_path(spark, base, name)
    write_model(spark, model_record(name, ts, params, weights), ts.dictionary.table, path)
    return path


def _train_and_save(spark: SparkSession, base: str, ts: TrainingSet, params: TrainParams,
                    name: str) -> tuple[list[float], str]:
    key = F.col(ts.keys[0]) if len(ts.keys) == 1 else F.concat_ws(":", *ts.keys)
    w = train_sgd(ts.rows, len(ts.features), params, key=key)
    return w, save_model(spark, base, ts, params, w, name)


def train_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Income classifier: 3 full-batch logistic gradient steps, saved as income-lr."""
    ts = income_set(spark, base)
    w, _ = _train_and_save(spark, base, ts, INCOME_LR, "income-lr")
    return weights_frame(spark, ts.features, w)


def train_svm(spark: SparkSession, base: str) -> DataFrame:
    """Income SVM: 3 hinge-loss subgradient steps with L2 0.01, saved as income-svm."""
    ts = income_set(spark, base)
    w, _ = _train_and_save(spark, base, ts, INCOME_SVM, "income-svm")
    return weights_frame(spark, ts.features, w)


def train_linear(spark: SparkSession, base: str) -> DataFrame:
    """Weekly-hours least squares: 10 steps of 0.0005/sqrt(t), saved as hours-linear."""
    ts = hours_set(spark, base)
    w, _ = _train_and_save(spark, base, ts, HOURS_LINEAR, "hours-linear")
    return weights_frame(spark, ts.features, w)


def train_ridge(spark: SparkSession, base: str) -> DataFrame:
    """Weekly-hours ridge: as train_linear with weight decay 0.01, saved as hours-ridge."""
    ts = hours_set(spark, base)
    w, _ = _train_and_save(spark, base, ts, HOURS_RIDGE, "hours-ridge")
    return weights_frame(spark, ts.features, w)


def tune_ridge_params(spark: SparkSession, base: str) -> DataFrame:
    """Mean squared test error of twelve ridge settings over five folds, and the best one.

    One pass over the data sums the products from which all twelve trainings of all folds
    follow. The best setting's model, trained on all rows, is saved as hours-ridge-tuned.
    """
    ts = hours_set(spark, base)
    folds = sum_products(ts.rows, len(ts.features), fold_column(F.col("record_id"), 5))
    if not folds:
        raise ValueError("no training rows")
    errors = [cross_validated_error(folds, params) for params in TUNED_PARAMS]
    best = errors.index(min(errors))
    weights = descend(add_products(folds.values()), TUNED_PARAMS[best])
    save_model(spark, base, ts, TUNED_PARAMS[best], weights, "hours-ridge-tuned")
    return spark.createDataFrame(
        [(p.iterations, p.step, p.reg, e, i == best)
         for i, (p, e) in enumerate(zip(TUNED_PARAMS, errors))],
        "iterations int, step_size double, reg_param double, mean_mse double, chosen boolean")


def train_minibatch(spark: SparkSession, base: str) -> DataFrame:
    """Income classifier with 8 steps, each over a hashed tenth of the rows."""
    ts = income_set(spark, base)
    w, _ = _train_and_save(spark, base, ts, INCOME_MINIBATCH, "income-lr-minibatch")
    return weights_frame(spark, ts.features, w)


def model_write(spark: SparkSession, base: str) -> DataFrame:
    """Train income-lr, write it as one JSON object and read the file back."""
    ts = income_set(spark, base)
    _, path = _train_and_save(spark, base, ts, INCOME_LR, "income-lr")
    return read_model(spark, path)


def fit_logistic_converged(spark: SparkSession, base: str) -> DataFrame:
    """Exact minimiser of mean log-loss + 0.005 |w|^2 with an unpenalised intercept."""
    ts = income_set(spark, base)
    w, b = fit_logistic_exact(ts.rows, len(ts.features), CONVERGED_LOGISTIC_REG)
    return weights_frame(spark, ts.features, w, b)


def fit_ridge_optimum(spark: SparkSession, base: str) -> DataFrame:
    """Exact minimiser of mean squared error + 0.01 |w|^2 with an unpenalised intercept."""
    ts = hours_set(spark, base)
    w, b = fit_ridge_exact(ts.rows, len(ts.features), OPTIMUM_RIDGE_REG)
    return weights_frame(spark, ts.features, w, b)


def _score_pairs(rows: DataFrame, w: Sequence[float], model_type: str,
                 intercept: float = 0.0) -> DataFrame:
    m = dot(w, F.col("features"), intercept)
    return (rows.withColumn("margin", m)
                .withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))))
                .withColumn("prediction", predict_column(model_type)(F.col("margin"))))


def income_pairs(spark: SparkSession, base: str, carry: Sequence[str] = ()) -> DataFrame:
    """Kept income rows with label, margin, probability and prediction of income-lr."""
    ts = income_set(spark, base, carry)
    w = train_sgd(ts.rows, len(ts.features), INCOME_LR)
    return _score_pairs(ts.rows, w, INCOME_LR.model_type)


def label_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Truth and prediction of the trained income model on each kept training row."""
    return income_pairs(spark, base).select("record_id", "label", "margin", "prediction")


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Error measures of the weekly-hours linear model on its own training rows."""
    ts = hours_set(spark, base)
    w = train_sgd(ts.rows, len(ts.features), HOURS_LINEAR)
    return M.regression_metrics(_score_pairs(ts.rows, w, HOURS_LINEAR.model_type))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """tp, tn, fp, fn of the income model on its training rows."""
    return M.confusion_matrix(income_pairs(spark, base))


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall and F1 of the income model on its training rows."""
    return M.classification_metrics(income_pairs(spark, base))


def validated(ts: TrainingSet, w: Sequence[float], params: TrainParams) -> DataFrame:
    """Row counts and quality of a classifier on its own training rows."""
    pairs = _score_pairs(ts.rows, w, params.model_type)
    one = pairs.agg(F.count(F.lit(1)).alias("train_size"),
                    *M.confusion_aggs(F.col("label"), F.col("prediction")))
    return M.with_rates(one).select(F.col("train_size"), F.col("train_size").alias("test_size"),
                                    "tp", "tn", "fp", "fn", "precision", "recall", "f1")


def simple_validation(spark: SparkSession, base: str) -> DataFrame:
    """Train the income model and evaluate it on its own training rows."""
    ts = income_set(spark, base)
    return validated(ts, train_sgd(ts.rows, len(ts.features), INCOME_LR), INCOME_LR)


def cross_validation(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Five-fold cross-validation of the income model: train and test metrics per fold."""
    ts = income_set(spark, base)
    rows = ts.rows.withColumn("fold", fold_column(F.col("record_id"), k))
    out = cross_validate(rows, len(ts.features), INCOME_LR, k, "classification")
    return out.select("fold", "split", "n", "tp", "tn", "fp", "fn", "precision", "recall", "f1")


def cross_validation_summary(spark: SparkSession, base: str) -> DataFrame:
    """Mean and population standard deviation of the test folds' precision, recall, F1."""
    test = cross_validation(spark, base).where(F.col("split") == "test")
    long = test.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
        for m in ("precision", "recall", "f1")])).alias("r")).select("r.*")
    return long.groupBy("metric").agg(F.avg("value").alias("mean"),
                                      F.stddev_pop("value").alias("stddev"))


def _holdout(ts: TrainingSet) -> tuple[DataFrame, DataFrame]:
    split = holdout_column(F.col("record_id"))
    rows = ts.rows.withColumn("__split", split)
    return rows.where(F.col("__split") == "train"), rows.where(F.col("__split") == "test")


def holdout_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Train the income model on the 75% part and measure it on the 25% part."""
    ts = income_set(spark, base)
    train, test = _holdout(ts)
    w = train_sgd(train, len(ts.features), INCOME_LR)
    pairs = _score_pairs(test, w, INCOME_LR.model_type)
    n_train = train.count()
    one = pairs.agg(F.count(F.lit(1)).alias("test_size"),
                    *M.confusion_aggs(F.col("label"), F.col("prediction")))
    return M.with_rates(one).select(F.lit(n_train).cast("bigint").alias("train_size"), "test_size",
                                    "tp", "tn", "fp", "fn", "precision", "recall", "f1")


def income_classifier(spark: SparkSession, base: str) -> DataFrame:
    """A converged penalised logistic model fitted on the 75% part, judged on the rest."""
    ts = income_set(spark, base)
    train, test = _holdout(ts)
    w, b = fit_logistic_exact(train, len(ts.features), CONVERGED_LOGISTIC_REG)
    pairs = _score_pairs(test, w, "logistic-regression", b)
    one = pairs.agg(F.count(F.lit(1)).alias("n_test"),
                    *M.confusion_aggs(F.col("label"), F.col("probability")))
    return M.with_rates(one).select("n_test", "precision", "recall", "f1")


def compare_model_types(spark: SparkSession, base: str) -> DataFrame:
    """All four model types trained on one holdout split, compared on the test part."""
    out = []
    income = income_set(spark, base)
    hours = hours_set(spark, base)
    for params, ts in ((INCOME_LR, income), (INCOME_SVM, income),
                       (HOURS_LINEAR, hours), (HOURS_RIDGE, hours)):
        train, test = _holdout(ts)
        w = train_sgd(train, len(ts.features), params)
        pairs = _score_pairs(test, w, params.model_type)
        if params.model_type in ("logistic-regression", "svm"):
            one = M.with_rates(pairs.agg(F.count(F.lit(1)).alias("n_test"),
                                         *M.confusion_aggs(F.col("label"), F.col("prediction"))))
            null = F.lit(None).cast("double")
            one = one.select("n_test", "precision", "recall", "f1", null.alias("mse"),
                             null.alias("rmse"), null.alias("mae"), null.alias("rse"))
        else:
            reg = M.finish_regression(pairs.agg(*M.regression_aggs(F.col("label"),
                                                                    F.col("prediction"))))
            null = F.lit(None).cast("double")
            one = reg.select(F.col("n").alias("n_test"), null.alias("precision"),
                             null.alias("recall"), null.alias("f1"), "mse", "rmse", "mae", "rse")
        out.append(one.select(F.lit(params.model_type).alias("model_type"), "*"))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall of the income model at probability cut-offs 0.05..0.95."""
    pairs = income_pairs(spark, base)
    return M.threshold_sweep(pairs, SWEEP_THRESHOLDS).select(
        "threshold", "tp", "fp", "fn", "tn", "precision", "recall")


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact area under the ROC curve of the income model's margin."""
    return M.roc_auc(income_pairs(spark, base), "margin")


def score_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Whether the income model's probabilities mean what they say: per tenth of
    the probability range, mean predicted probability against the observed rate
    of positives on the kept training rows."""
    return M.calibration_bins(income_pairs(spark, base), CALIBRATION_BINS)


def stripped_text(c: str) -> Column:
    """A cell stripped of edge control characters, null as ''; numbers kept as text."""
    return F.coalesce(strip_control(F.col(c)), F.lit(""))


def metrics_by_slice(spark: SparkSession, base: str) -> DataFrame:
    """Income model quality per sex and per country value."""
    pairs = income_pairs(spark, base, carry=["sex", "native_country"])
    sliced = pairs.select("label", "prediction", F.explode(F.array(*[
        F.struct(F.lit(c).alias("slice_column"),
                 stripped_text(c).alias("slice_value"))
        for c in ("sex", "native_country")])).alias("s")).select("label", "prediction", "s.*")
    agg = sliced.groupBy("slice_column", "slice_value").agg(
        F.count(F.lit(1)).alias("n"), *M.confusion_aggs(F.col("label"), F.col("prediction")))
    return M.with_rates(agg).select("slice_column", "slice_value", "n", "tp", "fp", "fn", "tn",
                                    "precision", "recall", "f1")


def validate_stored_models(spark: SparkSession, base: str) -> DataFrame:
    """Judge every current stored model on the census records, all in one pass.

    A model needs a type, and feature and label names that are census columns. Current
    models without these are written, with the reason, to the table `not_validated`.
    """
    current = current_models(spark, base)
    census = census_rows(spark, base)
    known = F.col("label_name").isin(*CENSUS_ATTRIBUTES)
    reason = (F.when(F.col("model_type").isNull(), "no model type")
               .when(F.col("feature_names").isNull(), "no feature names")
               .when(F.exists("feature_names", lambda f: ~f.isin(*CENSUS_ATTRIBUTES)),
                     "unknown feature")
               .when(F.col("label_name").isNull(), "no label name").when(~known, "unknown label"))
    current.select("model_id", "model_name", reason.alias("reason")).where(
        F.col("reason").isNotNull()).write.parquet(
        os.path.join(run_dir(spark, "validate_stored_models", base), "not_validated"))
    models = bind_models(current.where(known), CENSUS_ATTRIBUTES)

    # Every record is judged by every model. Records are spread over all tasks first, since this
    # takes far longer than to read them.
    scored = score_with(census.repartition("record_id"), models, every=True)
    label = F.coalesce(*[F.when(F.col("label_name") == c, cell_number(c))
                         for c in CENSUS_ATTRIBUTES])
    classifier = F.col("model_type").isin(*CLASSIFIERS)
    usable = F.col("complete") & E.finite(F.col("label")) & (
        ~classifier | F.col("label").isin(0.0, 1.0))
    pairs = scored.select("model_name", "model_type", "complete", "prediction",
                          label.alias("label")).withColumn("usable", F.coalesce(usable, F.lit(False)))
    # Conditions inside the sums: as a filter, Spark would plan this for minutes.
    sums = pairs.groupBy("model_name").agg(
        *M.confusion_aggs(F.col("label"), F.col("prediction"), when=F.col("usable")),
        *M.regression_aggs(F.col("label"), F.col("prediction"), when=F.col("usable")))
    judged = models.weights.select("model_name", "model_id", "model_type").join(
        M.finish_regression(M.with_rates(sums)), "model_name", "left")
    counts, rates = ("tp", "tn", "fp", "fn"), ("precision", "recall", "f1")
    return judged.select(
        "model_name", "model_id", "model_type", F.coalesce("n", F.lit(0)).alias("n"),
        *[F.when(classifier, F.coalesce(c, F.lit(0))).alias(c) for c in counts],
        *[F.when(classifier, F.coalesce(c, F.lit(0.0))).alias(c) for c in rates],
        *[F.when(~classifier, F.col(c)).alias(c) for c in ("mse", "rmse", "mae", "rse")])
