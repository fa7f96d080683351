"""Shared helpers for supervised models: out-of-fold target encoding and fitting with MLlib.

Training DataFrames have a ``label`` column, which is null for rows excluded from training.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import total
from orderlens.operators.grouping import group_by_non_null, known
from orderlens.operators.joins import join_aggregate

# Models are trained on data before this date and evaluated on data from this date onwards.
DEFAULT_CUTOFF = date(2024, 10, 1)
RIDGE_PENALTY = 1e-3
NUM_FOLDS = 5
_FOLD_EXPR = f"pmod(hash(order_id), {NUM_FOLDS})"


def add_folds_and_deviations(orders: DataFrame) -> DataFrame:
    """Return the labelled ``orders`` with their ``fold`` and ``deviation`` from the mean label."""
    labelled = known(orders, "label")
    deviation = F.col("label") - labelled.agg(F.avg("label")).scalar()
    return labelled.withColumns(
        {"fold": F.expr(_FOLD_EXPR), "deviation": deviation, "seen": F.lit(1)}
    )


def aggregate_fold_stats(df: DataFrame, *keys: str) -> DataFrame:
    """Sum the deviations and counts from :func:`add_folds_and_deviations` by fold and ``keys``."""
    return df.groupBy("fold", *keys).agg(total("deviation"), total("seen"))


def compute_target_encodings(
    fold_stats: DataFrame, key: str, smoothing_rows: int
) -> DataFrame:
    """Compute the mean label deviation per ``key`` from :func:`aggregate_fold_stats` output.

    ``<key>_effects`` holds one encoding per fold, each computed from the other folds only to
    prevent target leakage. Encodings are shrunk towards 0 as if each key had ``smoothing_rows``
    extra rows with the mean label.
    """

    def sum_out_of_fold(fold: int, column: str) -> Column:
        return F.sum(F.when(F.col("fold") != fold, F.col(column)).otherwise(0))

    encodings = (
        sum_out_of_fold(n, "deviation") / (sum_out_of_fold(n, "seen") + smoothing_rows)
        for n in range(NUM_FOLDS)
    )
    return group_by_non_null(fold_stats, key).agg(
        F.array(*encodings).alias(f"{key}_effects")
    )


def select_fold_encoding(key: str) -> Column:
    """Select the joined target encoding for the row's fold as ``<key>_effect``, or 0 if missing."""
    return F.expr(f"coalesce({key}_effects[{_FOLD_EXPR}], 0) AS {key}_effect")


def add_target_encoding(
    df: DataFrame, fold_stats: DataFrame, key: str, smoothing_rows: int
) -> DataFrame:
    """Add the out-of-fold target encoding of ``key`` to ``df`` as ``<key>_effect``."""
    joined = join_aggregate(
        df, compute_target_encodings(fold_stats, key, smoothing_rows), key, "left"
    )
    return joined.select(*df.columns, select_fold_encoding(key))


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector built from SQL expressions, replacing nulls with 0."""
    columns = {
        _feature_name(index): F.expr(f"coalesce(double({feature}), 0D)")
        for index, feature in enumerate(features)
    }
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features")
    return assembler.transform(df.withColumns(columns))


def predict_value(
    train_df: DataFrame, scoring_df: DataFrame, weight: str = "1"
) -> DataFrame:
    """Add a ridge regression ``prediction`` to ``scoring_df``, or 0 without training labels."""
    train_df = known(train_df, "label").withColumn(
        "weight", F.expr(f"double({weight})")
    )
    if train_df.isEmpty():
        return scoring_df.withColumn("prediction", F.lit(0.0))
    model = LinearRegression(
        solver="normal", regParam=RIDGE_PENALTY, weightCol="weight"
    ).fit(train_df)
    return _apply_linear_model(scoring_df, model, "prediction")


def predict_probability(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Add the ``probability`` of label 1 to ``scoring_df`` using logistic regression."""
    train_df = known(train_df, "label")
    probability = get_fallback_probability(train_df)
    if probability is None:
        scoring_df = _apply_linear_model(
            scoring_df,
            LogisticRegression(regParam=RIDGE_PENALTY).fit(train_df),
            "log_odds",
        )
        probability = F.expr("1 / (1 + exp(-log_odds))")
    return scoring_df.withColumn("probability", probability)


def get_fallback_probability(train_df: DataFrame) -> Column | None:
    """Return the Laplace-smoothed positive rate, or None if both classes are present."""
    num_rows, num_positives = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    return (
        F.lit((num_positives + 1) / (num_rows + 2))
        if num_positives in (0, num_rows)
        else None
    )


def _apply_linear_model(df: DataFrame, model: Model, output_col: str) -> DataFrame:
    """Apply a linear model as a SQL expression.

    ``model.transform`` would serialize the training summary, and with it the session, into the
    tasks. That fails in any session that has used ``DataFrame.observe``.
    """
    weights = model.coefficients.toArray().tolist()
    terms = (
        f"{weight!r}D * {_feature_name(index)}" for index, weight in enumerate(weights)
    )
    return df.withColumn(
        output_col, F.expr(" + ".join([f"{model.intercept!r}D", *terms]))
    )


def _feature_name(index: int) -> str:
    return f"_feature_{index}"
