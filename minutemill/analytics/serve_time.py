"""Predicts request serving time to help detect unexplained latency.

The model is additive on the ln(1 + milliseconds) scale: a global mean plus one effect per term,
such as response size or host. Each term is fitted to the residuals of the preceding terms. Effects
are stored as tables rather than a coefficient vector, because there is one for every host.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    rint,
    zeroifnull,
)

from minutemill.functions.numbers import root_mean_square
from minutemill.functions.responses import is_hit
from minutemill.operators.joins import null_safe_join
from minutemill.storage.workspace import materialize

INPUTS = ("phn", "shn", "pssc", "crc", "b")

# Model terms in fitting order. Each has one effect per combination of its feature values.
_TERMS = {
    "cache_result": ("crc",),
    "size": ("is_hit", "size_class"),
    "status": ("pssc",),
    "host": ("phn",),
    "origin": ("is_hit", "shn"),
}
_FEATURES = sorted({feature for features in _TERMS.values() for feature in features})
# Shrinkage pseudo-count: each effect is fitted as if this many extra requests had zero residual.
_PRIOR_REQUESTS = 5
_FIXED_POINT_SCALE = 10_000


class ServeTimeErrors(NamedTuple):
    """Root mean squared errors on the ln(1 + milliseconds) scale."""

    model: float | None
    baseline: float | None


def _with_features(requests: DataFrame) -> DataFrame:
    size_class = floor(log2(col("b").cast("double") + 1))
    return requests.withColumns({"is_hit": is_hit(), "size_class": size_class})


def _fixed_point_sum(value: Column) -> Column:
    """Sum in fixed point so that, unlike with doubles, the result is independent of row order."""
    return F.sum(rint(value * _FIXED_POINT_SCALE).cast("long")) / _FIXED_POINT_SCALE


class ServeTimeModel:
    """A serving time model persisted in ``folder``; scoring always reads the persisted copy."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def fit(self, training_df: DataFrame) -> None:
        """Fit on requests with a valid ``ttms`` and save to the model folder, which must be new."""
        group_stats = materialize(
            _with_features(training_df)
            .groupBy(*_FEATURES)
            .agg(
                count("*").alias("requests"),
                _fixed_point_sum(log1p("ttms")).alias("log_sum"),
            )
        )
        mean = zeroifnull(_fixed_point_sum(col("log_sum")) / F.sum("requests"))
        group_stats.agg(mean.alias("effect")).write.parquet(f"{self._folder}/mean")
        group_stats.groupBy("crc").agg(mean.alias("baseline")).write.parquet(
            f"{self._folder}/baseline"
        )

        group_stats = self._with_mean(group_stats)
        residual_sum = _fixed_point_sum(
            col("log_sum") - col("requests") * col("prediction")
        )
        effect = (residual_sum / (F.sum("requests") + _PRIOR_REQUESTS)).alias("effect")
        for term, features in _TERMS.items():
            group_stats.groupBy(*features).agg(effect).write.parquet(
                f"{self._folder}/{term}"
            )
            group_stats = self._with_effect(group_stats, term)

    def score(self, requests: DataFrame) -> DataFrame:
        """Add ``expected_ttms``. Feature values unseen in training contribute zero effect."""
        predictions = self._with_mean(_with_features(requests))
        for term in _TERMS:
            predictions = self._with_effect(predictions, term)
        expected_ttms = greatest(expm1("prediction"), lit(0.0))
        return predictions.select(
            *requests.columns, expected_ttms.alias("expected_ttms")
        )

    def errors(self, scored_df: DataFrame) -> ServeTimeErrors:
        """Return the RMSE of the model and of the baseline, the training mean per cache result."""
        reader = self._spark.read.schema("crc string, baseline double")
        joined_df = null_safe_join(
            self._with_mean(scored_df),
            reader.parquet(f"{self._folder}/baseline"),
            ["crc"],
        )
        predictions = log1p("expected_ttms"), coalesce("baseline", "prediction")
        rmse_exprs = (
            root_mean_square(prediction - log1p("ttms")) for prediction in predictions
        )
        return ServeTimeErrors(*joined_df.agg(*rmse_exprs).first())

    def _with_mean(self, df: DataFrame) -> DataFrame:
        mean_df = self._spark.read.schema("effect double").parquet(
            f"{self._folder}/mean"
        )
        return df.withColumn("prediction", lit(mean_df.first().effect))

    def _with_effect(self, df: DataFrame, term: str) -> DataFrame:
        schema = df.select(*_TERMS[term], lit(0.0).alias("effect")).schema
        effects = self._spark.read.schema(schema).parquet(f"{self._folder}/{term}")
        return (
            null_safe_join(df, effects, _TERMS[term])
            .withColumn("prediction", col("prediction") + zeroifnull("effect"))
            .drop("effect")
        )
