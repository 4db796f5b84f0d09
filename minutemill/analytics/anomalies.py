"""Detect anomalies in per-minute serving time against each host's baseline.

Baselines use the median and the median absolute deviation (MAD), because both are robust to the
outliers being detected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from minutemill.operators.joins import null_safe_join
from minutemill.operators.ranks import medians
from minutemill.storage.workspace import materialize

# Scales the MAD to match the standard deviation for normally distributed data.
_MAD_SCALE = 1.4826


def fit_baselines(means: DataFrame, min_points: int = 5) -> DataFrame:
    """Compute ``baseline`` (median) and ``spread`` (scaled MAD) per host from its finite values.

    Hosts with fewer than ``min_points`` finite values are excluded.
    """
    host_medians = materialize(
        medians(means, ["phn"], "value_double")
        .filter(col("size") >= min_points)
        .select("phn", col("median").alias("baseline"))
    )
    deviations = null_safe_join(means, host_medians, ["phn"], "inner").withColumn(
        "deviation", F.abs(col("value_double") - col("baseline"))
    )
    return medians(deviations, ["phn", "baseline"], "deviation").select(
        "phn", "baseline", (col("median") * _MAD_SCALE).alias("spread")
    )


def score_points(
    means: DataFrame, baselines: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Add a robust z-score (``score``) and an ``anomalous`` flag to each point."""
    score = try_divide(col("value_double") - col("baseline"), "spread")
    return null_safe_join(means, baselines, ["phn"]).withColumns(
        {"score": score, "anomalous": coalesce(F.abs(score) > threshold, lit(False))}
    )
