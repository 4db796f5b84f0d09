"""Null-safe equi-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an ``inner``, ``left`` or ``full`` join in which null keys match each other.

    There is no broadcast hint, because every table here grows with the data: Spark broadcasts a
    side only after checking its size. Otherwise null-safe keys give each side its own shuffle
    exchange, which adaptive query execution needs to split a skewed key across tasks.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())
