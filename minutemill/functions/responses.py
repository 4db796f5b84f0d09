"""Predicates for the HTTP status and cache result fields of an access log."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def in_status_class(first_digit: int, status_col: str = "pssc") -> Column:
    """Return whether the status is exactly three ASCII digits starting with ``first_digit``."""
    return coalesce(col(status_col).rlike(rf"\A{first_digit}[0-9][0-9]\z"), lit(False))


def is_server_error(status_col: str = "pssc") -> Column:
    """Return whether the status is a 5xx code."""
    return in_status_class(5, status_col)


def is_hit(cache_result_col: str = "crc") -> Column:
    """Return whether the request was a cache hit; false if the cache result is null."""
    return coalesce(col(cache_result_col).contains("HIT"), lit(False))
