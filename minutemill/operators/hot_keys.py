"""Detect hot keys without counting every distinct key."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from minutemill.functions.numbers import sum_or_zero

_BUCKETS_PER_HOT_KEY = 16


class HotKeys(NamedTuple):
    """``may_be_hot`` matches all hot keys, with few false positives; None means no key is hot."""

    may_be_hot: Column | None
    total_rows: int


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_hot_keys: int, min_rows: int = 1
) -> HotKeys:
    """Find candidate keys with at least ``min_rows`` rows and ``1 / max_hot_keys`` of all rows.

    Rows are counted in a fixed number of hash buckets. A hot key's bucket must meet the same
    thresholds, and at most ``max_hot_keys`` buckets can.
    """
    bucket = pmod(xxhash64(*keys), lit(_BUCKETS_PER_HOT_KEY * max_hot_keys))
    bucket_sizes = df.groupBy(bucket.alias("bucket")).agg(count("*").alias("size"))
    sorted_buckets = sort_array(collect_list(struct("size", "bucket")), asc=False)
    total, candidates = bucket_sizes.agg(
        sum_or_zero("size"), F.slice(sorted_buckets, 1, max_hot_keys)
    ).first()
    hot_buckets = [
        bucket_id
        for size, bucket_id in candidates
        if size * max_hot_keys >= total and size >= min_rows
    ]
    return HotKeys(bucket.isin(hot_buckets) if hot_buckets else None, total)
