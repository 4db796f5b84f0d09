"""Lookups derived from the logs: rows of ``lookup_name``, ``lookup_key`` and ``lookup_value``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, zeroifnull

from minutemill.functions import fields
from minutemill.operators.changelog import latest_by_key
from minutemill.operators.ordered import AdjacentValue, RunningAggregate, scan_hot_keys
from minutemill.spec import Lookup
from minutemill.storage.workspace import materialize

LOOKUP_KEY = ("lookup_name", "lookup_key")
PAIR_COLUMNS = (*LOOKUP_KEY, "lookup_value")


def lookup_pairs(events: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Extract one key-value row per event and lookup, with the event's ``seq``.

    An event missing either field is skipped for that lookup, so the key keeps its existing value.
    """
    pairs = array(
        *(
            struct(
                lit(lookup.name).alias("lookup_name"),
                fields.text(lookup.key).alias("lookup_key"),
                fields.text(lookup.value).alias("lookup_value"),
            )
            for lookup in lookups
        )
    ).cast("array<struct<lookup_name string, lookup_key string, lookup_value string>>")
    return events.select(
        "seq", col("arrived_at").alias("written_at"), inline(pairs)
    ).filter(col("lookup_key").isNotNull() & col("lookup_value").isNotNull())


def learn_lookups(events: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Return each key's latest value by arrival, with ``pairs`` and ``distinct_values`` counts."""
    value_counts = (
        lookup_pairs(events, lookups)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.max("seq").alias("seq"), count("*").alias("repeats"))
    )
    count_aggs = F.sum("repeats").alias("pairs"), count("*").alias("distinct_values")
    return latest_by_key(value_counts, LOOKUP_KEY, *count_aggs).drop("repeats")


def current_mappings(changelog: DataFrame) -> DataFrame:
    """Return the latest row for each key, excluding deleted keys.

    Pairs are deduplicated first with a hash aggregate, since aggregating strings requires a sort.
    """
    return latest_by_key(latest_by_key(changelog, PAIR_COLUMNS), LOOKUP_KEY).filter(
        col("lookup_value").isNotNull()
    )


def lookup_table(pairs: DataFrame, lookup: Lookup, *extra_cols: str) -> DataFrame:
    """Select one lookup's rows, aliasing its key and value to their log field names."""
    return pairs.filter(col("lookup_name") == lookup.name).select(
        col("lookup_key").alias(lookup.key),
        col("lookup_value").alias(lookup.value),
        *extra_cols,
    )


def value_history(changelog: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per run of consecutive equal values for a key.

    A version is valid from its first row until the row that changed or deleted the value, and
    ``confirmations`` is its row count.
    """
    value = col("lookup_value")
    scanned = scan_hot_keys(
        changelog,
        LOOKUP_KEY,
        "seq",
        earlier={
            "previous_seq": AdjacentValue(col("seq")),
            "previous_value": AdjacentValue(value),
        },
        later={"rows_after": RunningAggregate(F.sum, lit(1))},
    )
    is_unchanged = col("previous_seq").isNotNull() & value.eqNullSafe(
        col("previous_value")
    )
    rows_left = (zeroifnull("rows_after") + 1).alias("rows_left")
    changes = materialize(
        scanned.filter(~is_unchanged).select(
            *PAIR_COLUMNS, "seq", "written_at", rows_left
        )
    )

    next_change = {
        "valid_to": AdjacentValue(col("written_at")),
        "rest": AdjacentValue(col("rows_left")),
    }
    return (
        scan_hot_keys(changes, LOOKUP_KEY, "seq", later=next_change)
        .filter(value.isNotNull())
        .select(
            *LOOKUP_KEY,
            col("seq").alias("first_seq"),
            value,
            col("written_at").alias("valid_from"),
            "valid_to",
            (col("rows_left") - zeroifnull("rest")).alias("confirmations"),
        )
    )
