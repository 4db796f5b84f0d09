"""Detect server error incidents and attribute error spikes to root causes."""

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import combinations
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    ln,
    posexplode,
    row_number,
    struct,
    when,
    zeroifnull,
)

from minutemill.analytics.requests import deduplicate_requests
from minutemill.functions.clock import MINUTE, floor_time, shift_time
from minutemill.functions.responses import is_server_error
from minutemill.operators.joins import null_safe_join
from minutemill.operators.ordered import with_session_start
from minutemill.storage.workspace import materialize

DIMENSIONS = ("cdn", "cachegroup", "phn", "shn")
# Time steps whose spike reaches this log-likelihood ratio are excluded from the baseline.
_MIN_OUTLIER_LLR = 8.0


@dataclass(frozen=True)
class IncidentRule:
    """A minute is bad if its error count reaches ``min_errors`` and its rate ``min_percent``."""

    min_errors: int = 3
    min_percent: int = 20
    max_gap: timedelta = 5 * MINUTE


@dataclass(frozen=True)
class SpikeRule:
    """Thresholds for an error spike among requests that share dimension values in a time ``step``.

    A spike needs at least ``min_lift`` times the expected errors, and a log-likelihood ratio at
    least ``min_evidence`` above the multiple-testing correction. A cause's score is reduced by the
    fraction ``dimension_cost`` for each dimension it fixes, so ties go to the simpler cause.
    Baseline rates are smoothed towards the global rate with a prior weight of ``prior_requests``.
    """

    step: timedelta = 5 * MINUTE
    min_lift: float = 2.0
    min_evidence: float = 3.0
    dimension_cost: float = 0.05
    prior_requests: int = 100


def _count_aggregates() -> list[Column]:
    return [F.sum("requests").alias("requests"), F.sum("errors").alias("errors")]


def _aggregate_cells(
    requests: DataFrame, dimensions: tuple[str, ...], step: timedelta
) -> DataFrame:
    """Count ``requests`` and ``errors`` per combination of ``dimensions`` and ``step_start``."""
    return materialize(
        deduplicate_requests(
            requests.dropna(subset="pssc"), "event_time", "pssc", *dimensions
        )
        .groupBy(*dimensions, floor_time("event_time", step).alias("step_start"))
        .agg(count("*").alias("requests"), count_if(is_server_error()).alias("errors"))
    )


def detect_origin_incidents(
    requests: DataFrame, rule: IncidentRule = IncidentRule()
) -> DataFrame:
    """Sessionize each origin's bad minutes into incidents with span, totals and affected host count."""
    cells = _aggregate_cells(requests.dropna(subset="shn"), ("shn", "phn"), MINUTE)
    errors = col("errors")
    bad_minutes = (
        cells.groupBy("shn", "step_start")
        .agg(*_count_aggregates())
        .filter(
            (errors >= rule.min_errors)
            & (errors * 100 >= col("requests") * rule.min_percent)
        )
        .select("shn", "step_start")
    )
    sessionized = with_session_start(
        bad_minutes, ["shn"], "step_start", MINUTE, rule.max_gap
    )
    return (
        null_safe_join(cells, sessionized, ["shn", "step_start"], "inner")
        .groupBy("shn", "started_at")
        .agg(
            shift_time(F.max("step_start"), MINUTE).alias("ended_at"),
            count_distinct("step_start").alias("bad_minutes"),
            *_count_aggregates(),
            count_distinct(when(errors > 0, col("phn"))).alias("hosts"),
        )
    )


def explain_spikes(requests: DataFrame, rule: SpikeRule = SpikeRule()) -> DataFrame:
    """Return the root causes of all server error spikes, each with its time range.

    A cause fixes a subset of CDN, cache group, host and origin; null is a wildcard. Each combination
    is compared with its own baseline rate, so a single origin's outage is detected at any fleet
    size. Requests matching several causes are attributed to the highest-scoring one, so causes
    never overlap. ``explained_share`` is a cause's fraction of all explained errors in its time
    range, and ``place`` ranks causes with the same start time.
    """
    cells = _with_expected_errors(
        _aggregate_cells(requests, DIMENSIONS, rule.step), rule
    )
    root_causes = _select_root_causes(cells, rule)
    excess_errors = col("errors") - col("expected")
    explained_totals = root_causes.groupBy("step_start").agg(
        F.sum(excess_errors).alias("explained")
    )
    sessionized = with_session_start(
        root_causes, ["cause"], "step_start", rule.step, rule.step
    )
    rank = row_number().over(
        Window.partitionBy("started_at").orderBy(excess_errors.desc(), "cause")
    )
    return (
        null_safe_join(sessionized, explained_totals, ["step_start"])
        .groupBy("cause", "started_at")
        .agg(
            F.max("step_start").alias("last"),
            F.sum("explained").alias("explained"),
            *_spike_aggregates(),
        )
        .select(
            "started_at",
            shift_time("last", rule.step).alias("ended_at"),
            rank.alias("place"),
            "cause.*",
            "requests",
            "errors",
            (col("errors") / col("requests")).alias("error_rate"),
            (col("expected") / col("requests")).alias("normal_rate"),
            (excess_errors / col("explained")).alias("explained_share"),
        )
    )


def _spike_aggregates() -> list[Column]:
    return [*_count_aggregates(), F.sum("expected").alias("expected")]


def _select_root_causes(cells: DataFrame, rule: SpikeRule) -> DataFrame:
    """Greedily select the root causes of each time step, with their attributed request counts.

    Each iteration accepts every candidate that overlaps no higher-scoring one. The accepted causes'
    requests are then removed, and the other candidates are retested on the remainder.
    """
    multiple_testing_correction = log(1 + cells.count() * 2 ** len(DIMENSIONS))
    is_significant = _is_spike(rule, multiple_testing_correction + rule.min_evidence)
    dimension_count = sum(
        col("cause")[name].isNotNull().cast("int") for name in DIMENSIONS
    )
    # The all-wildcard cause is uninformative, so penalize it as much as the most specific one.
    penalty = rule.dimension_cost * when(
        dimension_count == 0, len(DIMENSIONS)
    ).otherwise(dimension_count)
    ranking_key = struct(
        F.round(_log_likelihood_ratio() * (1 - penalty), 6), "cause", "requests"
    ).alias("claim")
    cause_keys = ["step_start", "cause"]
    cell_keys = ["step_start", "cell"]

    remaining = cells.withColumn("cell", struct(*DIMENSIONS)).drop(*DIMENSIONS)
    remaining = remaining.withColumn("cause", explode(_candidate_causes()))
    results = []
    while not results or not results[-1].isEmpty():
        candidates = (
            remaining.groupBy(*cause_keys)
            .agg(*_spike_aggregates())
            .filter(is_significant)
        )
        scored_candidates = materialize(candidates.select(*cause_keys, ranking_key))
        candidate_cells = materialize(
            null_safe_join(remaining, scored_candidates, cause_keys, "inner")
        )
        accepted = materialize(
            candidate_cells.groupBy(*cell_keys, "requests", "errors", "expected")
            .agg(F.max("claim").alias("claim"))
            .groupBy("step_start", "claim")
            .agg(*_spike_aggregates())
            .filter(col("requests") == col("claim.requests"))
            .select("step_start", "claim.cause", "requests", "errors", "expected")
        )
        attributed_cells = candidate_cells.join(accepted, cause_keys, "left_semi")
        remaining = candidate_cells.join(attributed_cells, cell_keys, "left_anti").drop(
            "claim"
        )
        results.append(accepted)
    return reduce(DataFrame.unionByName, results)


def _candidate_causes() -> Column:
    """Return all subsets of a cell's non-null dimensions, as structs with the other fields null."""

    def build_cause(fixed_dimensions: tuple[str, ...]) -> Column:
        wildcard = lit(None).cast("string")
        values = (
            col("cell")[name] if name in fixed_dimensions else wildcard
            for name in DIMENSIONS
        )
        return struct(*(value.alias(name) for value, name in zip(values, DIMENSIONS)))

    sizes = range(len(DIMENSIONS) + 1)
    subsets = (subset for size in sizes for subset in combinations(DIMENSIONS, size))
    return array_distinct(array(*map(build_cause, subsets)))


def _with_expected_errors(cells: DataFrame, rule: SpikeRule) -> DataFrame:
    """Add ``expected`` errors, using the highest baseline rate among the cell's dimensions."""
    unpivoted = cells.select(
        "*", posexplode(array(*DIMENSIONS)).alias("dimension", "name")
    )
    step_counts = materialize(
        unpivoted.groupBy("dimension", "name", "step_start").agg(*_count_aggregates())
    )

    def estimate_rates(counts: DataFrame) -> DataFrame:
        requests, errors = counts.agg(*_count_aggregates()).first()
        # Laplace smoothing keeps rates strictly between 0 and 1, so their logarithms are defined.
        prior_errors = rule.prior_requests * ((errors or 0) + 1) / ((requests or 0) + 2)
        rate = (F.sum("errors") + prior_errors) / (
            F.sum("requests") + rule.prior_requests
        )
        return counts.groupBy("dimension", "name").agg(rate.alias("rate"))

    # First-pass rates include the spikes, so use them only to filter out the outlier steps.
    first_pass = null_safe_join(
        step_counts, estimate_rates(step_counts), ["dimension", "name"]
    )
    first_pass = first_pass.withColumn("expected", col("requests") * col("rate"))
    baseline_rates = materialize(
        estimate_rates(first_pass.filter(~_is_spike(rule, _MIN_OUTLIER_LLR)))
    )

    cell_rates = cells.withColumn("highest", lit(None).cast("double"))
    for index, name in enumerate(DIMENSIONS):
        dimension_rates = baseline_rates.filter(col("dimension") == index).select(
            col("name").alias(name), "rate"
        )
        cell_rates = null_safe_join(cell_rates, dimension_rates, [name]).withColumn(
            "highest", greatest("highest", "rate")
        )
        cell_rates = cell_rates.drop("rate")
    fallback_rate = baseline_rates.agg(avg("rate")).scalar()
    expected = col("requests") * coalesce("highest", fallback_rate)
    return materialize(cell_rates.select(*cells.columns, expected.alias("expected")))


def _log_likelihood_ratio() -> Column:
    """Return the log-likelihood ratio of the observed error rate against the expected rate."""

    def llr_term(observed: Column, expected: Column) -> Column:
        return zeroifnull(observed * ln(observed / expected))

    requests = col("requests")
    errors = col("errors")
    expected = col("expected")
    return llr_term(errors, expected) + llr_term(requests - errors, requests - expected)


def _is_spike(rule: SpikeRule, min_llr: float) -> Column:
    is_elevated = col("errors") >= col("expected") * rule.min_lift
    return is_elevated & (_log_likelihood_ratio() >= min_llr)
