"""Resamples the sources of a corpus to target weights, using only DataFrame functions.

A source whose target is 2.4 times its size always contributes two full copies of every document.
The other 0.4 is a Pareto order sample (Rosén, "On sampling with probability proportional to size",
1997): documents are ranked by random odds divided by their inclusion odds, then selected in
ascending order until the sample reaches its fixed size. Targets and sample sizes are word counts.

The sampling plan has one row per source, and each document is evaluated against it independently.
Texts are therefore not shuffled, and no source is ever sorted in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    left,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from minutemill.functions.numbers import sum_or_zero, sum_where
from minutemill.operators.joins import null_safe_join
from minutemill.operators.ordered import RunningAggregate, scan
from minutemill.storage.workspace import materialize

_BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class MixRule:
    """Size and sampling settings for the mixed corpus.

    The target size is ``budget`` times the corpus word count, with at most ``max_copies`` copies of
    any document. Within a source, inclusion odds scale with ``(size + 1) ** length_preference``, so
    very short documents are the most likely to be dropped; 0 gives uniform sampling.
    """

    budget: float = 1.0
    max_copies: int = 3
    length_preference: float = 0.25
    seed: int = 0


def word_count(text: Column | str = "text") -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return zeroifnull(regexp_count(text, lit(r"\S++"))).cast("long")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight``, cycling ``weights`` in code point order, null last."""
    sort_key = coalesce(concat(lit("0"), "source"), lit("1"))
    sources = docs.select("source").distinct().withColumn("name", sort_key)
    ranked = scan(
        sources,
        [],
        "name",
        left("name", lit(3)),
        {"place": RunningAggregate(F.sum, lit(1))},
    )
    index = (zeroifnull("place") % len(weights)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in weights])[index].alias("weight")
    )


def allocate_copies(
    docs: DataFrame, weights: DataFrame, rule: MixRule = MixRule()
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    ``weights`` maps each ``source`` to a ``weight``. Null is treated as a regular source, and
    sources without a positive weight get no copies. A target is capped at ``max_copies`` times the
    source's size, and the excess is redistributed to the other sources by weight. Each source is
    within half a document of its target. Sampling depends only on ``doc_id`` and ``size``, so it is
    deterministic; rows that tie on both, including null ids, are selected or skipped together.

    Texts are measured in full, and a null or empty text has size 0. Other columns are ignored
    regardless of their names. Empty input produces empty output.
    """
    sizes = materialize(_select_with_size(docs), "sizes")
    with_plan = null_safe_join(
        sizes, _build_sampling_plan(sizes, weights, rule), ["source"]
    )
    return with_plan.select(
        *sizes.columns, "source_size", "target", _copy_count(rule).alias("copies")
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, rule: MixRule = MixRule()
) -> DataFrame:
    """Return each row unchanged, repeated by its copy count from :func:`allocate_copies`."""
    plan = _build_sampling_plan(
        materialize(_select_with_size(docs), "sizes"), weights, rule
    )
    with_plan = null_safe_join(
        _select_with_size(docs, struct("*").alias("row")), plan, ["source"]
    )
    return with_plan.select(
        "row", explode(array_repeat(lit(0), _copy_count(rule)))
    ).select("row.*")


def _select_with_size(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return docs.select("doc_id", "source", word_count().alias("size"), *extra_columns)


def _build_sampling_plan(
    sizes: DataFrame, weights: DataFrame, rule: MixRule
) -> DataFrame:
    """Compute each source's ``whole`` copies, extra-copy ``chance`` and ``last_rank`` cutoff."""
    rate = zeroifnull(try_divide("target", "source_size"))
    targets = _compute_target_sizes(sizes, weights, rule).withColumns(
        {"whole": floor(rate), "chance": rate - floor(rate)}
    )
    # Rank times the source's odds is the odds of a roughly uniform value, so blocks are balanced.
    num_blocks = _BLOCKS_PER_TASK * int(
        sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block = floor(num_blocks - num_blocks / (1 + col("rank") * _odds(col("chance"))))
    sample_size = col("target") - col("whole") * col("source_size")
    ranked = (
        null_safe_join(sizes, targets.filter(col("chance") > 0), ["source"], "inner")
        .withColumn("rank", _pareto_rank(rule))
        .select(
            "source",
            "size",
            "rank",
            block.alias("block"),
            sample_size.alias("sample_size"),
        )
    )
    cutoffs = (
        scan(
            ranked,
            ["source"],
            "rank",
            col("block"),
            {"before": RunningAggregate(F.sum, col("size"))},
        )
        .filter(zeroifnull("before") + col("size") / 2 <= col("sample_size"))
        .groupBy("source")
        .agg(F.max("rank").alias("last_rank"))
    )
    return materialize(null_safe_join(targets, cutoffs, ["source"]), "mix")


def _compute_target_sizes(
    sizes: DataFrame, weights: DataFrame, rule: MixRule
) -> DataFrame:
    """Compute targets by raising words per unit weight until uncapped sources use up the budget."""
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    weight = greatest(F.max("weight"), lit(0.0)).alias("weight")
    sources = null_safe_join(totals, weights.groupBy("source").agg(weight), ["source"])
    sources = materialize(sources.fillna(0.0, "weight"), "sources")

    cap = col("source_size").cast("double") * rule.max_copies
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= cap
        remaining_budget = sum_or_zero("source_size") * rule.budget - sum_where(
            is_capped, cap
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, sum_where(~is_capped, "weight"))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(cap, col("weight") * scale))
        scale = next_scale


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)


def _pareto_rank(rule: MixRule) -> Column:
    """Return random odds divided by inclusion odds, or null if the source needs no sampling."""
    random_bits = shiftrightunsigned(
        xxhash64(lit(rule.seed), col("doc_id").cast("long")), 12
    )
    relative_size = (col("size") + 1) / (col("source_size") / col("documents") + 1)
    inclusion_odds = _odds(col("chance")) * relative_size**rule.length_preference
    return try_divide(_odds((random_bits + 0.5) / 2**52), inclusion_odds)


def _copy_count(rule: MixRule) -> Column:
    extra_copy = when(_pareto_rank(rule) <= col("last_rank"), 1).otherwise(0)
    return (col("whole") + extra_copy).cast("int")
