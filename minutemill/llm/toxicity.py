"""A fastText-style toxicity classifier: mean-pooled subword embeddings and a linear softmax layer.

Each word is represented as a bag of character n-grams, so an unseen misspelling still shares most
of its embeddings with the original word (Joulin et al., "Bag of Tricks for Efficient Text
Classification", 2017). A few words can make a long text toxic, but noise from the other n-grams
would dominate the average. Only discriminative n-grams therefore get an embedding; all others map
to the zero vector.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    lit,
    log,
    when,
    xxhash64,
    zeroifnull,
)

from minutemill.functions.numbers import sum_where
from minutemill.llm.grams import NgramCounts, CharacterNgrams, count_by_label
from minutemill.llm.texts import (
    Chunks,
    to_list_array,
    map_text_partitions,
    sanitize_text,
)
from minutemill.storage.workspace import cached

SUBWORDS = CharacterNgrams(shortest=4, longest=8, bits=22, in_word=str.isalnum)
THRESHOLD = 0.7
# Zero vectors added to every bag, so a single n-gram cannot cause a very short text to be flagged.
_PADDING = 200


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the toxicity model.

    Training uses at most ``max_documents`` labelled rows. Up to ``max_subwords`` n-grams get an
    embedding, ranked by G statistic. To qualify, an n-gram needs a G statistic of at least
    ``min_evidence`` and must be at least ``min_lift`` times as frequent in toxic texts. The two
    limits bound the data collected to the driver; the texts stay on the executors.
    """

    max_documents: int = 30_000
    max_subwords: int = 4_096
    min_evidence: float = 10.83
    min_lift: float = 3.0
    dimensions: int = 16
    epochs: int = 200
    learning_rate: float = 0.8
    weight_decay: float = 1e-9
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: one embedding per selected hash bucket and a clean/toxic softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Other label values and null ids are ignored, and texts are deduplicated per label. With no
    training examples, the model scores every text 0.5.
    """
    with cached(_build_training_examples(docs, labels, config)) as examples:
        buckets, g_statistics = _select_predictive_buckets(examples, config)
        features, targets = _build_ngram_features(examples, buckets)
    # Scale features by their G statistic, so spuriously correlated n-grams are learned most slowly.
    scale = g_statistics / g_statistics.max(initial=1)
    scaled_features = features._replace(times=features.times * scale[features.bucket])
    embeddings, weights, bias = _fit(scaled_features, targets, len(buckets), config)
    return ToxicityModel(buckets, embeddings * scale[:, None], weights, bias)


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return the probability that ``text`` is toxic, using only the bias if it has no words."""

    def score_partition(chunks: Chunks) -> Chunks:
        # Averaging commutes with the linear layer, so each embedding is projected only once.
        margins = np.zeros(SUBWORDS.buckets, np.float32)
        margins[model.buckets] = _logit_margin(model.embeddings @ model.weights)
        for bags in map(SUBWORDS.bags, chunks):
            mean_margin = bags.sums(margins) / (bags.sizes() + _PADDING)
            yield pa.array(_toxic_probability(mean_margin + _logit_margin(model.bias)))

    return map_text_partitions(score_partition, "double", text)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for every row.

    Duplicate rows and null ids are preserved.

    Texts are not truncated, and null or empty text is scored using only the bias. Other columns
    are ignored regardless of name. Empty input returns an empty DataFrame.
    """
    scored = docs.select("doc_id", toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and without a shuffle."""
    return docs.filter(toxicity_score(model) < threshold)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    sampled_labels = (
        labels.select("doc_id", col("toxic").cast("int").alias("label"))
        .filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .orderBy(xxhash64("doc_id", lit(config.seed)), "label")
        .limit(config.max_documents)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return labelled.select("label", sanitize_text().alias("text")).distinct()


def _select_predictive_buckets(
    examples: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets significantly overrepresented in toxic texts, and their G statistics."""
    is_toxic = col("label") == 1
    num_toxic, num_texts = examples.agg(count_if(is_toxic), F.count("*")).first()

    def log_likelihood(toxic: Column, total: Column) -> Column:
        terms = (
            when(count > 0, count * log(count / total))
            for count in (toxic, total - toxic)
        )
        return sum(map(zeroifnull, terms))

    toxic, total = col("toxic"), col("total")
    g_statistic = 2 * (
        log_likelihood(toxic, total)
        + log_likelihood(num_toxic - toxic, num_texts - total)
        - log_likelihood(lit(num_toxic), lit(num_texts))
    )
    lift = (
        (toxic + 0.5)
        / (num_toxic + 1)
        * (num_texts - num_toxic + 1)
        / (total - toxic + 0.5)
    )
    selected = (
        count_by_label(examples, 2, SUBWORDS, once_per_text=True)
        .groupBy("bucket")
        .agg(sum_where(is_toxic, "times").alias("toxic"), F.sum("times").alias("total"))
        .filter((lift >= config.min_lift) & (g_statistic >= config.min_evidence))
        .select("bucket", g_statistic.alias("evidence"))
        .orderBy(desc("evidence"), "bucket")
        .limit(config.max_subwords)
        .toArrow()
    )
    return selected["bucket"].to_numpy(), selected["evidence"].to_numpy()


def _build_ngram_features(
    examples: DataFrame, buckets: np.ndarray
) -> tuple[NgramCounts, np.ndarray]:
    """Return each example's relative n-gram frequencies over ``buckets``, and the labels."""

    def compute_frequencies(chunks: Chunks) -> Chunks:
        bucket_to_embedding = np.full(SUBWORDS.buckets, -1, np.int32)
        bucket_to_embedding[buckets] = np.arange(len(buckets))
        for bags in map(SUBWORDS.bags, chunks):
            selected = np.flatnonzero(bucket_to_embedding[bags.bucket] >= 0)
            row_indices = bags.row[selected]
            frequencies = (
                bags.times[selected] / (bags.sizes()[row_indices] + _PADDING)
            ).astype(np.float32)
            entries = pa.StructArray.from_arrays(
                [bucket_to_embedding[bags.bucket[selected]], frequencies],
                ["embedding", "share"],
            )
            yield to_list_array(np.bincount(row_indices, minlength=bags.texts), entries)

    features = map_text_partitions(
        compute_frequencies, "array<struct<embedding int, share float>>"
    )
    table = examples.select(
        xxhash64("text").alias("order"), "label", features.alias("bag")
    ).toArrow()
    # Floating-point sums are order-dependent, so sort to make results independent of partitioning.
    table = table.sort_by([("order", "ascending"), ("label", "ascending")])
    feature_lists = table["bag"].combine_chunks()
    embedding_ids, frequencies = (
        column.to_numpy() for column in feature_lists.flatten().flatten()
    )
    row_indices = pc.list_parent_indices(feature_lists).to_numpy()
    return (
        NgramCounts(
            len(table), row_indices, embedding_ids.astype(np.intp), frequencies
        ),
        table["label"].to_numpy(),
    )


def _fit(
    features: NgramCounts,
    labels: np.ndarray,
    num_embeddings: int,
    config: TrainingConfig,
) -> list[np.ndarray]:
    """Jointly fit the embeddings and softmax layer with full-batch Adam on cross-entropy loss."""
    rng = np.random.default_rng(config.seed)
    embeddings = rng.normal(0, 0.01, (num_embeddings, config.dimensions))
    weights = rng.normal(0, 1, (config.dimensions, 2))
    bias = np.zeros(2)
    optimisers = [_Adam(params) for params in (embeddings, weights, bias)]
    for epoch in range(config.epochs):
        margins = features.sums(_logit_margin(embeddings @ weights)) + _logit_margin(
            bias
        )
        errors = (_toxic_probability(margins) - labels) / max(len(labels), 1)
        margin_grad = np.bincount(
            features.bucket, features.times * errors[features.row], num_embeddings
        )
        logit_grad = np.outer(margin_grad, [-1, 1])
        gradients = (
            logit_grad @ weights.T + config.weight_decay * embeddings,
            embeddings.T @ logit_grad + config.weight_decay * weights,
            errors.sum() * np.array([-1, 1]),
        )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(gradient, config.learning_rate * (1 - epoch / config.epochs))
    return [embeddings, weights, bias]


def _logit_margin(logits: np.ndarray) -> np.ndarray:
    return logits[..., 1] - logits[..., 0]


def _toxic_probability(margin: np.ndarray) -> np.ndarray:
    """Return the sigmoid (two-class softmax) of the logit margin, using tanh to avoid overflow."""
    return (1 + np.tanh(margin / 2)) / 2


class _Adam:
    """An Adam optimiser that updates one parameter array in place (Kingma and Ba, 2015)."""

    def __init__(self, params: np.ndarray):
        self._values = params
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        denominator = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-12
        self._values -= (
            learning_rate * self._mean / (1 - 0.9**self._steps) / denominator
        )
