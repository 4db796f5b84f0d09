"""Language identification by multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of all labelled documents. The model is one log-probability per language
and bucket, so its size does not depend on the corpus, and scoring needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from minutemill.llm.grams import CharacterNgrams, count_by_label
from minutemill.llm.texts import Chunks, map_text_partitions

UNDETERMINED = "und"
LETTER_NGRAMS = CharacterNgrams(shortest=1, longest=3, bits=16, in_word=str.isalpha)
# Limits the broadcast matrix to 64 MiB, or 256 languages with the default n-gram settings.
MAX_WEIGHTS = 1 << 24


@dataclass(frozen=True)
class LanguageModel:
    """The sorted ``languages``, with a log-prior and a row of log-probabilities for each."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    grams: CharacterNgrams


def train_language_model(
    docs: DataFrame, grams: CharacterNgrams = LETTER_NGRAMS, smoothing: float = 0.1
) -> LanguageModel:
    """Train on the ``text`` of every row with a non-null ``lang``, including duplicate rows.

    Raises ValueError if there are so many languages that the model would exceed ``MAX_WEIGHTS``.
    """
    labelled_docs = docs.select("lang", "text").dropna(subset="lang")
    max_languages = MAX_WEIGHTS // grams.buckets
    docs_per_lang = dict(
        sorted(labelled_docs.groupBy("lang").count().take(max_languages + 1))
    )
    if len(docs_per_lang) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages; hash the n-grams to fewer bits"
        )

    counts = np.full((len(docs_per_lang), grams.buckets), smoothing, np.float64)
    if docs_per_lang:
        label = array_position(lit(list(docs_per_lang)), col("lang")) - 1
        observed = count_by_label(
            labelled_docs.withColumn("label", label), len(docs_per_lang), grams
        ).toArrow()
        counts[observed["label"].to_numpy(), observed["bucket"].to_numpy()] += observed[
            "times"
        ].to_numpy()
    doc_counts = np.array(list(docs_per_lang.values()), np.float64)
    return LanguageModel(
        languages=tuple(docs_per_lang),
        log_priors=np.log(doc_counts / doc_counts.sum()),
        log_probabilities=np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
        grams=grams,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and its posterior ``score`` per row.

    The prediction is ``und`` with score 0 if the text has no letters or the model has no languages.
    Ties go to the language that sorts first. Duplicate rows and rows with null ids are also scored.

    Texts are scored in full, and null is treated as empty. Other columns are ignored regardless of
    their names. Empty input produces empty output.
    """
    if not model.languages:
        fallback_columns = lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        return docs.select("doc_id", *fallback_columns)
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    grams = model.grams
    log_priors = model.log_priors
    languages = np.array(model.languages, object)

    def predict(chunks: Chunks) -> Chunks:
        for counts in map(grams.bags, chunks):
            log_joint = (
                np.column_stack([counts.sums(row) for row in broadcast_log_probs.value])
                + log_priors
            )
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            has_letter = counts.sizes() > 0
            language = np.where(
                has_letter, languages[log_joint.argmax(axis=1)], UNDETERMINED
            )
            yield pa.StructArray.from_arrays(
                [pa.array(language, pa.string()), posterior * has_letter],
                ["lang_pred", "score"],
            )

    prediction = map_text_partitions(predict, "struct<lang_pred string, score double>")
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )
