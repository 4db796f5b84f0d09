"""Small test corpora. All texts, names, addresses and numbers in these tests are synthetic."""

import base64
import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from minutemill.llm.byte_bpe import SPLIT_PATTERN
from minutemill.llm.tables import DOCUMENT_SCHEMA
from tests.support import create_df

# Operator output and intermediate column names that could collide with a caller's columns.
CONFLICTING_COLUMN_NAMES = (
    "score predicted label toxic spans mentions kind row place fingerprint component_id node "
    "token_ids encoded decoded n_tokens counts digest content copies keep_id kept sketch size "
    "weight target rank whole chance before order block name lang_pred prediction col"
).split()


def generate_text(seed: int, num_words: int = 200) -> str:
    """Generate random words from a vocabulary large enough that two texts share no phrase."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=4)) for _ in range(num_words)
    )


LONG_TEXT = generate_text(0, 150_000)
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "", 0),
    (3, " \t\r\n\x0b\x0c", "en", "a", 6),
    (4, "one", "en", "a", 3),
    (5, "Équipe İ ß 日本語 🙂 x\x00y\x1cz <|endoftext|>", "fr", "b", None),
    (6, LONG_TEXT, "de", "b", len(LONG_TEXT)),
    (7, generate_text(7), "en", "a", 999),
    (7, generate_text(7), "en", "a", 999),
    (-(2**63), generate_text(7), None, "b", 999),
    (2**63 - 1, generate_text(8), "en", None, 999),
    (None, generate_text(9), "en", "a", 999),
]
EDGE_CASE_ROWS_WITH_ID = [row for row in EDGE_CASE_ROWS if row[0] is not None]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the five-column document schema."""
    return create_df(spark, DOCUMENT_SCHEMA, rows)


def create_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(
        spark,
        DOCUMENT_SCHEMA,
        [{"doc_id": i, "text": text} for i, text in enumerate(texts)],
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a placeholder string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return docs.withColumns(
        {name: lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def load_sample_texts(sample_dir: str) -> dict[int, str]:
    """Load the sample corpus texts, keyed by ``doc_id``."""
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    return dict(zip(*table.to_pydict().values()))


def get_token_ranks_path(name: str = "byte_bpe_50k") -> str:
    """Return the path to a public token ranks file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")


@cache
def library_encoding(name: str = "byte_bpe_50k") -> tiktoken.Encoding:
    """Build the reference tiktoken encoding from the named token ranks file."""
    lines = map(bytes.split, Path(get_token_ranks_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
