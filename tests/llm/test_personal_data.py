"""Tests for format- and context-based PII detection. All addresses, numbers and codes are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from minutemill.llm import queries
from minutemill.llm.mentions import PII_KINDS, context_patterns, find_mentions
from minutemill.llm.personal_data import BootstrapConfig, find_personal_data
from tests.llm.corpus import LONG_TEXT, create_documents_from_texts, load_sample_texts
from tests.support import create_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_reference_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [
    *"a@.-+ (0)é_\n",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "4111 1111",
    "11111111",
    "+1 555",
]


@settings(max_examples=3000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_mentions_match_reference_patterns(text):
    actual = [mention for mention in find_mentions(text) if mention[0]]
    assert sorted(actual) == sorted(find_reference_spans(text))


@pytest.mark.parametrize(
    "unit", ["a", "7", "a.", "1.", "a,", "1 ", "+1", "a@", "@a.", "(", "1(("]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    list(find_mentions(unit * 200_000))
    assert time.process_time() - start_time < 5


def test_context_patterns_use_adjacent_words():
    assert context_patterns("Please call: 12 today, ok? Bye", 13, 15) == [
        "_ today ok",
        "call _",
        "call _ today",
        "please call _",
    ]


def learned(spark, texts, **options) -> set[tuple[str, str]]:
    rows = find_personal_data(
        create_documents_from_texts(spark, texts), **options
    ).collect()
    spans = (
        (texts[row.doc_id], span) for row in rows for span in row.spans if span.learned
    )
    return {(span.kind, text[span.start : span.end]) for text, span in spans}


def test_learned_matches_seed_next_bootstrap_pass(spark):
    local_numbers = [f"555-01{number}-22" for number in range(10, 20)]
    texts = [f"ring +1 202 555 01{number}" for number in range(10, 40)]
    texts += [
        f"{word} {number}" for word in ("ring", "🙂 fax") for number in local_numbers
    ]
    texts += ["fax (030) 555 0199", "order 555-0188-77", "ring twice", "ring 42"]

    first_pass = {("phone", number) for number in local_numbers}
    assert learned(spark, texts, bootstrap=BootstrapConfig(max_passes=1)) == first_pass
    assert learned(spark, texts) == first_pass | {("phone", "(030) 555 0199")}


def test_bootstrap_ignores_ambiguous_contexts_and_duplicate_seeds(spark):
    texts = [
        f"see user{number}@mail.example see 192.0.2.{number}" for number in range(20)
    ]
    texts += ["dial +1 202 555 0100"] * 50 + ["see AB-123456", "dial 555-0123-45"]

    assert learned(spark, texts) == set()


def test_custom_seeds_bootstrap_new_pii_kind(spark):
    badges = [f"EMP-{number}" for number in range(100, 108)]
    seeds = create_df(
        spark, "kind string, value string", [("badge", badge) for badge in badges[:6]]
    )

    actual = learned(spark, [f"badge {badge}" for badge in badges], seeds=seeds)

    assert actual == {("badge", badge) for badge in badges}


def test_spans_use_code_point_offsets_at_end_of_long_text(spark):
    texts = [f"🙂{LONG_TEXT} 192.0.2.1@mail.example", None]

    spans = dict(
        find_personal_data(create_documents_from_texts(spark, texts)).collect()
    )

    start = len(LONG_TEXT) + 2
    assert [span[:3] for span in spans[0]] == [
        (start, start + 22, "email"),
        (start, start + 9, "ip"),
    ]
    assert spans[1] == []


def test_sample_spans_match_reference_patterns(spark, sample_dir):
    texts = load_sample_texts(sample_dir)

    rows = queries.personal_data_spans(spark, sample_dir).collect()

    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        reference_spans = find_reference_spans(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in reference_spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(PII_KINDS)
        ] == serialized
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in reference_spans)
            for kind in REFERENCE_PATTERNS
        ]
