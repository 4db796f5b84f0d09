"""Test BPE encoding and WordPiece token counts against the tiktoken and tokenizers libraries."""

import hashlib
import os
import random
from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from minutemill.llm import queries
from minutemill.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCoder,
    decode_tokens,
    encode_texts,
)
from minutemill.llm.rank_queue import RankQueue
from minutemill.llm.token_counts import (
    PieceAutomaton,
    _TokenCountCache,
    count_tokens,
    load_word_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    library_encoding,
    create_documents_from_texts,
    get_token_ranks_path,
    load_sample_texts,
)
from tests.support import create_df, collect_sorted_rows

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@pytest.mark.parametrize("ranks", [1, 64, 65, 4096, 300_000])
def test_rank_queue_pops_lowest_rank_first(ranks):
    rng = np.random.default_rng(ranks)
    queue = RankQueue(ranks)
    pending = []
    for step in range(200):
        pushed = rng.integers(0, ranks + 1, 3 if step < 50 else 0)
        queue.push(pushed, np.full(len(pushed), step))
        pending = sorted([*pending, *((rank, step) for rank in pushed if rank < ranks)])
        assert bool(queue) == bool(pending)
        if pending:
            rank, positions = queue.pop()
            assert [(rank, position) for position in sorted(positions)] == pending[
                : len(positions)
            ]
            pending = pending[len(positions) :]
            assert not pending or pending[0][0] > rank


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_token_ids_match_tiktoken_and_round_trip(name):
    rng = random.Random(1)
    fragments = [*"aé日🙂 \n\t\r'7²٣.\x1c\x85  ᠎́\0", "'s", "'LL", " the", "  "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += [row[1] or "" for row in EDGE_CASE_ROWS]
    texts += [unit * 5001 for unit in ("a", "ab", "-", " ", "0")]
    texts.append("".join(rng.choices("etaoinshr", k=200_000)))
    coder = BytePairCoder.load(get_token_ranks_path(name))

    ids = coder.encode(pa.array(texts))

    assert ids.to_pylist() == [
        library_encoding(name).encode_ordinary(text) for text in texts
    ]
    assert coder.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(20))
def test_merges_match_tiktoken_for_random_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for size in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=size)
    ]
    ranks = {
        token: rank
        for rank, token in enumerate(SINGLE_BYTES + rng.sample(multibyte_tokens, 35))
    }
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["".join(rng.choices("aaabb ", k=rng.randrange(40))) for _ in range(100)]

    ids = BytePairCoder(ranks).encode(pa.array(texts))

    assert ids.to_pylist() == list(map(reference.encode_ordinary, texts))


def test_mixed_whitespace_splitting_matches_tiktoken():
    spaces = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    texts = [
        "".join(characters)
        for space in spaces
        for characters in product([" ", space, "a", "я", "’"], repeat=4)
    ]

    ids = queries.load_default_tokenizer().encode(pa.array(["cut off", *texts])[1:])

    assert ids.to_pylist() == list(map(library_encoding().encode_ordinary, texts))


def test_encode_avoids_per_word_regex_calls():
    coder = queries.load_default_tokenizer()
    coder._pattern = Mock(wraps=coder._pattern, pattern=SPLIT_PATTERN)
    text = " ".join(map("".join, product("etaoinsé", repeat=4)))

    ids = coder.encode(pa.array([text]))

    assert ids.to_pylist() == [library_encoding().encode_ordinary(text)]
    assert len(coder._pattern.method_calls) == 0


def test_batched_pre_tokenization_matches_regex():
    texts = list(map("".join, product("'stmdrvelS7!日 \n", repeat=4)))
    texts += map("".join, product(["", "'", "s", "ll", "!", " ", "\u2003"], repeat=5))

    pre_tokens = (
        queries.load_default_tokenizer()
        ._split(pa.array(texts))
        .cast(pa.list_(pa.string()))
    )

    assert pre_tokens.to_pylist() == list(
        map(regex.compile(SPLIT_PATTERN).findall, texts)
    )


def test_pre_tokenization_matches_regex_for_all_unicode_characters():
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))

    pre_tokens = (
        queries.load_default_tokenizer()
        ._split(pa.array([text]))
        .values.cast(pa.string())
    )

    assert pre_tokens.to_pylist() == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("last", [65_533, 65_534, 65_535, 65_536, 200_000])
def test_supports_sparse_ranks_and_ranks_above_16_bits(last):
    ranks = {token: rank for rank, token in enumerate(SINGLE_BYTES)}
    coder = BytePairCoder(ranks | {b"ab": last - 1, b"abab": last})

    ids = coder.encode(pa.array(["abab", "abababc"]))

    assert ids.type == pa.list_(pa.int32())
    assert ids.to_pylist() == [[last], [last, last - 1, ord("c")]]


@pytest.mark.parametrize(
    "texts", [[], [""], ["", ""], [" "], ["", "a ", "", "b", " c", ""]]
)
def test_encodes_empty_batches_and_blank_texts(texts):
    coder = BytePairCoder({token: rank for rank, token in enumerate(SINGLE_BYTES)})

    ids = coder.encode(pa.array(texts, pa.string()))

    assert ids.to_pylist() == [list(text.encode()) for text in texts]


def test_custom_pattern_allows_merges_across_spaces():
    ranks = {token: rank for rank, token in enumerate([*SINGLE_BYTES, b"a ", b"a b"])}

    ids = BytePairCoder(ranks, pattern=r"[^,]+|,").encode(pa.array(["a b,a bc"]))

    assert ids.to_pylist() == [[257, ord(","), 257, ord("c")]]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCoder({token: rank for rank, token in enumerate(SINGLE_BYTES[1:])})


def test_decode_tokens_round_trips_and_returns_null_for_invalid_ids(spark):
    coder = queries.load_default_tokenizer()
    encoded_df = encode_texts(
        create_documents_from_texts(spark, ["Héllo 🙂", None]), coder
    )
    invalid_rows = [(2, None), (3, [0, None]), (4, [-1]), (5, [50_256])]

    tokens_df = encoded_df.union(
        create_df(spark, "doc_id bigint, token_ids array<int>", invalid_rows)
    )

    decoded = [
        content
        for _, content in collect_sorted_rows(
            decode_tokens(tokens_df.coalesce(1), coder)
        )
    ]
    assert decoded == ["Héllo 🙂".encode(), b"", None, None, None, None]


def test_sample_digests_match_tiktoken(spark, sample_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library_encoding().encode_ordinary(text)
        hash_inputs = (" ".join(map(str, ids)), text)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    expected = sorted(
        build_expected_row(*document)
        for document in load_sample_texts(sample_dir).items()
    )

    assert (
        collect_sorted_rows(queries.byte_pair_round_trip(spark, sample_dir)) == expected
    )


def make_reference_token_counter(pieces):
    vocabulary = {
        piece: token_id for token_id, piece in enumerate(["<unknown>", *pieces])
    }
    model = WordPiece(vocabulary, unk_token="<unknown>", max_input_chars_per_word=10**9)
    return lambda word: sum(token.id != 0 for token in model.tokenize(word))


SHORT_WORDS = st.text("abé", min_size=1, max_size=4)


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.sets(SHORT_WORDS | SHORT_WORDS.map("##{}".format), min_size=5, max_size=25),
    st.lists(st.text("abé", min_size=1, max_size=10), min_size=10, max_size=10),
)
def test_automaton_counts_equal_greedy_longest_match(pieces, words):
    automaton = PieceAutomaton(pieces)
    reference_counter = make_reference_token_counter(pieces)

    assert [automaton.count(word.encode()) for word in words] == list(
        map(reference_counter, words)
    )


def test_count_tokens_handles_long_words_and_counts_unknown_words_as_one(
    spark, tmp_path
):
    (tmp_path / "pieces.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    automaton = PieceAutomaton(load_word_pieces(str(tmp_path / "pieces.txt")))
    texts = ["abcdz abcdx\nabcz", "a" + "b" * 1_000_000, " ", None]

    assert collect_sorted_rows(
        count_tokens(create_documents_from_texts(spark, texts), automaton)
    ) == [
        (0, 3, 6, 1),
        (1, 1, 1_000_001, 0),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
    ]


def test_sample_token_counts_match_reference_tokenizer(spark, sample_dir):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    reference_counter = make_reference_token_counter(load_word_pieces(model_path))
    expected = {
        doc_id: sum(reference_counter(word) or 1 for word in text.split())
        for doc_id, text in load_sample_texts(sample_dir).items()
    }

    counts_df = queries.word_piece_counts(spark, sample_dir)

    assert dict(collect_sorted_rows(counts_df, "doc_id", "n_tokens")) == expected


def test_token_count_cache_limits_size_and_key_length():
    cache = _TokenCountCache(PieceAutomaton(["a", "##a"]), capacity=10)
    lengths = [*range(1, 200), *range(1, 200)]

    assert [cache[b"a" * length] for length in lengths] == lengths
    assert 0 < len(cache) <= 10 and max(map(len, cache)) <= 64
