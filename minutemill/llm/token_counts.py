"""Count WordPiece tokens in linear time without constructing the tokens.

Greedy WordPiece tokenizers repeatedly take the longest matching token. This implementation makes
a single pass over each word using a vocabulary trie. When no transition matches, a failure link
gives the number of tokens greedy matching would have emitted and the trie node for the remaining
suffix (Song et al., "Fast WordPiece Tokenization", 2021).
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from minutemill.llm.texts import Chunks, as_bytes, map_text_partitions

CONTINUATION_PREFIX = "##"
_WORD_START_PREFIX = "▁"
_WORD_ROOT = 0
_CONTINUATION_ROOT = 1
_NO_LINK = -1
_MAX_CACHED_WORD_LENGTH = 64
_COUNTS_ARROW_TYPE = pa.struct(
    dict.fromkeys(["n_words", "n_tokens", "n_unknown"], pa.int64())
)


def load_word_pieces(path: str) -> list[str]:
    """Load a vocabulary from a text file with one token per line or a SentencePiece ``.model``.

    Continuation tokens are prefixed with ``##``. For SentencePiece models, single-character tokens
    may also start a word, and control, unknown and byte tokens are excluded.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split("\n")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = []
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id)
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        if piece.startswith(_WORD_START_PREFIX):
            pieces.append(piece.lstrip(_WORD_START_PREFIX))
        else:
            pieces += [
                CONTINUATION_PREFIX + piece,
                *([piece] if len(piece) == 1 else []),
            ]
    return list(dict.fromkeys(filter(None, pieces)))


class PieceAutomaton:
    """A byte-level WordPiece trie with a failure link and a failure pop count for each node."""

    def __init__(self, pieces: Iterable[str]):
        self._children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._links = [_NO_LINK] * len(self._children)
        self._popped = [0] * len(self._children)
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self._children[parent].items():
                failure = (
                    (_CONTINUATION_ROOT, 1)
                    if node in terminal_nodes
                    else self._failure(parent, byte)
                )
                self._links[node], self._popped[node] = failure
                queue.append(node)

    def count(self, word: bytes) -> int:
        """Return the number of tokens in a non-empty word, or 0 if greedy matching fails."""
        children = self._children
        failure_links = self._links
        pop_counts = self._popped
        node, num_tokens = _WORD_ROOT, 0
        for byte in word:
            while (next_node := children[node].get(byte)) is None:
                num_tokens = num_tokens + pop_counts[node]
                node = failure_links[node]
                if node == _NO_LINK:
                    return 0
            node = next_node
        while node not in (_CONTINUATION_ROOT, _NO_LINK):
            num_tokens = num_tokens + pop_counts[node]
            node = failure_links[node]
        return 0 if node == _NO_LINK else num_tokens

    def _insert(self, piece: str) -> int:
        unprefixed = piece.removeprefix(CONTINUATION_PREFIX) or piece
        node = _WORD_ROOT if unprefixed == piece else _CONTINUATION_ROOT
        for byte in unprefixed.encode():
            node = self._children[node].setdefault(byte, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _failure(self, parent: int, byte: int) -> tuple[int, int]:
        """Follow the parent's failure links until a node has a transition on ``byte``."""
        node = self._links[parent]
        pop_count = self._popped[parent]
        while node != _NO_LINK and byte not in self._children[node]:
            node, pop_count = self._links[node], pop_count + self._popped[node]
        return (
            (_NO_LINK, 0)
            if node == _NO_LINK
            else (self._children[node][byte], pop_count)
        )


class _TokenCountCache(dict):
    """A cache of per-word token counts that stores only short words and is cleared when full."""

    def __init__(self, automaton: PieceAutomaton, capacity: int):
        self._count = automaton.count
        self._capacity = capacity

    def __missing__(self, word: bytes) -> int:
        num_tokens = self._count(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= self._capacity:
                self.clear()
            self[word] = num_tokens
        return num_tokens


def count_tokens(
    docs: DataFrame, automaton: PieceAutomaton, cache_size: int = 1 << 17
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per row, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized
    counts as one unknown token. Duplicate rows and null ids are preserved.

    Texts are not truncated, and all three counts are 0 for null or empty text. Other columns are
    ignored regardless of name. Empty input returns an empty DataFrame.
    """

    def count_partition(chunks: Chunks) -> Chunks:
        get_token_count = _TokenCountCache(automaton, cache_size).__getitem__

        def count_text(text: bytes) -> tuple[int, int, int]:
            counts = list(map(get_token_count, text.split()))
            num_unknown = counts.count(0)
            return len(counts), sum(counts) + num_unknown, num_unknown

        for texts in map(as_bytes, chunks):
            yield pa.array(list(map(count_text, texts)), _COUNTS_ARROW_TYPE)

    counts = map_text_partitions(
        count_partition, "struct<n_words bigint, n_tokens bigint, n_unknown bigint>"
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")
