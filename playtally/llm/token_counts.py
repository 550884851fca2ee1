"""Count greedy WordPiece tokens with a linear-time longest-match automaton.

The automaton (Song et al., "Fast WordPiece Tokenization", 2021) is a trie over the vocabulary. On a mismatch, a failure
link gives the state to resume from, and a precomputed failure pop count gives the number of pieces that greedy matching
has completed. Matching never backtracks, and the pieces are never materialized.
"""

import json
from collections import deque
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import lengths_to_offsets, split_words
from playtally.llm.rows import unique_column_name, text_or_empty
from playtally.llm.tasks import make_text_udf

CONTINUATION_PREFIX = "##"
COUNT_COLUMNS = ["n_words", "n_tokens", "n_unknown"]

_WORD_START, _WITHIN_WORD, _DEAD_END = 0, 1, -1


def read_vocabulary(path: str) -> list[str]:
    """Read a vocabulary as word pieces, with continuation pieces prefixed by ``##``.

    Supports a SentencePiece ``.model``, a WordPiece tokenizer ``.json``, or a text file with one piece per line.
    """
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        regular_ids = [
            i
            for i in piece_ids
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        return [
            piece[1:] if piece[0] == "▁" else CONTINUATION_PREFIX + piece
            for piece in model.id_to_piece(regular_ids)
        ]
    content = Path(path).read_text(encoding="utf-8")
    return (
        list(json.loads(content)["model"]["vocab"])
        if path.endswith(".json")
        else content.split()
    )


class PieceAutomaton:
    """Counts the pieces in a word. An empty vocabulary entry is a standalone word-start marker, counted as one token."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_states = {self._add(piece) for piece in vocabulary}
        self._failure = [
            _WITHIN_WORD if state in terminal_states else _DEAD_END
            for state in range(len(self._edges))
        ]
        self._popped = [
            int(state in terminal_states) for state in range(len(self._edges))
        ]
        queue = deque([_WITHIN_WORD, _WORD_START])
        while queue:
            parent = queue.popleft()
            for character, state in self._edges[parent].items():
                queue.append(state)
                if state not in terminal_states:
                    self._link(parent, character, state)

    def _add(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        state = _WITHIN_WORD if is_continuation else _WORD_START
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            state = self._edges[state].setdefault(character, len(self._edges))
            if state == len(self._edges):
                self._edges.append({})
        return state

    def _link(self, parent: int, character: str, state: int) -> None:
        """Set a state's failure link and pop count by following the parent's links until one accepts ``character``."""
        fallback = self._failure[parent]
        pop_count = self._popped[parent]
        while fallback != _DEAD_END and character not in self._edges[fallback]:
            fallback, pop_count = (
                self._failure[fallback],
                pop_count + self._popped[fallback],
            )
        if fallback != _DEAD_END:
            self._failure[state], self._popped[state] = (
                self._edges[fallback][character],
                pop_count,
            )

    def count(self, word: str) -> int:
        """Return the number of pieces under greedy longest-match, or 0 if the word cannot be fully tokenized."""
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        state, num_pieces = _WORD_START, 0
        for character in word:
            while character not in edges[state]:
                num_pieces = num_pieces + pop_counts[state]
                state = failure_links[state]
                if state == _DEAD_END:
                    return 0
            state = edges[state][character]
        while state not in (_WITHIN_WORD, _DEAD_END):
            num_pieces = num_pieces + pop_counts[state]
            state = failure_links[state]
        return num_pieces if state == _WITHIN_WORD else 0


@lru_cache(maxsize=2)
def _get_automaton(vocabulary: tuple[str, ...]) -> PieceAutomaton:
    return PieceAutomaton(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized counts as one unknown
    token. All counts are 0 for null and empty texts. Each row is counted independently, regardless of its id.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def count_batch(texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        token_counts = np.fromiter(
            map(_get_automaton(broadcast_vocab.value).count, distinct_words), np.int64
        )[np.asarray(words.indices)]
        running_totals = (
            offsets,
            lengths_to_offsets(np.maximum(token_counts, 1))[offsets],
            lengths_to_offsets(token_counts == 0)[offsets],
        )
        return pa.StructArray.from_arrays(
            [np.diff(total) for total in running_totals], COUNT_COLUMNS
        )

    count_udf = make_text_udf(
        docs.sparkSession,
        count_batch,
        f"struct<{', '.join(f'{name}: bigint' for name in COUNT_COLUMNS)}>",
    )
    counts_col = unique_column_name(docs, "counts")
    counts_df = docs.withColumn(counts_col, count_udf(text_or_empty()))
    return counts_df.withColumns(
        {name: F.col(counts_col)[name] for name in COUNT_COLUMNS}
    ).drop(counts_col)
