"""Detect benchmark contamination in training text.

Benchmark questions are indexed, and every passage of every document is run as a BM25 query against them (see ``bm25``).
Each retrieved item is then verified by the word n-gram overlap of its question and answer with the text around the
passage. Case and punctuation are ignored throughout.

The search never shuffles documents. Instead, the index is broadcast in shards of bounded size, with one pass per shard.
Term weights use statistics over all items, so scores do not depend on the sharding.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm import arrays
from playtally.llm.bm25 import Bm25Index, CollectionStatistics, compute_term_weights
from playtally.llm.rows import (
    ROW_KEY,
    join_on_computed_key,
    alias_columns,
    row_key,
    text_or_empty,
)
from playtally.llm.tasks import Columns, map_slices, count_parts
from playtally.sources.scratch import ScratchTables, materialize

# Indexing this much text takes about 100 MB per Python worker.
INDEX_BYTES = 16 * 2**20
# Longer questions are split into several index entries. Passages are twice this length and overlap by half, so any
# occurrence of an entry falls entirely within some passage.
ENTRY_WORDS = 64

_ENTRIES_SCHEMA = "shard bigint, terms array<string>"
_LEAK_COLUMNS = ["item_id", "score", "question_overlap", "answer_overlap"]
_LEAKS_SCHEMA = "id_key bigint, text_key bigint, item_id bigint, score double, question_overlap double, answer_overlap double"
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    A passage retrieves an item if its BM25 score, normalized by the question's self-score, is at least ``min_score``.
    Overlap is the fraction of words covered by shared n-grams of length ``run_words``. An item has leaked if both its
    question and answer reach ``min_overlap``, or if the question alone reaches ``question_only_overlap``. A question
    shorter than one n-gram can occur in clean text by chance, so its answer must also match.
    """

    min_score: float = 0.5
    run_words: int = 4
    min_overlap: float = 0.5
    question_only_overlap: float = 0.7

    def holds(
        self,
        question_overlap: float,
        answer_overlap: float | None,
        n_question_words: int,
    ) -> bool:
        is_question_match = (
            n_question_words >= self.run_words
            and question_overlap >= self.question_only_overlap
        )
        return (
            is_question_match
            or min(question_overlap, answer_overlap or 0.0) >= self.min_overlap
        )


DEFAULT_RULE = LeakRule()


def build_completion_items(
    benchmark: DataFrame, answer_fraction: float = 0.25
) -> DataFrame:
    """Split each ``(item_id, text)`` row into a question (the leading words) and an answer (the trailing words)."""
    words = F.regexp_extract_all(text_or_empty(), F.lit(r"\S+"), 0)
    n_question_words = F.ceil(F.size(words) * (1 - answer_fraction)).cast("int")
    parts = {
        "question": F.slice(words, 1, n_question_words),
        "answer": F.slice(words, n_question_words + 1, F.size(words)),
    }
    return benchmark.select(
        "item_id",
        *(F.array_join(part, " ").alias(name) for name, part in parts.items()),
    )


def mark_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = DEFAULT_RULE,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array with the ``item_id``, ``score`` and both overlaps of each match.

    ``items`` has ``item_id``, ``question`` and ``answer`` columns. A null text or question matches nothing. If an item
    has no answer, ``answer_overlap`` is null and only the question is checked. Items are deduplicated. IDs may be null
    or duplicated on either side: each document row is evaluated on its own text. If ``items`` is empty, all documents
    are clean. ``index_bytes`` affects performance only, never the result.
    """
    leaks = F.sort_array(F.collect_set(F.struct(*_LEAK_COLUMNS))).alias("leaks")
    joined = join_on_computed_key(
        docs,
        _find_leaks(docs, items, rule, index_bytes).groupBy(ROW_KEY).agg(leaks),
        row_key(),
    )
    return joined.withColumns(
        {
            "contaminated": F.col("leaks").isNotNull(),
            "leaks": F.coalesce("leaks", F.array()),
        }
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the rows that ``mark_leaks`` would flag, leaving the others unchanged."""
    return join_on_computed_key(
        docs,
        _find_leaks(docs, items, rule, INDEX_BYTES).select(ROW_KEY),
        row_key(),
        "left_anti",
    )


def _find_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule, index_bytes: int
) -> DataFrame:
    texts = docs.select(*alias_columns(row_key()), text_or_empty())
    shard_results = []
    with ScratchTables(docs.sparkSession, "items") as scratch:
        for shard_finder in _build_leak_finders(items, rule, index_bytes, scratch):
            finder = docs.sparkSession.sparkContext.broadcast(shard_finder)
            shard_results.append(
                materialize(
                    map_slices(
                        texts, partial(_find_batch_leaks, finder), _LEAKS_SCHEMA
                    ),
                    "leaks",
                )
            )
            finder.unpersist()
    return reduce(DataFrame.unionByName, shard_results)


def _build_leak_finders(
    items: DataFrame, rule: LeakRule, index_bytes: int, scratch: ScratchTables
) -> Iterator["LeakFinder"]:
    """Hash-partition the distinct items into shards of about ``index_bytes`` and yield a finder for each shard."""
    text_columns = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("question", "answer")
    )
    items = scratch.table(
        items.select(F.col("item_id").cast("bigint"), *text_columns).distinct()
    )
    n_shards = count_parts(
        items.agg(F.sum(F.octet_length(F.concat("question", "answer")) + 8)).first()[0],
        index_bytes,
    )
    items = items.withColumn("shard", F.pmod(F.xxhash64("*"), F.lit(n_shards)))

    entries = scratch.table(
        map_slices(
            items.select("shard", F.col("question").alias("text")),
            _build_index_entries,
            _ENTRIES_SCHEMA,
        )
    )
    n_entries, mean_length = entries.agg(
        F.count("*"), F.zeroifnull(F.avg(F.size("terms")))
    ).first()
    entry_terms = entries.select(
        "shard", F.explode(F.array_distinct("terms")).alias("term")
    )
    term_stats = scratch.table(
        entry_terms.groupBy("term").agg(
            F.count("*").alias("entries"), F.collect_set("shard").alias("shards")
        )
    )
    for shard in range(n_shards):
        shard_items = items.filter(F.col("shard") == shard).toArrow().sort_by("item_id")
        shard_terms = (
            term_stats.filter(F.array_contains("shards", shard))
            .drop("shards")
            .toArrow()
            .sort_by("term")
        )
        stats = CollectionStatistics(
            n_entries, mean_length, shard_terms["entries"].to_numpy()
        )
        yield LeakFinder(shard_items, shard_terms["term"].combine_chunks(), stats, rule)


def _build_index_entries(questions: pa.RecordBatch) -> Columns:
    words, offsets = _terms(questions["text"])
    rows, offsets = _compute_entry_offsets(offsets)
    return questions["shard"].take(rows), pa.ListArray.from_arrays(offsets, words)


def _compute_entry_offsets(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given question offsets, return the question row of each index entry and the entry offsets."""
    lengths = np.diff(offsets)
    entry_counts = -(-lengths // ENTRY_WORDS)
    rows = arrays.lengths_to_row_indices(entry_counts)
    return rows, np.append(
        offsets[rows]
        + arrays.concat_ranges(0, entry_counts) * lengths[rows] // entry_counts[rows],
        offsets[-1],
    )


def _find_batch_leaks(finder: Broadcast, batch: pa.RecordBatch) -> Columns:
    matches = list(finder.value.find(batch["text"]))
    rows, *leak_columns = zip(*matches) if matches else [()] * (1 + len(_LEAK_COLUMNS))
    return *batch.select(ROW_KEY).take(np.array(rows, np.int64)).columns, *leak_columns


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into lowercase alphanumeric terms, returning the flattened terms and per-text offsets."""
    data, offsets = arrays.to_ragged_bytes(
        pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pN\pM]", " ")
    )
    cleaned = np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8)
    return arrays.split_words(
        pc.utf8_lower(arrays.to_binary_column(cleaned, offsets).view(pa.large_string()))
    )


def _overlap_ratio(
    target: Sequence[int], context: Sequence[int], ngram_size: int
) -> float | None:
    """Return the fraction of ``target`` words covered by n-grams shared with ``context``, or None if it has no words.

    A target shorter than ``ngram_size`` must match in full.
    """
    if not target:
        return None
    n = min(ngram_size, len(target))
    context_ngrams = set(zip(*(context[shift:] for shift in range(n))))
    target_ngrams = enumerate(zip(*(target[shift:] for shift in range(n))))
    return len(
        {
            start + shift
            for start, ngram in target_ngrams
            if ngram in context_ngrams
            for shift in range(n)
        }
    ) / len(target)


class LeakFinder:
    """Retrieves and verifies the items of one shard. ``asked`` is the question vocabulary, in the order used by ``stats``."""

    def __init__(
        self,
        items: pa.Table,
        asked: pa.Array,
        stats: CollectionStatistics,
        rule: LeakRule,
    ) -> None:
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        questions, answers = (
            _terms(items[name].combine_chunks()) for name in ("question", "answer")
        )
        # Terms that appear only in answers get IDs after the indexed terms.
        self._indexed_terms = len(asked)
        self._vocabulary = pc.unique(
            pa.concat_arrays([asked.cast(pa.large_string()), answers[0]])
        )
        self._parts = [
            (self._numbers(words), offsets) for words, offsets in (questions, answers)
        ]
        terms, offsets = self._parts[0]
        self._item_of, offsets = _compute_entry_offsets(offsets)
        self._index = Bm25Index(
            compute_term_weights(terms, offsets, stats), len(asked), rule.min_score
        )

    def _numbers(self, words: pa.Array) -> np.ndarray:
        return np.asarray(pc.index_in(words, self._vocabulary).fill_null(-1), np.int64)

    def find(self, texts: pa.Array) -> Iterator[tuple]:
        """Return the row index, item ID, score and both overlaps of each leak, taken from its best-matching passage."""
        words, offsets = _terms(texts)
        terms = self._numbers(words)
        best_matches = {}
        for row, start, item, score in self._retrieve(terms, offsets):
            question, answer = (
                part_terms[bounds[item] : bounds[item + 1]].tolist()
                for part_terms, bounds in self._parts
            )
            margin = len(question) + len(answer)
            context = terms[
                max(start - margin, offsets[row]) : min(
                    start + 2 * ENTRY_WORDS + margin, offsets[row + 1]
                )
            ]
            overlaps = [
                _overlap_ratio(part, context.tolist(), self._rule.run_words)
                for part in (question, answer)
            ]
            if self._rule.holds(*overlaps, len(question)):
                best_matches[row, item] = max(
                    best_matches.get((row, item), ([], 0.0)), (overlaps, score)
                )
        return (
            (row, self._item_ids[item], score, *overlaps)
            for (row, item), (overlaps, score) in best_matches.items()
        )

    def _retrieve(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Query the index with every passage, yielding the row index, passage offset, item index and score of each hit."""
        passage_counts = np.maximum((np.diff(offsets) - 1) // ENTRY_WORDS, 1)
        rows = arrays.lengths_to_row_indices(passage_counts)
        starts = offsets[rows] + ENTRY_WORDS * arrays.concat_ranges(0, passage_counts)
        ends = np.minimum(starts + 2 * ENTRY_WORDS, offsets[rows + 1])

        is_indexed = (terms >= 0) & (terms < self._indexed_terms)
        query_terms = terms[is_indexed]
        prefix_counts = arrays.lengths_to_offsets(is_indexed)
        query_starts = prefix_counts[starts]
        lengths = prefix_counts[ends] - prefix_counts[starts]
        for passage, blocks in self._index.live_blocks(
            arrays.lengths_to_row_indices(lengths),
            query_terms[arrays.concat_ranges(query_starts, lengths)],
        ):
            query = set(
                query_terms[
                    query_starts[passage] : query_starts[passage] + lengths[passage]
                ].tolist()
            )
            for entry, score in self._index.search(query, blocks):
                yield int(rows[passage]), int(starts[passage]), int(
                    self._item_of[entry]
                ), score
