"""A BM25 inverted index that uses block-max WAND to find every entry meeting a score threshold.

Scores are normalized by each entry's score against its own text, so one threshold works for short and long entries.
A *block* is a contiguous range of entry IDs, aligned across all posting lists. This lets one vectorized operation find
the candidate blocks for many queries (Dimopoulos et al., 2013); the WAND cursors (Broder et al., 2003; Ding and Suel,
2011) then visit only those blocks. Both steps prune by upper bounds, so there are no false negatives.
"""

import math
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from playtally.llm import arrays

K1, B = 1.2, 0.75
# A block's upper bound sums the query terms found in any of its entries, so long queries need small blocks.
BLOCK_ENTRIES = 2
# Block selection assumes that an entry's lowest-weight terms match, up to this fraction of the threshold. These are
# common words, whose long posting lists would otherwise dominate the cost.
_ASSUMED_SHARE = 0.2
# Each query batch reads about this many block maxima, so working memory does not grow with the index.
_MAXIMA_AT_ONCE = 2**18
_ROUNDING_TOLERANCE = 1e-9
_SENTINEL_KEY = np.iinfo(np.int64).max


class CollectionStatistics(NamedTuple):
    """BM25 statistics for the whole collection, which may be sharded across several indexes."""

    entries: int
    mean_length: float
    entries_with_term: np.ndarray


class Postings(NamedTuple):
    entry: np.ndarray
    term: np.ndarray
    weight: np.ndarray


def compute_term_weights(
    terms: np.ndarray, offsets: np.ndarray, stats: CollectionStatistics
) -> Postings:
    """Compute BM25 weights for a ragged array of term IDs, normalized to sum to 1 per entry."""
    lengths = np.diff(offsets)
    vocab_size = len(stats.entries_with_term)
    pair_keys, term_freqs = np.unique(
        arrays.lengths_to_row_indices(lengths) * vocab_size + terms, return_counts=True
    )
    entry, term = np.divmod(pair_keys, vocab_size)
    doc_freqs = stats.entries_with_term[term]
    idf = np.log1p((stats.entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
    length_norm = K1 * (1 - B + B * lengths[entry] / stats.mean_length)
    weights = idf * term_freqs * (K1 + 1) / (term_freqs + length_norm)
    return Postings(entry, term, weights / np.bincount(entry, weights)[entry])


def _prune_postings(postings: Postings, weight_budget: float) -> Postings:
    """Drop each entry's lowest-weight postings while their total weight stays below ``weight_budget``."""
    order = np.lexsort((postings.weight, postings.entry))
    entry = postings.entry[order]
    cum_weights = np.append(0.0, np.cumsum(postings.weight[order]))
    keep_mask = (
        cum_weights[1:] - cum_weights[np.searchsorted(entry, entry)]
        > weight_budget - _ROUNDING_TOLERANCE
    )
    return Postings(*(column[order[keep_mask]] for column in postings))


class _PostingLists:
    """Per-term lists of sorted IDs below ``span`` and the maximum weight of each, stored in two flat arrays."""

    def __init__(
        self, terms: np.ndarray, ids: np.ndarray | int, weights: np.ndarray, span: int
    ) -> None:
        keys, order = arrays.sort_with_indices(terms * span + ids)
        key_starts = arrays.run_starts(keys)
        self.span = span
        self.keys = np.append(keys[key_starts], _SENTINEL_KEY)
        self.weights = np.append(np.maximum.reduceat(weights[order], key_starts), 0.0)

    def place_of(self, terms: np.ndarray, target_id: int) -> np.ndarray:
        return np.searchsorted(self.keys, terms * self.span + target_id)

    def next_from(self, terms: np.ndarray, target_id: int) -> np.ndarray:
        """Return each term's first ID at or after ``target_id``, or a value of at least ``span`` if there is none."""
        return self.keys[self.place_of(terms, target_id)] - terms * self.span

    def weights_at(self, terms: np.ndarray, target_id: int) -> np.ndarray:
        """Return each term's weight for ``target_id``, or 0 if it is absent."""
        positions = self.place_of(terms, target_id)
        return self.weights[positions] * (
            self.keys[positions] == terms * self.span + target_id
        )


class Bm25Index:
    """An inverted index over term IDs below ``vocab_size``. Uses about 50 bytes per posting."""

    def __init__(self, postings: Postings, vocab_size: int, threshold: float) -> None:
        self._terms = vocab_size
        self._threshold = threshold - _ROUNDING_TOLERANCE
        self._assumed = threshold * _ASSUMED_SHARE
        entry, term, weight = postings
        n_blocks = int(entry.max(initial=0)) // BLOCK_ENTRIES + 1
        self._postings = _PostingLists(term, entry, weight, n_blocks * BLOCK_ENTRIES)
        self._block_maxima = _PostingLists(
            term, entry // BLOCK_ENTRIES, weight, n_blocks
        )
        self._maxima = _PostingLists(term, 0, weight, 1).weights_at(
            np.arange(vocab_size), 0
        )
        entry, term, weight = _prune_postings(postings, self._assumed)
        self._heavy = _PostingLists(term, entry // BLOCK_ENTRIES, weight, n_blocks)
        self._heavy_starts = self._heavy.place_of(np.arange(vocab_size + 1), 0)

    def live_blocks(
        self, query_ids: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, list[int]]]:
        """Given (query ID, term) pairs, yield each query that may have matches, along with its candidate blocks."""
        query_ids, terms = np.divmod(
            arrays.distinct(query_ids * self._terms + terms), self._terms
        )
        counts = np.diff(self._heavy_starts)[terms]
        query_starts = arrays.run_starts(query_ids)
        batch_starts = query_starts[
            arrays.run_starts(
                arrays.lengths_to_offsets(counts)[query_starts] // _MAXIMA_AT_ONCE
            )
        ]
        for start, end in pairwise([*batch_starts.tolist(), len(query_ids)]):
            yield from self._live_blocks_of(
                query_ids[start:end], terms[start:end], counts[start:end]
            )

    def _live_blocks_of(
        self, query_ids: np.ndarray, terms: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, list[int]]]:
        pruned = self._heavy
        positions = arrays.concat_ranges(self._heavy_starts[terms], counts)
        # Re-key from (term, block) to (query, block).
        keys, order = arrays.sort_with_indices(
            pruned.keys[positions]
            + np.repeat((query_ids - terms) * pruned.span, counts)
        )
        starts = arrays.run_starts(keys)
        upper_bounds = self._assumed + np.add.reduceat(
            pruned.weights[positions[order]], starts
        )
        query_ids, blocks = np.divmod(
            keys[starts[upper_bounds >= self._threshold]], pruned.span
        )
        starts = arrays.run_starts(query_ids)
        return zip(
            query_ids[starts].tolist(),
            (query_blocks.tolist() for query_blocks in np.split(blocks, starts[1:])),
        )

    def search(
        self, query: Collection[int], blocks: Sequence[int]
    ) -> Iterator[tuple[int, float]]:
        """Search the sorted ``blocks`` for a set of terms, yielding each ``(entry, score)`` that meets the threshold."""
        terms, target = np.fromiter(query, np.int64), 0
        while (block_index := bisect_left(blocks, target // BLOCK_ENTRIES)) < len(
            blocks
        ):
            target = max(target, blocks[block_index] * BLOCK_ENTRIES)
            cursors = self._postings.next_from(terms, target)
            order = np.argsort(cursors)[
                : np.count_nonzero(cursors < self._postings.span)
            ]
            terms, cursors = terms[order], cursors[order]

            # No entry before the pivot is in enough posting lists to reach the threshold.
            pivot_index = np.searchsorted(
                np.cumsum(self._maxima[terms]), self._threshold
            )
            if pivot_index == len(terms):
                return
            pivot = int(cursors[pivot_index])
            leading_terms = terms[cursors <= pivot]
            block = pivot // BLOCK_ENTRIES
            if (
                self._block_maxima.weights_at(leading_terms, block).sum()
                < self._threshold
            ):
                # These terms cannot reach the threshold in this block. Skip to the next block or the next term's
                # cursor, whichever comes first.
                target = int(
                    cursors[len(leading_terms) :].min(
                        initial=(block + 1) * BLOCK_ENTRIES
                    )
                )
                continue
            if (
                score := math.fsum(self._postings.weights_at(leading_terms, pivot))
            ) >= self._threshold:
                yield pivot, score
            target = pivot + 1
