"""Build shingle sets for distinct texts in preparation for a similarity join.

Each shingle is identified by a 64-bit hash of its words, and the hash values define a global ordering. Two sets with a
Jaccard similarity of at least t must share a shingle in their prefixes, where a prefix is the rarest ``1 - t`` fraction
of a set plus one shingle (prefix filtering: Chaudhuri et al., 2006). A text's *probes* are the prefix shingles that also
occur in another text. Most texts have no probes and need no further comparison.

Document frequencies are computed without exploding to one row per shingle: each block of texts shuffles one packed
array to each key range and receives a one-byte frequency level per shingle.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm import arrays
from playtally.llm.tasks import Columns, OutputSchema, map_groups, count_parts
from playtally.session import shuffle_partitions

FRAGMENT_BITS = 3
SKETCH_WORDS = 16
BLOCK_BYTES = 2 * 2**20

_BLOCKS_PER_RANGE = 8
_KEY_BITS = 32
_SHINGLE_KEYS_SCHEMA = "key_range int, block int, keys binary, texts binary"
_RARITY_SCHEMA = "block int, key_range int, rarity binary"
_PROFILES_SCHEMA = (
    "text_id bigint, size bigint, first_position bigint, probes array<bigint>, sketch array<bigint>, "
    "segments array<array<bigint>>"
)


def shingle_sets(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a ragged array."""
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    words = words.cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    word_counts = np.diff(offsets)
    # Zero-pad short, non-empty texts to the length of one shingle.
    padding = np.where(
        word_counts > 0, np.maximum(words_per_shingle - word_counts, 0), 0
    )
    word_hashes = shingles = np.insert(
        vocab_hashes[np.asarray(words.indices)], np.repeat(offsets[1:], padding), 0
    )
    for position in range(1, words_per_shingle):
        shingles = arrays.mix_hashes(shingles[:-1]) + word_hashes[position:]

    window_counts = np.maximum(word_counts + padding - words_per_shingle + 1, 0)
    shingles = shingles[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(word_counts + padding)[:-1], window_counts
        )
    ]
    offsets = arrays.lengths_to_offsets(window_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.zeros(len(shingles) + 1, bool)
    is_first[arrays.run_starts(shingles)] = is_first[offsets] = True
    return shingles[is_first[:-1]], arrays.lengths_to_offsets(is_first)[offsets]


@dataclass(frozen=True)
class _Profiler:
    """The three profiling stages: count keys per block, aggregate them per key range, and build the profiles.

    Shingles are counted by a truncated hash: the key range plus the next 32 bits. Collisions overestimate frequencies,
    but do so consistently across texts, which is all that prefix filtering requires.
    """

    words_per_shingle: int
    threshold: Fraction
    range_bits: int

    def _sets(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shingles, offsets = shingle_sets(
            block["text"].combine_chunks(), self.words_per_shingle
        )
        return (
            shingles,
            offsets,
            (shingles >> np.uint64(64 - _KEY_BITS - self.range_bits)).view(np.int64),
        )

    def send(self, block: pa.Table) -> Columns:
        """Return the block's sorted, distinct keys and their document counts, packed into one row per key range."""
        keys = np.sort(self._sets(block)[2])
        key_starts = arrays.run_starts(keys)
        keys, doc_counts = keys[key_starts], np.minimum(
            np.diff(key_starts, append=len(keys)), 255
        )
        range_starts = arrays.run_starts(keys >> _KEY_BITS)
        offsets = np.append(range_starts, len(keys))
        packed = arrays.to_binary_column(
            keys.astype("<u4"), offsets
        ), arrays.to_binary_column(doc_counts.astype("u1"), offsets)
        return (
            keys[range_starts] >> _KEY_BITS,
            np.full(len(range_starts), block["block"][0].as_py()),
            *packed,
        )

    @staticmethod
    def count(partial_counts: pa.Table) -> Columns:
        """Return the log-scaled document frequency of each input key, where 0 means it occurs in only one text."""
        doc_counts, offsets = arrays.to_ragged_bytes(
            partial_counts["texts"].combine_chunks()
        )
        keys = arrays.to_ragged_bytes(partial_counts["keys"].combine_chunks())[0].view(
            "<u4"
        )
        keys, order = arrays.sort_with_indices(keys.astype(np.int64))
        key_starts = arrays.run_starts(keys)
        levels = np.ceil(
            4
            * np.log2(np.add.reduceat(doc_counts[order], key_starts, dtype=np.float32))
        ).astype("u1")
        log_freqs = np.empty(len(keys), "u1")
        log_freqs[order] = np.repeat(levels, np.diff(key_starts, append=len(keys)))
        return (
            partial_counts["block"],
            partial_counts["key_range"],
            arrays.to_binary_column(log_freqs, offsets),
        )

    def profile(self, block: pa.Table, frequencies: pa.Table) -> Columns:
        shingles, offsets, keys = self._sets(block)
        keys, order = arrays.sort_with_indices(keys)
        levels = arrays.to_ragged_bytes(
            frequencies.sort_by("key_range")["rarity"].combine_chunks()
        )[0]
        log_freqs = np.empty(len(keys), "u1")
        log_freqs[order] = np.repeat(
            levels, np.diff(arrays.run_starts(keys), append=len(keys))
        )
        sizes = np.diff(offsets)
        singleton_counts = np.diff(arrays.lengths_to_offsets(log_freqs == 0)[offsets])

        join_fields = []
        for start, size, first_position in zip(
            offsets.tolist(), sizes.tolist(), singleton_counts.tolist()
        ):
            prefix_length = min(size, size - math.ceil(size * self.threshold) + 1)
            if first_position < prefix_length:
                text_shingles = shingles[start : start + size]
                probes = text_shingles[
                    np.argsort(log_freqs[start : start + size], kind="stable")[
                        first_position:prefix_length
                    ]
                ]
                join_fields.append(
                    (
                        probes.view(np.int64),
                        _sketch(text_shingles),
                        _segments(text_shingles),
                    )
                )
            else:
                join_fields.append((None, None, None))
        return block["text_id"], sizes, singleton_counts, *zip(*join_fields)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Build a parity bitmap in which each shingle flips one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    num_bits = 64 * SKETCH_WORDS
    return np.packbits(
        np.bincount(shingles.view(np.int64) % num_bits, minlength=num_bits) & 1
    ).view(np.int64)


def _segments(shingles: np.ndarray) -> list[np.ndarray]:
    """Split a sorted shingle set into one segment per fragment of the hash space."""
    pivots = np.arange(1, 2**FRAGMENT_BITS, dtype=np.uint64) << np.uint64(
        64 - FRAGMENT_BITS
    )
    return np.split(shingles.view(np.int64), np.searchsorted(shingles, pivots))


def profile_texts(
    texts: DataFrame,
    total_bytes: int,
    words_per_shingle: int,
    threshold: Fraction,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the shingle set ``size`` of each ``(text_id, text)``, plus similarity join fields for texts with probes.

    ``probes`` are ordered rarest first, and ``first_position`` is the first probe's rank among the text's shingles.
    """
    num_blocks = max(
        count_parts(total_bytes, block_bytes), shuffle_partitions(texts.sparkSession)
    )
    profiler = _Profiler(
        words_per_shingle, threshold, (num_blocks // _BLOCKS_PER_RANGE).bit_length()
    )

    def assign_blocks() -> DataFrame:
        block = F.pmod(F.xxhash64("text_id"), F.lit(num_blocks)).cast("int")
        return texts.select(block, "text_id", "text").toDF("block", "text_id", "text")

    frequency_df = map_groups(
        map_groups(assign_blocks(), "block", profiler.send, _SHINGLE_KEYS_SCHEMA),
        "key_range",
        profiler.count,
        _RARITY_SCHEMA,
    )
    output = OutputSchema(texts.sparkSession, _PROFILES_SCHEMA)
    cogrouped = assign_blocks().groupBy("block").cogroup(frequency_df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, frequencies: output.table(profiler.profile(block, frequencies)),
        output.schema,
    )
