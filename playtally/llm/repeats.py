"""Remove long substrings that occur more than once in a corpus, using run-length indexes.

A full corpus index does not fit on one machine, so the corpus is partitioned by content without losing any matches:

1. Split texts into segments so that identical substrings share an anchor (see ``anchors``). Only fingerprints are
   shuffled, and segments with a unique anchor need no further processing.
2. Deduplicate identical segments. They match in full, so only one representative is needed.
3. Send the distinct segments of each anchor to the same shard. Each shard builds a ``RunLengthIndex``, streams its
   matching statistics and marks the long matches.
4. Split skewed anchors whose distinct segments exceed the shard size, such as those at the boundary of a widely
   quoted passage, by repeating these steps on their segments with longer anchors.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.anchors import MAX_WINDOW, split_segments
from playtally.llm.arrays import to_ragged_bytes, lengths_to_offsets
from playtally.llm.rows import (
    ROW_KEY,
    join_on_computed_key,
    alias_columns,
    row_key,
    unique_column_name,
    text_or_empty,
)
from playtally.llm.run_length_index import RunLengthIndex
from playtally.llm.tasks import (
    Columns,
    map_groups,
    map_slices,
    count_parts,
    make_text_udf,
)
from playtally.operators.hot_keys import lookup_join
from playtally.sources.scratch import ScratchTables, materialize

MIN_LENGTH = 200
SHARD_BYTES = 2**18

# A passage is a full text or, after a skewed anchor is split, a substring starting at byte offset ``base``.
_PASSAGE_KEY = [*ROW_KEY, "base"]
_CONTENT_KEY = ["anchor", "digest", "length"]
_SEGMENTS_SCHEMA = "id_key bigint, text_key bigint, base int, start int, length int, anchor bigint, digest bigint"
_SEGMENT_TEXTS_SCHEMA = "id_key bigint, text_key bigint, base int, text binary, anchor bigint, is_crowded boolean"
_SPANS_SCHEMA = "id_key bigint, text_key bigint, start int, length int"
_CUT_RESULT_SCHEMA = (
    "struct<removed: array<struct<start: bigint, length: bigint>>, kept: binary>"
)


def cut_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``removed``, the merged ``(start, length)`` spans of repeated bytes, and ``kept``, the remaining bytes.

    A byte of the UTF-8 text is repeated if it is part of a ``min_length``-byte substring that also occurs at another
    position in any row. All occurrences are removed, including the first. Null text is treated as empty, shorter
    texts are unchanged, and ids may be null or duplicated. ``shard_bytes`` affects performance only, not the result.
    """
    return _cut_repeated_spans(docs, min_length, shard_bytes, whole_characters=False)


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans found by ``cut_repeats`` from ``text``, along with any characters split by a span boundary.

    Documents that are blank after removal are dropped. Texts without repeats, including nulls, are unchanged.
    If an ``n_chars`` column exists, it is updated to match the new text.
    """
    df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduped = _cut_repeated_spans(df, min_length, SHARD_BYTES, whole_characters=True)
    unchanged = F.size("removed") == 0
    new_text = F.col("kept").cast("string")
    new_row = F.col("row").withField("text", new_text)
    if "n_chars" in docs.columns:
        new_row = new_row.withField(
            "n_chars", F.length(new_text).cast(docs.schema["n_chars"].dataType)
        )
    # Filter with a generator to block predicate pushdown, which would evaluate the removal UDF twice.
    return deduped.select(
        F.inline(
            F.when(unchanged, F.array("row")).when(
                new_text.rlike(r"\S"), F.array(new_row)
            )
        )
    )


def _cut_repeated_spans(
    docs: DataFrame, min_length: int, shard_bytes: int, whole_characters: bool
) -> DataFrame:
    if not 1 <= min_length <= MAX_WINDOW:
        raise ValueError(f"min_length must lie between 1 and {MAX_WINDOW}")
    text = text_or_empty().cast("binary")
    temp_col = unique_column_name(docs, "found")
    passages = docs.select(
        *alias_columns(row_key()), F.lit(0).alias("base"), text.alias("text")
    )
    with ScratchTables(docs.sparkSession, "repeats") as scratch:
        spans = _find_repeated_spans(passages, min_length, shard_bytes, scratch)
        spans_by_doc = spans.groupBy(ROW_KEY).agg(
            F.collect_set(F.struct("start", "length")).alias(temp_col)
        )
        with_spans = join_on_computed_key(
            docs, materialize(spans_by_doc, "repeats"), row_key()
        )
    remove_spans_udf = make_text_udf(
        docs.sparkSession, partial(_remove_spans, whole_characters), _CUT_RESULT_SCHEMA
    )
    deduped = with_spans.withColumn(temp_col, remove_spans_udf(text, F.col(temp_col)))
    return deduped.withColumns(
        {name: F.col(temp_col)[name] for name in ("removed", "kept")}
    ).drop(temp_col)


def _anchor_lengths(window: int) -> list[int]:
    """Return increasing anchor lengths, ending at ``window``, where all segments of an anchor are identical."""
    initial_length = 1 << max(window // 3, 1).bit_length() - 1
    return sorted({initial_length, window - window // 16, window})


def _find_repeated_spans(
    passages: DataFrame, window: int, shard_bytes: int, scratch: ScratchTables
) -> DataFrame:
    """Return the spans of repeated bytes, which may overlap."""
    span_dfs = []
    for anchor_length in _anchor_lengths(window):
        segments = _find_shared_anchor_segments(
            passages, window, anchor_length, scratch
        )
        first_position = F.min(F.struct(*_PASSAGE_KEY, "start")).alias("place")
        variants = scratch.table(
            segments.groupBy(_CONTENT_KEY).agg(
                F.count("*").alias("copies"), first_position
            )
        )
        # Join on position rather than content to avoid skew from heavily duplicated segments.
        duplicates = segments.join(
            variants.filter("copies = 1").select("place.*"),
            [*_PASSAGE_KEY, "start"],
            "left_anti",
        )
        span_dfs.append(
            duplicates.select(
                *ROW_KEY, (F.col("base") + F.col("start")).alias("start"), "length"
            )
        )

        texts = scratch.table(_texts_to_compare(variants, passages, shard_bytes))
        sizes = dict(
            texts.groupBy("is_crowded").agg(F.sum(F.octet_length("text"))).collect()
        )
        if False in sizes:
            shard = F.pmod(
                F.xxhash64("anchor"), F.lit(count_parts(sizes[False], shard_bytes))
            )
            shards = (
                texts.filter("NOT is_crowded")
                .select(*_PASSAGE_KEY, "text", shard.alias("shard"))
                .distinct()
            )
            # Indexing is the most expensive step. Materialize it so executor loss in a later shuffle does not rerun it.
            span_dfs.append(
                scratch.table(
                    map_groups(
                        shards,
                        "shard",
                        partial(_find_long_matches, window),
                        _SPANS_SCHEMA,
                    )
                )
            )
        if True not in sizes:
            break
        passages = texts.filter("is_crowded").select(*_PASSAGE_KEY, "text")
    return reduce(DataFrame.unionByName, span_dfs)


def _find_shared_anchor_segments(
    passages: DataFrame, window: int, anchor_length: int, scratch: ScratchTables
) -> DataFrame:
    """Return the fingerprints of segments whose anchor occurs more than once."""

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        data, offsets = to_ragged_bytes(batch["text"])
        batch_segments = split_segments(data, offsets, window, anchor_length)
        content = data.tobytes()
        starts = offsets[batch_segments.row] + batch_segments.start
        bounds = zip(starts.tolist(), (starts + batch_segments.length).tolist())
        digests = np.array(
            [xxhash.xxh3_64_intdigest(content[start:end]) for start, end in bounds],
            np.uint64,
        )
        keys = batch.select(_PASSAGE_KEY).take(batch_segments.row).columns
        return (
            *keys,
            batch_segments.start,
            batch_segments.length,
            batch_segments.anchor,
            digests.view(np.int64),
        )

    with ScratchTables(passages.sparkSession, "segments") as local_scratch:
        segments = local_scratch.table(
            map_slices(passages, compute_fingerprints, _SEGMENTS_SCHEMA)
        )
        shared_anchors = segments.groupBy("anchor").count().filter("count > 1")
        return scratch.table(
            lookup_join(
                segments, shared_anchors.hint("shuffle_hash"), ["anchor"], "left_semi"
            )
        )


def _texts_to_compare(
    variants: DataFrame, passages: DataFrame, shard_bytes: int
) -> DataFrame:
    """Extract segment bytes for anchors with multiple distinct segments, unless all are already known duplicates."""

    def extract_segments(batch: pa.RecordBatch) -> Columns:
        data, offsets = to_ragged_bytes(batch["text"])
        rows = np.asarray(batch["wanted"].value_parent_indices())
        segments = batch["wanted"].flatten()
        start, length, anchor, is_skewed = map(np.asarray, segments.flatten())
        texts = [
            data[offset : offset + size].tobytes()
            for offset, size in zip(offsets[rows] + start, length)
        ]
        keys = batch.select(ROW_KEY).take(rows).columns
        return *keys, np.asarray(batch["base"])[rows] + start, texts, anchor, is_skewed

    needs_comparison = (F.count("*") > 1) & (F.min("copies") == 1)
    anchors = variants.groupBy("anchor").agg(
        needs_comparison.alias("is_open"), F.sum("length").alias("bytes")
    )
    segment = F.struct(
        "place.start",
        "length",
        "anchor",
        (F.col("bytes") > shard_bytes).alias("is_crowded"),
    )
    candidates = (
        lookup_join(variants, anchors.filter("is_open"), ["anchor"], "inner")
        .groupBy(*(F.col("place")[name].alias(name) for name in _PASSAGE_KEY))
        .agg(F.collect_list(segment).alias("wanted"))
    )
    return map_slices(
        passages.join(candidates.hint("shuffle_hash"), _PASSAGE_KEY),
        extract_segments,
        _SEGMENT_TEXTS_SCHEMA,
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals; ``starts`` must be in ascending order."""
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def _find_long_matches(window: int, shard: pa.Table) -> Columns:
    data, offsets = to_ragged_bytes(shard["text"].combine_chunks())
    matches = np.flatnonzero(
        RunLengthIndex(data, offsets).matching_statistics() >= window
    )
    rows = np.searchsorted(offsets, matches, "right") - 1
    # Pack the row index into the high 32 bits so that spans from different rows are never merged.
    positions = rows << 32 | matches - offsets[rows] + np.asarray(shard["base"])[rows]
    starts, ends = _merge_intervals(positions, positions + window)
    return (
        *shard.select(ROW_KEY).take(starts >> 32).columns,
        starts & (2**32 - 1),
        ends - starts,
    )


def _remove_spans(whole_characters: bool, texts: pa.Array, marks: pa.Array) -> pa.Array:
    start, length = map(np.asarray, marks.flatten().flatten())
    positions = np.asarray(marks.value_parent_indices(), np.int64) << 32 | start
    order = np.argsort(positions)
    starts, ends = _merge_intervals(positions[order], (positions + length)[order])
    rows = starts >> 32
    lengths = ends - starts
    starts = starts & (2**32 - 1)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))

    cleaned = texts.to_pylist()
    for row in np.flatnonzero(np.diff(offsets)):
        row_slice = slice(offsets[row], offsets[row + 1])
        gaps = zip(
            [0, *(starts[row_slice] + lengths[row_slice])], [*starts[row_slice], None]
        )
        parts = [cleaned[row][gap_start:gap_end] for gap_start, gap_end in gaps]
        cleaned[row] = b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )
    removed = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([starts, lengths], ["start", "length"])
    )
    return pa.StructArray.from_arrays(
        [removed, pa.array(cleaned, pa.binary())], ["removed", "kept"]
    )
