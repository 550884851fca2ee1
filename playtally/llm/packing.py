"""Pack documents into training sequences using first-fit decreasing bin packing.

Documents are split only if they exceed the sequence length. The pieces are hash-partitioned into groups of bounded size
and each group is packed independently, so packing takes one shuffle and sequences mix documents from across the corpus.
Rows with the same ID and text are first given a copy index, so duplicates are also spread across groups.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import to_binary_column, lengths_to_row_indices, concat_ranges
from playtally.llm.rows import (
    join_on_computed_key,
    doc_id,
    row_key,
    unique_column_name,
    text_or_empty,
)
from playtally.llm.tasks import Columns, map_groups, map_slices, count_parts
from playtally.llm.tokenizing import ID_TYPE, broadcast_tokenizer, encoder
from playtally.session import shuffle_partitions
from playtally.sources.scratch import materialize

SEQUENCE_LENGTH = 1024
# Larger groups barely improve packing efficiency, and the token IDs of this many pieces fit in any task's memory.
PIECES_PER_GROUP = 8192
_BYTES_PER_TOKEN = 2
_COPIES_PER_RUN = 1024


def first_fit(lengths: Iterable[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each length, in input order, to the first bin with enough space and return the ``(bin, offset)`` pairs.

    Bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree, so
    finding the first bin that fits and updating the tree both take logarithmic time.
    """
    lengths = list(lengths)
    if any(length > capacity for length in lengths):
        raise ValueError(f"a piece is longer than a sequence of {capacity} tokens")
    n_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    placements = []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        placements.append((node - n_leaves, capacity - free_space[node]))
        free_space[node] -= length
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return placements


def _with_copy_index(texts: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index among identical ``(doc_id, text)`` rows.

    Only texts with a duplicate ID are shuffled. Identical rows are aggregated before the shuffle and expanded again
    in batches, so no single task receives all copies of a heavily duplicated row.
    """
    id_key = row_key()["id_key"]
    duplicate_ids = materialize(
        texts.groupBy(id_key.alias("id_key")).count().filter("count > 1").drop("count"),
        "repeated-ids",
    )
    if duplicate_ids.isEmpty():
        return texts.withColumn("copy", F.lit(0).cast("bigint"))
    unique_rows, duplicate_rows = (
        join_on_computed_key(texts, duplicate_ids, {"id_key": id_key}, how)
        for how in ("left_anti", "left_semi")
    )
    last_index = F.col("count") - 1
    batches = (
        duplicate_rows.groupBy("doc_id", "text")
        .count()
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_RUN)))
        )
        .repartition(shuffle_partitions(texts.sparkSession), "doc_id", "text", "first")
    )
    copy_index = F.explode(
        F.sequence("first", F.least(F.col("first") + _COPIES_PER_RUN - 1, last_index))
    ).alias("copy")
    return batches.select("doc_id", "text", copy_index).unionByName(
        unique_rows.withColumn("copy", F.lit(0))
    )


def split_into_pieces(
    docs: DataFrame, tokenizer: str, eos_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into pieces of ``capacity`` tokens plus any remainder.

    Returns ``(doc_id, start, length, doc_tokens, ids, copy)``, where ``ids`` holds little-endian 32-bit integers.
    A null or empty text produces one piece containing only ``eos_id``. Each row is a separate document, even if its ID
    is null or duplicated: ``copy`` is a zero-based index among rows with the same ID and text. Other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = encoder(tokenizer_broadcast.value).encode(
            batch["text"], eos_id
        )
        token_counts = np.diff(offsets)
        piece_counts = -(-token_counts // capacity)
        rows = lengths_to_row_indices(piece_counts)
        starts = concat_ranges(0, piece_counts) * capacity
        piece_offsets = np.append(offsets[rows] + starts, len(token_ids))
        doc_ids, copy_indices = batch.select(["doc_id", "copy"]).take(rows).columns
        return (
            doc_ids,
            starts,
            np.diff(piece_offsets),
            token_counts[rows],
            to_binary_column(token_ids, piece_offsets),
            copy_indices,
        )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, copy bigint"
    return map_slices(
        _with_copy_index(docs.select(doc_id(), text_or_empty())),
        tokenize_and_split,
        schema,
    )


def estimate_group_count(docs: DataFrame, capacity: int = SEQUENCE_LENGTH) -> int:
    """Estimate the number of groups needed for about ``PIECES_PER_GROUP`` pieces each, without tokenizing."""
    estimated_pieces = F.sum(
        1 + F.octet_length(text_or_empty()) / (_BYTES_PER_TOKEN * capacity)
    )
    return count_parts(docs.agg(F.round(estimated_pieces)).first()[0], PIECES_PER_GROUP)


def place_pieces(
    pieces: DataFrame, groups: int, capacity: int = SEQUENCE_LENGTH, seed: int = 0
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Sequence IDs are unique but not consecutive.

    Placement is deterministic for the same pieces, ``groups`` and ``seed``: ties in length are broken by a row hash.
    That hash also determines the group, so rows should be distinct, as those from ``split_into_pieces`` are.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    hash_col = unique_column_name(pieces, "lot")
    group_col = unique_column_name(pieces, "group")

    def pack_group(group: pa.Table) -> Columns:
        group = group.sort_by([("length", "descending"), (hash_col, "ascending")])
        bins, offsets = np.array(first_fit(group["length"].to_pylist(), capacity)).T
        return (
            *group.select(columns).columns,
            bins * groups + group[group_col][0].as_py(),
            offsets,
        )

    bucketed = pieces.withColumn(hash_col, F.xxhash64(F.lit(seed), "*")).withColumn(
        group_col, F.pmod(hash_col, F.lit(groups))
    )
    return map_groups(
        bucketed,
        group_col,
        pack_group,
        f"{pieces.schema.toDDL()}, sequence_id bigint, offset bigint",
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``split_into_pieces`` with ``sequence_id`` and ``offset`` added. Empty input gives no rows."""
    return place_pieces(
        split_into_pieces(docs, tokenizer, eos_id, capacity),
        estimate_group_count(docs, capacity),
        capacity,
        seed,
    )


def assemble_sequences(
    placed_pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate pieces into training sequences with columns ``(sequence_id, n_tokens, doc_ids, offsets, ids)``.

    ``ids`` is padded to ``capacity`` unless its length is a power of two, in which case it can be batched as is.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    n_tokens = F.col("n_tokens")
    padded_length = F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        token_ids,
        (padded_length * ID_TYPE.itemsize).cast("int"),
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .withColumns(
            {
                "doc_ids": F.col("parts.doc_id"),
                "offsets": F.col("parts.offset"),
                "ids": padded_ids,
            }
        )
        .drop("parts")
    )
