"""Read and write a corpus as compressed token id files, ordered by ``doc_id``.

Each file contains the magic bytes ``PTID0001`` followed by blocks that can be validated and decoded independently. All
integers are little-endian. Each block has three sections:

====================  ==========================================================================================
Header                four 32-bit integers: number of documents starting in the block, payload size in bytes,
                      CRC-32 of the token ids as 32-bit integers, and CRC-32 of the directory and payload
Directory             per document: 64-bit id, validity byte (0 if the id is null), 64-bit token count
Payload               token ids encoded by ``range_coder``; a document may span multiple blocks
====================  ==========================================================================================
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.llm.arrays import to_binary_column, lengths_to_offsets
from playtally.llm.range_coder import decode_block, encode_block
from playtally.llm.rows import doc_id, text_or_empty
from playtally.llm.shards import (
    ShardFolder,
    committed_file,
    repartition_by_file,
    open_file,
    plan_ranges,
)
from playtally.llm.tasks import Columns, map_partitions, slice_batches
from playtally.llm.tokenizing import ID_TYPE, broadcast_tokenizer, encoder

BLOCK_IDS = 2**21
MANIFEST_SCHEMA = "file_name string, documents bigint, n_tokens bigint, file_bytes bigint, sha256 string"
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

_MAGIC = b"PTID0001"
_HEADER = struct.Struct("<4I")
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])

Block = tuple[np.ndarray, np.ndarray]


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    num_shards: int | None = None,
    block_ids: int = BLOCK_IDS,
) -> DataFrame:
    """Write each document's token ids followed by ``end_id``, one file per ``doc_id`` range, and return the manifest.

    A null or empty text is encoded as just ``end_id``. Every row is a document: null ids sort first, and duplicate ids
    are ordered by text. Other columns are ignored, and empty input produces an empty manifest.
    """
    target = ShardFolder(docs.sparkSession, folder, MANIFEST_SCHEMA)
    texts = docs.select(doc_id(), text_or_empty())
    ranges = plan_ranges(texts, "doc_id", F.octet_length("text"), num_shards)
    sorted_df = ranges.deal(texts, "doc_id").sortWithinPartitions("doc_id", "text")
    write_partition = partial(
        _write_shard,
        target.uri,
        broadcast_tokenizer(docs.sparkSession, tokenizer),
        end_id,
        block_ids,
    )
    return target.commit(map_partitions(sorted_df, write_partition, MANIFEST_SCHEMA))


def _encode_batch(batch: pa.RecordBatch, definition: str, end_id: int) -> Block:
    ids, offsets = encoder(definition).encode(batch["text"], end_id)
    entries = np.empty(len(batch), _ENTRY_DTYPE)
    entries["doc_id"], entries["has_id"] = (
        batch["doc_id"].fill_null(0),
        batch["doc_id"].is_valid(),
    )
    entries["n_tokens"] = np.diff(offsets)
    return entries, ids


def _split_into_blocks(
    encoded_batches: Iterable[Block], block_ids: int
) -> Iterator[Block]:
    """Rechunk batches into blocks of up to ``block_ids`` tokens, each with entries for the documents starting in it."""
    entries = np.empty(0, _ENTRY_DTYPE)
    starts = np.empty(0, np.int64)
    ids = np.empty(0, ID_TYPE)
    for batch_entries, batch_ids in encoded_batches:
        starts = np.append(
            starts, len(ids) + lengths_to_offsets(batch_entries["n_tokens"])[:-1]
        )
        entries = np.append(entries, batch_entries)
        ids = np.append(ids, batch_ids)
        while len(ids) >= block_ids:
            num_entries = np.searchsorted(starts, block_ids)
            yield entries[:num_entries], ids[:block_ids]
            entries = entries[num_entries:]
            starts = starts[num_entries:] - block_ids
            ids = ids[block_ids:]
    if len(ids):
        yield entries, ids


def _write_shard(
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    slices = slice_batches(batches)
    if (first_slice := next(slices, None)) is None:
        return
    file_name = f"tokens-{first_slice['shard'][0].as_py():05d}.ids"
    num_docs = 0
    num_tokens = 0
    encoded_batches = (
        _encode_batch(batch, tokenizer.value, end_id)
        for batch in chain([first_slice], slices)
    )
    with committed_file(folder, file_name) as file:
        file.write(_MAGIC)
        for entries, ids in _split_into_blocks(encoded_batches, block_ids):
            payload = encode_block(ids)
            body = entries.tobytes() + payload
            file.write(
                _HEADER.pack(
                    len(entries), len(payload), zlib.crc32(ids), zlib.crc32(body)
                )
                + body
            )
            num_docs, num_tokens = num_docs + len(entries), num_tokens + len(ids)
    yield [file_name], [num_docs], [num_tokens], [file.size], [file.sha256.hexdigest()]


def _read_blocks(folder: str, file_name: str) -> Iterator[Block]:
    with open_file(folder, file_name) as stream:
        if stream.read(len(_MAGIC)) != _MAGIC:
            raise CorruptTokenFileError(f"{file_name} is not a token file")
        while len(header := stream.read(_HEADER.size)) == _HEADER.size:
            num_docs, payload_bytes, ids_crc, body_crc = _HEADER.unpack(header)
            body = stream.read(num_docs * _ENTRY_DTYPE.itemsize + payload_bytes)
            if (
                zlib.crc32(body) != body_crc
                or zlib.crc32(ids := decode_block(body[-payload_bytes:])) != ids_crc
            ):
                raise CorruptTokenFileError(
                    f"a block of {file_name} does not match its checksum"
                )
            yield np.frombuffer(body, _ENTRY_DTYPE, num_docs), ids


def _read_files(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
        entries = np.empty(0, _ENTRY_DTYPE)
        ids = np.empty(0, ID_TYPE)
        start = manifest_row["start"]
        for block_entries, decoded_ids in _read_blocks(
            folder, manifest_row["file_name"]
        ):
            entries = np.append(entries, block_entries)
            ids = np.append(ids, decoded_ids)
            offsets = lengths_to_offsets(entries["n_tokens"])
            offsets = offsets[offsets <= len(ids)]
            complete_entries, entries = np.split(entries, [len(offsets) - 1])
            doc_ids = pa.array(
                complete_entries["doc_id"].copy(), mask=~complete_entries["has_id"]
            )
            yield doc_ids, start + offsets[:-1], np.diff(offsets), to_binary_column(
                ids, offsets
            )
            ids = ids[offsets[-1] :]
            start = start + offsets[-1]
        if start != manifest_row["start"] + manifest_row["n_tokens"]:
            raise CorruptTokenFileError(
                f"{manifest_row['file_name']} does not hold the ids that the manifest lists"
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files as ``(doc_id, start, n_tokens, ids)`` rows. Corrupt files raise an error.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian 32-bit integers.
    """
    source = ShardFolder(spark, folder, MANIFEST_SCHEMA)
    # An unpartitioned window is safe here because the manifest has only one row per shard.
    start = F.sum("n_tokens").over(Window.orderBy("file_name")) - F.col("n_tokens")
    files = repartition_by_file(source.manifest().withColumn("start", start))
    return map_partitions(files, partial(_read_files, source.uri), DOCUMENTS_SCHEMA)
