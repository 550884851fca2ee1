"""Write web pages to sorted, deduplicated WARC archives and read them back.

Output is deterministic: key ranges, record ids and dates do not depend on randomness or the current time, so the same
pages and settings give the same bytes. Each record is a separate gzip member, so a reader can seek to any record.
"""

import gzip
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import warc_format
from playtally.llm.shards import (
    ShardFolder,
    committed_file,
    repartition_by_file,
    open_file,
    plan_ranges,
)
from playtally.llm.tasks import SLICE_BYTES, Columns, map_partitions
from playtally.operators.hot_keys import lookup_join
from playtally.session import session_settings
from playtally.sources.scratch import ScratchTables, materialize

# The conventional size of a WARC file.
FILE_BYTES = 10**9
UNKNOWN_DATE = datetime(1970, 1, 1)
MANIFEST_SCHEMA = "file_name string, records bigint, file_bytes bigint, sha256 string, first_page_id bigint, last_page_id bigint"
RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to_record string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)

_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
# Lets a join reuse partitioning on a subset of its join keys, so payloads are shuffled only once.
_COPARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def write_archives(
    pages: DataFrame,
    folder: str,
    shards: int | None = None,
    file_bytes: int = FILE_BYTES,
    min_revisit_bytes: int = 0,
    captured_at: datetime = UNKNOWN_DATE,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row, sorted by ``page_id``, and return the manifest.

    Files roll over before their compressed size would exceed ``file_bytes``; an oversized record gets its own file.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as a
    response record and the others as revisit records. ``captured_at`` is in UTC.

    A null ``html`` becomes an empty payload, and a null or empty ``url`` is written as ``about:blank``. Rows with a
    null id sort first and are always responses. Duplicate rows each get a record with a unique record id. Other
    columns are ignored, and empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    target = ShardFolder(spark, folder, MANIFEST_SCHEMA)
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))

    with ScratchTables(spark, "warc") as scratch:
        sizes = scratch.table(
            payloads.withColumn("bytes", F.octet_length("payload")).drop("payload")
        )
        ranges = plan_ranges(sizes, "page_id", F.col("bytes"), shards)
        revisits = scratch.table(
            _find_revisits(sizes.filter(F.col("bytes") >= min_revisit_bytes))
        )
        sorted_pages = (
            ranges.deal(payloads, "page_id")
            .join(
                ranges.deal(revisits, "page_id"),
                ["shard", "page_id", "content"],
                "left",
            )
            .sortWithinPartitions("shard", "page_id", "content", F.desc("url"))
        )
        write_shard = partial(
            _write_shard,
            target.uri,
            file_bytes,
            captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"),
        )
        with session_settings(spark, _COPARTITION_JOIN_CONF):
            return target.commit(
                map_partitions(sorted_pages, write_shard, MANIFEST_SCHEMA)
            )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return duplicate pages with the id and URL of their original, the highest-id page with the same content."""
    original = F.max(
        F.struct(
            F.col("page_id").alias("original_id"), F.col("url").alias("original_url")
        )
    )
    content_groups = pages.groupBy("content").agg(
        original.alias("original"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(
        pages, content_groups.filter("copies > 1"), ["content"], "inner"
    )
    return (
        duplicates.select("page_id", "content", "original.*")
        .filter("page_id < original_id")
        .distinct()
    )


def _record_id(page_id: int | None, content_hash: bytes, occurrence: int = 0) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{content_hash.hex()}/{occurrence}').urn}>"


def _escape_uri(url: str) -> str:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url)


def _iter_compressed_records(
    pages: Iterable[dict], date: str
) -> Iterator[tuple[int | None, bytes]]:
    """Yield the page id and gzip-compressed WARC record for each page."""
    for (page_id, content_hash), page_group in groupby(
        pages, itemgetter("page_id", "content")
    ):
        for occurrence, page in enumerate(page_group):
            is_revisit = page["original_id"] is not None
            fields = {
                "WARC-Type": "revisit" if is_revisit else "response",
                "WARC-Record-ID": _record_id(page_id, content_hash, occurrence),
                "WARC-Date": date,
                "WARC-Target-URI": _escape_uri(page["url"]),
                "WARC-Payload-Digest": warc_format.labelled_digest(page["payload"]),
                "Page-ID": page_id,
                "Content-Type": "application/http; msgtype=response",
            }
            if is_revisit:
                fields |= {
                    "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
                    "WARC-Refers-To": _record_id(page["original_id"], content_hash),
                    "WARC-Refers-To-Target-URI": _escape_uri(page["original_url"]),
                    "WARC-Refers-To-Date": date,
                }
            block = warc_format.format_http_header(page["payload"]) + (
                b"" if is_revisit else page["payload"]
            )
            yield page_id, zlib.compress(
                warc_format.format_record(fields, block), wbits=16 + zlib.MAX_WBITS
            )


def _write_shard(
    folder: str, file_bytes: int, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    for shard, shard_pages in groupby(pages, itemgetter("shard")):
        members = _iter_compressed_records(shard_pages, date)
        (page_id, member), file_index = next(members), 0
        while member:
            file_name = f"pages-{shard:05d}-{file_index:05d}.warc.gz"
            first_id = page_id
            record_count = 0
            with committed_file(folder, file_name) as file:
                while member and (
                    not record_count or file.size + len(member) <= file_bytes
                ):
                    file.write(member)
                    record_count, last_id = record_count + 1, page_id
                    page_id, member = next(members, (None, None))
            yield [file_name], [record_count], [file.size], [file.sha256.hexdigest()], [
                first_id
            ], [last_id]
            file_index += 1


def _as_row(fields: dict[str, str], block: bytes, with_payloads: bool) -> tuple:
    is_response = fields["WARC-Type"] == "response"
    payload = block.partition(warc_format.BLANK_LINE)[2]
    if (
        is_response
        and warc_format.labelled_digest(payload) != fields["WARC-Payload-Digest"]
    ):
        raise warc_format.CorruptArchiveError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return (
        int(fields["Page-ID"]) if "Page-ID" in fields else None,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        fields["WARC-Record-ID"],
        fields.get("WARC-Refers-To"),
        fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        len(payload) if is_response else None,
        payload if is_response and with_payloads else None,
    )


def _read_files(
    folder: str, with_payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        rows, buffered_bytes, count = [], 0, 0
        with open_file(folder, file["file_name"]) as stream, gzip.open(
            stream
        ) as archive:
            for fields, block in warc_format.parse_records(archive):
                if buffered_bytes > SLICE_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
                rows.append(_as_row(fields, block, with_payloads))
                buffered_bytes, count = buffered_bytes + len(block), count + 1
        if count != file["records"]:
            raise warc_format.CorruptArchiveError(
                f"{file['file_name']} has {count} of {file['records']} records"
            )
        yield list(zip(*rows))


def read_records(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read an archive folder's records as stored, so revisits have no payload. Corrupt archives raise an error."""
    source = ShardFolder(spark, folder, MANIFEST_SCHEMA)
    files = repartition_by_file(source.manifest())
    return map_partitions(
        files, partial(_read_files, source.uri, with_payloads), RECORDS_SCHEMA
    )


def read_pages(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read records and resolve each revisit's payload from its response, whose page id is added as ``refers_to``."""
    records = materialize(read_records(spark, folder, with_payloads), "warc-records")
    responses = records.filter("record_type = 'response'")
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload",
    )
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload"
    )
    return responses.unionByName(
        revisits.join(originals, "refers_to_record", "left"), allowMissingColumns=True
    )
