import base64
import gzip
import hashlib
import io
import re

import pytest

from playtally.llm import warc_format
from playtally.llm.shards import committed_file
from playtally.llm.warc import read_pages, write_archives
from tests.llm.corpus import LONG_TEXT, generate_text
from tests.support import to_multiset, create_dataframe

# The URLs and the payload that mimics a WARC record are synthetic test data.
URL = "https://example.org/é"
PAGES = [
    *((page_id, URL, generate_text(page_id % 70, 100)) for page_id in range(90)),
    (100, None, None),
    (101, "", ""),
    (
        102,
        "http://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
    ),
    (103, URL, LONG_TEXT[:30_000]),
    *[(104, URL, "repeated"), (105, URL, "repeated")] * 2,
    (105, URL, "same id"),
    (None, URL, "repeated"),
]


def make_pages_df(spark, rows):
    return create_dataframe(
        spark,
        "page_id bigint, url string, html string, shard string",
        [(*row, "own") for row in rows],
    )


def expected_records(rows, min_revisit_bytes=0):
    records = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, text in rows
            if (text or "") == (html or "") and other_id is not None
        )
        is_revisit = (
            page_id is not None
            and page_id < canonical_id
            and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        records.append((page_id, payload, len(payload), digest, *type_and_reference))
    return to_multiset(records)


def read_back(spark, archive_dir):
    columns = [
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return to_multiset(read_pages(spark, archive_dir).select(columns))


def test_archives_round_trip_and_are_sorted_size_limited_and_deterministic(spark, at):
    manifest = sorted(
        write_archives(
            make_pages_df(spark, PAGES), at("one folder"), shards=3, file_bytes=4_000
        ).collect()
    )
    rerun_manifest_df = write_archives(
        make_pages_df(spark, PAGES[::-1]).repartition(5),
        at("other"),
        shards=3,
        file_bytes=4_000,
    )

    assert read_back(spark, at("one folder")) == expected_records(PAGES)
    assert sorted(rerun_manifest_df.collect()) == manifest
    files = sorted(
        path for path in (at.folder / "one folder").iterdir() if path.is_file()
    )
    assert [
        (path.name, hashlib.sha256(path.read_bytes()).hexdigest()) for path in files
    ] == [(entry.file_name, entry.sha256) for entry in manifest]
    assert all(entry.file_bytes <= 4_000 or entry.records == 1 for entry in manifest)
    assert len({entry.file_name.split("-")[1] for entry in manifest}) == 3
    content = b"".join(gzip.decompress(path.read_bytes()) for path in files)
    assert list(map(int, re.findall(rb"\nPage-ID: (\d+)", content))) == sorted(
        row[0] for row in PAGES[:-1]
    )
    assert len(set(re.findall(rb"\nWARC-Record-ID: (\S+)", content))) == len(PAGES)
    assert b"URI: http://example.org/a%20b%0D%0AWARC-Type:%20revisit\r\n" in content


def test_small_payloads_are_not_deduplicated_and_committed_archives_are_not_overwritten(
    spark, at
):
    rows = [
        (page_id, URL, html)
        for page_id, html in enumerate(["abc", "abc", "abé", "abé"])
    ]

    with pytest.raises(FileNotFoundError, match="no manifest"):
        read_pages(spark, at("archives"))
    write_archives(
        make_pages_df(spark, rows), at("archives"), shards=1, min_revisit_bytes=4
    )
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, rows[:1]), at("archives"), shards=1)

    assert read_back(spark, at("archives")) == expected_records(
        rows, min_revisit_bytes=4
    )


def test_file_is_committed_atomically(tmp_path):
    with pytest.raises(OSError, match="made-up"), committed_file(
        tmp_path.as_uri(), "file"
    ) as file:
        file.write(b"half")
        assert not (tmp_path / "file").exists()
        raise OSError("made-up loss of the executor")
    assert not list(tmp_path.iterdir())

    for _ in range(2):
        with committed_file(tmp_path.as_uri(), "file") as file:
            file.write(b"whole")
    assert [(path.name, path.read_bytes()) for path in tmp_path.iterdir()] == [
        ("file", b"whole")
    ]


@pytest.mark.parametrize(
    "damage",
    [lambda r: r.replace(b"body", b"bogy"), lambda r: r[:-5], lambda r: b"x" + r],
)
def test_parser_rejects_corrupt_record(damage):
    record = warc_format.format_record({"WARC-Type": "response"}, b"body")

    with pytest.raises(warc_format.CorruptArchiveError):
        list(warc_format.parse_records(io.BytesIO(damage(record))))
