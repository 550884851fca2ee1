import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtally.llm.anchors import split_segments
from playtally.llm.arrays import to_ragged_bytes
from playtally.llm.repeats import cut_repeats, remove_repeats
from playtally.llm.run_length_index import RunLengthIndex
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_documents_df,
    mutate_text,
    generate_text,
)
from tests.support import to_multiset


def brute_force_repeats(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        is_removed = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1):
            if window_counts[text[start : start + min_length]] > 1:
                is_removed[start : start + min_length] = True
        spans = [
            list(span)
            for removed, span in groupby(range(len(text)), is_removed.__getitem__)
            if removed
        ]
        yield doc_id, [(span[0], len(span)) for span in spans], np.frombuffer(
            text, "u1"
        )[~is_removed].tobytes()


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab\x00", max_size=14).map(str.encode), min_size=1, max_size=4))
def test_matching_statistics_equal_longest_prefix_shared_with_another_suffix(strings):
    suffixes = [text[start:] for text in strings for start in range(len(text))]

    statistics = RunLengthIndex(
        *to_ragged_bytes(pa.array(strings))
    ).matching_statistics()

    assert statistics.tolist() == [
        max(
            n
            for n in range(len(suffix) + 1)
            if not n or sum(other.startswith(suffix[:n]) for other in suffixes) > 1
        )
        for suffix in suffixes
    ]


def test_duplicate_texts_add_few_runs_to_index():
    single_index, duplicated_index = (
        RunLengthIndex(*to_ragged_bytes(pa.array([generate_text(1, 80)] * n_copies)))
        for n_copies in (1, 50)
    )

    assert duplicated_index.runs <= single_index.runs + 50


@pytest.mark.parametrize(
    ("window", "anchor_length"), [(1, 1), (9, 2), (20, 8), (20, 19), (20, 20)]
)
def test_each_window_maps_to_one_segment_and_identical_windows_share_an_anchor(
    window, anchor_length
):
    rng = random.Random(window)
    texts = [
        bytes(rng.choices(b"aab", k=length))
        for length in (0, window - 1, window, 40_000, 0, 77)
    ] + [b"a" * 99]

    segments = split_segments(*to_ragged_bytes(pa.array(texts)), window, anchor_length)

    positions, anchor_by_window = [], {}
    for row, start, length, anchor in zip(*segments, strict=True):
        offsets = range(start, start + length - window + 1)
        windows = {texts[row][offset : offset + window] for offset in offsets}
        assert len(windows) == len(offsets)
        assert all(
            anchor_by_window.setdefault(content, anchor) == anchor
            for content in windows
        )
        positions += [(row, offset) for offset in offsets]

    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]


def test_repeats_match_brute_force_when_anchors_are_split_across_shards(spark):
    passage = generate_text("passage", 60)
    original = generate_text("original", 400)
    letters = "".join(map(chr, range(0x400, 0x500)))
    texts = [
        *(
            f"{generate_text(i, 40)} {passage} {generate_text(-i, 40)}"
            for i in range(1, 60)
        ),
        *(mutate_text(original, seed, 4) for seed in range(3)),
        *[generate_text("copy", 90)] * 3,
        *(f"{delimiter}{letters[:100]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{letters[101:200]}x{delimiter}" for delimiter in "34"),
        "a" * 200,
        "b" * 201,
        "xyz" * 150,
        original[:120],
        original[120:260],
    ]
    rows = [*EDGE_CASE_DOCS, *enumerate(texts)]

    result_df = cut_repeats(
        make_documents_df(spark, rows, "found", "id_key", "kept"), shard_bytes=3_000
    )

    assert to_multiset(
        result_df.select("doc_id", "removed", "kept", "found", "id_key")
    ) == to_multiset(
        [(*row, "found", "id_key") for row in brute_force_repeats(rows, 200)]
    )


def test_remove_repeats_respects_utf8_boundaries_and_drops_only_emptied_documents(
    spark,
):
    rows = [
        (1, "one 0123456789é!"),
        (2, "two-0123456789è?"),
        (3, " 0123456789\n"),
        (4, None),
        (5, " "),
        (6, "clean"),
    ]
    docs_df = make_documents_df(spark, rows, "kept", "row").withColumn(
        "n_chars", F.lit(-1)
    )

    expected = [(1, "one!", 4), (2, "two-?", 5), *((*row, -1) for row in rows[3:])]
    assert to_multiset(remove_repeats(docs_df, min_length=10)) == to_multiset(
        [(*row[:2], "kept", "row", row[2]) for row in expected]
    )
