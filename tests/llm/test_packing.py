import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from playtally.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    first_fit,
    pack_documents,
    place_pieces,
)
from playtally.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_documents_df,
    reference_token_ids,
    generate_text,
)
from tests.support import to_multiset, create_dataframe

TOKENIZER_NAME = "byte_bpe_50k.json"


def naive_first_fit(lengths, capacity):
    bin_loads, placements = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + length <= capacity
        )
        placements.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    return placements


@pytest.mark.parametrize("count", [0, 1, 2, 64, 301])
def test_tournament_tree_matches_naive_first_fit(count):
    lengths = random.Random(count).choices(range(1, 21), k=count)

    assert first_fit(lengths, 20) == naive_first_fit(lengths, 20)


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="longer than a sequence"):
        first_fit([21], 20)


def test_packs_each_token_once_into_contiguous_nearly_full_sequences(spark):
    rows = [*EDGE_CASE_DOCS, *((i, generate_text(i, i)) for i in range(200))]
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 128]),
            len(ids),
            ids[start : start + 128].tobytes(),
        )
        for doc_id, text in rows
        for ids in [reference_token_ids(TOKENIZER_NAME, text, 0)]
        for start in range(0, len(ids), 128)
    ]

    packed_pieces = pack_documents(
        make_documents_df(spark, rows, "ids", "offset"),
        get_tokenizer_path(TOKENIZER_NAME),
        0,
        capacity=128,
    ).collect()

    assert to_multiset([piece[:5] for piece in packed_pieces]) == to_multiset(expected)
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 128
    assert sum(sequence_lengths.values()) > 0.98 * 128 * len(sequence_lengths)


def test_packs_groups_separately_and_breaks_ties_independently_of_partitioning(spark):
    pieces_df = create_dataframe(
        spark,
        "doc_id bigint, length bigint, group string",
        [(n, 3 + n % 2 * 4, "own") for n in range(400)],
    )

    packed_pieces = to_multiset(place_pieces(pieces_df, groups=5, capacity=10))

    assert packed_pieces == to_multiset(
        place_pieces(pieces_df.repartition(7), groups=5, capacity=10)
    )
    assert packed_pieces != to_multiset(
        place_pieces(pieces_df, groups=5, capacity=10, seed=1)
    )
    assert len({piece[3:] for piece in packed_pieces}) == 400
    assert {piece[3] % 5 for piece in packed_pieces} == set(range(5))
    assert {
        (group, offset) for _, length, group, _, offset in packed_pieces if length == 7
    } == {("own", 0)}


def test_heavily_duplicated_rows_do_not_skew_groups(spark):
    rows = (
        [(None, None)] * 2_500
        + [(7, "same")] * 1_024
        + [(i, "other") for i in range(476)]
    )

    packed_pieces = place_pieces(
        split_into_pieces(
            make_documents_df(spark, rows, "copy"),
            get_tokenizer_path(TOKENIZER_NAME),
            0,
        ),
        groups=10,
    ).collect()

    assert to_multiset(
        [(piece.doc_id, piece["copy"]) for piece in packed_pieces]
    ) == to_multiset(
        [
            (doc_id, copy_index)
            for (doc_id, _), n_copies in Counter(rows).items()
            for copy_index in range(n_copies)
        ]
    )
    assert (
        max(Counter(piece.sequence_id % 10 for piece in packed_pieces).values())
        < 1.25 * len(rows) / 10
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def make_piece(doc_id, ids, sequence_id, offset):
        return doc_id, len(ids), np.array(ids, "<u4").tobytes(), sequence_id, offset

    pieces_df = spark.createDataFrame(
        [
            make_piece(1, [3], 0, 2),
            make_piece(2, [1, 2], 0, 0),
            make_piece(None, [4, 5, 6, 7], 1, 0),
        ],
        "doc_id bigint, length bigint, ids binary, sequence_id bigint, offset bigint",
    )

    sequences = sorted(assemble_sequences(pieces_df, pad_id=9, capacity=8).collect())

    assert [
        (*row[:4], np.frombuffer(row.ids, "<u4").tolist()) for row in sequences
    ] == [
        (0, 3, [2, 1], [0, 2], [1, 2, 3, 9, 9, 9, 9, 9]),
        (1, 4, [None], [0], [4, 5, 6, 7]),
    ]
