import re

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from playtally.llm.token_counts import PieceAutomaton, count_tokens, read_vocabulary
from playtally.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCS, make_documents_df
from tests.support import to_multiset

STRINGS = st.text("abé", min_size=1, max_size=4)


def greedy_token_count(word, vocabulary, max_piece_length=20):
    count, start, prefix = 0, 0, ""
    while start < len(word) or not count:
        ends = range(
            min(len(word), start + max_piece_length), start if count else -1, -1
        )
        start = next(
            (end for end in ends if prefix + word[start:end] in vocabulary), None
        )
        if start is None:
            return 0
        count, prefix = count + 1, "##"
    return count


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.sets(STRINGS | STRINGS.map("##{}".format), max_size=25),
    st.lists(st.text("abé", min_size=1), max_size=10),
)
def test_automaton_counts_match_wordpiece_tokenizer(vocabulary, words):
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(["[UNK]", *vocabulary])},
        unk_token="[UNK]",
    )

    counts = list(map(PieceAutomaton(vocabulary).count, words))

    assert counts == [
        sum(token.id > 0 for token in model.tokenize(word)) for word in words
    ]


def test_counts_tokens_in_edge_case_documents_without_truncation(spark):
    vocabulary = set(read_vocabulary(get_tokenizer_path("piece_bpe_32k.model")))
    rows = [*EDGE_CASE_DOCS, (1, "ab" * 50_000), (2, "known un\U000f0000known")]
    expected_counts = [
        [
            greedy_token_count(word, vocabulary)
            for word in re.findall(r"[^ \t-\r]+", text or "")
        ]
        for _, text in rows
    ]

    counts_df = count_tokens(
        make_documents_df(spark, rows, "counts", "n_words"), vocabulary
    )

    assert to_multiset(counts_df.drop("text")) == to_multiset(
        [
            (
                doc_id,
                "counts",
                len(counts),
                sum(counts) + counts.count(0),
                counts.count(0),
            )
            for (doc_id, _), counts in zip(rows, expected_counts, strict=True)
        ]
    )
    assert expected_counts[-1] == [1, 0]


def test_reads_vocabulary_from_text_and_tokenizer_files(tmp_path):
    pieces = ["[UNK]", "play", "##ing"]
    (tmp_path / "vocab.txt").write_text("\n".join(pieces))
    Tokenizer(
        WordPiece({piece: token_id for token_id, piece in enumerate(pieces)})
    ).save(str(tmp_path / "vocab.json"))

    assert [read_vocabulary(str(path)) for path in tmp_path.iterdir()] == [pieces] * 2
