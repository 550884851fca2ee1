import math
import random

import numpy as np
import pytest

from playtally.llm import bm25
from playtally.llm.arrays import lengths_to_offsets
from playtally.llm.bm25 import Bm25Index, CollectionStatistics, compute_term_weights
from playtally.llm.decontamination import (
    build_completion_items,
    drop_contaminated,
    mark_leaks,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    make_documents_df,
    mutate_text,
    generate_text,
)
from tests.support import to_multiset, create_dataframe

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


def build_postings(entries):
    lengths = np.array([len(terms) for terms in entries])
    stats = CollectionStatistics(
        len(entries),
        lengths.mean(),
        np.bincount([term for terms in entries for term in set(terms)]),
    )
    return compute_term_weights(
        np.concatenate(entries), lengths_to_offsets(lengths), stats
    )


def compute_weights(entries):
    weights = [{} for _ in entries]
    for entry_id, term, weight in zip(*build_postings(entries), strict=True):
        weights[entry_id][term] = weight
    return weights


def test_term_weights_match_bm25_formula():
    common_idf = math.log(1 + 0.5 / 2.5)
    rare_idf = math.log(1 + 1.5 / 1.5)
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    raw_weights = {
        0: common_idf * 2 * 2.2 / (2 + length_norm),
        1: rare_idf * 2.2 / (1 + length_norm),
    }

    first, second = compute_weights([[0, 0, 1], [0]])

    assert first == pytest.approx(
        {
            term: weight / sum(raw_weights.values())
            for term, weight in raw_weights.items()
        }
    )
    assert second == {0: 1.0}


@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
@pytest.mark.parametrize("at_once", [50, 10**6])
@pytest.mark.parametrize("block", [bm25.BLOCK_ENTRIES, 4])
def test_block_max_wand_matches_exhaustive_scoring(
    threshold, at_once, block, monkeypatch
):
    monkeypatch.setattr(bm25, "_MAXIMA_AT_ONCE", at_once)
    monkeypatch.setattr(bm25, "BLOCK_ENTRIES", block)
    rng = random.Random(1)

    def sample_terms(count):
        return rng.choices(range(600), [1 / rank for rank in range(1, 601)], k=count)

    entries = [sample_terms(rng.randint(1, 20)) for _ in range(150)]
    queries = [set(sample_terms(rng.randrange(80))) for _ in range(100)] + [
        set(entry) for entry in entries[::7]
    ]
    scores = {
        (query_id, entry_id): sum(weights.get(term, 0) for term in query)
        for entry_id, weights in enumerate(compute_weights(entries))
        for query_id, query in enumerate(queries)
    }
    index = Bm25Index(build_postings(entries), 600, threshold)

    candidate_blocks = dict(
        index.live_blocks(
            *np.array(
                [(n, term) for n, query in enumerate(queries) for term in query]
            ).T
        )
    )
    actual = {
        (n, entry_id): score
        for n, blocks in candidate_blocks.items()
        for entry_id, score in index.search(queries[n], blocks)
    }

    assert actual == pytest.approx(
        {pair: score for pair, score in scores.items() if score >= threshold - 1e-9}
    )
    assert sum(map(len, candidate_blocks.values())) < len(queries) * math.ceil(
        len(entries) / block
    )


@pytest.mark.parametrize("index_bytes", [10**6, 8_000])
def test_detects_leaks_at_any_position_without_flagging_clean_documents(
    spark, index_bytes
):
    items = [
        (i, generate_text(f"q{i}", 30), generate_text(f"a{i}", 8)) for i in range(50)
    ]
    items += [
        (50, generate_text("long question", 300), "yes"),
        (None, generate_text("no id", 20)[::-1], None),
    ]
    items += [(52, None, "a"), items[0]]
    _, question, answer = items[0]
    expected_leaks = {
        **{
            f"{generate_text(n, n)} {question}\n{answer} {generate_text(-n, 90)}": [0]
            for n in range(0, 140, 9)
        },
        f"{LONG_TEXT} “{question.upper().replace(' ', ' — ')}”": [0],
        f"{mutate_text(question, 1, 2)} {answer} {items[1][1]}": [0, 1],
        f"{' '.join(question.split()[10:])} {answer}": [0],
        f"{generate_text(1, 50)} {items[50][1]}": [50],
        items[51][1]: [None],
    }
    clean_texts = [
        " ".join(sorted(question.split())),
        answer,
        " ".join(question.split()[10:]),
        generate_text("clean", 2_000),
    ]
    rows = [*EDGE_CASE_DOCS, *((7, text) for text in [*expected_leaks, *clean_texts])]

    docs_df = make_documents_df(spark, rows, "leaks", "text_key")
    marked_df = mark_leaks(
        docs_df, create_dataframe(spark, ITEMS_SCHEMA, items), index_bytes=index_bytes
    )

    assert to_multiset(
        marked_df.select("doc_id", "text", "contaminated", "leaks.item_id", "text_key")
    ) == to_multiset(
        [
            (
                doc_id,
                text,
                text in expected_leaks,
                expected_leaks.get(text, []),
                "text_key",
            )
            for doc_id, text in rows
        ]
    )


def test_scores_are_independent_of_index_sharding(spark):
    items = [
        (i, generate_text(f"q{i}", 20 + 3 * i), generate_text(f"a{i}", 8))
        for i in range(30)
    ]
    docs_df = make_documents_df(
        spark,
        [
            (i, f"{mutate_text(question, i, 1)} {answer}")
            for i, question, answer in items
        ],
    )

    def collect_leaks(index_bytes):
        marked_df = mark_leaks(
            docs_df,
            create_dataframe(spark, ITEMS_SCHEMA, items),
            index_bytes=index_bytes,
        )
        return sorted(marked_df.selectExpr("doc_id", "inline(leaks)").collect())

    unsharded_leaks = collect_leaks(10**6)

    assert [(leak.doc_id, leak.item_id) for leak in unsharded_leaks] == [
        (i, i) for i in range(30)
    ]
    assert min(leak.score for leak in unsharded_leaks) < 0.99
    assert collect_leaks(5_000) == unsharded_leaks


def test_short_question_is_flagged_only_with_its_answer(spark):
    items_df = create_dataframe(
        spark, ITEMS_SCHEMA, [(1, "of", None), (2, "Capital of Kalomi?", "Rentu")]
    )
    rows = [
        (1, generate_text(1, 300)),
        (2, "The capital of Kalomi is large."),
        (3, "The capital of Kalomi is Rentu."),
    ]

    assert to_multiset(
        drop_contaminated(make_documents_df(spark, rows), items_df)
    ) == to_multiset(rows[:2])


def test_builds_completion_items_and_drops_documents_containing_them(spark):
    item_text = "one two three four\nfive six seven eight"
    items_df = build_completion_items(
        create_dataframe(
            spark, "item_id bigint, text string", [(1, item_text), (2, None)]
        )
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, f"So: {item_text}."),
            (2, "one two three"),
            (None, None),
            (None, item_text),
        ],
        "id_key",
    )

    assert to_multiset(items_df) == to_multiset(
        [(1, "one two three four five six", "seven eight"), (2, "", "")]
    )
    assert to_multiset(drop_contaminated(docs_df, items_df)) == to_multiset(
        [(2, "one two three", "id_key"), (None, None, "id_key")]
    )
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 4
