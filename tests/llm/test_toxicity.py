import math
import random

import numpy as np
import pyarrow as pa
import pytest

from playtally.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCS, make_documents_df, generate_text
from tests.support import to_multiset, create_dataframe

# These insults are made up for the tests.
INSULTS = ["zorgwit", "quaxhead", "jibbox"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_text(seed):
    insults = random.Random(seed).choices(INSULTS, k=2) if seed % 5 == 0 else []
    return " ".join(
        [generate_text(seed, 20 + seed % 90), *insults, generate_text(-seed, 20)]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark,
        [*EDGE_CASE_DOCS, *((doc_id, make_text(doc_id)) for doc_id in range(400))],
        "toxic",
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    edge_case_labels = [(None, 1), (1, None), (5, 0), (-5, 0), (2**62, 0), (999, 1)]
    return train_toxicity(
        docs_df,
        create_dataframe(spark, LABELS_SCHEMA, labels * 2 + edge_case_labels),
        max_examples=350,
        max_features=200,
    )


def test_classifies_held_out_texts_correctly(spark, model):
    rows = [(doc_id, make_text(doc_id)) for doc_id in range(1_000, 1_200)]

    scored_df = score_toxicity(make_documents_df(spark, rows), model)

    assert to_multiset(scored_df.selectExpr("doc_id", "score >= 0.3")) == to_multiset(
        [(doc_id, doc_id % 5 == 0) for doc_id, _ in rows]
    )


def test_scores_use_full_text_and_are_independent_of_case_and_batching(model):
    texts = [f"{LONG_TEXT} ZORGWITS, Quaxhead, jibbox!", "zor", "gwi", "t", ""]

    scores = model.scores(pa.array(texts))

    assert scores[0] > 0.3 > scores[1:].max()
    assert scores.tolist() == [model.scores(pa.array([text]))[0] for text in texts]


def test_scores_edge_case_documents(spark, model):
    scored_rows = score_toxicity(
        make_documents_df(spark, EDGE_CASE_DOCS, "score"), model
    ).collect()

    assert len(scored_rows) == len(EDGE_CASE_DOCS)
    assert all(0 <= row.score < 0.3 for row in scored_rows)
    assert [row.score for row in scored_rows if not row.text] == pytest.approx(
        [1 / (1 + math.exp(-model.bias))] * 3
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_data_yields_constant_model(spark, label):
    constant_model = train_toxicity(
        make_documents_df(spark, [(1, "some text")]),
        create_dataframe(spark, LABELS_SCHEMA, [(1, label)]),
    )

    assert np.array_equal(
        constant_model.scores(pa.array(["some text", ""])), [label] * 2
    )
