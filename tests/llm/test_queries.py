"""Tests for the predefined corpus queries and the pipeline on sample data, edge cases and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from playtally.llm import plain_sql, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    mutate_text,
    reference_token_ids,
    generate_text,
)
from tests.support import to_multiset

CONFLICTING_COLUMNS = [
    "digest",
    "copy",
    "count",
    "ROW",
    "id_key",
    "found",
    "kept",
    "shard",
    "size",
    "with.dot",
]
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            **dict.fromkeys(["text", "lang", *CONFLICTING_COLUMNS], pa.string()),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
}
SQL_BY_QUERY = {
    queries.near_duplicates: plain_sql.NEAR_DUPLICATES,
    queries.document_quality: plain_sql.BASE_QUALITY_COUNTS,
    queries.url_verdicts: plain_sql.MATCHING_URL_RULES,
}
SAMPLE_QUERIES = [*SQL_BY_QUERY, queries.toxicity_scores, queries.benchmark_leaks]
ALL_QUERIES = [
    corpus_pipeline.run,
    *SAMPLE_QUERIES,
    queries.archived_pages,
    queries.packed_pieces,
    queries.repeated_bytes,
    queries.word_piece_counts,
    queries.stored_token_ids,
]


def write_tables(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_queries(spark, query_fns, data_dir):
    """Run queries concurrently, since planning dominates the runtime of small queries."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            query: pool.submit(
                lambda fn: fn(spark.newSession(), data_dir).toArrow(), query
            )
            for query in query_fns
        }


@pytest.fixture(scope="module")
def on_sample(spark, data_dirs):
    return run_queries(spark, SAMPLE_QUERIES, data_dirs["sample"])


@pytest.fixture(scope="module")
def on_nothing(spark, tmp_path_factory):
    return run_queries(
        spark, ALL_QUERIES, write_tables(tmp_path_factory.mktemp("no-corpus"))
    )


@pytest.fixture
def sample(data_dirs):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(
                f"{data_dirs['sample']}/{name}.parquet"
            ).create_view(name)
        yield connection


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(on_sample, sample, query):
    expected = sample.sql(SQL_BY_QUERY[query]).to_arrow_table()

    assert to_multiset(
        on_sample[query].result().select(expected.column_names)
    ) == to_multiset(expected)


def test_quality_and_held_out_toxicity_predictions_match_labels(on_sample, sample):
    sample.register("judged", on_sample[queries.document_quality].result())
    sample.register("scored", on_sample[queries.toxicity_scores].result())

    def compute_rate(condition, join_clause):
        return sample.sql(
            f"SELECT avg(({condition})::INT) FROM labels JOIN {join_clause}"
        ).fetchall()[0][0]

    assert (
        compute_rate(
            "kept", "judged USING (doc_id) WHERE quality = 1 AND NOT base_failed"
        )
        > 0.95
    )
    assert compute_rate("kept", "judged USING (doc_id) WHERE quality = 0") < 0.25
    assert (
        compute_rate("predicted = toxic", "scored USING (doc_id) WHERE held_out") > 0.93
    )


def test_detects_verbatim_benchmark_leaks_with_few_false_positives(on_sample, sample):
    expected_ids = to_multiset(
        sample.sql(
            "SELECT doc_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
        ).fetchall()
    )
    leaks = on_sample[queries.benchmark_leaks].result()

    flagged_ids = to_multiset(leaks.filter(leaks["contaminated"]).select(["doc_id"]))

    assert expected_ids.keys() <= flagged_ids.keys()
    assert 0 < len(flagged_ids) <= 1.2 * len(expected_ids)


@pytest.mark.parametrize("query", ALL_QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(on_nothing, query):
    assert on_nothing[query].result().num_rows == 0


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = [generate_text(i, 300) for i in range(20)]
    passage = generate_text("passage", 60)
    item_text = generate_text("item", 24)
    texts = [
        *clean_texts,
        generate_text("junk", 200).replace(" ", "### "),
        clean_texts[0],
        mutate_text(clean_texts[1], 1, 2),
        f"{generate_text('before', 200)} ({passage}",
        f"{passage}) {generate_text('after', 200)}",
        f"{generate_text('leak', 200)} {item_text}",
    ]
    rows = [(*row, "xx", "own") for row in [*EDGE_CASE_DOCS, *enumerate(texts)]] + [
        (30, generate_text(30, 99), None, None)
    ]
    data_dir = write_tables(
        tmp_path, documents=rows, benchmark=[(1, item_text), (None, None)]
    )
    expected_docs = [
        *enumerate(clean_texts),
        (23, f"{generate_text('before', 200)} ("),
        (24, f") {generate_text('after', 200)}"),
        rows[-1][:2],
    ]
    expected_docs += [
        row for row in dict.fromkeys(EDGE_CASE_DOCS) if len(row[1] or "") > 200
    ]

    pieces_df = corpus_pipeline.run(spark, data_dir)

    assert to_multiset(pieces_df.select("doc_id", "ids")) == to_multiset(
        [
            (doc_id, piece.tobytes())
            for doc_id, text in expected_docs
            for ids in [
                reference_token_ids(
                    queries.PACKING_TOKENIZER, text, queries.PACKING_END_ID
                )
            ]
            for piece in np.split(ids, range(1024, len(ids), 1024))
        ]
    )
