"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. See each operator for how it handles nulls, duplicate rows and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from playtally.llm import (
    decontamination,
    jaccard_join,
    packing,
    quality,
    queries,
    repeats,
)
from playtally.llm.tokenizing import get_tokenizer_path
from playtally.session import build_session
from playtally.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, too repetitive or atypical for its language."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard_join.deduplicate_documents(docs, words_per_shingle=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove 200-byte substrings that occur more than once, and drop documents left with no words."""
    return repeats.remove_repeats(docs, min_length=200)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``data_dir``."""
    return decontamination.drop_contaminated(
        docs, queries.benchmark_items(spark, data_dir)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and return chunks of token ids, each with its position in a 1,024-token sequence."""
    return packing.pack_documents(
        docs, get_tokenizer_path(queries.PACKING_TOKENIZER), queries.PACKING_END_ID
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    """Build and write padded training sequences from the documents in a data directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    options = parser.parse_args()
    with build_session("playtally corpus pipeline") as spark:
        chunks_df = run(spark, options.data_dir)
        packing.assemble_sequences(
            chunks_df, pad_id=queries.PACKING_END_ID
        ).write.parquet(options.output)


if __name__ == "__main__":
    main()
