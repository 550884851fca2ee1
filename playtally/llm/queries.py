"""Queries that run each operator with production settings on a directory of ``<name>.parquet`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import (
    decontamination,
    jaccard_join,
    packing,
    quality,
    repeats,
    token_counts,
    token_files,
    toxicity,
    url_filter,
    warc,
)
from playtally.llm.rows import alias_columns
from playtally.llm.tokenizing import get_tokenizer_path
from playtally.sources.parquet import table_path
from playtally.sources.scratch import create_scratch_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
FILE_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 2
COUNTING_VOCABULARY = "piece_bpe_32k.model"
TOXIC_SCORE = 0.3
ALLOWED_URLS = ["com/", "www.example.com/en/"]
BLOCKED_URLS = ["example.com/en/", "net/es/", "net/fr/"]


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontamination.build_completion_items(
        read_corpus_table(spark, data_dir, "benchmark")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, then read back each page's metadata."""
    output_dir = create_scratch_folder(spark, "archives").path
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    pages = warc.read_pages(spark, output_dir, with_payloads=False)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir)
    pieces = packing.split_into_pieces(
        docs, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    checksummed = pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "copy",
    )
    return packing.place_pieces(checksummed, packing.estimate_group_count(docs)).drop(
        "copy"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, with their maximum score and overlaps."""
    marked = decontamination.mark_leaks(
        read_corpus_table(spark, data_dir), benchmark_items(spark, data_dir)
    )
    max_cols = (
        F.array_max(f"leaks.{name}").alias(name)
        for name in ("score", "question_overlap", "answer_overlap")
    )
    return marked.select(
        "doc_id", "contaminated", F.col("leaks.item_id").alias("item_ids"), *max_cols
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.9."""
    groups = jaccard_join.group_near_duplicates(
        read_corpus_table(spark, data_dir), words_per_shingle=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes and return per-document counts and a hash of the remaining bytes."""
    n_removed = F.aggregate(
        "removed.length", F.lit(0).cast("bigint"), lambda total, length: total + length
    )
    columns = {
        "n_bytes": F.octet_length("kept") + n_removed,
        "n_removed": n_removed,
        "n_spans": F.size("removed").cast("bigint"),
        "kept_sha256": F.sha2("kept", 256),
    }
    return repeats.cut_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id", *alias_columns(columns)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language reference and pass/fail flags."""
    return quality.evaluate_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id", *quality.METRIC_COLUMNS
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a quarter of the ids from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, labels.filter(~_is_held_out()))
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on URL rules or host reputation."""
    rules = url_filter.build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    classified = url_filter.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), rules
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    vocabulary = token_counts.read_vocabulary(get_tokenizer_path(COUNTING_VOCABULARY))
    counts = token_counts.count_tokens(read_corpus_table(spark, data_dir), vocabulary)
    return counts.select("doc_id", *token_counts.COUNT_COLUMNS)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to compressed token files and read them back, replacing token ids with a checksum."""
    docs = read_corpus_table(spark, data_dir)
    output_dir = create_scratch_folder(spark, "tokens").path
    token_files.write_token_files(
        docs, output_dir, get_tokenizer_path(FILE_TOKENIZER), FILE_END_ID
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
