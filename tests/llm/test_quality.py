import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally.llm import quality
from playtally.llm.quality import (
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
    build_language_references,
)
from tests.llm.corpus import EDGE_CASE_DOCS, WORDS, make_documents_df, generate_text
from tests.support import to_multiset, create_dataframe, get_physical_plan


def reference_base_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_base_counts_match_python_reference(spark):
    def make_distinct_words(count):
        return " ".join(WORDS[:count])

    texts = [
        "a b",
        "a a a a",
        "x\nx\n \n \nx\r\n#*$%&|<>!",
        make_distinct_words(49),
        make_distinct_words(50),
    ]
    texts += [
        f"{make_distinct_words(75)} {make_distinct_words(25)}",
        f"{make_distinct_words(74)} {make_distinct_words(26)}",
    ]
    rows = [*EDGE_CASE_DOCS, *enumerate(texts)]

    quality_df = evaluate_quality(
        make_documents_df(spark, rows, "lang", "words", "quality", "row", "kept")
    )

    assert to_multiset(
        quality_df.select(
            "doc_id", *quality.COUNT_COLUMNS, "base_failed", "words", "quality", "row"
        )
    ) == to_multiset(
        [
            (doc_id, *reference_base_counts(text), "words", "quality", "row")
            for doc_id, text in rows
        ]
    )
    assert quality_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


@pytest.mark.parametrize(
    ("counts", "distance"),
    [([2, 2, 0], 0.0), ([0, 0, 5], 1.0), ([4, 0, 0], np.sqrt(1.5 - 0.75 * np.log2(3)))],
)
def test_jensen_shannon_distance_matches_known_values(spark, counts, distance):
    distance_col = jensen_shannon_distance(
        F.lit(counts), F.lit(sum(counts)), F.lit([0.5, 0.5, 0.0])
    )

    assert spark.range(1).select(distance_col).first()[0] == pytest.approx(distance)


def test_drops_low_quality_text_and_keeps_prose_across_lengths_and_languages(spark):
    def transliterate(text):
        return text.translate(str.maketrans("aeioukt", "яеиоукт"))

    clean_rows = [(generate_text(n, 50 + n * n), "one") for n in range(40)]
    clean_rows += [(transliterate(generate_text(n, 300)), "two") for n in range(20)]
    no_reference_rows = [
        (generate_text(1, 300).upper(), None),
        (generate_text(2, 300).upper(), "too rare"),
    ]
    low_quality_texts = [
        generate_text(3, 200).upper().replace(" ", "!! "),
        generate_text(4, 200).replace(" ", "$$$ "),
        " ".join(WORDS[300:500]),
        " ".join(map(str, range(200))),
        transliterate(generate_text(5, 300)),
        generate_text(6, 49),
        None,
    ]
    docs_df = create_dataframe(
        spark,
        "text string, lang string",
        [
            *clean_rows,
            *no_reference_rows,
            *((text, "one") for text in low_quality_texts),
        ],
    )

    references_df = build_language_references(docs_df)
    filtered_df = drop_low_quality(
        docs_df.withColumn("kept", F.lit("own")), references_df
    )
    plan = get_physical_plan(filtered_df)

    assert to_multiset(
        references_df.select("lang", F.col("common_words")[0])
    ) == to_multiset([("one", "a"), ("two", "я")])
    assert to_multiset(filtered_df) == to_multiset(
        [(*row, "own") for row in clean_rows + no_reference_rows]
    )
    assert not re.search("Python|Pandas|Arrow", plan)
    assert plan.count("arrays_zip") == 1
