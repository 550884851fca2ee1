import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from playtally.llm import jaccard_join
from playtally.llm.jaccard_join import (
    count_links,
    deduplicate_documents,
    group_near_duplicates,
    find_similar_pairs,
)
from playtally.llm.shingles import profile_texts
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_documents_df,
    mutate_text,
    generate_text,
)
from tests.support import to_multiset


def shingles(text, size):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
        if words
    }


def links(texts, size, threshold):
    shingle_sets = [shingles(text, size) for text in texts]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if overlap := len(left & right):
            if (
                similarity := Fraction(overlap, len(left) + len(right) - overlap)
            ) >= Fraction(str(threshold)):
                yield i, j, float(similarity)


def brute_force_groups(rows, size, threshold):
    groups = [{i} for i in range(len(rows))]
    for i, j, _ in links([text for _, text in rows], size, threshold):
        for member in (merged := groups[i] | groups[j]):
            groups[member] = merged
    return [
        (
            doc_id,
            len(shingles(text, size)),
            min((rows[n][0] for n in group if rows[n][0] is not None), default=None),
        )
        for (doc_id, text), group in zip(rows, groups, strict=True)
    ]


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


TEXTS = [
    *(mutate_text(generate_text("family", 200), seed, seed % 5) for seed in range(60)),
    *(make_numbered_words("chain", 4 * step, 4 * step + 100) for step in range(12)),
    *(make_numbered_words("edge", 0, end) for end in (92, 102)),
    *(make_numbered_words("miss", 0, end) for end in (91, 102)),
    *(f"{generate_text('quoted', 100)} {generate_text(i, i)}" for i in range(30)),
    "Two  WORDS",
    "two\nwords",
    "Élan",
    "élan",
    "ha " * 9,
    "ha " * 50,
    " ",
    " ",
]


@pytest.mark.parametrize(("size", "threshold"), [(3, 0.9), (5, 0.8)])
def test_near_duplicate_groups_match_brute_force(spark, size, threshold, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_PIVOT_GROWTH", 8)
    rows = [*EDGE_CASE_DOCS, *enumerate(TEXTS)]

    groups_df = group_near_duplicates(
        make_documents_df(spark, rows, "digest", "component_id", "id_rank"),
        size,
        threshold,
    )

    assert to_multiset(
        groups_df.select("doc_id", "n_shingles", "component_id", "digest")
    ) == to_multiset(
        [(*row, "digest") for row in brute_force_groups(rows, size, threshold)]
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    distinct_texts = list(dict.fromkeys(TEXTS))

    pairs_df = find_similar_pairs(
        make_documents_df(spark, list(enumerate(distinct_texts * 2))), 2, 0.7
    )

    assert to_multiset(pairs_df) == to_multiset(list(links(distinct_texts, 2, 0.7)))


def test_link_counts_include_exact_and_near_duplicates(spark):
    rows = [*EDGE_CASE_DOCS, *enumerate(TEXTS + TEXTS[::3])]
    degrees = Counter(
        node for link in links([text for _, text in rows], 5, 0.8) for node in link[:2]
    )

    def get_representative_id(text):
        return min(
            (
                n
                for n, other_text in rows
                if n is not None and (other_text or "") == (text or "")
            ),
            default=None,
        )

    counts_df = count_links(make_documents_df(spark, rows, "copies", "n_links"))

    assert to_multiset(
        counts_df.select("doc_id", "n_links", "representative_id", "copies")
    ) == to_multiset(
        [
            (doc_id, degrees[i], get_representative_id(text), "copies")
            for i, (doc_id, text) in enumerate(rows)
        ]
    )


def test_deduplicates_large_group_to_one_row_with_few_comparisons(spark, monkeypatch):
    comparison_counts = []
    original_links = jaccard_join._JaccardJoin.links

    def links_spy(join, pairs_df):
        comparison_counts.append(pairs_df.count())
        return original_links(join, pairs_df)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "links", links_spy)
    near_duplicates = [
        (i, mutate_text(generate_text("family", 300), i, 1)) for i in range(500)
    ]
    other_rows = [(600, None), (601, ""), (602, "twice"), (None, "no id")]

    deduped_df = deduplicate_documents(
        make_documents_df(
            spark,
            [
                *near_duplicates,
                *other_rows,
                *other_rows[2:],
                (None, near_duplicates[0][1]),
            ],
            "digest",
        )
    )

    assert to_multiset(deduped_df) == to_multiset(
        [(*row, "digest") for row in [near_duplicates[0], *other_rows]]
    )
    assert sum(comparison_counts) < 10 * len(near_duplicates)


def test_probes_are_independent_of_block_size(spark):
    texts_df = make_documents_df(spark, list(enumerate(TEXTS))).toDF("text_id", "text")

    def collect_probes(block_bytes):
        return to_multiset(
            profile_texts(texts_df, 100_000, 3, Fraction(9, 10), block_bytes).select(
                "text_id", "size", "probes"
            )
        )

    assert collect_probes(block_bytes=2_000) == collect_probes(block_bytes=10**6)
