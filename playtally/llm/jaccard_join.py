"""Near-duplicate detection using an exact, vertically partitioned Jaccard similarity join on word shingles.

The global shingle ordering is partitioned into fragments, and each set is split at the same boundaries (Rong et al.,
"Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics", 2017). Intersection sizes are computed per
fragment and summed per pair. Only candidate pairs that share a probe (see ``shingles``) and pass lossless filters are
verified, and exact duplicates are collapsed into one text before the join.

Letters A-Z are lowercased and words are split on ASCII whitespace. A text shorter than one shingle uses its whole word
sequence as its only shingle. Null or blank texts have no shingles and match nothing. IDs may be null or duplicated:
rows are compared by text.
"""

from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.rows import (
    join_on_computed_key,
    doc_id,
    unique_column_name,
    text_or_empty,
)
from playtally.llm.shingles import SKETCH_WORDS, profile_texts
from playtally.operators.components import connected_components
from playtally.operators.hot_keys import lookup_join
from playtally.sources.scratch import ScratchTables, materialize

WORDS_PER_SHINGLE = 5
THRESHOLD = 0.8

_PIVOT_GROWTH = 32
_POSTING_COLUMNS = ["probe", "text_id", "size", "position"]
_MAX_ID = 2**63 - 1


def group_near_duplicates(
    docs: DataFrame,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the row's connected component.

    Two texts are linked if their similarity is at least ``threshold``. ``component_id`` is null if no row in the
    component has an ID.
    """
    groups = _compute_groups(docs, words_per_shingle, threshold)
    joined = join_on_computed_key(
        docs,
        groups.select("digest", "n_shingles", "component_id"),
        {"digest": _text_digest()},
    )
    return joined.withColumn(
        "component_id",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(doc_id()),
    )


def deduplicate_documents(
    docs: DataFrame,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ``doc_id`` (nulls last).

    Only one row is kept on ties. Rows with null or blank text belong to no group and are all kept.
    """
    representatives = _compute_groups(docs, words_per_shingle, threshold).filter(
        "is_first AND n_shingles > 0"
    )
    return _select_matching_rows(docs, representatives).unionByName(
        docs.filter(~text_or_empty().rlike(r"\S"))
    )


def find_similar_pairs(
    docs: DataFrame,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``(doc_id, other_id, similarity)`` for every linked pair of distinct texts.

    Each text is identified by its smallest ID. The number of pairs is roughly quadratic in the size of a
    near-duplicate group; ``group_near_duplicates`` avoids generating them all.
    """
    with ScratchTables(docs.sparkSession, "jaccard") as scratch:
        join = _JaccardJoin(docs, words_per_shingle, threshold, scratch)
        links = join.all_links()
        for side in ("one", "other"):
            links = links.join(
                join.texts.select(
                    F.col("text_id").alias(side), F.col("doc_id").alias(f"{side}_id")
                ),
                side,
            )
        ids = F.sort_array(F.array("one_id", "other_id"))
        return materialize(
            links.select(
                ids[0].alias("doc_id"), ids[1].alias("other_id"), "similarity"
            ),
            "pairs",
        )


def count_links(
    docs: DataFrame,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``n_links``, the number of other rows linked to each row, and ``representative_id``.

    The representative is the smallest ID with identical text, as reported by ``find_similar_pairs``. Links between
    exact duplicates are counted without generating their pairs; all links between distinct texts are generated.
    """
    with ScratchTables(docs.sparkSession, "jaccard") as scratch:
        join = _JaccardJoin(docs, words_per_shingle, threshold, scratch)
        texts = join.sized_texts().join(
            join.originals.select("digest", "copies"), "digest"
        )
        symmetric_links = join.all_links().select(
            F.expr("stack(2, one, other, other, one)").alias("text_id", "partner")
        )
        neighbors = symmetric_links.join(
            texts.select(F.col("text_id").alias("partner"), "copies"), "partner"
        )
        neighbor_counts = neighbors.groupBy("text_id").agg(
            F.sum("copies").alias("linked")
        )
        n_links = F.when(
            F.col("size") > 0, F.col("copies") - 1 + F.zeroifnull("linked")
        ).otherwise(0)
        link_counts = texts.join(neighbor_counts, "text_id", "left").select(
            "digest",
            n_links.alias("n_links"),
            F.col("doc_id").alias("representative_id"),
        )
        return join_on_computed_key(
            docs, materialize(link_counts, "link-counts"), {"digest": _text_digest()}
        )


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _id_sort_key() -> Column:
    return F.coalesce(doc_id(), F.lit(_MAX_ID))


def _select_matching_rows(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each selected ``(doc_id, digest)``.

    Including the ID in the join key spreads duplicate texts across partitions.
    """
    join_keys = [
        unique_column_name(docs, "id_rank"),
        unique_column_name(docs, "digest"),
    ]
    keyed_docs = docs.withColumns(
        dict(zip(join_keys, [_id_sort_key(), _text_digest()]))
    )
    selected_keys = selected.select(_id_sort_key(), "digest").toDF(*join_keys)
    return (
        keyed_docs.join(selected_keys, join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .drop(*join_keys)
    )


def _compute_groups(
    docs: DataFrame, words_per_shingle: int, threshold: float
) -> DataFrame:
    """Return ``(digest, doc_id, n_shingles, component_id, is_first)`` for each distinct text."""
    with ScratchTables(docs.sparkSession, "jaccard") as scratch:
        join = _JaccardJoin(docs, words_per_shingle, threshold, scratch)
        texts = _with_component(join.sized_texts(), join.roots())
        representative = F.min(F.struct(_id_sort_key(), "digest", "doc_id")).alias(
            "first"
        )
        groups = lookup_join(
            texts, texts.groupBy("component").agg(representative), ["component"]
        ).select(
            "digest",
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.col("first.doc_id").alias("component_id"),
            (F.col("first.digest") == F.col("digest")).alias("is_first"),
        )
        return materialize(groups, "near-duplicates")


def _with_component(texts: DataFrame, roots: DataFrame) -> DataFrame:
    joined = texts.join(roots.withColumnRenamed("node", "text_id"), "text_id", "left")
    return joined.withColumn("component", F.coalesce("root", "text_id")).drop("root")


class _JaccardJoin:
    """Intermediate tables for one similarity join. A *posting* records a probe's position in a text's shingle set."""

    def __init__(
        self,
        docs: DataFrame,
        words_per_shingle: int,
        threshold: float,
        scratch: ScratchTables,
    ) -> None:
        if words_per_shingle < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._bench = scratch

        docs = docs.select(doc_id(), text_or_empty())
        by_text = docs.groupBy(
            _text_digest().alias("digest"), F.octet_length("text").alias("bytes")
        )
        self.originals = scratch.table(
            by_text.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )
        # The generated IDs are nondeterministic, but stable once materialized.
        id_columns = {
            "digest": _text_digest(),
            "text_id": F.monotonically_increasing_id(),
        }
        self.texts = scratch.table(
            _select_matching_rows(docs, self.originals).withColumns(id_columns)
        )
        total_bytes = self.originals.agg(F.sum("bytes")).first()[0]
        self.profiles = scratch.table(
            profile_texts(self.texts, total_bytes, words_per_shingle, self._threshold)
        )
        self.postings = scratch.table(self._useful_postings())

    def sized_texts(self) -> DataFrame:
        """Return ``(text_id, doc_id, digest, size)`` for each distinct text."""
        return self.texts.drop("text").join(
            self.profiles.select("text_id", "size"), "text_id"
        )

    def _useful_postings(self) -> DataFrame:
        """Return postings for probes shared by multiple texts, keeping only the rarest probe for each set of texts."""
        postings = self.profiles.select(
            "*", F.posexplode("probes").alias("place", "probe")
        )
        postings = postings.withColumn(
            "position", F.col("first_position") + F.col("place")
        ).select(_POSTING_COLUMNS)
        probe_stats = postings.groupBy("probe").agg(
            F.count("*").alias("texts"),
            F.bit_xor(F.xxhash64("text_id")).alias("which"),
            F.min("position").alias("at"),
        )
        rarest_probes = (
            probe_stats.filter("texts > 1")
            .groupBy("texts", "which")
            .agg(F.min_by("probe", "at").alias("probe"))
        )
        return postings.join(rarest_probes, "probe", "left_semi")

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, given their overlap and the sum of their sizes."""
        return (
            overlap * self._threshold.denominator
            >= (total_size - overlap) * self._threshold.numerator
        )

    def candidates(self, postings: DataFrame) -> DataFrame:
        """Generate candidate pairs of a pivot and a text from another component that share a probe.

        The overlap is bounded by the shorter of the two suffixes starting at the rarest shared shingle, and also by
        the Hamming distance between the sketches.
        """
        sketches = self.profiles.filter("sketch IS NOT NULL").select(
            "text_id", "sketch"
        )
        postings = postings.join(sketches, "text_id").withColumn(
            "rest", F.col("size") - F.col("position")
        )
        total_size = F.col("one.size") + F.col("other.size")
        xor_words = (
            F.col("one.sketch")[word].bitwiseXOR(F.col("other.sketch")[word])
            for word in range(SKETCH_WORDS)
        )
        join_conditions = [
            F.expr("one.probe = other.probe AND one.component != other.component"),
            F.expr("NOT other.is_pivot OR one.text_id < other.text_id"),
            self._suffices(F.least("one.rest", "other.rest"), total_size),
            self._suffices(
                F.shiftright(total_size - reduce(add, map(F.bit_count, xor_words)), 1),
                total_size,
            ),
        ]
        id_columns = ["one.text_id", "other.text_id"]
        return (
            postings.filter("is_pivot")
            .alias("one")
            .join(postings.alias("other"), join_conditions)
            .select(
                F.least(*id_columns).alias("one"),
                F.greatest(*id_columns).alias("other"),
                total_size.alias("sizes"),
            )
            .distinct()
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Sum overlaps across fragments and return ``(one, other, similarity)`` for pairs that meet the threshold."""
        segments = self.profiles.select(
            "text_id", F.posexplode("segments").alias("fragment", "shingles")
        )
        segments = segments.filter(F.size("shingles") > 0)
        overlap = F.col("overlap")
        total_size = F.col("sizes")
        return (
            pairs.join(segments.toDF("one", "fragment", "shingles"), "one")
            .join(
                segments.toDF("other", "fragment", "other_shingles"),
                ["other", "fragment"],
            )
            .groupBy("one", "other", "sizes")
            .agg(
                F.sum(F.size(F.array_intersect("shingles", "other_shingles"))).alias(
                    "overlap"
                )
            )
            .filter(self._suffices(overlap, total_size))
            .select(
                "one", "other", (overlap / (total_size - overlap)).alias("similarity")
            )
        )

    def all_links(self) -> DataFrame:
        """Return all ``links`` between distinct texts by treating each text as a pivot in its own component."""
        postings = self.postings.withColumns(
            {"component": F.col("text_id"), "is_pivot": F.lit(True)}
        )
        return self.links(self.candidates(postings))

    def roots(self) -> DataFrame:
        """Return connected components as ``(node, root)``, without comparing texts that are already connected.

        Each iteration selects pivots from every probe's posting list, compares them with its other texts and then
        removes them from the list. The first iteration uses one pivot per probe, which connects most of a
        near-duplicate group. Later iterations use progressively more, until no probe spans multiple components.
        """
        roots = self.texts.select(
            F.col("text_id").alias("node"), F.col("text_id").alias("root")
        ).limit(0)
        postings, n_pivots = self.postings, 1
        while True:
            active_postings = self._bench.table(
                self._unsettled(_with_component(postings, roots), n_pivots)
            )
            if active_postings.isEmpty():
                return roots
            pairs = self._bench.table(self.candidates(active_postings))
            if not (
                pairs.isEmpty()
                or (links := self._bench.table(self.links(pairs))).isEmpty()
            ):
                roots = connected_components(roots.union(links.drop("similarity")))
            postings = active_postings.filter("has_more AND NOT is_pivot").select(
                _POSTING_COLUMNS
            )
            n_pivots = n_pivots * _PIVOT_GROWTH

    def _unsettled(self, postings: DataFrame, n_pivots: int) -> DataFrame:
        """Return the postings that could still merge two components, flagging about ``n_pivots`` pivots per probe.

        With one pivot, the text with the fewest rarer shingles is used, as it is closest to all the others. Multiple
        pivots are sampled from outside the probe's largest component, since every cross-component pair has at least
        one text outside it.
        """
        component_stats = postings.groupBy("probe", "component").agg(
            F.count("*").alias("texts"),
            F.min("size").alias("smallest"),
            F.min("position").alias("position"),
        )
        probe_stats = component_stats.groupBy("probe").agg(
            (F.sum("texts") - F.max("texts")).alias("outsiders"),
            F.max_by("component", F.struct("texts", "component")).alias("largest"),
            F.min_by("component", F.struct("position", "component")).alias("nearest"),
            F.min("smallest").alias("smallest"),
        )
        if n_pivots == 1:
            is_pivot = F.col("component") == F.col("nearest")
        else:
            sample_hash = F.pmod(F.xxhash64("text_id"), F.lit(2**40)) / 2**40
            is_pivot = (F.col("component") != F.col("largest")) & (
                sample_hash * F.col("outsiders") < n_pivots
            )
        return (
            lookup_join(
                postings, probe_stats.filter("outsiders > 0"), ["probe"], "inner"
            )
            .filter(
                self._suffices(
                    F.col("size") - F.col("position"), F.col("size") + F.col("smallest")
                )
            )
            .select(
                *_POSTING_COLUMNS,
                "component",
                is_pivot.alias("is_pivot"),
                (F.col("outsiders") > n_pivots).alias("has_more"),
            )
        )
