"""Quality rules that compare each document with what is usual for its language, in built-in functions only.

A language's *reference* is two histograms over all its text: of character classes, and of its most common short words
with one bin for all others. A document's own histograms are compared with them by the Jensen-Shannon distance.
Shouting, symbol litter, tables and keyword lists all lie far from running text in one of the two.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.rows import alias_columns, unique_column_name, text_or_empty
from playtally.sources.scratch import materialize

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
METRIC_COLUMNS = [
    *COUNT_COLUMNS,
    "base_failed",
    "kept",
    "class_distance",
    "word_distance",
]

# Java looks characters that are listed one by one up in a table, which is several times faster than ranges.
_WHITESPACE = r" \t\n\x0B\f\r"
_LATIN_LOWERCASE = "".join(filter(str.islower, map(chr, range(256))))
# Besides these, the classes are spaces, lower-case or caseless letters, and all other characters.
_RARE_CLASSES = {
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "line_breaks": r"\x09-\x0D",
    "stops": r".,;:。、，",
    "other_punctuation": r"""!?'"()\-\p{Pi}\p{Pf}\p{Pd}¿¡""",
}
_NUM_CLASSES = len(_RARE_CLASSES) + 3
_START_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """What a document must meet.

    It fails outright with fewer than ``min_words``, or with more than ``max_repeat_percent`` of its words in repeated
    three-word windows. The limits on the two distances hold for long texts. A short text strays from its language by
    chance alone, so its limits are widened by ``chance_allowance`` times the divergence expected at its length.

    A language needs ``min_reference_words`` for a reference. Its ``common_words`` have at most ``common_word_bytes``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.25
    max_word_distance: float = 0.3
    chance_allowance: float = 2.0
    min_reference_words: int = 2_000
    common_words: int = 16
    common_word_bytes: int = 6


DEFAULT_RULES = QualityRules()


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_WHITESPACE}]+"), "")


def _rare_characters(text: Column) -> Column:
    """The text without spaces and small letters, which is short enough to be searched once per class."""
    rest = F.regexp_replace(text, f"[ {_LATIN_LOWERCASE}]+", "")
    return F.regexp_replace(rest, r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "")


def _count_characters(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _class_counts(text: Column, rare: Column) -> Column:
    spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    others = F.length(
        F.regexp_replace(rare, f"[{''.join(_RARE_CLASSES.values())}]+", "")
    )
    listed = (
        _count_characters(rare, characters) for characters in _RARE_CLASSES.values()
    )
    return F.array(
        spaces, F.length(text) - F.length(rare) - spaces, *listed, others
    ).cast("array<bigint>")


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("bigint"), lambda total, count: total + count
    )


def jensen_shannon_distance(counts: Column, total: Column, shares: Column) -> Column:
    """The distance, from 0 to 1, of counts with this total from a distribution. Null if the total is 0."""

    def term(count: Column, q: Column) -> Column:
        p = F.try_divide(count, total)
        return (
            sum(
                F.when(x == 0, 0.0).otherwise(x * F.log2(2 * x / (p + q)))
                for x in (p, q)
            )
            / 2
        )

    return F.sqrt(
        F.abs(
            F.aggregate(
                F.zip_with(counts, shares, term), F.lit(0.0), lambda sum_, x: sum_ + x
            )
        )
    )


def build_language_references(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """``(lang, class_shares, common_words, word_shares)`` for each ``lang`` with enough text, from all of it.

    Words are counted as they are written. None with a comma is common, and ties go to the word that sorts first.
    """
    texts = docs.filter(F.col("lang").isNotNull()).select("lang", text_or_empty())
    rare = texts.withColumn("rare", _rare_characters(F.col("text")))
    classes = (
        rare.select(
            "lang",
            F.posexplode(_class_counts(F.col("text"), F.col("rare"))).alias(
                "place", "n"
            ),
        )
        .groupBy("lang")
        .agg(
            F.array(
                *(
                    F.sum(F.when(F.col("place") == n, F.col("n")))
                    for n in range(_NUM_CLASSES)
                )
            ).alias("classes")
        )
    )

    # Longer words are counted together, which keeps the vocabulary out of the shuffle.
    short = F.when(
        F.octet_length("word") <= rules.common_word_bytes, F.col("word")
    ).alias("word")
    words = texts.select("lang", F.explode(_split_words(F.col("text"))).alias("word"))
    counts = materialize(words.groupBy("lang", short).count(), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("count").alias("words"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    common = (
        counts.filter(~F.col("word").contains(","))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= rules.common_words)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias(
                "common"
            )
        )
    )

    bins = F.array_append(
        "common.count", F.col("words") - _array_sum(F.col("common.count"))
    )
    languages = totals.filter(F.col("words") >= max(rules.min_reference_words, 1))
    references = languages.join(classes, "lang").join(common, "lang", "left")
    columns = {
        "class_shares": F.transform(
            "classes", lambda count: count / _array_sum(F.col("classes"))
        ),
        "common_words": F.col("common.word"),
        "word_shares": F.transform(bins, lambda count: count / F.col("words")),
    }
    return materialize(
        references.select("lang", *alias_columns(columns)), "language-references"
    )


def _hashed_windows(words: Column) -> Column:
    """A number for each three-word window, in ascending order: its hash in the upper bits, its start in the lower."""
    count = F.greatest(F.size(words) - 2, F.lit(0))
    windows = F.arrays_zip(*(F.slice(words, place + 1, count) for place in range(3)))
    numbers = F.transform(
        windows,
        lambda window, start: F.shiftleft(F.xxhash64(window), _START_BITS) + start,
    )
    return F.sort_array(numbers)


def _candidate_duplicate_windows(words: Column, hashed: Column) -> Column:
    """The words and the starts of the windows that share their hash with another, equal ones next to each other."""

    def shares_hash(number: Column, place: Column) -> Column:
        return F.shiftright(number.bitwiseXOR(F.get(hashed, place)), _START_BITS) == 0

    def window(start: Column) -> Column:
        return F.struct(
            *(F.get(words, start + n).alias(f"word_{n}") for n in range(3)),
            start.alias("start"),
        )

    suspects = F.filter(
        hashed,
        lambda number, place: shares_hash(number, place - 1)
        | shares_hash(number, place + 1),
    )
    starts = F.transform(
        suspects, lambda number: number.bitwiseAND(2**_START_BITS - 1).cast("int")
    )
    return F.sort_array(F.transform(starts, window))


def _count_repeated_words(windows: Column) -> Column:
    def equals(window: Column, place: Column) -> Column:
        first, second, third = (
            window[f"word_{n}"] == F.get(windows, place)[f"word_{n}"] for n in range(3)
        )
        return first & second & third

    repeated = F.filter(
        windows,
        lambda window, place: equals(window, place - 1) | equals(window, place + 1),
    )
    covered = F.flatten(
        F.transform(
            repeated, lambda window: F.array(*(window["start"] + n for n in range(3)))
        )
    )
    return F.size(F.array_distinct(covered))


def _is_outlier(
    distance: Column, bins: Column, length: Column, limit: float, rules: QualityRules
) -> Column:
    by_chance = F.try_divide(bins - 1, 8 * math.log(2) * length)
    return F.coalesce(
        distance**2 > limit**2 + rules.chance_allowance * by_chance, F.lit(False)
    )


def _compute_quality_metrics(
    docs: DataFrame, references: DataFrame | None, rules: QualityRules
) -> DataFrame:
    """Each ``row`` of the documents as a struct, with the ``MEASURES`` as the struct ``quality``.

    An array that later steps use gets a column of its own, so that it is built once and not once per element.
    """
    references = (
        build_language_references(docs, rules) if references is None else references
    )
    references = references.withColumn("listed", F.array_join("common_words", ","))
    text = F.col("text")
    words = F.col("words")
    rare = F.col("rare")
    ranks = F.col("ranks")
    rows = docs.select(F.struct("*").alias("row"), "lang", text_or_empty()).join(
        references, "lang", "left"
    )
    rows = rows.withColumns(
        {
            "words": _split_words(text),
            "rare": _rare_characters(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")
            ),
        }
    )
    rows = rows.withColumns(
        {
            "hashed": _hashed_windows(words),
            "ranks": F.array_remove(
                F.transform(words, lambda word: F.find_in_set(word, "listed")), 0
            ),
        }
    )
    rows = rows.withColumn(
        "windows", _candidate_duplicate_windows(words, F.col("hashed"))
    )
    per_word = F.transform(
        "common_words",
        lambda _, n: F.size(ranks) - F.size(F.array_remove(ranks, n + 1)),
    )
    rows = rows.withColumns(
        {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _count_characters(rare, "#*$%&|<>"),
            "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
            "n_repeat_words": _count_repeated_words(F.col("windows")),
            "n_chars": F.length(text),
            "classes": _class_counts(text, rare),
            "word_bins": F.array_append(per_word, F.size(words) - F.size(ranks)),
        }
    )
    n_words = F.col("n_words")
    n_chars = F.col("n_chars")
    rows = rows.withColumns(
        {name: F.col(name).cast("bigint") for name in COUNT_COLUMNS}
    )
    rows = rows.withColumns(
        {
            "base_failed": (n_words < rules.min_words)
            | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words),
            "class_distance": jensen_shannon_distance(
                F.col("classes"), n_chars, F.col("class_shares")
            ),
            "word_distance": jensen_shannon_distance(
                F.col("word_bins"), n_words, F.col("word_shares")
            ),
        }
    )
    odd_classes = _is_outlier(
        F.col("class_distance"),
        F.lit(_NUM_CLASSES),
        n_chars,
        rules.max_class_distance,
        rules,
    )
    odd_words = _is_outlier(
        F.col("word_distance"),
        F.size("word_shares"),
        n_words,
        rules.max_word_distance,
        rules,
    )
    rows = rows.withColumn("kept", ~(F.col("base_failed") | odd_classes | odd_words))
    # A filter cannot pass a generator. Without it, one on these columns would copy their expressions into each other.
    return rows.select(
        "row", F.explode_outer(F.array(F.struct(*METRIC_COLUMNS))).alias("quality")
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Add the ``MEASURES`` to rows with a ``text`` and a ``lang``; ``kept`` is the verdict.

    By default the references come from the documents themselves. A null text is empty and fails. Where ``lang`` is
    null or has no reference, the distances are null and the base rules decide. Every row is judged on its own.
    """
    quality = unique_column_name(docs, "quality")
    judged = _compute_quality_metrics(docs, references, rules).select(
        "row.*", F.col("quality").alias(quality)
    )
    return judged.withColumns(
        {name: F.col(quality)[name] for name in METRIC_COLUMNS}
    ).drop(quality)


def drop_low_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, unchanged."""
    return (
        _compute_quality_metrics(docs, references, rules)
        .filter("quality.kept")
        .select("row.*")
    )
