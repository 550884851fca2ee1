"""A toxicity classifier using character n-grams scaled by naive Bayes log-count ratios.

Following Wang and Manning ("Baselines and Bigrams", 2012), each feature is a binary n-gram indicator multiplied by the
n-gram's log-likelihood ratio between toxic and non-toxic texts. A regularized logistic regression on these features
favors n-grams that naive Bayes finds informative while correcting for correlated ones.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.llm import arrays
from playtally.llm.rows import text_or_empty
from playtally.llm.tasks import Columns, map_slices, count_parts, make_text_udf
from playtally.sources.scratch import ScratchTables

MAX_EXAMPLES = 20_000
MAX_FEATURES = 2_000
NGRAM_LENGTHS = range(3, 7)

_HASH_BITS = 22
_MULTIPLIER = np.uint32(0x9E3779B1)
_EXAMPLES_PER_TASK = 5_000
# Use small slices: extracting all n-grams takes well over 100 times the text's size in memory.
_COUNTED_BYTES = 2**19
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def _ngrams(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted row indices and hashes of each text's distinct n-grams, ignoring case and ASCII punctuation."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    normalized = "".join(padded).encode().translate(_PUNCTUATION_TO_SPACE).decode()
    code_points = np.frombuffer(normalized.encode("utf-32-le"), "<u4")
    rows = arrays.lengths_to_row_indices(np.array([len(text) for text in padded]))
    hashes = code_points * _MULTIPLIER
    pairs_by_length = []
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + code_points[length - 1 :]
        ) * _MULTIPLIER
        if length in NGRAM_LENGTHS:
            ngrams = hashes >> 32 - _HASH_BITS
            starts = (
                np.arange(len(ngrams))
                if feature_mask is None
                else np.flatnonzero(feature_mask.take(ngrams))
            )
            starts = starts[rows[starts] == rows[starts + length - 1]]
            pairs_by_length.append(rows[starts] << _HASH_BITS | ngrams[starts])
    pairs = arrays.distinct(np.concatenate(pairs_by_length))
    return pairs >> _HASH_BITS, pairs & (2**_HASH_BITS - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model holding n-gram hashes in ascending order, their log-odds weights, and the intercept ``bias``."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _is_feature(self) -> np.ndarray:
        mask = np.zeros(2**_HASH_BITS, bool)
        mask[self.ngrams] = True
        return mask

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and feature indices of the model's n-grams found in each text."""
        rows, ngrams = _ngrams(texts, self._is_feature)
        return rows, np.searchsorted(self.ngrams, ngrams)

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, features = self.features(texts)
        log_odds = self.bias + np.bincount(rows, self.weights[features], len(texts))
        return (1 + np.tanh(log_odds / 2)) / 2


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    reg_param: float = 1e-3,
) -> ToxicityModel:
    """Train a model on the full text of documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``max_examples`` labeled ids are sampled, taking those with the smallest hashes. Label rows with nulls are
    dropped, and an id with conflicting labels is treated as toxic. Documents are deduplicated by id. The model keeps
    the ``max_features`` n-grams most associated with the label. Unless both classes are present, it has no features
    and scores every text as the fraction of toxic examples, or 0 if there are no examples.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labeled_docs = docs.select("doc_id", text_or_empty()).join(sampled_labels, "doc_id")
    with ScratchTables(docs.sparkSession, "toxicity") as scratch:
        examples = scratch.table(
            labeled_docs.groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
            .drop("doc_id")
        )
        num_toxic, num_nontoxic = examples.agg(
            F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
        ).first()
        naive_bayes = _log_count_ratios(
            examples,
            num_toxic,
            num_nontoxic,
            max_features if num_toxic and num_nontoxic else 0,
        )
        if not len(naive_bayes.ngrams):
            return naive_bayes
        vector_schema = StructType().add("label", "double").add("features", VectorUDT())
        training_df = scratch.table(
            _scaled_features(examples, naive_bayes), vector_schema
        )
        # Standardization would undo the log-count ratio scaling.
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=40, tol=1e-4
        )
        lr_model = estimator.fit(
            training_df.coalesce(
                count_parts(num_toxic + num_nontoxic, _EXAMPLES_PER_TASK)
            )
        )
    return ToxicityModel(
        naive_bayes.ngrams,
        lr_model.coefficients.toArray() * naive_bayes.weights,
        lr_model.intercept,
    )


def _log_count_ratios(
    examples: DataFrame, num_toxic: int, num_nontoxic: int, max_features: int
) -> ToxicityModel:
    """Fit a naive Bayes model on the n-grams with the highest chi-squared statistic."""

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        rows, ngrams = _ngrams(batch["text"])
        labeled_ngrams = np.sort(2 * ngrams + np.asarray(batch["toxic"])[rows])
        starts = arrays.run_starts(labeled_ngrams >> 1)
        return (
            labeled_ngrams[starts] >> 1,
            np.diff(starts, append=len(labeled_ngrams)),
            np.add.reduceat(labeled_ngrams & 1, starts),
        )

    doc_freq = F.col("texts")
    toxic_freq = F.col("in_toxic")
    total = float(num_toxic + num_nontoxic)
    chi_squared = (toxic_freq * total - doc_freq * num_toxic) ** 2 / (
        doc_freq * (total - doc_freq + 1)
    )
    log_ratio = F.log((toxic_freq + 1) / (num_toxic + 2)) - F.log(
        (doc_freq - toxic_freq + 1) / (num_nontoxic + 2)
    )
    top_ngrams = (
        map_slices(
            examples, count_ngrams, "ngram int, texts int, in_toxic int", _COUNTED_BYTES
        )
        .groupBy("ngram")
        .agg(F.sum("texts").alias("texts"), F.sum("in_toxic").alias("in_toxic"))
        .coalesce(count_parts(num_toxic + num_nontoxic, _EXAMPLES_PER_TASK))
        .orderBy(chi_squared.desc(), "ngram")
        .limit(max_features)
        .select("ngram", log_ratio.alias("ratio"))
        .toArrow()
        .sort_by("ngram")
    )
    prior_log_odds = (
        np.log(num_toxic / num_nontoxic)
        if num_toxic and num_nontoxic
        else np.inf if num_toxic else -np.inf
    )
    return ToxicityModel(
        top_ngrams["ngram"].to_numpy(),
        top_ngrams["ratio"].to_numpy(),
        float(prior_log_odds),
    )


def _scaled_features(examples: DataFrame, naive_bayes: ToxicityModel) -> DataFrame:
    """Return ``(label, features)`` rows, using the struct layout in which Spark stores sparse vectors in Parquet."""

    def vectorize(batch: pa.RecordBatch) -> Columns:
        rows, features = naive_bayes.features(batch["text"])
        offsets = arrays.lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (features, naive_bayes.weights[features])
        )
        return batch["toxic"], *list_arrays

    sparse_type = F.lit(0).cast("tinyint").alias("type")
    size = F.lit(len(naive_bayes.ngrams)).alias("size")
    features_df = map_slices(
        examples, vectorize, "label double, indices array<int>, values array<double>"
    )
    return features_df.select(
        "label", F.struct(sparse_type, size, "indices", "values").alias("features")
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the full text is toxic, without a shuffle.

    The score depends only on the text. A null or empty text scores the same as one with none of the model's n-grams.
    """
    return docs.withColumn(
        "score",
        make_text_udf(docs.sparkSession, model.scores, "double")(text_or_empty()),
    )
