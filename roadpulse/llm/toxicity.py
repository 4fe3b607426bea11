"""A bag-of-subwords toxicity classifier (Joulin et al., EACL 2017; Bojanowski et al., TACL 2017).

A word's embedding is the sum of its character n-gram embeddings, so an unseen misspelling shares most of them
with the correct spelling. A text's embedding is the average over its words, and a linear softmax layer maps it
to a probability. Spark counts the subwords and builds the bags; the embeddings and softmax layer are then
trained jointly in NumPy, on a matrix whose size is bounded by the settings.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.labelled import training_sample
from roadpulse.llm.words import (
    ALPHANUMERIC_TABLE,
    SPACE,
    Words,
    absorb,
    list_array,
    offsets_of,
    apply_text_udf,
    concat_ranges,
    slice_by_bytes,
    struct_array,
)
from roadpulse.sources import files
from roadpulse.workspace import scratch

THRESHOLD = 0.3

_NGRAM_SIZES = (3, 4, 5, 6)
_BUCKET_BITS = 21
# Cap a word's count at the larger of 2 and this fraction of the text, so padding with one word can't mask toxicity.
_MAX_WORD_SHARE = 0.01
# Smooth each average with this many neutral words, to avoid extreme embeddings for very short texts.
_NEUTRAL_WORDS = 20
# The G-test critical value for a subword's association with the label (p = 0.001), and the length that
# every text is normalised to in that test, so that long texts don't outweigh short ones.
_MIN_EVIDENCE = 10.8
_WORDS_PER_TEXT = 250
_ROWS_PER_TASK = 2_000


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters. Training uses at most ``max_training_rows`` documents and the top ``max_subwords`` n-grams."""

    max_training_rows: int = 10_000
    max_subwords: int = 2_048
    dimensions: int = 8
    steps: int = 200
    learning_rate: float = 0.05
    weight_decay: float = 3e-4
    seed: int = 0


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every character n-gram. Word boundaries count as characters."""
    joined = b" ".join([b"", *words.to_pylist(), b""]).decode(errors="replace").lower()
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    separators = np.flatnonzero(chars == SPACE)
    size = len(chars) - 1
    word_ids = np.repeat(np.arange(len(words)), np.diff(separators))
    in_bounds = (separators[1:][word_ids] - np.arange(size) + 1)[:, None] >= np.array(
        _NGRAM_SIZES
    )
    chars = np.pad(chars, (0, max(_NGRAM_SIZES)))
    states = np.zeros(size, np.uint64)
    buckets = []
    for width in range(1, max(_NGRAM_SIZES) + 1):
        absorb(states, chars[width - 1 :][:size])
        if width in _NGRAM_SIZES:
            buckets.append((states >> (64 - _BUCKET_BITS)).astype(np.int32))
    return (
        np.repeat(word_ids, in_bounds.sum(axis=1)),
        np.column_stack(buckets)[in_bounds],
    )


def _build_subword_bags(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, subword ID and weight for each n-gram of each distinct word in a text.

    The subword ID is its hash bucket, or its index in ``vocabulary`` if an array of known buckets is given.
    """
    words = Words.split(texts, ALPHANUMERIC_TABLE)
    encoded = pa.array(words.hashes()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(words))
    pairs, term_counts = np.unique(words.owners() << 32 | codes, return_counts=True)
    text_ids = pairs >> 32
    word_ids = pairs & 0xFFFFFFFF
    weights = np.minimum(
        term_counts, np.maximum(2, _MAX_WORD_SHARE * words.counts[text_ids])
    )
    weights /= np.bincount(text_ids, weights)[text_ids] + _NEUTRAL_WORDS

    parent_ids, subwords = _hash_subwords(words.spellings(unique_indices))
    if vocabulary is not None:
        bucket_to_index = np.full(1 << _BUCKET_BITS, -1, np.int32)
        bucket_to_index[vocabulary] = np.arange(len(vocabulary))
        subwords = bucket_to_index[subwords]
        parent_ids = parent_ids[subwords >= 0]
        subwords = subwords[subwords >= 0]
    sizes = np.bincount(parent_ids, minlength=len(unique_indices))
    counts = sizes[word_ids]
    return (
        np.repeat(text_ids, counts),
        subwords[concat_ranges(offsets_of(sizes)[word_ids], counts)],
        np.repeat(weights, counts),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of subword hash buckets, their embeddings, and the softmax layer over (clean, toxic)."""

    vocabulary: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that a text is toxic. Nulls and texts with no known subwords use only the bias."""

        def score_batch(texts: pa.Array) -> pa.Array:
            text_ids, subwords, weights = _build_subword_bags(texts, self.vocabulary)
            averages = [
                np.bincount(text_ids, weights * component[subwords], len(texts))
                for component in self.vectors.T
            ]
            # Round off floating-point noise, since the summation order depends on the other texts in the batch.
            return pa.array(
                _softmax(np.column_stack(averages) @ self.output + self.bias)[
                    :, 1
                ].round(10)
            )

        return apply_text_udf(score_batch, "double", text_col)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single JSON file to any file system that Spark can access."""
        files.write_text(
            spark,
            path,
            json.dumps({name: values.tolist() for name, values in vars(self).items()}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model. Its scores are identical to those of the original."""
        arrays = {
            name: np.array(values)
            for name, values in json.loads(files.read_text(spark, path)).items()
        }
        vectors = arrays["vectors"].reshape(-1, len(arrays["output"]))
        return cls(
            arrays["vocabulary"].astype(np.int64),
            vectors,
            arrays["output"],
            arrays["bias"],
        )


def _sum_bucket_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each bucket's weight per class, in integer millionths so that the result is order-independent."""
    sums = np.zeros((2, 1 << _BUCKET_BITS), np.int64)
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], 1 << 18)
    ):
        text_ids, buckets, weights = _build_subword_bags(chunk["text"])
        flat_indices = chunk["label"].to_numpy()[text_ids] << _BUCKET_BITS | buckets
        np.add.at(
            sums.reshape(-1), flat_indices, (weights * 1e6).round().astype(np.int64)
        )
    nonzero = np.flatnonzero(sums.any(axis=0))
    yield pa.record_batch(
        [nonzero, sums[0, nonzero], sums[1, nonzero]], ["bucket", "clean", "toxic"]
    )


def _select_subwords(
    sample_df: DataFrame, class_sizes: list[int], max_subwords: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most significantly overrepresented in toxic texts (G-test) and their log rate ratios."""
    if min(class_sizes) == 0:
        return np.zeros(0, np.int64), np.zeros(0)
    total = sum(class_sizes)
    g_statistic = F.lit(0.0)
    log_rates = []
    for observed, size in zip((F.col("clean"), F.col("toxic")), class_sizes):
        expected = (F.col("clean") + F.col("toxic")) * size / total
        g_statistic += F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)
        log_rates.append(F.log(observed / size + 1 / total))
    selected = (
        sample_df.mapInArrow(_sum_bucket_weights, "bucket long, clean long, toxic long")
        .groupBy("bucket")
        .agg(
            *[
                (F.sum(name) / 1e6 * _WORDS_PER_TEXT).alias(name)
                for name in ("clean", "toxic")
            ]
        )
        .select(
            "bucket",
            g_statistic.alias("evidence"),
            (log_rates[1] - log_rates[0]).alias("log_ratio"),
        )
        .where((F.col("evidence") > _MIN_EVIDENCE) & (F.col("log_ratio") > 0))
        .orderBy(F.desc("evidence"), "bucket")
        .limit(max_subwords)
        .toArrow()
    )
    return selected["bucket"].to_numpy(), selected["log_ratio"].to_numpy()


def _bag_matrix(
    sample_df: DataFrame, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's document-by-subword weight matrix and its labels."""

    def sum_subword_weights(texts: pa.Array) -> pa.Array:
        text_ids, subwords, weights = _build_subword_bags(texts, vocabulary)
        pairs, inverse = np.unique(text_ids << 32 | subwords, return_inverse=True)
        counts = np.bincount(pairs >> 32, minlength=len(texts))
        sums = np.bincount(inverse, weights).astype(np.float32)
        return struct_array(
            subwords=list_array(counts, pairs.astype(np.int32)),
            weights=list_array(counts, sums),
        )

    bag = apply_text_udf(
        sum_subword_weights,
        "struct<subwords: array<int>, weights: array<float>>",
        "text",
    ).alias("bag")
    table = (
        sample_df.select("draw", "label", bag)
        .select("draw", "label", "bag.*")
        .toArrow()
    )
    order = np.argsort(table["draw"].to_numpy())
    matrix = np.zeros((len(order), len(vocabulary)), np.float32)
    for row, subwords, weights in zip(
        np.argsort(order), table["subwords"], table["weights"]
    ):
        matrix[row, subwords.values.to_numpy()] = weights.values.to_numpy()
    return matrix, table["label"].to_numpy()[order]


def _fit_jointly(
    bags: np.ndarray, labels: np.ndarray, settings: ToxicitySettings
) -> list[np.ndarray]:
    """Fit the subword embeddings, output weights and bias with Adam, minimising L2-regularised cross-entropy."""
    targets = np.eye(2, dtype=np.float32)[labels]
    rng = np.random.default_rng(settings.seed)
    vectors, output, bias = parameters = [
        np.zeros((bags.shape[1], settings.dimensions), np.float32),
        rng.normal(0, settings.dimensions**-0.5, (settings.dimensions, 2)).astype(
            np.float32
        ),
        np.log(targets.sum(axis=0) + np.float32([0.9, 0.1])),
    ]
    moments = [np.zeros((2, *parameter.shape), np.float32) for parameter in parameters]
    for step in range(1, settings.steps + 1 if bags.size else 0):
        averages = bags @ vectors
        errors = (_softmax(averages @ output + bias) - targets) / len(targets)
        gradients = (
            bags.T @ (errors @ output.T) + settings.weight_decay * vectors,
            averages.T @ errors + settings.weight_decay * output,
            errors.sum(axis=0),
        )
        for parameter, gradient, (mean, mean_sq) in zip(parameters, gradients, moments):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            parameter -= (
                settings.learning_rate
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
            )
    return [parameter.astype(np.float64) for parameter in parameters]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on the texts of a size-capped sample of ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    If only one class is present, every text scores close to that label. With no labels, every text scores 0.1.
    """
    with scratch(documents.sparkSession, "toxicity") as stage:
        sample_df = stage(
            training_sample(documents, labels, "toxic", settings.max_training_rows)
        )
        class_sizes = list(
            sample_df.agg(
                *(F.count_if(F.col("label") == label) for label in (0, 1))
            ).first()
        )
        sample_df = sample_df.repartition(
            max(1, math.ceil(sum(class_sizes) / _ROWS_PER_TASK))
        )
        vocabulary, log_ratios = _select_subwords(
            sample_df, class_sizes, settings.max_subwords
        )
        bags, train_labels = _bag_matrix(sample_df, vocabulary)
    # Scale each feature by its log ratio, so the most discriminative subwords are regularised least
    # (Wang and Manning, ACL 2012). A ratio of e**3 at the maximum share for one word scales to 1.
    scales = (np.abs(log_ratios) / (3 * _MAX_WORD_SHARE)).astype(np.float32)
    bags *= scales
    vectors, output, bias = _fit_jointly(bags, train_labels, settings)
    return ToxicityModel(vocabulary, vectors * scales[:, None], output, bias)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows of ``documents`` that score below the threshold. Each score depends only on that row's text."""
    return documents.where(model.score() < threshold)
