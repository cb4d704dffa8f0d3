"""A bag-of-subwords toxicity classifier.

Based on Joulin et al., "Bag of tricks for efficient text classification" (2016), and Bojanowski et
al., "Enriching word vectors with subword information" (2017). Every word and each of its character
n-grams is hashed to an embedding. The embeddings of a text are averaged and fed to a linear softmax
classifier. An unseen misspelling still shares n-grams with the original word. Because long clean
text can dilute toxic content, the highest passage score is returned alongside the overall score.

Embeddings and softmax are trained jointly on a bounded sample. Scoring is one pass over the texts.
"""

import logging
import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, octet_length

from lapledger.llm.batches import (
    map_texts,
    lengths_to_run_ids,
    flatten_utf8,
    split_words,
)
from lapledger.llm.logistic import sigmoid
from lapledger.llm.sampling import majority_vote_labels, bounded_sample, uniform_hash
from lapledger.llm.text import null_to_empty
from lapledger.runtime import stage

logger = logging.getLogger(__name__)

PASSAGE_WORDS = 256

# Clean means no evidence of toxicity, so subwords with a negative margin get a higher L1 penalty.
_EXCUSE_COST = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityConfig:
    """Training settings. Each class is capped at `rows_per_class` texts and `bytes_per_class`.

    Texts are never truncated, so the last one sampled may exceed the byte limit. A subword needs
    `min_count` occurrences to get an embedding. `sparsity` sets the L1 penalty, which leaves only
    embeddings supported by many texts of a class. Each epoch masks a `dropout` fraction of the
    subwords to simulate misspellings, so the model learns to classify from partial words.
    """

    rows_per_class: int = 2_000
    bytes_per_class: int = 4 * 2**20
    gram_lengths: tuple[int, ...] = (3, 4, 5, 6)
    bucket_bits: int = 20
    dimensions: int = 8
    min_count: int = 4
    epochs: int = 100
    learning_rate: float = 0.4
    sparsity: float = 0.005
    dropout: float = 0.25
    seed: int = 0


class SubwordBags:
    """Hash bucket counts per text, factored into sparse text-word and word-bucket matrices."""

    def __init__(self, texts: pa.Array, settings: ToxicityConfig):
        words = split_words(texts)
        normalized = pc.utf8_trim(
            pc.utf8_lower(words.distinct), string.punctuation
        ).dictionary_encode()
        self._texts = len(texts)
        self._words = len(normalized.dictionary)
        self._text = words.text
        self._word = normalized.indices.to_numpy()[words.index].astype(np.int64)
        self._owner, self._bucket = hash_subwords(normalized.dictionary, settings)
        self._word_sizes = np.bincount(self._owner)
        self._sizes = np.maximum(self._text_sums(self._word_sizes), 1)

    def average(self, per_bucket: np.ndarray) -> np.ndarray:
        """Return the mean of `per_bucket` over each text's subwords, or zero if it has none."""
        return self._text_sums(self._word_sums(per_bucket)) / self._sizes

    def spread(self, per_text: np.ndarray) -> np.ndarray:
        """Apply the transpose of `average` to backpropagate a gradient to the buckets."""
        per_word = np.bincount(
            self._word, (per_text / self._sizes)[self._text], self._words
        )
        return np.bincount(self._bucket, per_word[self._owner])

    def highest(self, per_bucket: np.ndarray, window_size: int) -> np.ndarray:
        """Return each text's maximum rolling mean over `window_size` words; -inf if too short."""
        starts = np.flatnonzero(
            self._text[window_size - 1 :] == self._text[: 1 - window_size or None]
        )
        sums, sizes = (
            np.r_[0, np.cumsum(per_word[self._word])]
            for per_word in (self._word_sums(per_bucket), self._word_sizes)
        )
        means = (sums[starts + window_size] - sums[starts]) / (
            sizes[starts + window_size] - sizes[starts]
        )
        max_means = np.full(self._texts, -np.inf)
        np.maximum.at(max_means, self._text[starts], means)
        return max_means

    def renumber(self, min_count: int) -> np.ndarray:
        """Drop buckets below `min_count`, reindex the rest and return their original ids."""
        is_frequent = self.spread(self._sizes) >= min_count
        keep_mask = is_frequent[self._bucket]
        new_ids = np.cumsum(is_frequent) - 1
        self._owner, self._bucket = (
            self._owner[keep_mask],
            new_ids[self._bucket[keep_mask]],
        )
        return np.flatnonzero(is_frequent)

    def _word_sums(self, per_bucket: np.ndarray) -> np.ndarray:
        return np.bincount(self._owner, per_bucket[self._bucket], self._words)

    def _text_sums(self, per_word: np.ndarray) -> np.ndarray:
        return np.bincount(self._text, per_word[self._word], self._texts)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. `embeddings` has one row per entry in `buckets`; the rest are zero."""

    settings: ToxicityConfig
    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def assess(self, text: Column, passage_words: int = PASSAGE_WORDS) -> Column:
        """Return a struct of toxicity probabilities. `score` uses the mean of all subwords.

        `passage_score` is the maximum over the full text and every window of `passage_words` words.
        Null or empty texts are scored from the bias alone, and long texts are never truncated.
        Rows are scored independently, so duplicates and other columns have no effect, and empty
        input gives empty output.
        """
        # Averaging and the output layer are both linear, so tasks need only one margin per bucket.
        margins = np.zeros(2**self.settings.bucket_bits, np.float32)
        margins[self.buckets] = _logit_margin(self.embeddings @ self.weights)
        settings = self.settings
        bias = _logit_margin(self.bias)

        def score_batch(texts: pa.Array) -> pa.Array:
            bags = SubwordBags(texts, settings)
            text_margins = bags.average(margins)
            max_margins = np.maximum(text_margins, bags.highest(margins, passage_words))
            scores = [sigmoid(text_margins + bias), sigmoid(max_margins + bias)]
            return pa.StructArray.from_arrays(scores, ["score", "passage_score"])

        return map_texts(text, score_batch, "score double, passage_score double")


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: ToxicityConfig = ToxicityConfig(),
) -> ToxicityModel:
    """Fit a model on a bounded, deterministic sample of the documents that `labels` marks 0 or 1.

    Each document is labelled by majority vote. Null labels, ties and null ids are excluded, and a
    duplicate id contributes one of its texts. Without labels every score is 0.5, and with a single
    class all scores are biased towards that class.
    """
    doc_labels = stage(
        majority_vote_labels(labels, label_col).join(
            docs.select("doc_id").distinct(), "doc_id"
        )
    )
    texts, sample_labels = collect_training_sample(docs, doc_labels, settings)
    model = fit(texts, sample_labels, settings)

    # The sample overrepresents the minority class. Adjust the bias to restore the class prior.
    counts = doc_labels.agg(
        *[count_if(col("label") == label) for label in (0, 1)]
    ).first()
    downsampling_factors = (np.array(counts) + 1) / (
        np.bincount(sample_labels, minlength=2) + 1
    )
    return replace(model, bias=model.bias + np.log(downsampling_factors))


def collect_training_sample(
    docs: DataFrame, doc_labels: DataFrame, settings: ToxicityConfig
) -> tuple[pa.Array, np.ndarray]:
    """Collect full texts and labels within the limits in `settings`. Expects one `label` per id."""
    sample_key = uniform_hash(lit(settings.seed), "doc_id")
    sampled_labels = bounded_sample(
        doc_labels, sample_key, settings.rows_per_class, ["label"]
    )
    texts = (
        docs.select("doc_id", null_to_empty("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    text_bytes = octet_length("text")
    preceding_bytes = (
        F.sum(text_bytes).over(
            Window.partitionBy("label").orderBy(sample_key, "doc_id")
        )
        - text_bytes
    )
    sample = texts.withColumn("spent", preceding_bytes).filter(
        col("spent") < settings.bytes_per_class
    )
    table = sample.toArrow().sort_by("doc_id")
    return table["text"].combine_chunks(), table["label"].to_numpy()


def fit(
    texts: pa.Array, labels: np.ndarray, settings: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Minimise softmax cross entropy jointly over embeddings, weights and bias using Adam."""
    if len(set(labels)) < 2:
        logger.warning(
            "the toxicity labels hold fewer than two classes, so scores say nothing"
        )
    bags = SubwordBags(texts, settings)
    buckets = bags.renumber(settings.min_count)
    sample_weight = 1 / max(len(labels), 1)
    frequency = bags.spread(np.full(len(labels), sample_weight))
    # A subword's chance association with a class grows with the square root of its frequency.
    base_penalty = settings.sparsity * np.sqrt(frequency * sample_weight)[:, None]

    embeddings = np.zeros((len(buckets), settings.dimensions), np.float32)
    rng = np.random.default_rng(settings.seed)
    weights = rng.normal(size=(settings.dimensions, 2))
    bias = np.zeros(2)
    optimisers = [_Adam(parameter) for parameter in (embeddings, weights, bias)]
    for epoch in range(settings.epochs):
        keep_mask = rng.random(len(buckets)) >= settings.dropout
        margins = _logit_margin(embeddings @ weights)
        errors = (
            sigmoid(bags.average(keep_mask * margins) + _logit_margin(bias)) - labels
        ) * sample_weight
        # The two logits of a binary softmax have equal and opposite gradients.
        bucket_gradients = np.outer(keep_mask * bags.spread(errors), (-1, 1))
        l1_penalty = base_penalty * np.where(margins < 0, _EXCUSE_COST, 1)[:, None]
        gradients = (
            bucket_gradients @ weights.T
            + l1_penalty * np.sign(embeddings) * np.abs(_logit_margin(weights)),
            embeddings.T @ bucket_gradients,
            errors.sum() * np.array((-1, 1)),
        )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(
                gradient, settings.learning_rate * (1 - epoch / settings.epochs)
            )
    return ToxicityModel(settings, buckets, embeddings, weights, bias)


class _Adam:
    """Adam optimiser that updates one parameter array in place (Kingma and Ba, 2015)."""

    def __init__(self, parameter: np.ndarray):
        self._parameter, self._steps = parameter, 0
        self._mean = np.zeros_like(parameter)
        self._square = np.zeros_like(parameter)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        gradient = gradient.astype(self._parameter.dtype)
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        bias_correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._parameter -= (
            learning_rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + 1e-12)
        )


def _logit_margin(logits: np.ndarray) -> np.ndarray:
    """Return the toxic logit minus the clean logit, which fully determines a binary softmax."""
    return logits[..., 1] - logits[..., 0]


def hash_subwords(
    words: pa.Array, settings: ToxicityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of each `<word>` and all its character n-grams."""
    delimited = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    lengths = pc.utf8_length(delimited).to_numpy()
    utf32_bytes = flatten_utf8(delimited)[0].tobytes().decode().encode("utf-32-le")
    code_points = np.frombuffer(utf32_bytes, np.uint32).astype(np.uint64)
    word_ids = lengths_to_run_ids(lengths)
    ends = np.cumsum(lengths)
    remaining_chars = ends[word_ids] - np.arange(len(word_ids))

    def mix_bits(hashes: np.ndarray) -> np.ndarray:
        hashes = hashes * _HASH_MULTIPLIER
        return (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER

    def to_bucket(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - settings.bucket_bits)).astype(np.int32)

    word_hashes = np.add.reduceat(
        mix_bits(code_points + (remaining_chars.astype(np.uint64) << 32)),
        ends - lengths,
    )
    subwords = [(np.arange(len(words)), to_bucket(word_hashes))]
    hashes = np.zeros_like(code_points)
    for length in range(1, max(settings.gram_lengths) + 1):
        hashes = mix_bits(hashes + np.roll(code_points, 1 - length))
        if length in settings.gram_lengths:
            within_word = remaining_chars >= length
            subwords.append((word_ids[within_word], to_bucket(hashes[within_word])))
    return tuple(np.concatenate(column) for column in zip(*subwords))
