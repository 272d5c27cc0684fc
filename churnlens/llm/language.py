"""Language identification using averaged hashed subword embeddings and a softmax classifier.

The fixed-size model is trained with stochastic gradient descent on a bounded sample of labelled
texts. For inference, it is broadcast and applied to full texts without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.literals import collection_literal
from churnlens.llm.batches import (
    WorkerResource,
    map_texts,
    lengths_to_offsets,
    sanitize_text,
)
from churnlens.session import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_MAX_SUBWORD_LENGTH = 4
_HASH_FACTOR = np.uint32(0x9E3779B1)
_CHARACTERS_PER_BATCH = 1 << 16
_SNIPPET_CHARACTERS = (12, 240)
_CALIBRATION_SNIPPETS = 4000


@dataclass(frozen=True)
class Training:
    """Training settings for sampling, model size, gradient descent and the rejection threshold.

    At most ``max_examples`` texts are sampled, balanced across languages where data allows, and
    ``excerpt_characters`` are taken from a random offset in each. 10% of the sample is held out
    for probability calibration. A text is rejected unless its score exceeds ``min_score``. The
    default requires one language to be more likely than all others combined.
    """

    max_examples: int = 8000
    excerpt_characters: int = 1000
    bucket_bits: int = 18
    dimensions: int = 16
    steps: int = 1200
    batch_size: int = 16
    learning_rate: float = 0.3
    min_score: float = 0.5
    seed: int = 0


def _build_letter_table() -> np.ndarray:
    """Map every code point to 2 for a letter, 1 for a combining mark and 0 otherwise."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(all_chars), np.uint8)
    for category, pattern in enumerate((r"\p{M}+", r"\p{L}+"), start=1):
        for match in regex.finditer(pattern, all_chars):
            table[match.start() : match.end()] = category
    return table


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class _Subwords:
    """Character n-grams (n = 1 to 4) of each text's lowercased words, including word boundaries."""

    def __init__(
        self, texts: Sequence[str], letter_table: np.ndarray, bucket_bits: int
    ) -> None:
        padded = [f" {text.lower()}" for text in texts]
        codes = np.frombuffer(
            "".join([*padded, " " * _MAX_SUBWORD_LENGTH]).encode("utf-32-le"), "<u4"
        )
        categories = letter_table.take(codes)
        self.offsets = lengths_to_offsets([len(text) for text in padded])
        self.has_letter = np.maximum.reduceat(categories, self.offsets[:-1]) == 2
        self._codes = codes * (categories > 0)
        self._shift = np.uint32(32 - bucket_bits)

    def buckets(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hash bucket at each position, or 0 for no subword."""
        hashes = np.uint32(1)
        is_subword = self._codes[start:stop] > 0
        for offset in range(_MAX_SUBWORD_LENGTH):
            codes = self._codes[start + offset : stop + offset]
            hashes = ((hashes ^ hashes >> np.uint32(15)) + codes) * _HASH_FACTOR
            if offset == 1:
                is_subword = is_subword | (codes > 0)
                within_word = codes > 0
            elif offset > 1:
                is_subword = within_word
                within_word = within_word & (codes > 0)
            yield ((hashes >> self._shift) + 1) * is_subword

    def averages(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean subword vector of each text. The vector for bucket 0 must be zero."""
        sums = np.zeros((len(self.has_letter), vectors.shape[1]))
        counts = np.zeros(len(sums))
        for start in range(0, self.offsets[-1], _CHARACTERS_PER_BATCH):
            stop = min(start + _CHARACTERS_PER_BATCH, self.offsets[-1])
            first, last = np.searchsorted(self.offsets, [start, stop - 1], "right")
            text_slice = slice(first - 1, last)
            starts = np.maximum(self.offsets[text_slice] - start, 0)
            buckets = list(self.buckets(start, stop))
            position_sums = sum(vectors.take(ids, axis=0) for ids in buckets)
            sums[text_slice] += np.add.reduceat(position_sums, starts, dtype=float)
            counts[text_slice] += np.add.reduceat(
                sum(ids > 0 for ids in buckets), starts
            )
        return sums / np.maximum(counts, 1)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """Subword embeddings, calibrated weights per language, and the rejection threshold."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    threshold: float


class _Predictor:
    def __init__(self, model_fields: dict) -> None:
        self._model = model = LanguageModel(**model_fields)
        self._letters = _build_letter_table()
        # Both layers are linear, so the embeddings need at most one dimension per language.
        basis, self._weights = np.linalg.qr(model.weights)
        self._vectors = (model.embeddings @ basis).astype(np.float32)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        subwords = _Subwords(
            texts.to_pylist(), self._letters, len(self._vectors).bit_length() - 1
        )
        probabilities = _softmax(subwords.averages(self._vectors) @ self._weights)
        top_languages = np.array(self._model.languages, object)[
            probabilities.argmax(axis=1)
        ]
        labels = np.where(subwords.has_letter, top_languages, UNDETERMINED)
        scores = np.where(labels == UNDETERMINED, 0, probabilities.max(axis=1))
        rejected = ~subwords.has_letter | (scores <= self._model.threshold)
        columns = [pa.array(labels, pa.string()), pa.array(scores), pa.array(rejected)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "rejected"])


def _sample_excerpts(
    labelled_texts: DataFrame, settings: Training
) -> dict[str, list[str]]:
    """Collect distinct excerpts per language, sampled deterministically by text hash."""
    text = F.col("text")
    text_hash = F.xxhash64(F.lit(settings.seed), "text")
    valid_texts = labelled_texts.select("lang", sanitize_text().alias("text")).filter(
        F.col("lang").isNotNull() & text.rlike(r"\p{L}")
    )
    counts = valid_texts.groupBy("lang").agg(F.approx_count_distinct(text_hash))
    sizes = dict(collect_bounded(counts, MAX_LANGUAGES, "languages"))
    quota = max(settings.max_examples // max(len(sizes), 1), 1)
    fractions = {
        language: (1.2 * quota + 20) / size for language, size in sizes.items()
    }
    is_sampled = (
        F.pmod(text_hash, 1 << 40) / (1 << 40)
        < collection_literal(fractions, "map<string,double>")[valid_texts.lang]
    )
    num_offsets = (
        F.greatest(F.char_length(text) - settings.excerpt_characters, F.lit(0)) + 1
    )
    excerpt = F.substr(
        text,
        F.pmod(F.hash(text_hash), num_offsets) + 1,
        F.lit(settings.excerpt_characters),
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("excerpt"))
    )
    excerpts = (
        valid_texts.filter(is_sampled)
        .select("lang", excerpt.alias("excerpt"))
        .distinct()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= quota)
    )
    sample = {}
    for language, _, excerpt_text in sorted(
        excerpts.select("lang", "rank", "excerpt").collect()
    ):
        sample.setdefault(language, []).append(excerpt_text)
    return sample


def _sample_snippets(
    rng: np.random.Generator, examples: list[list[str]], count: int
) -> tuple[list[str], np.ndarray]:
    """Sample labelled snippets of varying length so that the model also handles short texts."""
    labels = rng.integers(len(examples), size=count)
    lengths = np.exp(rng.uniform(*np.log(_SNIPPET_CHARACTERS), count)).astype(int)
    snippets = []
    for label, length, (index_frac, offset_frac) in zip(
        labels, lengths, rng.random((count, 2))
    ):
        text = examples[label][int(index_frac * len(examples[label]))]
        start = int(offset_frac * max(len(text) - length + 1, 1))
        snippets.append(text[start : start + length])
    return snippets, labels


def _run_gradient_descent(
    rng: np.random.Generator,
    examples: list[list[str]],
    letter_table: np.ndarray,
    settings: Training,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy. Embeddings start at zero, so unseen subwords favour no language."""
    batch_size = settings.batch_size
    embeddings = np.zeros(
        ((1 << settings.bucket_bits) + 1, settings.dimensions), np.float32
    )
    weights = rng.normal(size=(settings.dimensions, len(examples)))
    for step in range(settings.steps):
        snippets, labels = _sample_snippets(rng, examples, batch_size)
        subwords = _Subwords(snippets, letter_table, settings.bucket_bits)
        buckets = np.concatenate(list(subwords.buckets(0, subwords.offsets[-1])))
        rows = np.tile(
            np.repeat(np.arange(batch_size), np.diff(subwords.offsets)),
            _MAX_SUBWORD_LENGTH,
        )
        unique_buckets, columns = np.unique(buckets, return_inverse=True)
        features = np.bincount(
            rows * len(unique_buckets) + columns,
            buckets > 0,
            batch_size * len(unique_buckets),
        )
        features = features.reshape(batch_size, -1)
        features /= np.maximum(features.sum(axis=1, keepdims=True), 1)

        hidden = features @ embeddings[unique_buckets]
        errors = _softmax(hidden @ weights)
        errors[np.arange(batch_size), labels] -= 1
        errors *= settings.learning_rate * (1 - step / settings.steps)
        embeddings[unique_buckets] -= features.T @ (errors @ weights.T)
        weights -= hidden.T @ errors
    return embeddings, weights


def _fit_calibration_factor(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the logit scaling factor (inverse temperature) that minimises held-out loss.

    Some snippets are quotations or boilerplate that do not match their text's label. This label
    noise rate is fitted jointly with the factor so that it does not flatten all other scores.
    """

    def compute_loss(factor: float) -> float:
        label_probs = _softmax(factor * logits)[np.arange(len(labels)), labels]
        noise = np.geomspace(1e-4, 0.5, 20)[:, None]
        return (
            -np.log((1 - noise) * label_probs + noise / logits.shape[1])
            .mean(axis=1)
            .max()
        )

    return float(min(np.geomspace(1 / 16, 4, 37), key=compute_loss))


def train_language_model(
    labelled_texts: DataFrame, settings: Training = Training()
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, independent of row order and partitioning.

    Rows with no label or no letters are ignored, and duplicates count once. If no rows remain,
    the model labels every text as undetermined and rejects only those with no letters.
    """
    sample = _sample_excerpts(labelled_texts, settings)
    if not sample:
        return LanguageModel([UNDETERMINED], np.zeros((3, 1)), np.ones((1, 1)), -1.0)
    rng = np.random.default_rng(settings.seed)
    letter_table = _build_letter_table()
    held_out = [texts[: len(texts) // 10] or texts for texts in sample.values()]
    train_examples = [texts[len(texts) // 10 :] for texts in sample.values()]
    embeddings, weights = _run_gradient_descent(
        rng, train_examples, letter_table, settings
    )

    snippets, labels = _sample_snippets(rng, held_out, _CALIBRATION_SNIPPETS)
    logits = (
        _Subwords(snippets, letter_table, settings.bucket_bits).averages(embeddings)
        @ weights
    )
    calibrated_weights = _fit_calibration_factor(logits, labels) * weights
    return LanguageModel(
        list(sample), embeddings, calibrated_weights, settings.min_score
    )


def identify_language(
    spark: SparkSession, model: LanguageModel, text: Column | str
) -> Column:
    """Return a struct of the full text's ``lang``, calibrated ``score`` and ``rejected`` flag.

    A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. Other texts
    get the most likely trained language even when rejected; ties are broken alphabetically.
    """
    predictor = WorkerResource(spark, _Predictor, vars(model))
    return_type = "struct<lang string, score double, rejected boolean>"
    return map_texts(
        text, lambda texts: predictor.get().predict(texts), return_type, 1 << 20
    )
