"""Language identification using a string kernel and kernel ridge regression.

The kernel counts the character n-grams, up to a maximum length, that two texts have in common,
and is normalised to 1 for identical texts. With the Nyström approximation, the
one-vs-rest regression only evaluates the kernel against a set of landmark texts. The kernel is an
inner product of binary presence vectors, so landmarks and coefficients combine into one weight
matrix, and a batch of texts is scored by multiplying its sparse presence matrix by those weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, create_map, lit, pmod, xxhash64

from playmart.llm.buffers import configure_arrow_batch_size, iter_text_slices
from playmart.llm.tables import read_documents
from playmart.llm.vectors import as_matrix
from playmart.operators.ranking import top_per_group
from playmart.sources.scratch import materialize

UNDETERMINED = "und"
FOLDS = 5
# Limits the size of the model sent to every task, which has one row of weights per language.
MAX_LANGUAGES = 256

_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_CHARACTERS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of lengths 1 to ``longest`` to ``bits`` bits."""

    longest: int = 4
    bits: int = 18

    def present(self, text: str) -> np.ndarray:
        """Return the sorted, distinct hashes of all n-grams in the lower-cased text."""
        padded = f" {text.lower()} "
        hashes = np.empty(0, np.uint32)
        for start in range(0, len(padded), _CHARACTERS_AT_ONCE):
            chunk = padded[start : start + _CHARACTERS_AT_ONCE + self.longest - 1]
            code_points = np.maximum(
                np.frombuffer(chunk.encode("utf-32-le"), "<u4"), ord(" ")
            )
            ngrams = [code_points * _GOLDEN_RATIO]
            for shift in range(1, self.longest):
                prefixes = ngrams[-1][:-1]
                ngrams.append(
                    (prefixes ^ (prefixes >> 15) ^ code_points[shift:]) * _GOLDEN_RATIO
                )
            hashes = np.concatenate(
                [hashes, *(ngram >> (32 - self.bits) for ngram in ngrams)]
            )
            hashes.sort()
            hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])]
        return hashes

    def kernel(
        self, texts: Sequence[str], landmarks: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Compute the text-by-landmark kernel matrix. Landmarks are hash arrays from ``present``."""
        presence_bitmap = np.zeros(
            (1 << self.bits, (len(landmarks) + 7) // 8), np.uint8
        )
        for index, ngrams in enumerate(landmarks):
            presence_bitmap[ngrams, index // 8] |= 128 >> index % 8
        sizes = np.array([len(ngrams) for ngrams in landmarks])
        matrix = np.empty((len(texts), len(landmarks)))
        for row, ngrams in zip(matrix, map(self.present, texts)):
            is_shared = np.unpackbits(
                presence_bitmap[ngrams], axis=1, count=len(landmarks)
            )
            row[:] = is_shared.sum(axis=0, dtype=np.uint32) / np.sqrt(
                len(ngrams) * sizes
            )
        return matrix


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one row of n-gram ``weights`` for each of its ``languages``."""

    spectrum: NgramHasher
    languages: tuple[str, ...]
    weights: np.ndarray

    def outputs(self, texts: Sequence[str]) -> np.ndarray:
        """Return the raw regression output per text and language, trained on one-hot targets."""
        ngrams = [self.spectrum.present(text) for text in texts]
        sizes = np.array([len(hashes) for hashes in ngrams])
        columns = np.concatenate(ngrams, dtype=np.intp)
        starts = np.cumsum(sizes) - sizes
        product = [
            np.add.reduceat(weights.take(columns), starts) for weights in self.weights
        ]
        return np.transpose(product) / np.sqrt(sizes)[:, None]

    def predict(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top language, scored by its share of the sum of positive outputs."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = [index for index, text in enumerate(texts) if _has_letter(text)]
        if valid_indices and self.languages:
            outputs = self.outputs([texts[index] for index in valid_indices])
            predictions[valid_indices] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            clipped = np.maximum(outputs, 1e-9)
            scores[valid_indices] = clipped.max(axis=1) / clipped.sum(axis=1)
        return predictions, scores

    def prediction(self, text: Column | str) -> Column:
        """Apply ``predict`` to a column, returning a struct of ``lang_pred`` and ``score``."""

        @arrow_udf("struct<lang_pred: string, score: double>")
        def predict_language_udf(texts: pa.Array) -> pa.Array:
            predictions, scores = zip(
                *(self.predict(chunk.to_pylist()) for chunk in iter_text_slices(texts))
            )
            fields = [
                pa.array(np.concatenate(predictions), pa.string()),
                np.concatenate(scores),
            ]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        return predict_language_udf(text)


def _sample_by_language(labelled: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct texts, with an equal quota and a ``position`` rank per language."""
    counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > min(size, MAX_LANGUAGES):
        raise ValueError(f"At most {min(size, MAX_LANGUAGES)} languages can be learnt.")
    quota = size // max(len(counts), 1)
    # Downsample by hash first so that most texts are never shuffled.
    fractions = (
        lit(value) for lang, count in counts for value in (lang, 2.0 * quota / count)
    )
    sample_key = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    sampled = labelled.filter(
        sample_key < create_map(*fractions).cast("map<string, double>")[col("lang")]
    )
    texts = (
        sampled.filter(col("text").rlike(r"\p{L}"))
        .distinct()
        .withColumn("lot", sample_key)
    )
    return materialize(
        top_per_group(texts, ["lang"], ["lot"], quota), "language-sample"
    )


def fit_language_model(
    labelled: DataFrame,
    sample_size: int = 8000,
    num_landmarks: int = 512,
    ridge_penalty: float = 0.1,
    hasher: NgramHasher = NgramHasher(),
) -> LanguageModel:
    """Fit a model on at most ``sample_size`` rows, reading only ``text`` and ``lang``.

    Rows with no language or no letters are ignored, and duplicates count once. Only the
    sample-by-landmark kernel matrix and the landmarks' n-grams are collected to the driver.
    """
    configure_arrow_batch_size(labelled.sparkSession)
    sample = _sample_by_language(
        labelled.select("text", "lang").dropna(subset="lang"), sample_size
    )

    @arrow_udf("array<int>")
    def hash_ngrams_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(hasher.present, texts.to_pylist()), pa.list_(pa.int32()))

    sort_keys = [("position", "ascending"), ("lang", "ascending")]
    landmark_texts = materialize(
        sample.orderBy("position", "lang").limit(num_landmarks), "landmarks"
    )
    landmark_table = landmark_texts.select(
        "position", "lang", hash_ngrams_udf("text").alias("grams")
    ).toArrow()
    landmarks = [
        ngrams.values.to_numpy()
        for ngrams in landmark_table.sort_by(sort_keys)["grams"]
    ]
    if not landmarks:
        return LanguageModel(hasher, (), np.empty((0, 0), np.float32))

    def compute_kernel_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kernel = hasher.kernel(batch["text"].to_pylist(), landmarks)
            yield batch.select(["position", "lang"]).append_column(
                "kernel", pa.array(list(kernel))
            )

    repartitioned = sample.repartition(
        min(sample.sparkSession.sparkContext.defaultParallelism, 32)
    )
    rows = repartitioned.mapInArrow(
        compute_kernel_rows, "position int, lang string, kernel array<double>"
    )
    rows = rows.toArrow().sort_by(sort_keys)
    kernel = as_matrix(rows["kernel"])
    languages, labels = np.unique(rows["lang"].to_numpy(), return_inverse=True)

    # The landmarks come first in the sample, so the top rows form the landmark-by-landmark kernel.
    normal_matrix = (
        kernel.T @ kernel
        + ridge_penalty * kernel[: len(landmarks)]
        + 1e-8 * np.eye(len(landmarks))
    )
    coefficients = np.linalg.solve(
        normal_matrix, kernel.T @ np.eye(len(languages))[labels]
    )
    weights = np.zeros((len(languages), 1 << hasher.bits), np.float32)
    for ngrams, coefficient in zip(landmarks, coefficients):
        weights[:, ngrams] += coefficient[:, None] / np.sqrt(len(ngrams))
    return LanguageModel(hasher, tuple(languages), weights)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on each document's full ``text``.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model had no
    training data. Ties go to the first language in code point order. Rows, including duplicates,
    are scored independently, and empty input gives empty output. Existing ``lang_pred`` and
    ``score`` columns are replaced.
    """
    configure_arrow_batch_size(documents.sparkSession)
    prediction = model.prediction("text")
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the unchanged rows predicted to be in one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts that are null or have no letters
    are always dropped. If the model had no training data, all other rows are kept.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    configure_arrow_batch_size(documents.sparkSession)
    prediction = model.prediction("text")
    is_target_language = prediction["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    return documents.filter(is_target_language & (prediction["score"] >= min_score))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set. False for a null ``doc_id``."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(0)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using a model trained without the holdout set."""
    documents = read_documents(spark, data_dir)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
