"""Language identification using sparse, calibrated logistic regression on character n-gram TF-IDF features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.blocks import (
    BlockFunction,
    apply_block_udf,
    map_blocks,
    lengths_to_offsets,
    run_start_mask,
)
from skylag.llm.corpus import (
    is_held_out,
    read_corpus_table,
    sanitized_text,
    with_struct_fields,
)
from skylag.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from skylag.llm.letters import SPACE, case_folding_table, normalize_letters

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
# Blocks of this size hold few enough rows to pack a row index and a feature index into one 32-bit sort key.
BLOCK_BYTES = 1 << 19
# Knuth's multiplicative hash constant for 32-bit integers.
HASH_MULTIPLIER = np.uint32(2654435761)
CALIBRATION_STRIDE = 5


class LanguageModel(NamedTuple):
    """`weights` has one column per language and one row per entry in `features`; other features have zero weight."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float


class _SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout: row i spans `offsets[i]` to `offsets[i + 1]` in `features` and `values`."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def sum_each(self, values: np.ndarray) -> np.ndarray:
        non_empty = np.diff(self.offsets) > 0
        sums = np.zeros((len(non_empty), *values.shape[1:]))
        sums[non_empty] = np.add.reduceat(values, self.offsets[:-1][non_empty])
        return sums


def _count_ngrams(texts: pa.Array, folding_table: np.ndarray) -> _SparseVectors:
    """Count the hashed n-grams in each text. An n-gram stays within one word and its surrounding spaces."""
    letters, text_offsets = normalize_letters(texts, folding_table)
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(text_offsets)
    )
    is_letter = letters != SPACE
    hashes = np.zeros(len(letters) + 1, np.uint32)
    is_valid = is_letter
    keys = []
    for last_pos in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ letters[last_pos:]
        ) * HASH_MULTIPLIER
        # An n-gram must contain a letter and may have spaces only at its ends. Two spaces mark a text boundary.
        if last_pos == 1:
            is_valid = is_letter[:-1] | is_letter[1:]
        elif last_pos > 1:
            is_valid = is_valid[:-1] & is_letter[last_pos - 1 : -1]
        keys.append((row_bits[last_pos:] | hashes >> (32 - FEATURE_BITS))[is_valid])
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(run_start_mask(keys))
    offsets = lengths_to_offsets(
        np.bincount(keys[run_starts] >> FEATURE_BITS, minlength=len(texts))
    )
    return _SparseVectors(
        (keys[run_starts] % NUM_FEATURES).astype(np.int32),
        np.diff(run_starts, append=len(keys)),
        offsets,
    )


def _tf_idf(
    texts: pa.Array, folding_table: np.ndarray, idf: np.ndarray
) -> _SparseVectors:
    """Compute L2-normalized TF-IDF vectors with sublinear (logarithmic) term frequency."""
    counts = _count_ngrams(texts, folding_table)
    values = (1 + np.log(counts.values)) * idf[counts.features]
    return counts._replace(
        values=values
        / np.repeat(np.sqrt(counts.sum_each(values**2)), np.diff(counts.offsets))
    )


def fit_languages(
    documents: DataFrame, most_examples: int = 8_000, optimizer: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a classifier on the documents that have a `lang` label and at least one letter.

    Document frequencies are computed over all of them. The classifier is trained on at most `most_examples` full
    texts, sampled by hash and roughly balanced across languages. Texts are deduplicated so that copies cannot dominate
    the sample. Every fifth example is held out to fit the temperature, and the final weights are fit on all examples.
    """
    labeled = documents.select(
        sanitized_text(), F.col("lang").cast("string"), F.xxhash64("text").alias("draw")
    )
    labeled = labeled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = sorted(
        labeled.groupBy("lang")
        .agg(F.count("*"), F.count_distinct("draw"))
        .take(most_examples + 1)
    )
    if len(counts) > most_examples:
        raise ValueError("there are more languages than examples to learn them from")
    idf = _compute_idf(labeled, sum(num_rows for _, num_rows, _ in counts))
    distinct_counts = {language: num_distinct for language, _, num_distinct in counts}
    languages = list(distinct_counts)
    examples = (
        _sample_examples(labeled, distinct_counts, idf, most_examples)
        if distinct_counts
        else []
    )

    calibration_set = examples[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]
    training_set = [
        example for i, example in enumerate(examples, start=1) if i % CALIBRATION_STRIDE
    ]
    weights = optimizer.fit(training_set, NUM_FEATURES, len(languages))
    logits = np.array(
        [values @ weights[features] for features, values, _ in calibration_set]
    )
    temperature = fit_temperature(
        logits, np.array([example.label for example in calibration_set])
    )

    weights = optimizer.fit(examples, NUM_FEATURES, len(languages))
    active_features = np.flatnonzero(weights.any(axis=1))
    return LanguageModel(
        languages, idf, active_features, weights[active_features], temperature
    )


def _compute_idf(labeled: DataFrame, num_docs: int) -> np.ndarray:
    folding_table = case_folding_table()

    def count_doc_freqs(block: pa.RecordBatch) -> dict:
        features, doc_freqs = np.unique(
            _count_ngrams(block["text"], folding_table).features, return_counts=True
        )
        return {"feature": features, "texts": doc_freqs}

    block_counts = map_blocks(
        labeled.select("text"), count_doc_freqs, "feature int, texts long", BLOCK_BYTES
    )
    features, doc_freqs = (
        column.to_numpy()
        for column in block_counts.groupBy("feature").sum("texts").toArrow()
    )
    return (
        1
        + np.log((1 + num_docs) / (1 + np.bincount(features, doc_freqs, NUM_FEATURES)))
    ).astype(np.float32)


def _sample_examples(
    labeled: DataFrame,
    distinct_counts: dict[str, int],
    idf: np.ndarray,
    max_examples: int,
) -> list[Example]:
    """Return a vectorized, stratified sample in random order. A label is the language's index in `distinct_counts`."""
    folding_table = case_folding_table()
    labels = {language: label for label, language in enumerate(distinct_counts)}
    fractions = [
        min(1.0, max_examples / len(distinct_counts) / count)
        for count in distinct_counts.values()
    ]
    fraction = F.map_from_arrays(F.lit(list(distinct_counts)), F.lit(fractions))[
        F.col("lang")
    ]
    sampled_docs = labeled.withColumn(
        "draw", F.pmod("draw", F.lit(2**53)) / 2**53 / fraction
    ).filter("draw < 1")

    def vectorize(block: pa.RecordBatch) -> dict:
        features, values, offsets = _tf_idf(block["text"], folding_table, idf)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, items)
            for items in (features, values.astype(np.float32))
        )
        return dict(zip(("features", "values"), list_arrays)) | {
            name: block[name] for name in ("lang", "draw")
        }

    schema = "features array<int>, values array<float>, lang string, draw double"
    vectors = map_blocks(
        sampled_docs.dropDuplicates(["draw", "lang"]), vectorize, schema, BLOCK_BYTES
    )
    sample = vectors.orderBy("draw", "lang").limit(max_examples).toArrow()
    return [
        Example(
            features.values.to_numpy(),
            values.values.to_numpy(),
            labels[language.as_py()],
        )
        for features, values, language in zip(
            sample["features"], sample["values"], sample["lang"]
        )
    ]


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its calibrated probability, `score`. Only `text` is read; ties are broken by name, ascending.

    Texts without letters, including null and empty ones, get `und` with a score of 0, as do all texts if the model
    has no languages. Duplicate rows get identical results.
    Texts are never truncated, empty input gives empty output, and existing columns with output names are overwritten.
    """

    def make_predictor() -> BlockFunction:
        folding_table = case_folding_table()
        class_names = np.array([*model.languages, UNDETERMINED], object)
        feature_to_row = np.full(NUM_FEATURES, len(model.features))
        feature_to_row[model.features] = np.arange(len(model.features))
        weights_by_language = np.pad(model.weights, ((0, 1), (0, 0))).T.copy()

        def predict(block: pa.RecordBatch) -> dict:
            vectors = _tf_idf(block["text"], folding_table, model.idf)
            rows = feature_to_row[vectors.features]
            logits = np.array(
                [
                    vectors.sum_each(weights[rows] * vectors.values)
                    for weights in weights_by_language
                ]
            ).T
            probabilities = (
                softmax(logits / model.temperature)
                if model.languages
                else np.zeros((len(block), 1))
            )
            has_letter = np.diff(vectors.offsets) > 0
            best_class = np.where(has_letter, probabilities.argmax(axis=1), -1)
            return {
                "lang_pred": class_names[best_class],
                "score": probabilities.max(axis=1) * has_letter,
            }

        return predict

    prediction = apply_block_udf(
        make_predictor,
        "lang_pred string, score double",
        sanitized_text(),
        block_bytes=BLOCK_BYTES,
    )
    return with_struct_fields(documents, prediction)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on the 75% that are not `held_out`."""
    documents = read_corpus_table(spark, data_dir)
    predictions = predict_languages(
        documents, fit_languages(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
