"""Toxicity scoring of deobfuscated text.

Toxicity is driven by a few words, so the model has two stages. A lexicon holds the stems (words and word prefixes) that
are significantly more frequent in toxic texts. A logistic regression maps a text's lexicon matches, relative to its
length, to a probability.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.blocks import (
    BlockFunction,
    apply_block_udf,
    enumerate_runs,
    map_blocks,
    lengths_to_offsets,
)
from skylag.llm.corpus import (
    is_held_out,
    read_corpus_table,
    sanitized_text,
    with_struct_fields,
)
from skylag.llm.deobfuscation import CharacterModel, TextRestorer, restore_texts
from skylag.llm.hashing import range_hashes
from skylag.llm.letters import SPACE, case_folding_table, normalize_letters
from skylag.operators.joins import broadcast_if_fits
from skylag.workspace import materialize_as_table

SHORTEST_STEM, LONGEST_STEM = 3, 9
# A lexicon stem must be LEAST_RATIO times as frequent in toxic texts, at a z-score of CONFIDENCE.
CONFIDENCE, LEAST_RATIO = 3.0, 4.0
L2_PENALTY = 0.1
# Maximum number of stem hashes sent to the tasks as a filter (16 MB).
MOST_CANDIDATES = 2**21
SENTINEL_STEM = np.iinfo(np.int64).max
# Bytes of text per task when counting all stems or only the candidates. These bound task memory.
BYTES_FOR_ALL_STEMS = 8 << 20
BYTES_FOR_CANDIDATES = 32 << 20


class Lexicon(NamedTuple):
    """Sorted stem hashes and their weights.

    `weights` has three rows: excluding one non-toxic occurrence, excluding one toxic occurrence, and using all of them.
    A training text uses the leave-one-out row for its own label, so its features match those of an unseen text.
    """

    stems: np.ndarray
    weights: np.ndarray


class ToxicityModel(NamedTuple):
    characters: CharacterModel
    lexicon: Lexicon
    coefficients: np.ndarray


class _Vocabulary(NamedTuple):
    """The `row` index and `word` ID of each token in a batch. The `stems` of word ID i start at `offsets[i]`."""

    row: np.ndarray
    word: np.ndarray
    stems: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, folding_table: np.ndarray) -> _Vocabulary:
        letters, bounds = normalize_letters(texts, folding_table)
        spaces = np.flatnonzero(letters == SPACE)
        non_empty = np.flatnonzero(np.diff(spaces) > 1)
        # Include the trailing space to distinguish a whole word from the same prefix of a longer word.
        starts = spaces[non_empty] + 1
        stops = spaces[non_empty + 1] + 1
        data = letters.astype(np.uint16).view(np.uint8)
        row_ids = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds))
        )
        unique_hashes, word_ids = np.unique(
            range_hashes(data, 2 * starts, 2 * stops), return_inverse=True
        )
        token_idx = np.empty(len(unique_hashes), np.int64)
        token_idx[word_ids] = np.arange(len(word_ids))
        starts = starts[token_idx]
        stops = stops[token_idx]

        counts = (
            np.clip(stops - starts - SHORTEST_STEM, 0, LONGEST_STEM - SHORTEST_STEM + 1)
            + 1
        )
        word_idx, stem_idx = enumerate_runs(counts)
        stops = np.where(
            stem_idx == 0,
            stops[word_idx],
            starts[word_idx] + SHORTEST_STEM + stem_idx - 1,
        )
        return cls(
            row_ids,
            word_ids,
            range_hashes(data, 2 * starts[word_idx], 2 * stops).view(np.int64),
            lengths_to_offsets(counts),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_labels: int = 100_000,
    max_stems: int = 200_000,
) -> ToxicityModel:
    """Fit the character model on all `documents`, and the classifier on those with `toxic` 0 or 1 in `labels`.

    The classifier trains on at most `max_labels` IDs, sampled by hash, and keeps the top `max_stems` stems by weight.
    Null labels and IDs are ignored, an ID with conflicting labels is toxic, and texts are deduplicated. Without
    training data, every text gets a low score.
    """
    character_model = CharacterModel.fit(documents)
    labels_by_id = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    training_labels = labels_by_id.agg(
        F.max(F.col("toxic").cast("boolean").cast("int")).alias("toxic")
    )
    training_labels = F.broadcast(
        training_labels.orderBy(F.xxhash64("doc_id")).limit(max_labels)
    )
    labelled = documents.select("doc_id", sanitized_text()).join(
        training_labels, "doc_id"
    )
    examples = _deduplicate_examples(restore_texts(labelled, character_model))

    lexicon = _fit_lexicon(examples, max_stems)
    folding_table = case_folding_table()

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        features = _extract_features(
            batch["restored_text"], batch["toxic"].to_numpy(), lexicon, folding_table
        )
        return {"evidence": features.tolist(), "toxic": batch["toxic"]}

    training_data = map_blocks(
        examples, featurize_batch, "evidence array<double>, toxic int"
    ).toArrow()
    # Add the empty string as an extra non-toxic example so the training set is never empty.
    empty_features = _extract_features(
        pa.array([""]), np.zeros(1, int), lexicon, folding_table
    )
    features = (
        training_data["evidence"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, empty_features.shape[1])
    )
    coefficients = _fit_logistic(
        np.vstack([features, empty_features]),
        np.append(training_data["toxic"].to_numpy(), 0),
    )
    return ToxicityModel(character_model, lexicon, coefficients)


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Return `restored_text`, `toxic` and `size` for one row per distinct text, preferring a toxic row.

    Texts are materialized by the tasks that read them. Only their SHA-256 digests are shuffled to find duplicates.
    """
    materialized = materialize_as_table(
        labelled.select(
            "restored_text",
            "toxic",
            F.octet_length("text").alias("size"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    first_toxic_id = F.min(F.when(F.col("toxic") == 1, F.col("copy")))
    retained_ids = materialized.groupBy("digest").agg(
        F.coalesce(first_toxic_id, F.min("copy")).alias("copy")
    )
    duplicate_ids = materialize_as_table(
        materialized.select("copy").join(retained_ids, "copy", "left_anti")
    )
    return materialized.join(
        broadcast_if_fits(duplicate_ids), "copy", "left_anti"
    ).drop("copy", "digest")


def _count_stem_occurrences(
    examples: DataFrame, candidates: np.ndarray | None = None
) -> DataFrame:
    """Count the occurrences of each `stem` in `toxic` and `harmless` texts, per batch of examples.

    `candidates` are sorted hashes ending in SENTINEL_STEM. If given, all other stems are summed under the sentinel.
    """
    folding_table = case_folding_table()

    def count_batch(batch: pa.RecordBatch) -> dict:
        """Count a stem once per distinct word that contains it in each text, ignoring repeated words."""
        vocab = _Vocabulary.of(batch["restored_text"], folding_table)
        word_ids, row_ids = np.divmod(
            np.unique(vocab.word * len(batch) + vocab.row), len(batch)
        )
        toxic = batch["toxic"].to_numpy()[row_ids]
        stems, stem_ids = np.unique(vocab.stems, return_inverse=True)
        counts = {
            name: np.bincount(
                stem_ids, np.repeat(np.bincount(word_ids, mask), np.diff(vocab.offsets))
            ).astype(np.int64)
            for name, mask in (("toxic", toxic), ("harmless", 1 - toxic))
        }
        if candidates is not None:
            is_candidate = candidates[np.searchsorted(candidates, stems)] == stems
            stems = np.append(stems[is_candidate], SENTINEL_STEM)
            counts = {
                name: np.append(count[is_candidate], count[~is_candidate].sum())
                for name, count in counts.items()
            }
        return {"stem": stems} | counts

    # Every task shuffles its own counts of the common stems, so size the partitions by text volume, not file count.
    # Use at least two, because a single task would hold both the partial and the final aggregates in memory.
    total_bytes = examples.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        2,
        math.ceil(
            total_bytes
            / (BYTES_FOR_ALL_STEMS if candidates is None else BYTES_FOR_CANDIDATES)
        ),
    )
    return map_blocks(
        examples.coalesce(num_partitions),
        count_batch,
        "stem long, toxic long, harmless long",
    )


def _fit_lexicon(examples: DataFrame, max_stems: int) -> Lexicon:
    """Build the lexicon from stems that occur at least twice in toxic texts.

    Toxic texts are counted first to find these candidates. For non-toxic texts, only the candidates' counts and a
    total are shuffled, unless there are too many candidates to send to the tasks.
    """
    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless")
    toxic_counts = materialize_as_table(
        _count_stem_occurrences(examples.filter("toxic = 1"))
        .groupBy("stem")
        .agg(*sum_exprs)
    )
    toxic_total, num_candidates = toxic_counts.agg(
        F.sum("toxic"), F.count_if(F.col("toxic") > 1)
    ).first()
    candidate_counts = toxic_counts.filter("toxic > 1")
    candidates = None
    if num_candidates <= MOST_CANDIDATES:
        candidates = np.append(
            np.sort(candidate_counts.select("stem").toArrow()["stem"].to_numpy()),
            SENTINEL_STEM,
        )

    partial_counts = _count_stem_occurrences(
        examples.filter("toxic = 0"), candidates
    ).unionByName(candidate_counts)
    stem_counts = materialize_as_table(partial_counts.groupBy("stem").agg(*sum_exprs))
    harmless_total = stem_counts.agg(F.sum("harmless")).first()[0]
    smoothed_toxic, smoothed_harmless = (
        1 + (total or 0) for total in (toxic_total, harmless_total)
    )

    def stem_weight(toxic: Column, harmless: Column) -> Column:
        """Return the log ratio of the Wilson lower bound on the stem's relative odds to LEAST_RATIO, floored at 0."""
        occurrences = F.greatest(toxic + harmless, F.lit(1))
        margin = CONFIDENCE * F.sqrt(toxic / occurrences * harmless + CONFIDENCE**2 / 4)
        odds = (toxic + CONFIDENCE**2 / 2 - margin) / (
            harmless + CONFIDENCE**2 / 2 + margin
        )
        return F.log(
            F.greatest(
                odds * (smoothed_harmless / smoothed_toxic / LEAST_RATIO), F.lit(1.0)
            )
        )

    toxic = F.col("toxic")
    harmless = F.col("harmless")
    weighted_stems = stem_counts.filter("toxic > 1").select(
        "stem",
        stem_weight(toxic, F.greatest(harmless - 1, F.lit(0))).alias("greatest"),
        stem_weight(toxic - 1, harmless).alias("least"),
        stem_weight(toxic, harmless).alias("usual"),
    )
    top_stems = (
        weighted_stems.filter("greatest > 0")
        .orderBy(F.desc("greatest"), "stem")
        .limit(max_stems)
        .toArrow()
    )
    hashes, *weights = (column.to_numpy() for column in top_stems.sort_by("stem"))
    # Append a zero-weight sentinel so that `searchsorted` always returns a valid index.
    return Lexicon(np.append(hashes, SENTINEL_STEM), np.pad(weights, ((0, 0), (0, 1))))


def _extract_features(
    texts: pa.Array,
    weight_rows: np.ndarray,
    lexicon: Lexicon,
    folding_table: np.ndarray,
) -> np.ndarray:
    """Return per-text features: an intercept and the log count and weight of lexicon matches, raw and length-normalized."""
    vocab = _Vocabulary.of(texts, folding_table)
    lexicon_idx = np.searchsorted(lexicon.stems, vocab.stems)
    stem_weights = lexicon.weights[
        :, np.where(lexicon.stems[lexicon_idx] == vocab.stems, lexicon_idx, -1)
    ]
    weights = np.maximum.reduceat(stem_weights, vocab.offsets[:-1], axis=1)[
        weight_rows[vocab.row], vocab.word
    ]
    sums = np.column_stack(
        [
            np.bincount(vocab.row, values, len(texts))
            for values in (weights > 0, weights)
        ]
    )
    length_norm = 1 + np.bincount(vocab.row, minlength=len(texts))[:, None] / 100
    return np.hstack(
        [np.ones((len(texts), 1)), np.log1p(sums), np.log1p(sums / length_norm)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression by Newton's method, halving any step that does not reduce the loss."""

    def loss(coefficients: np.ndarray) -> float:
        logits = evidence @ coefficients
        return (
            np.sum(np.logaddexp(0, logits) - toxic * logits)
            + L2_PENALTY / 2 * coefficients @ coefficients
        )

    coefficients = np.zeros(evidence.shape[1])
    while True:
        probs = _sigmoid(evidence @ coefficients)
        hessian = evidence.T * (probs * (1 - probs)) @ evidence + L2_PENALTY * np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(
            hessian, evidence.T @ (probs - toxic) + L2_PENALTY * coefficients
        )
        while np.abs(step).max() > 1e-7 and loss(coefficients - step) >= loss(
            coefficients
        ):
            step /= 2
        if np.abs(step).max() <= 1e-7:
            return coefficients.round(5)
        coefficients -= step


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score`, the probability that the restored text is toxic, and `predicted`, 1 if it is at least `threshold`.

    The score depends only on the text, so duplicate rows get identical results. Null or empty text scores the same as
    text with no lexicon matches.
    Texts are never truncated, empty input gives empty output, and existing columns with these names are overwritten.
    """

    def create_scorer() -> BlockFunction:
        restorer = TextRestorer(model.characters)

        def score_batch(batch: pa.RecordBatch) -> dict:
            features = _extract_features(
                restorer(batch["text"]),
                np.full(len(batch), -1),
                model.lexicon,
                restorer.folding,
            )
            return {"score": _sigmoid((features * model.coefficients).sum(axis=1))}

        return score_batch

    scored = with_struct_fields(
        documents, apply_block_udf(create_scorer, "score double", sanitized_text())
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on the labels of the 75% that are not `held_out`."""
    documents = read_corpus_table(spark, data_dir)
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
