"""Exact token counting that skips BPE merges for known single-token words.

Before the job starts, each vocabulary string is encoded on its own to find those that yield a single token. Tasks
split their texts into pre-tokens at boundaries no token can span, count the single-token ones directly and run the
tokenizer once per distinct remaining pre-token. No shuffle is required.
"""

from __future__ import annotations

import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skylag.llm.blocks import PackedTexts, apply_block_udf, lengths_to_offsets
from skylag.llm.corpus import (
    read_corpus_table,
    tokenizer_file,
    sanitized_text,
    with_struct_fields,
)

MODEL_FILE = "piece_bpe_32k.model"
# SentencePiece encodes spaces as this character, and treats it as a space in input text.
SPACE_MARKER = "▁"
WORDS_PER_CALL = 20_000


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Add `n_bytes`, `n_tokens` (counted with a SentencePiece model) and `over_limit` (`n_tokens` > `limit`).

    BOS and EOS tokens are not counted. Null or empty texts have zero tokens. Rows are counted independently, so
    duplicate rows get identical results. Raises ValueError if per-word counting would not be exact for the model.
    Texts are never truncated, empty input gives empty output, and existing columns with an output column's name are
    overwritten.
    """
    model = Path(model_path).read_bytes()
    single_token_words = pa.array(single_token_strings(model), pa.large_string())
    text = F.replace(sanitized_text(), F.lit(SPACE_MARKER), F.lit(" "))
    # The model prepends a space (the dummy prefix) to every non-empty text.
    prefixed_text = F.when(
        F.octet_length("text") > 0, F.concat(F.lit(" "), text)
    ).alias("text")
    token_counts = apply_block_udf(
        lambda: partial(
            _count,
            whole=single_token_words,
            tokenizer=SentencePieceProcessor(model_proto=model),
        ),
        "n_tokens long",
        prefixed_text,
        block_bytes=8 << 20,
    )
    with_byte_counts = documents.withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    )
    return with_struct_fields(with_byte_counts, token_counts).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def single_token_strings(model: bytes) -> list[str]:
    """Return the vocabulary strings that encode to one token. Vocabulary membership alone does not guarantee this."""
    tokenizer = SentencePieceProcessor(model_proto=model)
    # Detect normalization using whitespace, an uppercase letter and Unicode compatibility characters.
    probe = " A  \t\nﬁ①é "
    if tokenizer.normalize(probe).replace(SPACE_MARKER, " ") != f" {probe}":
        raise ValueError(
            "the model must put a space before a text and otherwise leave it as it is"
        )
    pieces = [
        piece.replace(SPACE_MARKER, " ")
        for piece in tokenizer.id_to_piece(list(range(len(tokenizer))))
    ]
    if cross_word_pieces := [piece for piece in pieces if re.search("[^ ] ", piece)]:
        raise ValueError(
            f"the token {cross_word_pieces[0]!r} spans two words, so words cannot be counted one by one"
        )
    words = [piece for piece in pieces if piece.startswith(" ")]
    return [
        word
        for word, count in zip(words, _count_subword_tokens(words, tokenizer))
        if count == 1
    ]


def _count_subword_tokens(
    pre_tokens: list[str], tokenizer: SentencePieceProcessor
) -> list[int]:
    """Count tokens per pre-token, dropping the leading space the tokenizer adds back. A lone space is one token."""
    return [
        len(ids) or 1
        for ids in tokenizer.encode([word[1:] for word in pre_tokens], num_threads=1)
    ]


def _count(
    block: pa.RecordBatch, whole: pa.Array, tokenizer: SentencePieceProcessor
) -> dict:
    data, offsets = PackedTexts.of(block["text"])
    # A pre-token is a run of spaces plus everything up to the next space.
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = (
        PackedTexts(data, boundaries)
        .to_arrow()
        .view(pa.large_string())
        .dictionary_encode()
    )

    counts = np.ones(len(words.dictionary), np.int64)
    indices_to_encode = np.flatnonzero(pc.invert(pc.is_in(words.dictionary, whole)))
    for start in range(0, len(indices_to_encode), WORDS_PER_CALL):
        batch_indices = indices_to_encode[start : start + WORDS_PER_CALL]
        counts[batch_indices] = _count_subword_tokens(
            words.dictionary.take(batch_indices).to_pylist(), tokenizer
        )
    return {
        "n_tokens": np.diff(
            lengths_to_offsets(counts[words.indices.to_numpy()])[
                np.searchsorted(boundaries, offsets)
            ]
        )
    }


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count, token count (32k vocabulary) and whether it exceeds 4,096 tokens."""
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir), tokenizer_file(MODEL_FILE)
    )
    return token_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")
