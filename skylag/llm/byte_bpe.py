"""Byte-level BPE in SQL. Each task encodes and decodes its partition in an in-memory DuckDB, with no shuffle."""

from __future__ import annotations

import base64
import heapq
import sys
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import count, islice
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.blocks import (
    PackedTexts,
    BlockFunction,
    apply_block_udf,
    split_into_blocks,
    enumerate_runs,
    flatten_lists,
    lengths_to_offsets,
)
from skylag.llm.corpus import (
    read_corpus_table,
    tokenizer_file,
    sanitized_text,
    with_struct_fields,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The pattern the rank files were trained with: contractions, then letters, digits or symbols after an optional space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PLACEHOLDER_SYMBOL = "\N{REPLACEMENT CHARACTER}"

BLOCK_BYTES = 2 << 20
WORDS_PER_QUERY = 40_000
WORD_CACHE_SIZE = 500_000
# The query rescans the whole word for each merge, and packs positions into 10 bits.
MAX_SQL_WORD_LENGTH = 1000

# Each row holds a token spanning bytes `start` to `stop`, plus the next token. Each iteration finds every word's
# leftmost lowest-rank pair, drops the left token's row, extends the right token's row and updates the preceding row.
# A word is done once none of its pairs is in the merge table.
MERGE_PAIRS_SQL = """
WITH RECURSIVE tokens(word, start, stop, next_stop, token, next_token, done) AS (
    SELECT word, start, start + 1, start + 2, token, next_token, false FROM word_bytes
    UNION ALL
    SELECT word,
           CASE WHEN start = middle THEN pair_start ELSE start END,
           stop,
           CASE WHEN next_stop = middle THEN pair_stop ELSE next_stop END,
           CASE WHEN start = middle THEN merged ELSE token END,
           CASE WHEN next_stop = middle THEN merged ELSE next_token END,
           merged IS NULL
    FROM tokens LEFT JOIN (
        SELECT word, (least >> 30)::INTEGER AS merged, (least >> 20 & 1023)::SMALLINT AS pair_start,
               (least >> 10 & 1023)::SMALLINT AS middle, (least & 1023)::SMALLINT AS pair_stop
        FROM (
            SELECT word, min(((rank::BIGINT * 1024 + start) * 1024 + stop) * 1024 + next_stop) AS least
            FROM tokens JOIN merges USING (token, next_token)
            WHERE NOT done
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT done AND stop IS DISTINCT FROM middle
)
SELECT word, token FROM tokens WHERE done ORDER BY word, start
"""

DECODE_TOKENS_SQL = """
SELECT text, list(piece ORDER BY position) AS pieces
FROM text_tokens JOIN vocabulary USING (token)
GROUP BY text
"""


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from byte strings to merge ranks, which double as token ids, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a .tiktoken file, which has one base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )

    def merge_table(self) -> pa.Table:
        """Return every token pair whose concatenation is also a token, with the `rank` of the merged token."""
        candidates = (
            (self.ranks.get(piece[:split]), self.ranks.get(piece[split:]), rank)
            for piece, rank in self.ranks.items()
            for split in range(1, len(piece))
        )
        merges = np.array(
            [merge for merge in candidates if None not in merge], np.int32
        ).reshape(-1, 3)
        return pa.table(list(merges.T), ["token", "next_token", "rank"])

    def piece_table(self) -> pa.Table:
        return pa.table(
            {
                "token": pa.array(self.ranks.values(), pa.int32()),
                "piece": list(self.ranks),
            }
        )


@cache
def newer_characters() -> str:
    """Return the letters and numbers from newer Unicode versions that `regex` supports but tiktoken treats as symbols."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "signs", pat_str=r"[^\p{L}\p{N}]", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return bytes(
        encoding.encode_ordinary(regex.sub(r"[^\p{L}\p{N}]+", "", all_chars))
    ).decode()


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `token_ids` column. Special token strings are encoded as ordinary text.

    Null or empty text yields no ids. Rows are encoded independently, so duplicate rows get identical results.
    Text is never truncated, empty input yields empty output, and an existing `token_ids` column is overwritten.
    """
    merges = vocabulary.merge_table()
    newer_chars = newer_characters()
    encoded = apply_block_udf(
        lambda: _Encoder(vocabulary, merges, newer_chars),
        "token_ids array<int>",
        sanitized_text(),
        block_bytes=BLOCK_BYTES,
    )
    return with_struct_fields(documents, encoded)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. Null lists, null ids and unknown ids produce no bytes."""
    pieces = vocabulary.piece_table()
    return with_struct_fields(
        encoded_df,
        apply_block_udf(lambda: _Decoder(pieces), "decoded binary", "token_ids"),
    )


def _create_database(table_name: str, table: pa.Table) -> duckdb.DuckDBPyConnection:
    """Create a private single-table database with join reordering disabled and one thread, as a task has one core."""
    database = duckdb.connect(
        config={"threads": 1, "disabled_optimizers": "join_order,build_side_probe_side"}
    )
    database.from_arrow(table).create(table_name)
    return database


class _PreTokenizer:
    """Splits texts into words with a regex, treating `newer_chars` as symbols."""

    def __init__(self, pattern: str, newer_chars: str) -> None:
        self.pattern = regex.compile(pattern)
        self.as_signs = dict.fromkeys(map(ord, newer_chars), PLACEHOLDER_SYMBOL)
        self.any_newer = f"[{PLACEHOLDER_SYMBOL}{newer_chars}]"

    def __call__(self, texts: pa.Array) -> Iterator[list[str]]:
        for text, has_newer in zip(
            texts.to_pylist(),
            pc.match_substring_regex(texts, self.any_newer).to_pylist(),
        ):
            if has_newer:
                yield [
                    text[slice(*match.span())]
                    for match in self.pattern.finditer(text.translate(self.as_signs))
                ]
            else:
                yield self.pattern.findall(text, concurrent=False)


class _Encoder:
    """Encodes the blocks of one task, caching word encodings to avoid querying the same word again."""

    def __init__(
        self, vocabulary: Vocabulary, merges: pa.Table, newer_chars: str
    ) -> None:
        self.ranks = vocabulary.ranks
        self.split = _PreTokenizer(vocabulary.pattern, newer_chars)
        self.byte_ids = np.array(
            [self.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.database = _create_database("merges", merges)
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.encodings = pa.array([], pa.list_(pa.int32()))

    def __call__(self, block: pa.RecordBatch) -> dict:
        if len(self.numbers) > WORD_CACHE_SIZE:
            self._forget()
        word_ids, text_offsets = array("i"), [0]
        for words in self.split(block["text"]):
            word_ids.extend(map(self.numbers.__getitem__, words))
            text_offsets.append(len(word_ids))

        uncached_words = islice(self.numbers, len(self.encodings), None)
        chunks = [self.encodings]
        while words := list(islice(uncached_words, WORDS_PER_QUERY)):
            chunks.append(self._encode_words(PackedTexts.of(pa.array(words))))
        self.encodings = pa.concat_arrays(chunks)
        word_tokens = self.encodings.take(np.frombuffer(word_ids, np.int32))
        return {
            "token_ids": pa.ListArray.from_arrays(
                word_tokens.offsets.take(text_offsets), word_tokens.values
            )
        }

    def _encode_words(self, words: PackedTexts) -> pa.Array:
        lengths = np.diff(words.offsets)
        word_idx, start = enumerate_runs(lengths)
        token = self.byte_ids[words.data]
        next_token = pa.array(np.roll(token, -1), mask=start == lengths[word_idx] - 1)
        columns = dict(
            word=word_idx.astype(np.int32),
            start=start.astype(np.int16),
            token=token,
            next_token=next_token,
        )
        self.database.register(
            "word_bytes",
            pa.table(columns).filter(lengths[word_idx] <= MAX_SQL_WORD_LENGTH),
        )
        word_idx, token = self.database.execute(MERGE_PAIRS_SQL).fetchnumpy().values()

        for long_idx in np.flatnonzero(lengths > MAX_SQL_WORD_LENGTH):
            ids = encode_long_word(
                words.data[
                    words.offsets[long_idx] : words.offsets[long_idx + 1]
                ].tobytes(),
                self.ranks,
            )
            pos = np.searchsorted(word_idx, long_idx)
            word_idx = np.insert(word_idx, pos, np.full(len(ids), long_idx))
            token = np.insert(token, pos, ids)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(word_idx, minlength=len(lengths))), token
        )


def encode_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply the same merges in the same order as the SQL query, using a heap to avoid quadratic cost."""
    stop_by_start = {start: start + 1 for start in range(len(word))}
    start_by_stop = {stop: start for start, stop in stop_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_pair(middle: int) -> None:
        if middle in start_by_stop and middle in stop_by_start:
            start = start_by_stop[middle]
            stop = stop_by_start[middle]
            if (rank := ranks.get(word[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, middle, stop))

    for middle in range(1, len(word)):
        push_pair(middle)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if start_by_stop.get(middle) == start and stop_by_start.get(middle) == stop:
            del start_by_stop[middle], stop_by_start[middle]
            stop_by_start[start], start_by_stop[stop] = stop, start
            push_pair(start)
            push_pair(stop)
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]


class _Decoder:
    def __init__(self, pieces: pa.Table) -> None:
        self.database = _create_database("vocabulary", pieces)

    def __call__(self, block: pa.RecordBatch) -> dict:
        text_idx, token = flatten_lists(block["token_ids"])
        columns = {
            "text": text_idx.astype(np.int32),
            "position": np.arange(len(text_idx), dtype=np.int32),
            "token": token,
        }
        self.database.register("text_tokens", pa.table(columns))
        text_idx, pieces = (
            column.combine_chunks()
            for column in self.database.sql(DECODE_TOKENS_SQL).to_arrow_table()
        )
        # Each list's pieces are contiguous, so a text's bytes are a single slice of the buffer.
        data, offsets = PackedTexts.of(pieces.flatten())
        decoded = PackedTexts(
            data, offsets[lengths_to_offsets(pieces.value_lengths().to_numpy())]
        ).to_arrow()
        result_idx = np.full(len(block), -1)
        result_idx[text_idx.to_numpy()] = np.arange(len(text_idx))
        return {
            "decoded": decoded.take(
                pa.array(result_idx, mask=result_idx < 0)
            ).fill_null(b"")
        }


def round_trip(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and then decode with the 50k vocabulary in a single Python worker. Also adds `n_tokens`."""
    vocabulary = Vocabulary.read(tokenizer_file(RANKS_FILE, tokenizer_dir))
    merges = vocabulary.merge_table()
    pieces = vocabulary.piece_table()
    newer_chars = newer_characters()

    def make_block_func() -> BlockFunction:
        encoder = _Encoder(vocabulary, merges, newer_chars)
        decoder = _Decoder(pieces)

        def round_trip_block(block: pa.RecordBatch) -> dict:
            encoded = encoder(block)
            decoded = [
                decoder(chunk)["decoded"]
                for chunk in split_into_blocks([pa.record_batch(encoded)])
            ]
            return encoded | {"decoded": pa.concat_arrays(decoded)}

        return round_trip_block

    result = apply_block_udf(
        make_block_func,
        "token_ids array<int>, decoded binary",
        sanitized_text(),
        block_bytes=BLOCK_BYTES,
    )
    return with_struct_fields(documents, result).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    return round_trip(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
