"""Helpers for reading corpus tables and joining results back to their source documents."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.sources.tables import table_path

# Documents are keyed by id and a 64-bit text hash, so that null or duplicate ids cannot mismatch results.
KEY = ["doc", "version"]
MAX_DOC_ID = 2**63 - 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `documents` (doc_id, text, lang, ...), `benchmark` (item_id, text) or `labels` (doc_id, toxic, ...)."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by an empty string and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% of ids excluded from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _key_columns() -> list[Column]:
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)),
        F.xxhash64("text"),
    ]


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def select_keyed_documents(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and add the KEY columns."""
    return documents.select("doc_id", "text").withColumns(
        dict(zip(KEY, _key_columns()))
    )


def with_struct_fields(df: DataFrame, struct_col: Column, own: str = "*") -> DataFrame:
    """Select the `own` columns and expand the fields of `struct_col`, overwriting columns of the same name."""
    temp_col = _temp_column_name()
    df = df.select(own, struct_col.alias(temp_col))
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_document_results(
    documents: DataFrame,
    results_df: DataFrame,
    build_result: Callable[[Column], Column],
) -> DataFrame:
    """Left join `documents` to `results_df`, which must be unique on KEY, and add the fields from `build_result`.

    `build_result` receives the matched row as a struct without the KEY columns, or null if there is no match.
    """
    join_keys = [_temp_column_name() for _ in KEY]
    match_col = _temp_column_name()
    packed_df = results_df.select(*KEY, F.struct(*results_df.drop(*KEY).columns)).toDF(
        *join_keys, match_col
    )
    joined_df = documents.withColumns(dict(zip(join_keys, _key_columns()))).join(
        packed_df, join_keys, "left"
    )
    return with_struct_fields(joined_df, build_result(F.col(match_col))).drop(
        *join_keys, match_col
    )
