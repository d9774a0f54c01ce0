"""Preprocess raw documents into token IDs for model training.

Each stage takes a session, the previous stage's output, and the data directory. All stages except the last preserve
their input columns. Extra columns pass through unchanged regardless of their names, texts are never truncated, and
every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.byte_bpe import round_trip
from skylag.llm.corpus import read_corpus_table, sanitized_text
from skylag.llm.decontamination import find_contamination
from skylag.llm.near_dedup import group_near_duplicates, keep_one_per_cluster
from skylag.llm.pii import pseudonymize, get_session_secret
from skylag.llm.quality import judge_quality
from skylag.session import build_session
from skylag.workspace import materialize_as_table


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Nest all columns except `doc_id` and `text` in a `row` struct so operator outputs cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct(docs.drop("doc_id", "text")["*"]).alias("row")
    )


def _unpack_rows(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    columns = (
        name if name in ("doc_id", "text") else F.col("row")[name].alias(name)
        for name in original_df.columns
    )
    return packed_df.select(*columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the weighted quality rules. Null and empty texts are dropped; duplicate rows get the same result."""
    return _unpack_rows(judge_quality(_pack_rows(docs)).filter("kept"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. All texts without words are retained."""
    return _unpack_rows(
        keep_one_per_cluster(group_near_duplicates(_pack_rows(docs))), docs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with no word 10-gram overlap with the benchmark, including null texts and duplicate rows."""
    flagged_df = find_contamination(
        _pack_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_rows(flagged_df.filter("NOT contaminated"), docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and update `n_chars` for modified texts. No rows are dropped."""
    pseudonymized_df = pseudonymize(_pack_rows(docs), get_session_secret(spark))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("pii_spans") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        pseudonymized_df = pseudonymized_df.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return _unpack_rows(pseudonymized_df, docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, adding `token_ids`, `n_tokens`, the decoded `text` and a `lossless` round-trip flag.

    Existing columns with these names are overwritten. A null text has no tokens and decodes to an empty string.
    """
    tokenized_df = round_trip(docs).withColumn(
        "lossless", F.col("decoded") == sanitized_text().cast("binary")
    )
    return tokenized_df.withColumn("text", F.col("decoded").cast("string")).drop(
        "decoded"
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", replace_personal_data),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new Parquet folder for the result")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)
