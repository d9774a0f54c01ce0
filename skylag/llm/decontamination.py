"""Detect benchmark contamination in training documents using a positional index of the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.corpus import KEY, read_corpus_table, join_document_results
from skylag.llm.positional_index import PositionalIndex, as_term, extract_words
from skylag.operators.joins import broadcast_if_fits
from skylag.workspace import materialize_as_table


def benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct n-grams of `window` terms as (`item`, `terms`). A shorter item yields one n-gram."""
    items_df = benchmark.select(
        F.col("item_id").cast("string").alias("item"),
        F.transform(extract_words("text"), as_term).alias("words"),
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngrams = F.transform(starts, lambda start: F.slice("words", start, F.lit(window)))
    return (
        items_df.select("item", F.explode(ngrams).alias("terms"))
        .filter(F.size("terms") > 0)
        .distinct()
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Flag document words covered by any n-gram of `window` words from a benchmark item.

    Matching ignores ASCII case and punctuation. Each word may be up to `slop` positions from its expected position.
    Adds `n_words`, `n_hit`, `hit_positions` (zero-based), `item_ids` (sorted strings) and `contaminated`.

    A document or item with null or empty text has no words and matches nothing. An item shorter than `window` counts
    as one n-gram. Items with a null id produce hits but are omitted from `item_ids`. Duplicate rows in either table do
    not affect the results. Text is never truncated, empty input yields empty output, and existing columns with the
    same names as the output columns are overwritten.
    """
    ngrams_df = materialize_as_table(benchmark_ngrams(benchmark, window))
    phrase_ids_df = (
        ngrams_df.select("terms")
        .distinct()
        .withColumn("phrase", F.monotonically_increasing_id())
    )
    phrases_df = materialize_as_table(phrase_ids_df)
    index = PositionalIndex.build(
        documents, phrases_df.select(F.explode("terms").alias("term"))
    )
    phrase_items_df = broadcast_if_fits(
        ngrams_df.join(phrases_df, "terms").select("phrase", "item")
    )
    matches_df = (
        index.search(phrases_df, slop)
        .join(phrase_items_df, "phrase")
        .select(
            *KEY,
            "item",
            F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias(
                "position"
            ),
        )
        .groupBy(*KEY)
        .agg(
            F.sort_array(F.collect_set("position")).alias("positions"),
            F.sort_array(F.collect_set("item")).alias("items"),
        )
    )

    def build_result(match: Column) -> Column:
        # With nonzero slop, a match may extend past either end of the text.
        hits = F.filter(
            F.coalesce(match["positions"], F.array()),
            lambda pos: pos.between(0, F.col("n_words") - 1),
        )
        return F.struct(
            F.size(hits).cast("long").alias("n_hit"),
            hits.alias("hit_positions"),
            F.coalesce(match["items"], F.array()).alias("item_ids"),
            match.isNotNull().alias("contaminated"),
        )

    return join_document_results(
        documents.withColumn("n_words", F.size(extract_words("text")).cast("long")),
        matches_df,
        build_result,
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matched item ids."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
