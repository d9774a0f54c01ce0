"""Test tables where many rows share a doc_id, either as duplicate rows or as distinct texts with a null ID."""

import pytest
from pyspark.sql import functions as F

from skylag.llm.near_dedup import group_near_duplicates, keep_one_per_cluster
from skylag.llm.substring_dedup import remove_repeated_passages
from skylag.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.texts import make_prose
from tests.support import make_df, rows

SCHEMA = "doc_id bigint, text string"
REPEATS = 4000
TEXT = make_prose(600, "repeated")
OTHER_ROWS = [
    (1, TEXT[:2000] + make_prose(150, 1)),
    *((doc_id, f"{TEXT} Ending {doc_id}.") for doc_id in (6, 7, 8)),
    (9, make_prose(150, 9) + TEXT[1500:]),
    (10, make_prose(150, 10)),
]


def make_corpus_with_duplicates(spark, n_copies):
    duplicates = spark.range(n_copies, numPartitions=2).select(
        F.lit(5).cast("long"), F.lit(TEXT)
    )
    return make_df(spark, OTHER_ROWS, SCHEMA).union(duplicates)


@pytest.mark.parametrize(
    ("operator", "result"),
    [(remove_repeated_passages, "kept_text"), (remove_repeated_bytes, "kept_bytes")],
)
def test_deduplicated_text_is_independent_of_duplicate_count(spark, operator, result):
    baseline_rows, skewed_rows = (
        rows(
            operator(make_corpus_with_duplicates(spark, n_copies))
            .groupBy("doc_id", result)
            .count()
        )
        for n_copies in (2, REPEATS)
    )
    assert skewed_rows == [
        (doc_id, content, REPEATS if doc_id == 5 else 1)
        for doc_id, content, _ in baseline_rows
    ]


def test_duplicate_rows_count_toward_cluster_size_and_one_is_kept(spark):
    clustered = group_near_duplicates(make_corpus_with_duplicates(spark, REPEATS))
    clusters = rows(clustered.groupBy("class_id", "class_size").count())
    assert clusters == [(1, 1, 1), (5, REPEATS + 3, REPEATS + 3), (9, 1, 1), (10, 1, 1)]
    assert rows(keep_one_per_cluster(clustered).select("doc_id")) == [
        (1,),
        (5,),
        (9,),
        (10,),
    ]


def test_texts_with_null_ids_stay_distinct_on_hash_collision(spark):
    duplicate_text = "4234685dde7de62b5d41e162a3fd9098"
    unique_text = "154c136ce53bca362663e77542250a60"
    documents = make_df(
        spark,
        [(1, duplicate_text), (None, duplicate_text), (None, unique_text)],
        SCHEMA,
    )
    assert documents.select(F.hash("text")).distinct().count() == 1
    deduplicated = remove_repeated_passages(documents, window=1).filter(
        "doc_id IS NULL"
    )
    assert rows(deduplicated.select("text", "n_removed")) == [
        (unique_text, 0),
        (duplicate_text, 1),
    ]
