"""Test how every operator and stage handles nulls, duplicate rows, empty tables and extra columns."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from skylag.llm import (
    byte_bpe,
    decontamination,
    language_id,
    near_dedup,
    pii,
    quality,
    substring_dedup,
    suffix_dedup,
    token_counts,
    toxicity,
)
from skylag.llm.corpus import tokenizer_file
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose
from tests.support import make_df

# Names that the operators use for intermediate columns, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = [
    "doc",
    "version",
    "row",
    "key",
    "start",
    "size",
    "words",
    "term",
    "node",
    "draw",
    "toxic",
    "a.b c",
]
TEXTS = [*EDGE_CASE_TEXTS, make_prose(40_000, "long"), "z" * 70_000, make_prose(80, 1)]
ROWS = [
    *(
        (doc_id, text, "aa" if doc_id % 2 else None)
        for doc_id, text in enumerate(TEXTS)
    ),
    *[(100, make_prose(90, 2), "bb")] * 2,
    (101, make_prose(90, 3), "bb"),
    (101, make_prose(70, 4), "aa"),
    (None, make_prose(60, 5), "aa"),
    (None, make_prose(60, 6), "aa"),
    (None, None, None),
]


def find_contamination(documents):
    benchmark_items = [(1, make_prose(80, 1)), (None, "x"), (2, None), (2, "")]
    return decontamination.find_contamination(
        documents,
        make_df(documents.sparkSession, benchmark_items, "item_id int, text string"),
    )


def score_toxicity(documents):
    labels = make_df(
        documents.sparkSession,
        [(0, 1), (100, 0), (100, 1), (None, 1), (3, None)],
        "doc_id bigint, toxic int",
    )
    return toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels))


# Each operator and its expected output for null or empty text.
OPERATORS = {
    "passages": (
        substring_dedup.remove_repeated_passages,
        {"n_words": 0, "n_removed": 0, "kept_text": ""},
    ),
    "tokens": (byte_bpe.round_trip, {"token_ids": [], "n_tokens": 0, "decoded": b""}),
    "bytes": (
        suffix_dedup.remove_repeated_bytes,
        {"n_bytes": 0, "n_removed": 0, "removed_spans": [], "kept_bytes": b""},
    ),
    "near": (
        near_dedup.group_near_duplicates,
        {"class_size": 1, "is_duplicate": False},
    ),
    "pii": (
        lambda documents: pii.pseudonymize(documents, "made up"),
        {"pii_spans": []},
    ),
    "leaks": (
        find_contamination,
        {"n_words": 0, "n_hit": 0, "item_ids": [], "contaminated": False},
    ),
    "toxicity": (score_toxicity, {"score": pytest.approx(0.5, abs=0.5)}),
    "counts": (
        lambda documents: token_counts.count_tokens(
            documents, tokenizer_file(token_counts.MODEL_FILE)
        ),
        {"n_bytes": 0, "n_tokens": 0, "over_limit": False},
    ),
    "quality": (
        quality.judge_quality,
        {"n_words": 0, "n_repeat_words": 0, "base_failed": True, "kept": False},
    ),
    "language": (
        lambda documents: language_id.predict_languages(
            documents, language_id.fit_languages(documents)
        ),
        {"lang_pred": "und", "score": 0.0},
    ),
}


def make_edge_case_documents(spark, rows, extra_columns):
    documents = make_df(spark, rows, "doc_id bigint, text string, lang string")
    return documents.withColumns({name: F.lit("own") for name in extra_columns})


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_defined_result_for_every_row(spark, side_by_side, name):
    def check(name):
        operator, expected_for_empty = OPERATORS[name]
        result = operator(
            make_edge_case_documents(
                spark, ROWS, [*INTERNAL_COLUMN_NAMES, *expected_for_empty]
            )
        )
        assert len(set(result.columns)) == len(result.columns)
        actual = result.toArrow().to_pylist()
        assert sorted(
            repr((row["doc_id"], row["text"], row["lang"])) for row in actual
        ) == sorted(map(repr, ROWS))
        assert {row[column] for row in actual for column in INTERNAL_COLUMN_NAMES} == {
            "own"
        }
        for row in actual:
            if not row["text"]:
                assert {
                    column: row[column] for column in expected_for_empty
                } == expected_for_empty
        first, second = (row for row in actual if row["doc_id"] == 100)
        assert first == second

    side_by_side(check)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_empty_result_for_empty_input(spark, side_by_side, name):
    def check(name):
        operator, expected_for_empty = OPERATORS[name]
        result = operator(make_edge_case_documents(spark, [], []))
        assert set(result.columns) >= set(expected_for_empty)
        assert result.collect() == []

    side_by_side(check)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_partitions_without_valid_text(spark, side_by_side, name):
    def check(name):
        # Deliberately invalid UTF-8, a null and an empty string, each in its own partition.
        texts = F.array(
            F.lit(b"bad \xff\xc3 byte").cast("string"), F.lit(None), F.lit("")
        )
        documents = spark.range(3, numPartitions=3).select(
            F.col("id").alias("doc_id"),
            texts[F.col("id").cast("int")].alias("text"),
            F.lit("aa").alias("lang"),
        )
        assert len(OPERATORS[name][0](documents).collect()) == 3

    side_by_side(check)


@pytest.mark.filterwarnings("ignore:.*pseudonyms")
@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_edge_case_rows_and_preserves_colliding_columns(
    spark, sample_dir, side_by_side, name
):
    def check(name):
        stage = dict(STAGES)[name]
        colliding_columns = [
            "kept",
            "n_words",
            "class_id",
            "contaminated",
            "pii_spans",
            "row",
            "a.b",
        ]
        documents = make_edge_case_documents(spark, ROWS, colliding_columns)
        result = stage(spark, documents, sample_dir)
        assert name == "tokenize" or result.dtypes == documents.dtypes
        actual = result.toArrow()
        assert {
            value
            for column in colliding_columns
            for value in actual[column].to_pylist()
        } == {"own"}
        assert len(actual) == {"quality": 8, "near_dedup": len(ROWS) - 1}.get(
            name, len(ROWS)
        )
        assert (
            stage(
                spark, make_df(spark, [], "doc_id bigint, text string"), sample_dir
            ).collect()
            == []
        )

    side_by_side(check)
