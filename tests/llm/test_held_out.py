"""Check that held-out labels do not leak into the models trained by the named queries."""

import zlib

import pytest
from pyspark.sql import functions as F

from skylag.llm.corpus import is_held_out, read_corpus_table
from skylag.llm.language_id import identify_languages
from skylag.llm.toxicity import score_document_toxicity
from skylag.sources.tables import table_path
from tests.llm.texts import collect_by_doc_id, read_sample_column
from tests.support import assert_tables_equal


@pytest.fixture(scope="module")
def mislabelled_dir(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("mislabelled")
    for table, column, wrong_label in [
        ("documents", "lang", F.lit("xx")),
        ("labels", "toxic", 1 - F.col("toxic")),
    ]:
        label_expr = F.when(is_held_out(), wrong_label).otherwise(F.col(column))
        mislabelled_df = read_corpus_table(spark, sample_dir, table).withColumn(
            column, label_expr
        )
        mislabelled_df.repartition(3).write.parquet(table_path(output_dir, table))
    return str(output_dir)


@pytest.mark.parametrize("query", [identify_languages, score_document_toxicity])
def test_result_is_independent_of_held_out_labels_and_file_layout(
    spark, sample_dir, mislabelled_dir, query
):
    result = query(spark, mislabelled_dir)
    assert_tables_equal(result, query(spark, sample_dir))
    doc_ids = read_sample_column(sample_dir, "doc_id")
    assert collect_by_doc_id(result, "held_out") == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in doc_ids
    ]
