import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from skylag.sources.tables import table_path
from tests.llm.texts import collect_by_doc_id, make_prose, make_words
from tests.support import make_arrow_table


@pytest.mark.filterwarnings("ignore:.*pseudonyms")
def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_text = make_prose(200, "clean")
    benchmark_text = " ".join(make_words(12, "item"))
    texts = {
        1: clean_text,
        2: clean_text,
        3: clean_text + " One more.",
        4: " | ".join(make_words(80, "junk")),
        5: "Too short.",
        6: None,
        7: f"{make_prose(100, 'leak')} {benchmark_text}.",
        # Synthetic email address.
        8: f"{make_prose(100, 'letter')} Write to ann@example.com.",
    }
    documents = [
        (doc_id, text, "aa", "web", len(text or ""))
        for doc_id, text in [*texts.items(), (1, clean_text)]
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    pq.write_table(
        make_arrow_table(documents, schema), table_path(tmp_path, "documents")
    )
    pq.write_table(
        make_arrow_table([(1, benchmark_text)], "item_id bigint, text string"),
        table_path(tmp_path, "benchmark"),
    )

    result = corpus_pipeline.run(spark, str(tmp_path))
    clean_row, pii_row = result.orderBy("doc_id").collect()
    assert (clean_row.doc_id, clean_row.text, pii_row.doc_id) == (1, clean_text, 8)
    assert "ann@" not in pii_row.text and pii_row.text.startswith(
        make_prose(100, "letter")
    )
    assert (
        pii_row.n_chars == len(pii_row.text)
        and pii_row.n_tokens == len(pii_row.token_ids) > 100
    )
    assert collect_by_doc_id(result, "lossless") == [True, True]
