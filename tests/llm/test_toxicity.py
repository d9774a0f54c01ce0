import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from skylag.llm import toxicity
from skylag.llm.corpus import read_corpus_table
from skylag.llm.deobfuscation import restore_texts
from skylag.llm.toxicity import fit_toxicity, score_document_toxicity, score_toxicity
from skylag.workspace import materialize_as_table
from tests.llm.texts import make_corpus, collect_by_doc_id, make_prose
from tests.support import make_df

# Synthetic toxic examples and their deliberately obfuscated variants.
INSULTS = ["idiot", "loser", "stupid", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "l0$3r": "loser",
    "1oser!": "loser!",
    "s t u p i d": "stupid",
    "s.t.u.p.1.d": "stupid",
    "stu-pid": "stupid",
    "STUUUUPIIID": "STUPID",
    "iddiot": "idiot",
    "w0rthle$$": "worthless",
    "worthlessssss": "worthless",
}


def example(number):
    insults = random.Random(number).choices(INSULTS, k=3) if number % 5 == 0 else []
    return " ".join([make_prose(20 + number % 90, number), *insults])


def fit_model(spark, documents, labels):
    documents = make_df(spark, documents, "doc_id bigint, text string")
    return fit_toxicity(documents, make_df(spark, labels, "doc_id bigint, toxic int"))


@pytest.fixture(scope="module")
def model(spark):
    labels = make_df(
        spark,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)],
        "doc_id bigint, toxic int",
    )
    return fit_toxicity(make_corpus(spark, map(example, range(600))), labels)


def test_restores_obfuscated_words(spark, model):
    restored = restore_texts(
        make_corpus(spark, [f"Ka ren, {word}\nTu" for word in OBFUSCATIONS]),
        model.characters,
    )
    assert collect_by_doc_id(restored, "restored_text") == [
        f"Ka ren, {word}\nTu" for word in OBFUSCATIONS.values()
    ]


def test_deobfuscation_leaves_plain_text_unchanged(spark, model):
    texts = [
        "",
        "Kalo miren! Tusha!! Vel$$$ ne | pi.",
        "In 2024, 1 2 3 cost $15.50 + 3%.",
        "日本語 🙂",
    ]
    assert (
        collect_by_doc_id(
            restore_texts(make_corpus(spark, texts), model.characters), "restored_text"
        )
        == texts
    )


def test_obfuscated_and_plain_insults_score_equally(spark, model):
    def score_with_words(words):
        texts = [
            f"{make_prose(30, 'a')} {word}, {make_prose(30, 'b')} {word}, ka {word}"
            for word in words
        ]
        return collect_by_doc_id(
            score_toxicity(make_corpus(spark, texts), model), "score", "predicted"
        )

    assert score_with_words(OBFUSCATIONS) == score_with_words(OBFUSCATIONS.values())
    assert [predicted for _, predicted in score_with_words([*INSULTS, "kalo"])] == [
        1,
        1,
        1,
        1,
        0,
    ]


def test_null_and_empty_texts_are_non_toxic(spark, model):
    assert collect_by_doc_id(
        score_toxicity(make_corpus(spark, [None, ""]), model), "predicted"
    ) == [0, 0]


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    documents = make_corpus(spark, ["idiot", None])
    untrained_model = fit_toxicity(
        documents, make_df(spark, [], "doc_id bigint, toxic int")
    )
    assert collect_by_doc_id(
        score_toxicity(documents, untrained_model), "predicted"
    ) == [0, 0]


def test_pruning_stems_seen_only_in_non_toxic_texts_preserves_lexicon(
    spark, monkeypatch
):
    stem_row_counts = []

    def materialize_spy(df):
        materialized = materialize_as_table(df)
        if "stem" in materialized.columns:
            stem_row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(toxicity, "materialize_as_table", materialize_spy)
    texts = [
        *map(example, range(30)),
        None,
        "",
        *(make_prose(300, seed, string.ascii_lowercase) for seed in range(60)),
    ]
    labels = [
        (doc_id, int(doc_id <= 30 and doc_id % 5 == 0)) for doc_id in range(len(texts))
    ]
    pruned_model = fit_model(spark, enumerate(texts), labels)
    max_rows_with_pruning = max(stem_row_counts)

    monkeypatch.setattr(toxicity, "MOST_CANDIDATES", 0)
    unpruned_model = fit_model(spark, enumerate(texts), labels)
    assert 5 * max_rows_with_pruning < stem_row_counts[-1]
    assert len(pruned_model.lexicon.stems) > 1
    np.testing.assert_equal(tuple(pruned_model.lexicon), tuple(unpruned_model.lexicon))


@pytest.mark.parametrize("toxic", [0, 1])
def test_single_class_training_data_yields_no_lexicon_weights(spark, toxic):
    fitted_model = fit_model(
        spark,
        enumerate([example(0), example(5), None]),
        [(doc_id, toxic) for doc_id in range(3)],
    )
    assert not fitted_model.lexicon.weights.any()


def test_training_does_not_shuffle_text(spark, stored_plans, many_tasks):
    fit_model(
        spark,
        [(1, example(0)), (2, example(0)), (3, example(1))],
        [(1, 1), (2, 0), (3, 0)],
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", "".join(stored_plans)
    )
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)


def test_training_deduplicates_texts_and_labels_them_toxic_if_any_copy_is(spark):
    # Document 101 is a synthetic obfuscation of 102. Both restore to the same text but count as separate examples.
    documents = [
        *enumerate(map(example, range(100))),
        (100, ""),
        (101, "ka 1d10t"),
        (102, "ka idiot"),
    ]
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id > 100)) for doc_id in range(103)]
    baseline_model = fit_model(
        spark, [*documents, (103, example(103))], [*labels, (103, 0)]
    )

    duplicates = [(200, example(5)), (201, example(10)), (202, None), *documents[:8]]
    edge_case_id_rows = [(1, example(103)), (None, example(105)), (203, example(110))]
    updated_labels = dict(labels) | {5: 0, 200: 1, 201: 0, 202: 0, None: 1, 203: None}
    edge_case_model = fit_model(
        spark,
        duplicates + documents + edge_case_id_rows,
        [*updated_labels.items(), (15, 0)],
    )

    assert len(baseline_model.lexicon.stems) > 1
    np.testing.assert_equal(
        tuple(edge_case_model.lexicon), tuple(baseline_model.lexicon)
    )
    np.testing.assert_allclose(
        edge_case_model.coefficients, baseline_model.coefficients, atol=2e-5
    )


def test_precision_and_recall_on_held_out_sample(spark, large_sample_dir):
    scored = score_document_toxicity(spark, large_sample_dir).filter("held_out")
    scored = scored.join(read_corpus_table(spark, large_sample_dir, "labels"), "doc_id")
    n_true_positives, n_toxic, n_flagged = scored.agg(
        F.expr("sum(toxic * predicted)"), F.sum("toxic"), F.sum("predicted")
    ).first()
    assert n_true_positives / n_toxic > 0.93 and n_true_positives / n_flagged > 0.93
