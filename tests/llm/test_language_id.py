import numpy as np
import pytest

from skylag.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from skylag.llm.language_id import fit_languages, identify_languages, predict_languages
from tests.llm.texts import (
    make_corpus,
    collect_by_doc_id,
    make_prose,
    read_sample_column,
)
from tests.support import make_df

SYLLABLES = {
    "aa": "ka lo mi ren tu".split(),
    "bb": "ka li mo ran ut".split(),
    "ru": "да не то ми".split(),
}


def test_classifies_unseen_texts_including_rare_languages(spark):
    class_sizes = {"aa": 400, "bb": 60, "ru": 6}
    train_rows = [
        (make_prose(40, seed, SYLLABLES[lang]), lang)
        for lang, size in class_sizes.items()
        for seed in range(size)
    ]
    train_rows += [("ka lo", None), ("123", "digits"), (None, "none")]
    documents = make_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(train_rows)],
        "doc_id int, text string, lang string",
    )
    model = fit_languages(documents, most_examples=120)
    assert model.languages == ["aa", "bb", "ru"]

    texts = [
        make_prose(15, "new", syllables).upper() for syllables in SYLLABLES.values()
    ]
    mixed_text = make_prose(30, 1, SYLLABLES["aa"]) + make_prose(
        3000, 1, SYLLABLES["ru"]
    )
    predictions = collect_by_doc_id(
        predict_languages(
            make_corpus(spark, [*texts, mixed_text, "12 + 3 🙂", "語"]), model
        ),
        "lang_pred",
        "score",
    )
    assert [lang for lang, _ in predictions[:5]] == ["aa", "bb", "ru", "ru", "und"]
    assert min(score for _, score in predictions[:3]) > 0.7
    assert predictions[5] == ("aa", pytest.approx(1 / 3))


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(1)
    examples = [
        Example(np.array([label, rng.integers(3, 500)]), np.ones(2), label)
        for label in rng.integers(0, 3, 900)
    ]
    weights = Ftrl(l1=1.0).fit(examples, 500, 3)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2]
    assert np.count_nonzero(weights[3:]) < 10


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(5000, 4))
    labels = np.array([rng.choice(4, p=probs) for probs in softmax(logits)])
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    predictions = collect_by_doc_id(
        identify_languages(spark, sample_dir), "held_out", "lang_pred", "score"
    )
    held_out_results = [
        (lang == true_lang, score)
        for (held_out, lang, score), true_lang in zip(
            predictions, read_sample_column(sample_dir, "lang")
        )
        if held_out
    ]
    accuracy, confidence = np.mean(held_out_results, axis=0)
    assert accuracy > 0.98
    assert confidence == pytest.approx(accuracy, abs=0.02)


def test_duplicates_do_not_dominate_training_sample(spark):
    train_rows = [
        (seed, make_prose(40, seed, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(30)
    ]
    documents = make_df(
        spark,
        train_rows + train_rows[:60] * 200,
        "doc_id int, text string, lang string",
    )
    model = fit_languages(documents, most_examples=90)
    texts = make_corpus(
        spark, [make_prose(15, "new", syllables) for syllables in SYLLABLES.values()]
    )
    predictions = collect_by_doc_id(
        predict_languages(texts, model), "lang_pred", "score"
    )
    assert [lang for lang, score in predictions if score > 0.7] == list(SYLLABLES)
