import random
import re
from collections import Counter

import pytest

from skylag.llm.corpus import read_corpus_table
from skylag.llm.label_model import fit_label_model
from skylag.llm.quality import BASE_SIGNALS, judge_document_quality, judge_quality
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_by_doc_id,
    make_prose,
    read_sample_column,
    make_words,
)
from tests.support import make_df, get_physical_plan


def by_brute_force(text):
    text, word_pattern = text or "", "[^\x20\x09-\x0d]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    signals = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return *signals, len(words) < 50 or 100 * n_repeat_words > 50 * len(words)


def test_base_signals_match_brute_force(spark):
    unique_words = [f"w{i}" for i in range(75)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words + unique_words[:25],
        unique_words[:74] + unique_words[:26],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        "a a a",
        "a a a a",
        "x\nx\n \n \nx \nx\r\nx",
        "<a|b> #*$%&",
    ]
    texts += [
        "".join(random.Random(seed).choices("ab  \n|é", k=seed)) for seed in range(150)
    ]
    result = judge_quality(make_corpus(spark, texts))
    assert collect_by_doc_id(result, *BASE_SIGNALS, "base_failed") == list(
        map(by_brute_force, texts)
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(1)
    accuracies = [0.95, 0.85, 0.75, 0.6]
    true_labels = rng.choices([1, -1], [0.7, 0.3], k=20_000)
    votes = [
        [
            (rng.random() < 0.8) * (label if rng.random() < accuracy else -label)
            for accuracy in accuracies
        ]
        for label in true_labels
    ]
    model = fit_label_model(make_df(spark, votes, "a int, b int, c int, d int"))
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_rejects_low_quality_text_but_tolerates_one_negative_vote(spark):
    # Deliberately corrupted texts.
    low_quality_texts = [
        " | ".join(make_words(90, 1)),
        "$$$ ".join(make_words(90, 2)),
        "!! ".join(make_words(90, 3)).upper(),
        " ".join(map(str, range(99))),
    ]
    repeated_lines_text = (
        make_prose(120, "song") + "\nLa di." * 5 + "\nOh.\nAh.\nOh.\nEh.\nAh.\nEh.\nOh."
    )
    clean_texts = [
        repeated_lines_text,
        *(make_prose(60 + seed, seed) for seed in range(40)),
    ]
    result = collect_by_doc_id(
        judge_quality(make_corpus(spark, clean_texts + low_quality_texts)),
        "kept",
        "votes",
    )
    assert [is_kept for is_kept, _ in result] == [True] * len(clean_texts) + [
        False
    ] * len(low_quality_texts)
    assert result[0][1]["repeated_lines"] == -1


def test_keeps_all_documents_in_clean_corpus(spark):
    texts = [make_prose(70, seed) + " unfinished" * (seed % 2) for seed in range(30)]
    assert all(collect_by_doc_id(judge_quality(make_corpus(spark, texts)), "kept"))


def test_query_matches_brute_force_and_labels_without_python_udfs(
    spark, sample_dir, stored_plans
):
    result = judge_document_quality(spark, sample_dir)
    assert collect_by_doc_id(result, *BASE_SIGNALS, "base_failed") == list(
        map(by_brute_force, read_sample_column(sample_dir))
    )
    labeled = result.where("NOT base_failed").join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert labeled.where("kept != (quality = 1)").count() <= 0.01 * labeled.count()
    assert stored_plans and not re.search(
        "Python|Arrow|Pandas", "".join([get_physical_plan(result), *stored_plans])
    )
