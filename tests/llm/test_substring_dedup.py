import random
import re

import pytest

from skylag.llm.substring_dedup import difference_cover, remove_repeated_passages
from tests.llm.texts import EDGE_CASE_TEXTS, make_corpus, collect_by_doc_id, make_words
from tests.support import make_df, rows

RESULT_COLUMNS = ("n_words", "n_removed", "kept_text")


def brute_force_dedup(texts, window):
    seen, results = set(), []
    for text in texts:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        results.append(
            (
                len(words),
                len(removed_positions),
                " ".join(
                    word for i, word in enumerate(words) if i not in removed_positions
                ),
            )
        )
    return results


@pytest.mark.parametrize("period", [1, 2, 3, 7, 13, 20, 31])
def test_difference_cover_is_small_and_covers_every_offset(period):
    cover = difference_cover(period)
    assert len(cover) <= 1.5 * period**0.5
    for offset in range(period):
        assert any((residue + offset) % period in cover for residue in cover)


def test_detects_window_length_passage_at_every_alignment(spark):
    passage = make_words(50, "passage")
    texts = [
        " ".join([f"a{shift}"] * shift + passage + [f"b{shift}"]) for shift in range(64)
    ]
    texts += [" ".join(passage[:49] + ["other"]), "\t\n".join(passage)]
    assert collect_by_doc_id(
        remove_repeated_passages(make_corpus(spark, texts)), "n_removed"
    ) == [0] + [50] * 63 + [0, 50]


@pytest.mark.parametrize("window", [1, 7, 50])
def test_dedup_matches_brute_force_on_spliced_texts(spark, many_tasks, window):
    rng = random.Random(window)
    source = make_words(900, "source") + ["la", "di"] * 80
    texts = list(EDGE_CASE_TEXTS)
    for i in range(70):
        starts = rng.choices(range(len(source)), k=3)
        parts = [
            source[start : start + rng.randint(1, 120)] + make_words(2, (i, start))
            for start in starts
        ]
        texts.append(rng.choice([" ", " \n"]).join(sum(parts + parts[:1], [])))
    texts += [*texts[::9], "ho " * 300, "ho " * 60 + "hum " + "ho " * 55]
    assert collect_by_doc_id(
        remove_repeated_passages(make_corpus(spark, texts), window), *RESULT_COLUMNS
    ) == brute_force_dedup(texts, window)


def test_removes_passage_only_if_seen_under_smaller_doc_id(spark):
    documents = [
        (5, "a b c"),
        (5, "a b c"),
        (5, "a b d"),
        (None, "x a b"),
        (-1, "b d"),
        (None, "x a y"),
    ]
    result = remove_repeated_passages(
        make_df(spark, documents, "doc_id bigint, text string"), 2
    )
    assert sorted(rows(result.select("text", "kept_text"))) == [
        ("a b c", "a b c"),
        ("a b c", "a b c"),
        ("a b d", "a"),
        ("b d", "b d"),
        ("x a b", "x"),
        ("x a y", "x a y"),
    ]
