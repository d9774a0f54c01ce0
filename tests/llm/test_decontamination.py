import random
import re

from skylag.llm.decontamination import find_benchmark_leaks, find_contamination
from skylag.llm.positional_index import PositionalIndex
from tests.llm.texts import EDGE_CASE_TEXTS, make_corpus, collect_by_doc_id, make_words
from tests.support import make_df, get_physical_plan, rows

ITEM_SCHEMA = "item_id bigint, text string"


def terms(text):
    return re.findall(
        "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(texts, items):
    ngrams = [
        (item_id, tokens[start : start + 10])
        for item_id, text in items
        if (tokens := terms(text))
        for start in range(max(len(tokens) - 9, 1))
    ]
    results = []
    for tokens in map(terms, texts):
        matches = [
            (item_id, position, len(ngram))
            for item_id, ngram in ngrams
            for position in range(len(tokens))
            if tokens[position : position + len(ngram)] == ngram
        ]
        hit_positions = sorted(
            {
                position + offset
                for _, position, length in matches
                for offset in range(length)
            }
        )
        results.append(
            (
                len(tokens),
                hit_positions,
                sorted(
                    {str(item_id) for item_id, *_ in matches if item_id is not None}
                ),
                bool(hit_positions),
            )
        )
    return results


def test_contamination_matches_brute_force(spark, many_tasks):
    rng = random.Random(1)
    items = [(i, " ".join(make_words(rng.randint(8, 25), i))) for i in range(12)]
    items += [
        items[0],
        (20, items[1][1]),
        (None, "Nameless item"),
        (21, "ho " * 12),
        (22, "Été"),
        (23, "..."),
        (24, None),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ho " * 9,
        "HO, " * 14,
        "été",
        "ÉTé",
        "a nameless_ITEM",
        f"{items[2][1]} {items[10][1]}",
    ]
    for i in range(60):
        excerpt = rng.choice(items[:12])[1].split()[rng.randint(0, 4) :][
            : rng.randint(8, 20)
        ]
        if i % 3 == 0:
            excerpt[len(excerpt) // 2] = "ka"
        texts.append(
            rng.choice([" ", ", ", "\n-"]).join(
                make_words(i % 7, -i) + excerpt + make_words(5, i + 99)
            )
        )
    result = find_contamination(
        make_corpus(spark, texts), make_df(spark, items, ITEM_SCHEMA)
    )
    assert collect_by_doc_id(
        result, "n_words", "hit_positions", "item_ids", "contaminated"
    ) == brute_force_contamination(texts, items)


def test_index_supports_phrase_and_proximity_search(spark):
    texts = [
        "the quick brown fox",
        "the quick and brown fox",
        "brown the fox or the quick",
        "so the quick the the the brown",
    ]
    index = PositionalIndex.build(make_corpus(spark, texts))
    phrases = [
        (1, ["the", "quick", "brown"]),
        (2, ["unknown", "fox"]),
        (3, []),
        (4, ["or"]),
    ]
    phrases = spark.createDataFrame(phrases, "phrase long, terms array<string>")
    assert rows(index.search(phrases).select("phrase", "doc", "start")) == [
        (1, 0, 0),
        (4, 2, 3),
    ]
    assert rows(index.search(phrases, slack=1).select("phrase", "doc", "start")) == [
        (1, 0, 0),
        (1, 1, 0),
        (4, 2, 3),
    ]


def test_empty_benchmark_produces_no_hits(spark):
    assert collect_by_doc_id(
        find_contamination(
            make_corpus(spark, ["a b"]), make_df(spark, [], ITEM_SCHEMA)
        ),
        "n_words",
        "n_hit",
    ) == [(2, 0)]


def test_plans_contain_no_python_udfs(spark, sample_dir, stored_plans):
    plans = [get_physical_plan(find_benchmark_leaks(spark, sample_dir)), *stored_plans]
    assert len(plans) > 1 and not re.search("Python|Arrow|Pandas", "".join(plans))
