import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skylag.llm.bag_minhash import (
    ShingleBags,
    JaccardScorer,
    compute_signatures,
    weighted_jaccard,
)
from skylag.llm.near_dedup import (
    SimilarityConfig,
    find_near_duplicates,
    group_near_duplicates,
    keep_one_per_cluster,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_by_doc_id,
    read_sample_column,
    make_words,
)
from tests.support import make_df


def count_shingles(text):
    tokens = (text or "").lower().encode().split()
    return Counter(
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    )


def jaccard_similarity(left, right):
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap and overlap / (left.total() + right.total() - overlap)


def brute_force_clusters(texts):
    bags, labels = [count_shingles(text) for text in texts], list(range(len(texts)))
    sizes = [bag.total() for bag in bags]
    for i, j in combinations(range(len(texts)), 2):
        if (
            0.75 * sizes[i] < sizes[j] < sizes[i] / 0.75
            and jaccard_similarity(bags[i], bags[j]) >= 0.8
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def mutate_words(words, num_edits, seed):
    positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return " ".join(
        f"{word}{seed}" if position in positions else word
        for position, word in enumerate(words)
    )


def test_signature_match_rate_approximates_weighted_jaccard():
    rng = random.Random(1)
    weights = np.array(
        [
            [rng.choices([0, 1, 2, 3, 5, 6, 13, 40], k=12) for _ in range(200)]
            for _ in range(2)
        ]
    )
    left, right = (
        ShingleBags.of(
            pa.array(
                [
                    "".join(f"w{pair}x{word} " * n for word, n in enumerate(counts))
                    for pair, counts in enumerate(side)
                ]
            ),
            1,
        )
        for side in weights
    )
    exact = weights.min(axis=0).sum(axis=1) / weights.max(axis=0).sum(axis=1)
    assert weighted_jaccard(left, right) == pytest.approx(exact)
    errors = (compute_signatures(left, 240) == compute_signatures(right, 240)).mean(
        axis=1
    ) - (exact + (1 - exact) / 256)
    assert abs(errors.mean()) < 0.006
    assert errors.std() < 0.035


def test_signatures_are_independent_of_batching():
    texts = [
        "one",
        " ".join(make_words(2000, 1)),
        "ho " * 700,
        "",
        " ".join(make_words(30, 2)),
    ]
    unbatched = [
        compute_signatures(ShingleBags.of(pa.array([text]), 5), 240)[0]
        for text in texts
    ]
    assert np.array_equal(
        compute_signatures(ShingleBags.of(pa.array(texts), 5), 240), unbatched
    )


def test_jaccard_scorer_returns_exact_similarity_to_all_texts():
    texts = [
        mutate_words(make_words(40, 1) * 2, num_edits, num_edits)
        for num_edits in range(6)
    ]
    assert JaccardScorer(ShingleBags.of(pa.array(texts), 5))(2) == pytest.approx(
        [
            jaccard_similarity(count_shingles(texts[2]), count_shingles(text))
            for text in texts
        ]
    )


@pytest.mark.parametrize("tile_side", [1, 4, 128])
def test_clusters_match_brute_force(spark, many_tasks, tile_side):
    original = make_words(150, "original")
    passage = make_words(100, "passage")
    chain = make_words(400, "chain")
    texts = [
        *(mutate_words(original, 1 + seed % 4, seed) for seed in range(60)),
        *(
            " ".join(passage + make_words(20, seed // 2) + [f"end{seed}"])
            for seed in range(60)
        ),
        *(" ".join(passage + make_words(45, seed)) for seed in range(100, 130)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 10)),
        *[" ".join(make_words(30, "copy"))] * 250,
        *EDGE_CASE_TEXTS * 2,
        "ho " * 100,
        "HO\n" * 90,
        "ho " * 20,
    ]
    result = collect_by_doc_id(
        group_near_duplicates(
            make_corpus(spark, texts), SimilarityConfig(tile_side=tile_side)
        ),
        "class_id",
        "class_size",
    )
    expected = brute_force_clusters(texts)
    assert result == [(label, expected.count(label)) for label in expected]


def test_threshold_is_inclusive_and_dedup_keeps_one_row_per_cluster(spark):
    at_threshold = make_words(104, 1)
    below_threshold = make_words(105, 2)
    null_id_words = make_words(50, 3)
    documents = [
        (1, at_threshold),
        (1, at_threshold),
        (2, at_threshold[:84]),
        (3, below_threshold),
        (4, below_threshold[:84]),
        (None, null_id_words),
        (None, null_id_words[1:]),
    ]
    documents = make_df(
        spark,
        [(doc_id, " ".join(words)) for doc_id, words in documents],
        "doc_id bigint, text string",
    )
    deduplicated = keep_one_per_cluster(group_near_duplicates(documents))
    assert collect_by_doc_id(deduplicated, "class_id", "class_size") == [
        (1, 3),
        (3, 1),
        (4, 1),
        (None, 2),
    ]


def test_find_near_duplicates_matches_brute_force_on_sample(spark, sample_dir):
    doc_ids = read_sample_column(sample_dir, "doc_id")
    expected = [
        (doc_ids[label], label != i)
        for i, label in enumerate(brute_force_clusters(read_sample_column(sample_dir)))
    ]
    assert (
        collect_by_doc_id(
            find_near_duplicates(spark, sample_dir), "class_id", "is_duplicate"
        )
        == expected
    )
