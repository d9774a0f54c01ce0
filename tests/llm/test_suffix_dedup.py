import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from skylag.llm.suffix_dedup import (
    CHUNK_BYTES,
    bucket_pointers,
    dedup_byte_strings,
    remove_repeated_bytes,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_by_doc_id,
    make_prose,
    read_sample_column,
)
from tests.support import make_df, rows


def brute_force_dedup(texts, length):
    texts = [(text or "").encode() for text in texts]
    hashes_per_text = [
        [hash(text[start : start + length]) for start in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(
        window_hash for hashes in hashes_per_text for window_hash in hashes
    )
    results = []
    for text, hashes in zip(texts, hashes_per_text):
        removed_mask = bytearray(len(text))
        for start in (
            start for start, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            removed_mask[start : start + length] = b"\1" * length
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"\1+", removed_mask)
        ]
        results.append(
            (
                len(text),
                sum(removed_mask),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removed_mask)
                    if not is_removed
                ),
            )
        )
    return results


@pytest.mark.parametrize("depth", [1, 8, 9, 70, 400])
def test_bucket_pointers_order_suffixes_by_prefix(depth):
    part = bytes(random.Random(depth).choices(b"\0a\xff", k=450))
    text = part + b"ab" * 300 + part[:420] + b"b" + part
    prefixes = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    pointers = bucket_pointers(np.frombuffer(text, np.uint8), depth)[: len(prefixes)]
    ranks = {prefix: rank for rank, prefix in enumerate(sorted(set(prefixes)))}
    assert np.unique(pointers, return_inverse=True)[1].tolist() == [
        ranks[prefix] for prefix in prefixes
    ]


@pytest.mark.parametrize(
    ("length", "segments_per_bucket"), [(1, 512), (25, 512), (400, 512), (400, 3)]
)
def test_dedup_matches_brute_force_on_spliced_texts(
    spark, many_tasks, length, segments_per_bucket
):
    rng = random.Random(length)
    source = make_prose(3000, "source")
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 700,
        "q" * 400,
        "r" * 401,
        make_prose(100, "twice") * 2,
    ]
    for seed in range(50):
        starts = rng.choices(range(len(source)), k=2)
        texts.append(
            "".join(
                source[start : start + rng.randint(300, 700)] + make_prose(9, seed)
                for start in starts
            )
        )
    texts += texts[-3:]
    result = remove_repeated_bytes(
        make_corpus(spark, texts), length, segments_per_bucket
    )
    assert collect_by_doc_id(
        result, "n_bytes", "n_removed", "removed_spans", "kept_bytes"
    ) == brute_force_dedup(texts, length)


def test_match_requires_full_length_within_one_document(spark):
    passage = make_prose(100, 1).replace("é", "e")[:400]
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        passage[:399],
        passage[:200],
        passage[200:],
    ]
    assert collect_by_doc_id(
        remove_repeated_bytes(make_corpus(spark, texts, 1)), "n_removed"
    ) == [400, 400, 0, 0, 0]


def test_detects_duplicate_across_chunk_boundary(spark):
    long_text = random.Random(1).randbytes(CHUNK_BYTES + 999).hex()
    span = {"start": CHUNK_BYTES - 300, "stop": CHUNK_BYTES + 450}
    result = remove_repeated_bytes(
        make_corpus(spark, [long_text, long_text[span["start"] : span["stop"]]])
    )
    assert collect_by_doc_id(result, "removed_spans") == [
        [span],
        [{"start": 0, "stop": 750}],
    ]


def test_duplicate_rows_count_as_repeats_and_ids_are_ignored(spark):
    documents = make_df(
        spark,
        [(1, "abcd"), (1, "abcd"), (1, "wxyz!"), (None, "?wxyz")],
        "doc_id bigint, text string",
    )
    assert rows(remove_repeated_bytes(documents, 4).select("kept_bytes")) == [
        (b"",),
        (b"",),
        (b"!",),
        (b"?",),
    ]


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    assert collect_by_doc_id(
        dedup_byte_strings(spark, sample_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ) == [
        (n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for n_bytes, n_removed, spans, kept_bytes in brute_force_dedup(
            read_sample_column(sample_dir), 400
        )
    ]
