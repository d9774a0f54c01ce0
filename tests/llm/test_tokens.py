import hashlib
import random
from pathlib import Path

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from skylag.llm import byte_bpe, token_counts
from skylag.llm.corpus import tokenizer_file
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_by_doc_id,
    make_prose,
    read_sample_column,
)

TEXT_FRAGMENTS = [
    *"ae tT\n\r\t'.-=09é日🙂▁\x00\x1c\x85\xa0　́٣²",
    "  ",
    "'s",
    "'LL",
    "the",
    "ing",
    "<|endoftext|>",
    "</s>",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed % 60))
        for seed in range(600)
    ),
    *(
        fragment * count
        for fragment in ("a", " ", "=-", "ha")
        for count in (3, 17, 500, 1001)
    ),
    make_prose(700, 1).replace(" ", "").replace(".\n", ""),
    make_prose(5000, 2),
]


def build_reference_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


def digest(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("name", [byte_bpe.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    vocabulary = byte_bpe.Vocabulary.read(tokenizer_file(name))
    reference_encoder = build_reference_encoder(vocabulary)
    result = byte_bpe.decode(
        byte_bpe.encode(make_corpus(spark, TEXTS), vocabulary), vocabulary
    )
    assert collect_by_doc_id(result, "token_ids", "decoded") == [
        (reference_encoder(text or ""), (text or "").encode()) for text in TEXTS
    ]


def test_pretokenization_matches_tiktoken_across_unicode_versions(spark):
    vocabulary = byte_bpe.Vocabulary.read(tokenizer_file(byte_bpe.RANKS_FILE))
    code_points = [*range(0, 0xD800, 61), *range(0xE000, 0x40000, 61)]
    texts = [
        "".join(
            f"{chr(code_point)}'s a{chr(code_point)}'re 1"
            for code_point in code_points[start::40]
        )
        for start in range(40)
    ]
    encoded = byte_bpe.encode(make_corpus(spark, texts), vocabulary)
    assert collect_by_doc_id(encoded, "token_ids") == list(
        map(build_reference_encoder(vocabulary), texts)
    )


def test_merges_leftmost_lowest_rank_pair_first(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"aaa": 257,
        b"ab": 258,
        b"aa": 259,
    }
    texts = ["abc", "aaaa", "aaaaa"]
    expected = [[97, 256], [257, 97], [257, 259]]
    assert (
        collect_by_doc_id(
            byte_bpe.encode(make_corpus(spark, texts), byte_bpe.Vocabulary(ranks)),
            "token_ids",
        )
        == expected
    )
    assert [
        byte_bpe.encode_long_word(text.encode(), ranks) for text in texts
    ] == expected


def test_decode_skips_null_and_unknown_token_ids(spark):
    vocabulary = byte_bpe.Vocabulary({bytes([byte]): byte for byte in range(256)})
    encoded = spark.createDataFrame(
        [(0, None), (1, [104, None, 999, 255])], "doc_id long, token_ids array<int>"
    )
    assert collect_by_doc_id(byte_bpe.decode(encoded, vocabulary), "decoded") == [
        b"",
        b"h\xff",
    ]


def test_encoding_query_matches_tiktoken_on_sample(spark, sample_dir):
    reference_encoder = build_reference_encoder(
        byte_bpe.Vocabulary.read(tokenizer_file(byte_bpe.RANKS_FILE))
    )
    assert collect_by_doc_id(
        byte_bpe.encode_and_decode(spark, sample_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == [
        (
            len(ids := reference_encoder(text)),
            digest(" ".join(map(str, ids)).encode()),
            digest(text.encode()),
        )
        for text in read_sample_column(sample_dir)
    ]


def test_token_counts_match_sentencepiece(spark):
    path = tokenizer_file(token_counts.MODEL_FILE)
    counts = [
        len(ids)
        for ids in SentencePieceProcessor(model_file=path).encode(
            [text or "" for text in TEXTS]
        )
    ]
    assert 20 in counts
    assert collect_by_doc_id(
        token_counts.count_tokens(make_corpus(spark, TEXTS), path, 20),
        "n_bytes",
        "n_tokens",
        "over_limit",
    ) == [
        (len((text or "").encode()), count, count > 20)
        for text, count in zip(TEXTS, counts)
    ]


def test_single_token_strings_only_includes_strings_that_encode_as_one_token():
    single_tokens = set(
        token_counts.single_token_strings(
            Path(tokenizer_file(token_counts.MODEL_FILE)).read_bytes()
        )
    )
    assert {" the", " ", "  "} <= single_tokens
    assert not {"<s>", "<0x0A>", "ing"} & single_tokens


def test_token_count_query_matches_sentencepiece_on_sample(spark, sample_dir):
    encoded = SentencePieceProcessor(
        model_file=tokenizer_file(token_counts.MODEL_FILE)
    ).encode(read_sample_column(sample_dir))
    result = collect_by_doc_id(
        token_counts.count_document_tokens(spark, sample_dir), "n_tokens", "over_limit"
    )
    assert result == [(len(ids), len(ids) > 4096) for ids in encoded]
