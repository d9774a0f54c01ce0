"""Helpers for building small corpora. All test texts are synthetic, including insults, numbers and credentials."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skylag.sources.tables import table_path
from tests.support import make_df

SYLLABLES = "ka lo mi ren tu sha vel or ne pi dun é".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "a\x00b \x1c\x85\xa0c d",
    "日本語のテキスト 🙂🙂 İß",
    " two  spaces \n",
    "▁a ▁ <s>",
]


def make_words(
    n_words: int, seed: object, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def make_prose(n_words: int, seed: object, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate sentences of up to twelve words, one per line."""
    words = make_words(n_words, seed, syllables)
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def make_corpus(
    spark: SparkSession, texts: Iterable[str | None], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0 and the given number of partitions."""
    return make_df(spark, enumerate(texts), "doc_id bigint, text string").repartition(
        n_partitions
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted by ascending doc_id."""
    table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values))


def read_sample_column(data_dir: str, column: str = "text") -> list:
    """Read one column of the sample documents table, sorted by ascending doc_id."""
    return (
        pq.read_table(table_path(data_dir, "documents"))
        .sort_by("doc_id")[column]
        .to_pylist()
    )
