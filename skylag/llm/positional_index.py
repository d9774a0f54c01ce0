"""A positional inverted index stored as Parquet, with join-based phrase search. Uses only built-in Spark functions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.llm.corpus import KEY, select_keyed_documents
from skylag.operators.joins import broadcast_if_fits
from skylag.workspace import materialize_as_table

# Every non-alphanumeric ASCII character is a word separator. Java regexes use a lookup table for explicitly listed
# characters, which is several times faster than testing ranges.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD = f"[^{SEPARATORS}]+"


def extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def as_term(word: Column) -> Column:
    """Lowercase A-Z only. ASCII words use `lower`, which gives the same result and is much faster."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    is_ascii = F.octet_length(word) == F.length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, letters.upper(), letters)
    )


class PositionalIndex(NamedTuple):
    """An index of `postings` (one row per occurrence: `term`, KEY, `position`) and per-term `frequencies`."""

    postings: DataFrame
    frequencies: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, terms: DataFrame | None = None
    ) -> PositionalIndex:
        """Index all words, or only those in the `term` column of `terms`. Postings are not shuffled."""
        words = select_keyed_documents(documents).select(
            *KEY, F.posexplode(extract_words("text")).alias("position", "word")
        )
        # Emit the term from a generator so Spark evaluates it once instead of in every join key and filter.
        postings = words.select(
            F.explode(F.array(as_term(F.col("word")))).alias("term"), *KEY, "position"
        )
        if terms is not None:
            postings = postings.join(
                broadcast_if_fits(terms.select("term").distinct()), "term", "left_semi"
            )
        postings = materialize_as_table(postings)
        frequencies = postings.groupBy("term").agg(F.count("*").alias("frequency"))
        return cls(postings, materialize_as_table(frequencies))

    def search(self, phrases: DataFrame, slack: int = 0) -> DataFrame:
        """Return `phrase`, KEY and `start` for each match. Each row of `phrases` has a unique `phrase` and its `terms`.

        Candidate starts are the positions of a phrase's rarest term minus its offset. The second rarest term prunes
        nearly all false positives, so the longer posting lists are read only for the remaining documents.
        Each term may be up to `slack` words from the position implied by the rarest term. Empty phrases never match.
        """
        phrase_window = Window.partitionBy("phrase")
        terms = phrases.select(
            "phrase",
            F.size("terms").alias("length"),
            F.posexplode("terms").alias("offset", "term"),
        )
        ranked_terms = materialize_as_table(
            terms.join(broadcast_if_fits(self.frequencies), "term")
            .withColumn("known", F.count("*").over(phrase_window))
            .withColumn(
                "step",
                F.row_number().over(phrase_window.orderBy("frequency", "offset")),
            )
            .filter("known = length")
            .select("phrase", "length", "step", "term", "offset")
        )
        rarest_postings = self.postings.join(
            broadcast_if_fits(ranked_terms.filter("step = 1")), "term"
        )
        starts = rarest_postings.select(
            "phrase",
            "length",
            *KEY,
            (F.col("position") - F.col("offset")).alias("start"),
        )

        second_terms = ranked_terms.filter("step = 2")
        second_postings = self.postings.join(
            broadcast_if_fits(second_terms.select("term").distinct()),
            "term",
            "left_semi",
        )
        candidates = materialize_as_table(
            _match_postings(starts, second_terms, second_postings, slack)
            .drop("offset")
            .distinct()
        )

        candidate_postings = self.postings.join(
            broadcast_if_fits(candidates.select("doc").distinct()), "doc", "left_semi"
        )
        multi_term_matches = (
            _match_postings(
                candidates, ranked_terms.filter("step >= 2"), candidate_postings, slack
            )
            .groupBy(*starts.columns)
            .agg(F.size(F.collect_set("offset")).alias("others"))
            .filter("others = length - 1")
        )
        single_term_matches = self.postings.join(
            broadcast_if_fits(ranked_terms.filter("length = 1")), "term"
        )
        return multi_term_matches.drop("others").union(
            single_term_matches.select("phrase", "length", *KEY, "position")
        )


def _match_postings(
    starts: DataFrame, phrase_terms: DataFrame, postings: DataFrame, slack: int
) -> DataFrame:
    """Return one row per candidate start and `offset` in `phrase_terms` where the postings have the expected term."""
    expected_terms = starts.join(
        broadcast_if_fits(phrase_terms.select("phrase", "term", "offset")), "phrase"
    )
    expected_position = F.col("start") + F.col("offset")
    positions = (
        F.explode(F.sequence(expected_position - slack, expected_position + slack))
        if slack
        else expected_position
    )
    probes = expected_terms.withColumn("position", positions)
    return probes.join(postings, [*KEY, "position", "term"], "left_semi").select(
        *starts.columns, "offset"
    )
