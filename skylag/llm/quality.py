"""Document quality scoring with weak supervision, using only built-in Spark functions.

Heuristic labeling rules vote positive, vote negative or abstain. A label model estimates their accuracies from their
agreement across the corpus and combines the votes into a probability, so other rules can outweigh one negative vote.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.corpus import read_corpus_table, sanitized_text, with_struct_fields
from skylag.llm.label_model import fit_label_model
from skylag.workspace import materialize

SYMBOLS = "#*$%&|<>"
BASE_SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# In Java regexes, \s matches only ASCII whitespace. A plain word is any letter followed by lowercase letters, with an
# optional trailing period or comma.
_PLAIN_WORDS = r"(?<!\S)(?:\p{L}\p{Ll}*+[.,]?+(?:\s++|\z))++"
# A prose word may also contain digits and single punctuation marks, and be enclosed in quotes or brackets.
_BODY = r"[\p{L}\p{M}\p{N}]"
_PROSE_WORD = rf"""[\p{{Ps}}\p{{Pi}}"'¿¡]*+(?:{_BODY}++[\p{{P}}&&[^{SYMBOLS}]]?+)++[\p{{Pe}}\p{{Pf}}"'.,;:]*+"""
_SENTENCE_END = r"""[^!?][.!?。！？…।؟][\p{Pe}\p{Pf}"'\s]*+\z"""
_SENTENCE_END_LENGTH = 6

# Rule name -> (condition for a negative vote, condition for a positive vote).
LABELING_RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "false"),
    "signs": ("n_signs > 0.2 * word_chars", "n_signs < 0.05 * word_chars"),
    "prose_words": ("n_odd_words > 0.25 * n_words", "n_odd_words < 0.1 * n_words"),
    "letterless_words": ("n_letterless_words > 0.2 * n_words", "false"),
    "punctuation_runs": ("n_sign_runs > 0.1 * n_words", "false"),
    "capitals": ("n_capitals > 0.3 * word_chars", "false"),
    "word_length": ("word_chars NOT BETWEEN 3 * n_words AND 10 * n_words", "false"),
    "repeated_lines": ("n_dup_lines > 0.3 * n_lines", "false"),
    "repeated_phrases": ("n_repeat_words > 0.35 * n_words", "false"),
    "sentence_ends": ("n_ended_lines < 0.2 * n_lines", "n_ended_lines = n_lines"),
}


def _with_signals(texts: DataFrame) -> DataFrame:
    """Add the count columns used by the labeling rules. Each is computed per row."""

    # Plain words contain nothing these two helpers count, so they are stripped once up front to produce `unusual`.
    def count_matches(pattern: str) -> Column:
        return F.regexp_count("unusual", F.lit(pattern))

    def count_chars_excluding(char_class: str) -> Column:
        return F.length(F.regexp_replace("unusual", f"[{char_class}]+", ""))

    def has_sentence_end(line: Column) -> Column:
        return F.right(line, F.lit(_SENTENCE_END_LENGTH)).rlike(_SENTENCE_END)

    helper_columns = {
        "words": F.regexp_extract_all("text", F.lit(r"\S+"), 0),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")),
        "unusual": F.regexp_replace("text", _PLAIN_WORDS, ""),
    }
    signals = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_chars_excluding(f"^{SYMBOLS}"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size("repeated"),
        "n_lines": F.size("lines"),
        "n_ended_lines": F.size(F.filter("lines", has_sentence_end)),
        "n_signs": count_chars_excluding(r"\p{L}\p{M}\s"),
        "n_capitals": count_chars_excluding(r"\P{Lu}"),
        "n_odd_words": count_matches(rf"(?<!\S)(?!{_PROSE_WORD}(?!\S))\S++"),
        "n_letterless_words": count_matches(r"(?<!\S)[^\p{L}\s]++(?!\S)"),
        "n_sign_runs": count_matches(f"[!?{SYMBOLS}]{{2,}}+"),
    }
    tokenized = _with_repeated_words(texts.withColumns(helper_columns))
    return tokenized.withColumns(
        {name: signal.cast("long") for name, signal in signals.items()}
    )


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add `repeated`, the indices of the `words` covered by a trigram that occurs more than once in the row.

    Each trigram is first packed into a long (hash in the high bits, start index in the low bits), because integers sort
    much faster than strings. Only trigrams with a duplicate hash are then sorted by their text.
    """
    words = F.col("words")

    def pack_trigram(word: Column, start: Column) -> Column:
        return F.shiftleft(
            F.hash(word, words[start + 1], words[start + 2]).cast("long"), 32
        ).bitwiseOR(start)

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        trigram = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(trigram.alias("words"), start.alias("start"))

    def find_duplicates(column: str, key: Callable[[Column], Column]) -> Column:
        return F.filter(
            column,
            lambda x, i: key(x).isin(
                [key(F.get(column, i + offset)) for offset in (-1, 1)]
            ),
        )

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    candidates = find_duplicates("hashed", lambda packed: F.shiftright(packed, 32))
    duplicates = find_duplicates("spelt_out", lambda trigram: trigram["words"])
    word_indices = F.transform(
        duplicates, lambda trigram: F.sequence(trigram["start"], trigram["start"] + 2)
    )
    return (
        df.withColumn("hashed", F.sort_array(F.transform(first_words, pack_trigram)))
        .withColumn("spelt_out", F.sort_array(F.transform(candidates, unpack_trigram)))
        .withColumn("repeated", F.array_distinct(F.flatten(word_indices)))
    )


def judge_quality(
    documents: DataFrame, threshold: float = 0.5, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Add the BASE_SIGNALS, `base_failed`, per-rule `votes`, `quality_probability` and the `kept` flag.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` counts SYMBOLS,
    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words in trigrams
    repeated within the text. A text fails the base filter if it has under 50 words or over half of them repeat. The
    label model is fitted on the remaining texts, which are kept if their probability is at least `threshold`.

    Text is not shuffled: rows and their votes are materialized to shared storage while the model is fitted. `columns`
    selects the input columns to retain.

    Null or empty texts have zero counts and fail the base filter. Duplicate rows get identical results and all
    contribute to the fit. Texts are never truncated, empty input gives empty output, and existing columns with an
    output column's name are overwritten.
    """
    votes = (
        F.when(F.expr(negative), -1).when(F.expr(positive), 1).otherwise(0).alias(rule)
        for rule, (negative, positive) in LABELING_RULES.items()
    )
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    features = F.struct(
        *BASE_SIGNALS, base_failed.alias("base_failed"), F.struct(*votes).alias("votes")
    )
    texts = documents.select(F.struct(*columns).alias("row"), sanitized_text())
    labeled = materialize(_with_signals(texts).select("row", features.alias("found")))
    model = fit_label_model(
        labeled.filter("NOT found.base_failed").select("found.votes.*")
    )

    probability = model.posterior(F.col("found.votes"))
    is_kept = ~F.col("found.base_failed") & (probability >= threshold)
    result = F.struct(
        "found.*", probability.alias("quality_probability"), is_kept.alias("kept")
    )
    return with_struct_fields(labeled, result, own="row.*")


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base signals, `base_failed` and `kept` flags, and quality probability."""
    scored = judge_quality(read_corpus_table(spark, data_dir), columns=["doc_id"])
    return scored.select(
        "doc_id", *BASE_SIGNALS, "base_failed", "kept", "quality_probability"
    )
