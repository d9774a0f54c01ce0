import re
from datetime import date, datetime

import pytest

from skylag.llm.feistel import Permutation
from skylag.llm.pii import (
    SECRET_CONFIG_KEY,
    pseudonymize,
    pseudonymize_documents,
    pseudonymize_text,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_by_doc_id,
    make_prose,
    read_sample_column,
)

# The secret and all values below are synthetic test data or examples published by their issuers.
SECRET = "made up"
PII_VALUES = [
    ("email", "Ann.Lee+x7@mail3.example.com"),
    ("email", "zoé@example.fr"),
    ("card", "4111111111111111"),
    ("card", "4111-1111-1111-1111"),
    ("card", "3782 822463 10005"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("ssn", "078-05-1120"),
    ("ipv4", "192.0.2.41"),
    ("ipv6", "2001:db8::8a2e:370:7334"),
    ("phone", "+1 (136) 555-0142"),
    ("phone", "202.555.0142"),
    ("phone", "+44 20 7946 0958"),
    ("date", "1984-02-29"),
    ("date", "07.11.2020"),
]
NON_PII_TEXT = (
    "4111111111111112, GB83WEST12345698765432, 666-05-1120, 192.0.2.256, 1.2.3.4.5, 2023-02-29, 1850-01-01, 12:30:45, "
    "version 2.0, 3.14159265358979323, 1 000 000, a@b, +5 10, the token: something, std::vector, 1990-2000"
)


def shape(value):
    return re.sub(
        r"[^\W\d]",
        lambda match: "A" if match[0].isupper() else "a",
        re.sub(r"\d", "0", value),
    )


def replaced(text, secret=SECRET, step=1):
    return pseudonymize_text(text, Permutation(secret, step))[0]


@pytest.mark.parametrize("bound", [2, 10, 17, 1000])
def test_permutation_is_invertible_and_has_no_fixed_points(bound):
    outputs = [
        Permutation(SECRET).number(value, bound, "test") for value in range(bound)
    ]
    assert sorted(outputs) == list(range(bound))
    assert all(output != value for value, output in enumerate(outputs))
    assert [
        Permutation(SECRET, -1).number(output, bound, "test") for output in outputs
    ] == list(range(bound))


@pytest.mark.parametrize(("kind", "value"), PII_VALUES)
def test_pseudonym_is_different_valid_value_with_same_format(kind, value):
    text, spans = pseudonymize_text(
        f"Line one.\nSee {value}!! Thanks.", Permutation(SECRET)
    )
    assert spans == [(kind, 14, 14 + len(value))]
    assert value not in text
    assert shape(text) == shape(f"Line one.\nSee {value}!! Thanks.")
    assert pseudonymize_text(text, Permutation(SECRET, -1)) == (
        f"Line one.\nSee {value}!! Thanks.",
        spans,
    )
    assert replaced(value, "another") != replaced(value)


@pytest.mark.parametrize(
    ("label", "value"),
    [
        ('token = "', "0b96a8c8d79c4a50"),
        ("DB_PASSWORD=", "hunter2hunter2"),
        ("AKIA", "IOSFODNN7EXAMPLE"),
    ],
)
def test_replaces_credential_and_preserves_prefix(label, value):
    text = replaced(label + value)
    assert (
        text.startswith(label)
        and value not in text
        and shape(text) == shape(label + value)
    )
    assert replaced(text, step=-1) == label + value


def test_ignores_values_that_only_resemble_pii():
    assert pseudonymize_text(NON_PII_TEXT, Permutation(SECRET)) == (NON_PII_TEXT, [])


def test_pseudonyms_are_consistent_across_formats():
    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y"]
    assert (
        len(
            {
                datetime.strptime(replaced(date(1999, 12, 24).strftime(fmt)), fmt)
                for fmt in date_formats
            }
        )
        == 1
    )
    assert replaced("4111 1111 1111 1111").replace(" ", "") == replaced(
        "4111111111111111"
    )
    assert re.sub(r"\D", "", replaced("+1 (202) 555-0142")) == "1" + replaced(
        "202-555-0142"
    ).replace("-", "")
    assert replaced("ANN@EXAMPLE.COM").lower() == replaced("ann@example.com")


@pytest.mark.parametrize(
    "layout", ["%d/%m/%Y", "%d-%m-%Y", "%Y/%m/%d", "%b %d, %Y", "%d %b. %Y"]
)
def test_day_first_and_abbreviated_month_dates_keep_format_and_round_trip(layout):
    values = [
        date(year, 12, 13 + year % 19).strftime(layout) for year in range(1950, 2030)
    ]
    pseudonyms = list(map(replaced, values))
    assert len(
        {datetime.strptime(pseudonym, layout) for pseudonym in pseudonyms}
    ) == len(values)
    assert all(pseudonym != value for pseudonym, value in zip(pseudonyms, values))
    assert [replaced(pseudonym, step=-1) for pseudonym in pseudonyms] == values


def test_pseudonyms_are_consistent_across_partitions_and_clean_text_is_unchanged(spark):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        make_prose(200, 1),
        NON_PII_TEXT,
        "7" * 100_000 + "@" + "a." * 50_000,
    ]
    texts = [
        *clean_texts,
        *(f"{make_prose(20, seed)} ann@example.com" for seed in range(9)),
    ]
    result = pseudonymize(make_corpus(spark, texts), SECRET)
    actual = collect_by_doc_id(result, "text")
    assert actual[: len(clean_texts)] == clean_texts
    assert {text.split()[-1] for text in actual[len(clean_texts) :]} == {
        replaced("ann@example.com")
    }
    assert collect_by_doc_id(pseudonymize(result, SECRET, undo=True), "text") == texts


def test_query_uses_session_secret_and_warns_when_unset(spark, sample_dir):
    with pytest.warns(UserWarning, match=SECRET_CONFIG_KEY):
        pseudonymize_documents(spark, sample_dir)
    session = spark.newSession()
    session.conf.set(SECRET_CONFIG_KEY, SECRET)
    actual = collect_by_doc_id(pseudonymize_documents(session, sample_dir), "text")
    assert not any("example.com" in text for text in actual)
    assert [replaced(text, step=-1) for text in actual] == read_sample_column(
        sample_dir
    )
