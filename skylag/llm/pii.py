"""Format-preserving pseudonymization of personally identifiable information (PII).

Candidates are matched by regex and validated with a check digit, range or calendar check. A permutation keyed by a
secret then maps each value to a valid value of the same format. The mapping is deterministic across tasks and
collision-free within a format, so it preserves referential integrity without a lookup table or a shuffle.
"""

from __future__ import annotations

import ipaddress
import re
import warnings
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from string import ascii_lowercase, digits
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.blocks import apply_block_udf
from skylag.llm.corpus import read_corpus_table, sanitized_text, with_struct_fields
from skylag.llm.feistel import Permutation

SECRET_CONFIG_KEY = "spark.skylag.pseudonym.secret"
DEMO_SECRET = "for trial runs only"

ALPHABETS = (digits, ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")
HEX = "0123456789abcdef"
MONTHS = "January February March April May June July August September October November December".split()
SHORT_MONTHS = [month[:3] for month in MONTHS]
DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Valid values for an IPv4 octet, keyed by digit count, and for the three parts of a social security number.
OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, new_digits: str) -> str:
    replacements = iter(new_digits)
    return re.sub("[0-9]", lambda _: next(replacements), value)


def _luhn_check_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _pseudonymize_card(value: str, permute: Permutation) -> str:
    number = _extract_digits(value)
    if not 13 <= len(number) <= 19 or number[-1] != _luhn_check_digit(number[:-1]):
        raise ValueError("not a card number")
    payload = number[0] + permute.string(number[1:-1], [digits], "card")
    return _replace_digits(value, payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(character, 36))
        for character in f"{account}{country}00".replace(" ", "")
    )
    return f"{98 - int(number) % 97:02}"


def _pseudonymize_iban(value: str, permute: Permutation) -> str:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if check_digits != _iban_check_digits(country, account):
        raise ValueError("wrong check digits")
    account = permute.string(account, ALPHABETS, "iban")
    return country + _iban_check_digits(country, account) + account


def _pseudonymize_ssn(value: str, permute: Permutation) -> str:
    return "{:03}-{:02}-{:04}".format(
        *permute.choices([int(part) for part in value.split("-")], SSN_PARTS, "ssn")
    )


def _pseudonymize_phone(value: str, permute: Permutation) -> str:
    number = _extract_digits(value)
    if not 8 <= len(number) <= 15:
        raise ValueError("not the length of a telephone number")
    # Preserve the calling code prefix so that a North American number maps the same way with or without +1.
    prefix_len = 0 if value[0] != "+" else 1 if number[0] in "17" else 2
    return _replace_digits(
        value,
        number[:prefix_len] + permute.string(number[prefix_len:], [digits], "phone"),
    )


def _pseudonymize_ipv4(value: str, permute: Permutation) -> str:
    octets = value.split(".")
    return ".".join(
        map(
            str,
            permute.choices(
                list(map(int, octets)),
                [OCTET_RANGES[len(octet)] for octet in octets],
                "ipv4",
            ),
        )
    )


def _pseudonymize_ipv6(value: str, permute: Permutation) -> str:
    ipaddress.IPv6Address(value)
    return permute.string(value, [digits, HEX[10:]], "ipv6")


def _pseudonymize_email(value: str, permute: Permutation) -> str:
    mailbox, _, host = value.rpartition("@")
    domain, _, tld = host.rpartition(".")
    return f"{permute.string(mailbox, ALPHABETS, 'mailbox')}@{permute.string(domain, ALPHABETS, 'domain')}.{tld}"


def _pseudonymize_date(
    value: str,
    permute: Permutation,
    order: str,
    months: Sequence[str] = MONTHS,
    is_clear: Callable[[date], bool] = lambda day: True,
) -> str:
    """Permute a date by its ordinal, so that it maps to the same date in every format.

    An ambiguous result, such as 03/04 in a day-first format, is permuted again until `is_clear` holds (cycle walking).
    """
    fields = dict(zip(order.split(), re.findall(r"\w+", value)))
    day = date(
        **{
            name: months.index(field) + 1 if field in months else int(field)
            for name, field in fields.items()
        }
    )
    while not is_clear(
        permuted := date.fromordinal(
            *permute.choices([day.toordinal()], [DAYS], "date")
        )
    ):
        day = permuted
    has_month_name = fields["month"] in months
    width = 1 if has_month_name else min(map(len, fields.values()))
    new_fields = {name: f"{getattr(permuted, name):0{width}}" for name in fields}
    replacements = iter(
        (
            new_fields | {"month": months[permuted.month - 1]}
            if has_month_name
            else new_fields
        ).values()
    )
    return re.sub(r"\w+", lambda _: next(replacements), value)


def _pseudonymize_credential(value: str, permute: Permutation) -> str:
    return permute.string(
        value,
        [digits, HEX[10:]] if set(value.lower()) <= set(HEX) else ALPHABETS,
        "credential",
    )


class PiiFormat(NamedTuple):
    """A PII format. `pattern` captures the value in its only group; `pseudonym` raises ValueError if it is invalid."""

    kind: str
    pattern: str
    pseudonym: Callable[[str, Permutation], str]


def _with_number_boundaries(pattern: str) -> str:
    """Wrap the pattern in a capture group that does not match inside a longer number."""
    return rf"(?<![0-9][./-])({pattern})(?!\w|[./-][0-9])"


_MONTH = f"(?:{'|'.join(MONTHS)})"
_SHORT_MONTH = rf"(?:{'|'.join(SHORT_MONTHS)})\.?"
_pseudonymize_short_date = partial(
    _pseudonymize_date,
    months=SHORT_MONTHS,
    is_clear=lambda day: MONTHS[day.month - 1] not in SHORT_MONTHS,
)
_pseudonymize_day_first_date = partial(
    _pseudonymize_date,
    order="day month year",
    is_clear=lambda day: day.day > len(MONTHS),
)
# When matches overlap, the format listed first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"([\w.+-][\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,63})",
        _pseudonymize_email,
    ),
    PiiFormat(
        "credential", r"(?:AKIA|ASIA)([A-Z0-9]{16})(?!\w)", _pseudonymize_credential
    ),
    PiiFormat(
        "credential",
        r"""(?i:\w{0,30}?(?:password|passwd|secret|token|api_?key))["']? ?[=:] ?["']?"""
        r"(?=[\w+/-]{0,255}[0-9])([\w+/-]{8,256})(?![\w+/-])",
        _pseudonymize_credential,
    ),
    PiiFormat(
        "iban",
        _with_number_boundaries(
            "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
        ),
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        _with_number_boundaries(
            "[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
        ),
        _pseudonymize_card,
    ),
    PiiFormat(
        "ssn", _with_number_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"), _pseudonymize_ssn
    ),
    PiiFormat(
        "ipv4",
        r"(?<![0-9]\.)([0-9]{1,3}(?:\.[0-9]{1,3}){3})(?!\w|\.[0-9])",
        _pseudonymize_ipv4,
    ),
    PiiFormat(
        "ipv6",
        r"(?<!:)(?=[A-Fa-f:]{0,38}[0-9])([0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])",
        _pseudonymize_ipv6,
    ),
    PiiFormat(
        "phone",
        _with_number_boundaries(
            r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        ),
        _pseudonymize_phone,
    ),
    PiiFormat(
        "phone",
        _with_number_boundaries(r"\+[1-9](?:[ .-]?\(?[0-9]\)?){6,13}[0-9]"),
        _pseudonymize_phone,
    ),
    PiiFormat(
        "date",
        "([0-9]{4}-[0-9]{2}-[0-9]{2})T[0-9]",
        partial(_pseudonymize_date, order="year month day"),
    ),
    PiiFormat(
        "date",
        _with_number_boundaries("[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}"),
        partial(_pseudonymize_date, order="year month day"),
    ),
    PiiFormat(
        "date",
        _with_number_boundaries("[0-9]{1,2}[-/][0-9]{1,2}[-/][0-9]{4}"),
        partial(_pseudonymize_date, order="month day year"),
    ),
    PiiFormat(
        "date",
        _with_number_boundaries("[0-9]{1,2}[-/][0-9]{1,2}[-/][0-9]{4}"),
        _pseudonymize_day_first_date,
    ),
    PiiFormat(
        "date",
        _with_number_boundaries(r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}"),
        partial(_pseudonymize_date, order="day month year"),
    ),
    PiiFormat(
        "date",
        _with_number_boundaries(_MONTH + " [0-9]{1,2}, [0-9]{4}"),
        partial(_pseudonymize_date, order="month day year"),
    ),
    PiiFormat(
        "date",
        _with_number_boundaries("[0-9]{1,2} " + _MONTH + " [0-9]{4}"),
        partial(_pseudonymize_date, order="day month year"),
    ),
    PiiFormat(
        "date",
        _with_number_boundaries(_SHORT_MONTH + " [0-9]{1,2}, [0-9]{4}"),
        partial(_pseudonymize_short_date, order="month day year"),
    ),
    PiiFormat(
        "date",
        _with_number_boundaries("[0-9]{1,2} " + _SHORT_MONTH + " [0-9]{4}"),
        partial(_pseudonymize_short_date, order="day month year"),
    ),
)
# Every supported PII value matches this prefilter. Texts without a match never leave the JVM.
PREFILTER_PATTERN = "[0-9@]|A[KS]IA"
_PATTERNS = [re.compile(rf"(?<!\w){pii_format.pattern}") for pii_format in PII_FORMATS]


def pseudonymize_text(
    text: str, permute: Permutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and the (kind, start, stop) of each pseudonym in it. Matches never span lines."""
    parts, spans, output_len = [], [], 0
    for line in text.splitlines(keepends=True):
        cursor = 0
        for start, stop, kind, pseudonym in (
            _find_pii(line, permute) if re.search(PREFILTER_PATTERN, line) else ()
        ):
            output_len += start - cursor
            spans.append((kind, output_len, output_len + len(pseudonym)))
            parts += line[cursor:start], pseudonym
            output_len = output_len + len(pseudonym)
            cursor = stop
        parts.append(line[cursor:])
        output_len += len(line) - cursor
    return "".join(parts), spans


def _find_pii(line: str, permute: Permutation) -> list[tuple[int, int, str, str]]:
    replacements = []
    matched_mask = bytearray(len(line))
    for pii_format, pattern in zip(PII_FORMATS, _PATTERNS):
        for match in pattern.finditer(line):
            start, stop = match.span(1)
            if any(matched_mask[start:stop]):
                continue
            try:
                replacements.append(
                    (
                        start,
                        stop,
                        pii_format.kind,
                        pii_format.pseudonym(match[1], permute),
                    )
                )
            except ValueError:
                continue
            matched_mask[start:stop] = b"\1" * (stop - start)
    return sorted(replacements)


def pseudonymize(documents: DataFrame, secret: str, undo: bool = False) -> DataFrame:
    """Replace PII_FORMATS matches in `text` and add `pii_spans`: the `kind`, `start` and `stop` of each in the output.

    Card numbers, IBANs, social security numbers, addresses and dates from 1900 to 2099 remain valid. Matches that
    fail validation are left unchanged. With `undo`, the same secret restores the original values.

    Texts without PII, including null and empty ones, are unchanged. Duplicate rows get identical results.
    Texts are never truncated, empty input gives empty output, and existing columns with output names are overwritten.
    """
    permute = Permutation(secret, -1 if undo else 1)

    def pseudonymize_block(block: pa.RecordBatch) -> dict:
        texts, spans = zip(
            *(
                pseudonymize_text(text or "", permute)
                for text in block["text"].to_pylist()
            )
        )
        return {
            "text": [
                text if text_spans else None for text, text_spans in zip(texts, spans)
            ],
            "pii_spans": spans,
        }

    pseudonymized = apply_block_udf(
        lambda: pseudonymize_block,
        "text string, pii_spans array<struct<kind: string, start: long, stop: long>>",
        F.when(F.col("text").rlike(PREFILTER_PATTERN), sanitized_text()).alias("text"),
    )
    return with_struct_fields(
        documents,
        pseudonymized.withField("text", F.coalesce(pseudonymized["text"], "text")),
    )


def get_session_secret(spark: SparkSession) -> str:
    """Return the secret configured under SECRET_CONFIG_KEY, or warn and fall back to the public DEMO_SECRET."""
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    warnings.warn(
        f"{SECRET_CONFIG_KEY} is not set, so anyone can undo these pseudonyms",
        stacklevel=2,
    )
    return DEMO_SECRET


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pseudonymized text of every document, with the count and spans of its replacements."""
    pseudonymized = pseudonymize(
        read_corpus_table(spark, data_dir), get_session_secret(spark)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("pii_spans").cast("long").alias("n_replaced"),
        "pii_spans",
    )
