import csv
import gzip
import io
from random import Random

import pytest

from skylag.sources.feed import messages_from_records, build_kafka_options
from skylag.sources.flight_lines import (
    JOB_RULES,
    parse_lines,
    get_rejections_by_job,
    filter_rejected,
    filter_valid,
)
from skylag.sources.quoted_lines import parse_quoted_lines
from skylag.sources.text_files import read_new_text_files, read_text_files
from tests.support import (
    HEADER,
    BASE_TIMESTAMP,
    make_file_rows,
    flight_line,
    make_df,
    rows,
    write_files,
)


def lines(spark, *raw_lines):
    return make_df(spark, zip(raw_lines), "line string")


def test_short_line_is_rejected_only_by_jobs_that_read_missing_fields(spark):
    rejections_df = get_rejections_by_job(
        parse_lines(lines(spark, flight_line(9))), JOB_RULES
    )
    assert rows(rejections_df.select("job", "reason")) == [
        (job, "short") for job in ("origin_carrier", "origin_dest", "trips", "weekdays")
    ]


@pytest.mark.parametrize("job", ["airports", "origin_carrier", "weekdays"])
def test_suspects_prefilter_includes_all_rejected_lines(spark, job):
    rule = JOB_RULES[job]
    lines_df = lines(
        spark,
        None,
        HEADER,
        flight_line(origin=" Origin"),
        *map(flight_line, range(1, 17)),
    )
    suspect_rows = rows(rule.suspects(lines_df))
    assert set(rows(filter_rejected(rule.parse(lines_df)).select("line"))) <= set(
        suspect_rows
    )
    assert (flight_line(),) not in suspect_rows


def test_only_origin_carrier_job_trims_codes(spark):
    padded_df = lines(
        spark, flight_line(carrier=" AA\t"), flight_line(origin=" Origin")
    )
    columns = ["origin", "carrier", "reason"]
    assert rows(JOB_RULES["origin_carrier"].parse(padded_df).select(*columns)) == [
        ("AAA", "AA", None),
        ("Origin", "C1", "header"),
    ]
    assert rows(JOB_RULES["route_carrier"].parse(padded_df).select(*columns)) == [
        (" Origin", "C1", None),
        ("AAA", " AA\t", None),
    ]


# The malformed lines are synthetic test data.
@pytest.mark.parametrize(
    ("line", "expected"),
    [
        (flight_line(origin='"A,""B"""', arr_delay='" -5 "'), ('A,"B"', -5.0, None)),
        (flight_line(origin='""', arr_delay=""), (None, None, None)),
        (flight_line(origin='A"B'), (None, None, "bad_quoting")),
        (flight_line(origin='"A" '), (None, None, "bad_quoting")),
        (flight_line(13, origin='"A,B"'), ("A,B", 0.0, "short")),
        (HEADER.replace("Origin", '"Origin"'), ("Origin", None, "header")),
    ],
)
def test_quoted_lines_are_parsed_as_strict_csv(spark, line, expected):
    assert rows(
        parse_quoted_lines(lines(spark, line)).select("origin", "arr_delay", "reason")
    ) == [expected]


def generate_random_lines(tokens, num_lines=3000):
    """Generate synthetic lines of 12 to 16 fields, where each field concatenates up to two random tokens."""
    rng = Random(4)
    return [
        ",".join(
            "".join(rng.choices(tokens, k=rng.randrange(3)))
            for _ in range(rng.randrange(12, 17))
        )
        for _ in range(num_lines)
    ]


def test_parser_matches_python_reference_on_random_lines(spark):
    def parse_int_or_zero(text):
        return (
            int(text) if text.isascii() and text.isdigit() and int(text) < 2**63 else 0
        )

    raw_lines = generate_random_lines(
        [
            "7",
            "0",
            "9" * 18,
            "-",
            " ",
            "\n",
            "\N{EM SPACE}",
            "\N{ARABIC-INDIC DIGIT ONE}",
            "Origin",
        ]
    )
    expected = [
        (
            fields[3].strip(),
            fields[4],
            fields[6].strip(),
            parse_int_or_zero(fields[8]),
            parse_int_or_zero(fields[11]),
        )
        for fields in (line.split(",") for line in raw_lines)
        if fields[3].strip() != "Origin"
    ]
    flights_df = filter_valid(
        JOB_RULES["origin_carrier"].parse(lines(spark, *raw_lines))
    )
    assert rows(
        flights_df.select("origin", "dest", "carrier", "arr_delay", "dep_delay")
    ) == sorted(expected)


def test_parse_quoted_lines_round_trips_csv_writer_output(spark):
    rng = Random(6)
    records = [
        ["".join(rng.choices('a," \\', k=rng.randrange(1, 5))) for _ in range(14)]
        for _ in range(1000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    flights_df = filter_valid(
        parse_quoted_lines(lines(spark, *buffer.getvalue().splitlines()))
    )
    assert rows(flights_df.select("origin", "dest", "carrier")) == sorted(
        (row[3], row[4], row[6]) for row in records
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    large_file_lines = [f"line {i}" * (i % 3) for i in range(3000)]
    files = {"big+1 %.txt": large_file_lines, "sub/small.txt": ["a", "", "a"]}
    input_dir = tmp_path / "in box"
    write_files(input_dir, files)
    (input_dir / "packed.txt.gz").write_bytes(gzip.compress(b"x\ny\n"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    try:
        numbered_lines = rows(read_text_files(spark, str(input_dir)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert numbered_lines == sorted(
        make_file_rows(files | {"packed.txt.gz": ["x", "y"]})
    )


def test_processed_files_are_not_opened(spark, tmp_path):
    files = {"new [1].txt": ["a"], "sub/new.txt": ["b", "c"]}
    # The gzip file is deliberately corrupt, so reading it would fail.
    input_dir = write_files(tmp_path, files | {"known.txt.gz": ["not an archive"]})

    def read_excluding(*processed_files):
        return rows(
            read_new_text_files(
                spark,
                input_dir,
                make_df(spark, zip(processed_files), "file_name string"),
            )
        )

    assert read_excluding("known.txt.gz") == make_file_rows(files)
    assert read_excluding("known.txt.gz", *files) == []


def test_kafka_message_ids_are_unique_across_partitions(spark):
    records_df = make_df(
        spark,
        [(b"AAA", b"first", 0, 7, BASE_TIMESTAMP), (None, None, 1, 7, BASE_TIMESTAMP)],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    assert rows(messages_from_records(records_df)) == [
        (7, "AAA", "first", BASE_TIMESTAMP),
        (2**48 + 7, None, None, BASE_TIMESTAMP),
    ]


def test_kafka_options_use_earliest_offsets_without_shared_consumer_group():
    assert build_kafka_options("broker:9092", "flights", 500) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "flights",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    with pytest.raises(ValueError):
        build_kafka_options("broker:9092", "")
