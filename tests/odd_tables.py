"""Generate small tables with many edge-case rows. All corrupted text is synthetic test data.

Codes and dates have low cardinality so that ties, shared routes and complete trips are common.
"""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from tests.support import (
    HEADER,
    make_file_rows,
    flight_line,
    make_history_rows,
    make_message,
)

AIRPORTS = ["AAA", "BBB", "CCC", "DDD"]
EDGE_CASE_CODES = [
    "",
    "aaa",
    " AAA",
    "AAA\t",
    "\N{NO-BREAK SPACE}BBB",
    "*",
    "A:B",
    "Origin",
    " Origin",
    "x' OR ''='",
]
# UTF-8 and UTF-16 sort these two in opposite order.
UNICODE_CODES = ["\N{FULLWIDTH LATIN CAPITAL LETTER A}", "\N{AIRPLANE DEPARTURE}"]
CARRIERS = [f"C{i}" for i in range(1, 14)]
DAYS = [date(2024, 2, 27) + timedelta(days=offset) for offset in range(6)]
EDGE_CASE_DATES = [
    "",
    "2024-02-30",
    "2023-02-29",
    "2024-3-1",
    " 2024-03-01",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
]
EDGE_CASE_NUMBERS = [
    "",
    "-5",
    "5.00",
    " 7",
    "+5",
    "007",
    "NA",
    "\N{SUPERSCRIPT TWO}",
    "9" * 20,
    "1e3",
    "5.",
    "-0",
]
TIMES = [0, 5, 930, 1159, 1200, 1201, 1500, 1930, 2400]
DELAYS = [0, 0, 0, 1, 7, 14, 15, 60, 200]


def _choose_value(
    random: Random, typical_values: list, edge_cases: list, edge_case_rate: float = 0.15
):
    return random.choice(
        edge_cases if random.random() < edge_case_rate else typical_values
    )


def _random_airport(random: Random, *more: str | None) -> str | None:
    return _choose_value(random, AIRPORTS, [*EDGE_CASE_CODES, *UNICODE_CODES, *more])


def _random_carrier(random: Random, *more: str | None) -> str | None:
    return _choose_value(random, CARRIERS, [" C1 ", "c2", "", *UNICODE_CODES, *more])


def _random_line(random: Random) -> str:
    line = flight_line(
        _choose_value(random, [14], list(range(1, 17))),
        flight_date=_choose_value(random, DAYS, EDGE_CASE_DATES),
        flight_no=_choose_value(random, [1, 2], EDGE_CASE_NUMBERS),
        origin=_random_airport(random, '"AAA"', '"A,""B"""', '"Origin"', '""'),
        dest=_random_airport(random, 'B"B', '"BBB', '"B"B'),
        carrier=_random_carrier(random),
        arr_delay=_choose_value(
            random, DELAYS, [*EDGE_CASE_NUMBERS, '"-3.5"', str(2**40)]
        ),
        dep_time=_choose_value(random, TIMES, [*EDGE_CASE_NUMBERS, "2575", str(2**40)]),
        dep_delay=_choose_value(random, DELAYS, EDGE_CASE_NUMBERS),
        dow_num=_choose_value(
            random, list(range(9)), [*EDGE_CASE_NUMBERS, str(2**32 + 1)]
        ),
    )
    return _choose_value(
        random,
        [line],
        [HEADER, HEADER[:25], "", f'{line},"{"a, " * 10_000}"', line + ',""' * 9000],
        0.05,
    )


def generate_feed(random: Random) -> list[tuple]:
    msg_ids = sorted(random.sample(range(-20, 900), 800))
    hours = [half_hours / 2 for half_hours in range(2736, 3120)]
    messages = [
        make_message(
            msg_id,
            _choose_value(random, [line], [None, f"{line}\n", f"{line}\r"], 0.06),
            _choose_value(random, hours, [-500_000.25, 9000], 0.01),
        )
        for msg_id, line in zip(msg_ids, (_random_line(random) for _ in msg_ids))
    ]
    deliveries = messages + random.choices(messages, k=150)
    random.shuffle(deliveries)
    return deliveries


def _generate_files(random: Random, messages: list[tuple]) -> list[tuple]:
    feed_lines = [
        line
        for _, _, line, _ in messages
        if line is not None and line == line.rstrip("\r\n")
    ]
    file_names = [
        "flights_2024_2_001.txt",
        "flights_2024_3_001.txt",
        "flights_2024_03_002.txt",
        "_a b/c:d",
        "",
    ]
    return make_file_rows(
        {
            name: [
                HEADER,
                *(
                    _choose_value(random, feed_lines, [_random_line(random)])
                    for _ in range(120)
                ),
            ]
            for name in file_names
        }
    )


def _generate_history(random: Random) -> list[tuple]:
    flights = [
        {
            "flight_date": _choose_value(
                random,
                DAYS,
                [None, date(2023, 1, 31), date(2023, 6, 30), date(2024, 2, 1)],
            ),
            "flight_no": _choose_value(random, [1, 2, 3], [None, -1]),
            "origin": _random_airport(random, None),
            "dest": _random_airport(random, None),
            "carrier": _random_carrier(random, None),
            "arr_delay": _choose_value(random, [*DELAYS, -9], [None, None, 3000]),
            "dep_time": _choose_value(random, TIMES, [None, -1, 1160, 9999]),
            "dep_delay": _choose_value(random, [*DELAYS, -9], [None, None, 3000]),
            "dow_num": _choose_value(random, list(range(1, 8)), [None, 0, 8]),
        }
        for _ in range(700)
    ]
    edge_case_flights = [
        {"origin": "ISL", "dest": "ISL", "carrier": "C1"},
        {"origin": "ONE", "dest": "WAY", "carrier": "ONCE"},
        {"carrier": "SILENT", "arr_delay": None},
        {"carrier": "STEADY", "arr_delay": 3, "dep_delay": 1},
        {"carrier": "STEADY", "arr_delay": 3, "dep_delay": 2},
    ]
    return make_history_rows(flights + flights[:40] + edge_case_flights)


def _generate_legs(random: Random) -> list[tuple]:
    return [
        (
            f"leg-{random.random()}",
            _choose_value(random, [1, 2], [None]),
            _random_airport(random, None),
            _random_airport(random, None),
            _random_carrier(random, None),
            _choose_value(random, list(map(str, DAYS)), [None, *EDGE_CASE_DATES]),
            _choose_value(random, TIMES, [None]),
            _choose_value(random, DELAYS, [None, -4]),
        )
        for _ in range(300)
    ]


def _generate_landing_rows(random: Random) -> list[tuple]:
    def random_mean() -> str:
        return _choose_value(
            random,
            ["0", "-0.0", "1.5", "1.50", "-2", "30.25"],
            ["nan", "", "1e3", ".5", "+1", " 1"],
        )

    def random_int() -> str:
        return _choose_value(
            random,
            ["7", "-7", "0012", "-2147483648"],
            ["", "2147483648", "+1", "1.0"],
            0.1,
        )

    def random_leg() -> list[str]:
        leg_id = _choose_value(random, list("abcdefghijklmnop"), [""])
        return [
            leg_id,
            random_int(),
            _random_airport(random),
            "BBB",
            _random_carrier(random),
            "any day",
            random_int(),
            random_int(),
        ]

    row_factories = {
        "group2_1": lambda: [
            _random_airport(random),
            random_mean(),
            _random_carrier(random),
        ],
        "group2_2": lambda: [
            _random_airport(random),
            random_mean(),
            _random_airport(random),
        ],
        "group2_3": lambda: [
            _random_airport(random),
            _random_airport(random),
            random_mean(),
            _random_carrier(random),
        ],
        "group3_2": random_leg,
    }
    dir_templates = [
        "/in/{}.9",
        "/in/{}.10",
        "/in/{}.010",
        "/in/old_{}.3",
        "/in/{}.2",
        "/in/{}.1",
    ]
    dir_templates += [
        "/in/{}.tmp99",
        "/in/{}.99\n",
        "/in/{}x99",
        "/in/{}." + "9" * 19,
        "/in/{}.99/sub",
    ]
    return [
        (
            dir_template.format(dataset),
            file_name,
            line_no,
            ",".join(make_row() + _choose_value(random, [[]], [[""]], 0.05)),
        )
        for dataset, make_row in row_factories.items()
        for dir_template in dir_templates
        for file_name, n_lines in {
            "part-10": 70,
            "part-9": 70,
            "a.part.csv": 5,
            "trace.log": 5,
            "_SUCCESS": 1,
        }.items()
        for line_no in range(1, n_lines + 1)
    ] + [("/in/group2_1.0", "_SUCCESS", 1, "")]


def _generate_counters(random: Random, *code_factories) -> list[tuple]:
    keys = sorted(
        {tuple(make_code(random) for make_code in code_factories) for _ in range(600)}
    )
    return [
        (
            *key,
            _choose_value(random, [0, 10, 20], [None, -5]),
            _choose_value(random, [1, 2, 4], [None, 0, -1]),
        )
        for key in keys
    ]


def _generate_requests(random: Random) -> list[tuple]:
    dates = [f"{day.month}/{day.day}/2024" for day in DAYS] + [
        "02/27/2024",
        "1/1/2020",
        "12/31/2030",
    ]
    edge_case_dates = [None, "", "2/30/2024", "2024-02-27", " 2/27/2024", "2/27/24"]
    edge_case_dates += ["2/27/0000", "002/27/2024", "2/27/2024\n"]
    edge_case_routes = [
        None,
        "",
        "AAA:BBB",
        "AAA:BBB:CCC:DDD",
        "::",
        "AAA::BBB",
        "AAA:BBB:",
    ]
    return [
        (
            request_id,
            _choose_value(
                random,
                [":".join(_random_airport(random) for _ in range(3))],
                edge_case_routes,
            ),
            _choose_value(random, dates, edge_case_dates),
        )
        for request_id in range(200)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    random = Random(seed)
    messages = generate_feed(random)
    lookup_types = ["origin_carrier", "origin_dest", "route_carrier"]
    return {
        "flight_feed": messages,
        "flight_files": _generate_files(random, messages),
        "flight_history": _generate_history(random),
        "stored_legs": _generate_legs(random),
        "snapshot_files": _generate_landing_rows(random),
        "origin_carrier_counters": _generate_counters(
            random, _random_airport, _random_carrier
        ),
        "origin_dest_counters": _generate_counters(
            random, _random_airport, _random_airport
        ),
        "route_carrier_counters": _generate_counters(
            random, _random_airport, _random_airport, _random_carrier
        ),
        "rank_lookups": [
            (
                lookup_id,
                _choose_value(random, lookup_types, [None, "Origin_Dest"]),
                _random_airport(random, None),
                _random_airport(random, None),
            )
            for lookup_id in range(80)
        ],
        "trip_requests": _generate_requests(random),
        "airports": [
            ("AAA", "Alder Field"),
            ("BBB", None),
            ("CCC", "Cedar Strip"),
            ("", "Nameless"),
            ("ZZZ", "Idle"),
        ],
        "carriers": [
            ("C1", date(2020, 1, 1), "First holder"),
            ("C1", date(2024, 2, 29), "Second holder"),
            ("C2", date(2024, 3, 1), None),
            *((code, date(2020, 1, 1), f"Airline {code}") for code in CARRIERS[3:]),
        ],
    }
