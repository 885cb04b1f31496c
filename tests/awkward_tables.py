"""Small input tables covering edge cases. All values, valid or malformed, are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from kerbside.schema import DELIVERY_SCHEMA, MESSAGE_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from tests.support import (
    SECONDS_PER_DAY,
    HEADER,
    NEW_YEAR_2023,
    ZONE_SCHEMA,
    ZONES,
    arrow_table,
)

SPOT_SCHEMA = "id bigint, borough string, zone string, service_zone string"
SPOT_TRIP_SCHEMA = "src bigint, dst bigint, trip_length float, pickup_at timestamp_ntz"
SCHEMAS = {
    "trips": TRIP_SCHEMA,
    "zones": ZONE_SCHEMA,
    "trip_files": DELIVERY_SCHEMA,
    "trip_feed": MESSAGE_SCHEMA,
    "spots": SPOT_SCHEMA,
    "spot_trips": SPOT_TRIP_SCHEMA,
}

EDGE_CASE_ZONES = [
    *ZONES,
    ZONES[0],
    ("8", "brooklyn", ' Quay, "Old" to\\ ', None),
    ("9", "", "", "Outer"),
    ("10", "Côte", "Two\nLines", "Outer"),
]

_EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "0",
    "-0.0",
    " 4.5 ",
    "+3",
    "3e2",
    "$9.5",
    "9,5",
    "５",
    "1.2.3",
    "-",
]
_NON_FINITE_NUMBERS = ["NaN", "Infinity", "-Infinity"]
_EDGE_CASE_DATES = [
    *(
        None,
        "",
        "n/a",
        "1.68e9",
        "2023-06-31",
        "1672531200000",
        "9" * 30,
        "0",
        "-1",
        "-0.5",
    ),
    *(" 1675209599.99 ", "+1675209600", "253402300799", "253402300800", "-62135596800"),
    *("-62135596801", "-12219292801", "4102444800"),
]
_START = datetime(2024, 3, 9, 22)


def make_edge_case_trips(count: int, seed: int = 0) -> list[tuple]:
    rng = random.Random(seed)

    def random_number() -> str | None:
        draw = rng.random()
        if draw < 0.2:
            return rng.choice(
                _NON_FINITE_NUMBERS if draw < 0.01 else _EDGE_CASE_NUMBERS
            )
        return str(rng.randrange(-12, 100) / 4)

    def random_timestamp() -> str | None:
        valid_timestamp = str(NEW_YEAR_2023 + rng.randrange(425 * SECONDS_PER_DAY))
        return rng.choice(_EDGE_CASE_DATES) if rng.random() < 0.2 else valid_timestamp

    def random_location() -> str | None:
        return rng.choice([*"1111112233457789", "10", "07", " 1", "99", None])

    businesses = [
        *["Uber"] * 5,
        *["Lyft"] * 3,
        "uber",
        "Uber ",
        "Uber-1",
        "Zé, Co",
        "",
        None,
    ]
    periods = [
        "morning",
        "morning",
        "afternoon",
        "evening",
        "evening",
        "night",
        "Evening",
        None,
    ]
    trips = [
        (
            rng.choice(businesses),
            random_location(),
            random_location(),
            random_number(),
            random_number(),
        )
        + (rng.choice(periods), random_timestamp(), random_number(), random_number())
        for _ in range(count)
    ]
    return [
        *trips,
        *trips[:3] * (count // 10),
        TRIP_COLUMNS,
        (None,) * len(TRIP_COLUMNS),
    ]


def make_edge_case_deliveries(count: int = 24) -> list[tuple]:
    rng = random.Random(1)
    contents = [
        None,
        "",
        " \n\n",
        HEADER,
        HEADER.replace(",", ";") + "\na;b",
        "business,date\nx",
    ]
    while len(contents) < count:
        column_order = rng.sample(range(len(TRIP_COLUMNS)), len(TRIP_COLUMNS))
        lines = [
            ",".join(_csv_field(row[index]) for index in column_order)
            for row in [TRIP_COLUMNS, *make_edge_case_trips(10, seed=len(contents))]
        ]
        lines += ["", "  ", "short,line", lines[1] + ",surplus"]
        lines[0] = rng.choice(["", "\ufeff"]) + rng.choice([str.upper, str])(lines[0])
        contents.append(rng.choice(["\n", "\r\n"]).join(lines))
    delivery_ids = rng.sample(range(10**12, 10**12 + 1000), count)
    return [
        (
            delivery_id,
            f"f{rng.randrange(9)}.csv",
            _START + timedelta(days=rng.randrange(3)),
            content,
        )
        for delivery_id, content in zip(delivery_ids, contents)
    ]


def make_edge_case_messages(count: int = 150) -> list[tuple]:
    rng = random.Random(2)
    trips = make_edge_case_trips(count, seed=2)
    messages = [
        (
            message_id,
            rng.randrange(-20, 50),
            _START + timedelta(seconds=1800.25 * rng.randrange(30)),
        )
        + (rng.choice([False, False, None, True]), *fields)
        for message_id, fields in zip(rng.sample(range(10_000), len(trips)), trips)
    ]
    messages += messages[:20]
    rng.shuffle(messages)
    return messages


def make_edge_case_spot_graph(
    size: int = 30, seed: int = 3
) -> tuple[list[tuple], list[tuple]]:
    """Build a sparse graph with a hub and a disconnected cycle.

    Includes self-loops, duplicate edges, unknown vertex ids and invalid trip lengths.
    """
    rng = random.Random(seed)
    ids = [-(2**63), 2**63 - 1, *range(size - 2)]
    boroughs = ["A", "A", "A", "B", "a", None]
    service_zones = ["Core", "Core", "Core", "Outer", None]
    spots = [
        (spot, rng.choice(boroughs), "Z", rng.choice(service_zones)) for spot in ids
    ]
    *main_ids, first, second, third, _isolated = ids
    endpoints = [*main_ids, 999, None]
    edges = [
        (rng.choice(endpoints), rng.choice(endpoints)) for _ in range(size * 3 // 2)
    ]
    edges += [(5, rng.choice(endpoints)) for _ in range(size)]
    edges += [
        (first, second),
        (second, third),
        (third, first),
        (7, 7),
        (5, 5),
        *edges[:8],
    ]
    lengths = [
        None,
        0.0,
        -1.0,
        float("nan"),
        float("inf"),
        *(n / 4 for n in range(1, 30)),
    ]
    pickup_times = [None, *(_START + timedelta(hours=101 * n) for n in range(20))]
    return spots, [
        (*edge, rng.choice(lengths), rng.choice(pickup_times)) for edge in edges
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    spots, spot_trips = make_edge_case_spot_graph()
    return {
        "trips": make_edge_case_trips(600),
        "zones": EDGE_CASE_ZONES,
        "trip_files": make_edge_case_deliveries(),
        "trip_feed": make_edge_case_messages(),
        "spots": spots,
        "spot_trips": spot_trips,
    }


def write_tables(output_dir: Path, **rows: list[tuple]) -> str:
    """Write all six input tables as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(rows.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _csv_field(value: str | None) -> str:
    return f'"{value}"' if value and "," in value else value or ""
