"""Trip records and lookup tables for tests. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tripmart.services import GREEN, YELLOW, Service

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def raw_schema(service: Service, **retyped: pa.DataType | None) -> pa.Schema:
    """Return a service's default raw schema, with columns retyped, added or dropped (None) per ``retyped``."""
    types = {"file_date": pa.date32()} | {
        field.name: _ARROW_TYPES[field.usual_type] for field in service.fields
    }
    return pa.schema(
        {name: dtype for name, dtype in (types | retyped).items() if dtype is not None}
    )


SCHEMAS = {
    "yellow_trips": raw_schema(YELLOW),
    "green_trips": raw_schema(GREEN),
    "yellow_trips_reissued": raw_schema(YELLOW),
    "yellow_trips_text": raw_schema(
        YELLOW,
        **{field.name: pa.string() for field in YELLOW.fields}
        | {"congestion_surcharge": None, "airport_fee": None},
    ),
    "green_trips_retyped": raw_schema(
        GREEN,
        vendorid=pa.float64(),
        store_and_fwd_flag=pa.bool_(),
        trip_distance=pa.float32(),
        ratecodeid=pa.int32(),
        passenger_count=pa.int64(),
        ehail_fee=pa.int64(),
        fare_amount=pa.decimal128(10, 2),
        meter_note=pa.string(),
    ),
    "taxi_zones": pa.schema(
        {
            "locationid": pa.int64(),
            "borough": pa.string(),
            "zone_name": pa.string(),
            "service_zone": pa.string(),
        }
    ),
    "zone_csv_lines": pa.schema(
        {"edition_date": pa.date32(), "line_no": pa.int64(), "line_text": pa.string()}
    ),
}

ZONES = [
    dict(zip(SCHEMAS["taxi_zones"].names, values, strict=True))
    for values in [
        (1, "North", "Harbour", "Yellow Zone"),
        (1, "North", "Harbour", "Yellow Zone"),
        (2, "North", "Harbour", "Boro Zone"),
        (3, "South", ' Mill, "Old" \\ ', "Boro Zone/Boro Edge"),
        (4, "South ", None, None),
        (5, "unknown", "", "boro zone"),
        (6, "East", "Two\nLines\r\nCôte", "Airports"),
        (7, "Unknown", "Nowhere", "N/A"),
        (8, None, "#Marsh", ""),
        (9, "", " ", "Boro Zone"),
        (2**31, "East", "Beyond", "Boro Zone"),
        (2**40, "East", "Beyond", "Boro Zone"),
    ]
]


def make_trip(
    service: Service,
    pickup: str | None,
    seconds: float | None = 600,
    **overrides: object,
) -> dict[str, object]:
    """Build a valid trip from zone 1 to zone 2 with a file date in its pickup month, then apply ``overrides``."""
    start = pickup and datetime.fromisoformat(pickup)
    record = {field.name: 1 for field in service.fields} | {
        "file_date": start.date() if start else date(2020, 1, 2),
        service.pickup: start,
        service.dropoff: (
            start + timedelta(seconds=seconds)
            if start and seconds is not None
            else None
        ),
        "store_and_fwd_flag": "N",
        "dolocationid": 2,
        "fare_amount": 10,
        "total_amount": 17,
    }
    return record | overrides


def write_parquet_file(path: Path, schema: pa.Schema, rows: Sequence[dict]) -> str:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path, write_statistics=False)
    return str(path)


def write_delivery(folder: Path, **tables: Sequence[dict]) -> str:
    """Write one Parquet file per source table. The zone lookup defaults to ``ZONES`` and other tables to empty."""
    for name, schema in SCHEMAS.items():
        write_parquet_file(
            folder / f"{name}.parquet",
            schema,
            ({"taxi_zones": ZONES} | tables).get(name, []),
        )
    return str(folder)


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate tables from low-cardinality values so that ties, boundary values and duplicates are frequent."""
    rng = random.Random(7)
    yellow_trips = generate_edge_case_trips(rng, YELLOW, 2500)
    reissued = [
        row
        for row in yellow_trips
        if row["file_date"].month == 3 and rng.random() < 0.8
    ]
    reissued = [
        row | {"total_amount": 99} if rng.random() < 0.2 else row for row in reissued
    ]
    reissued += [
        make_trip(YELLOW, "2022-01-05 10:00"),
        make_trip(YELLOW, "2019-04-01 00:00", file_date=date(2022, 1, 2)),
        make_trip(YELLOW, "2020-02-10 10:00", pulocationid=7),
    ]
    return {
        "yellow_trips": yellow_trips,
        "green_trips": [
            row
            for row in generate_edge_case_trips(rng, GREEN, 1200)
            if row["file_date"].month != 2
        ],
        "yellow_trips_reissued": reissued,
        "yellow_trips_text": [
            _stringify_row(rng, row)
            for row in generate_edge_case_trips(rng, YELLOW, 300)
        ],
        "green_trips_retyped": [
            _apply_type_drift(rng, row)
            for row in generate_edge_case_trips(rng, GREEN, 200)
        ],
        "zone_csv_lines": _make_lookup_editions(),
    }


def generate_edge_case_trips(
    rng: random.Random, service: Service, count: int
) -> list[dict]:
    """Generate trips around month ends, a leap day and both DST transitions, with bad values in every column."""
    anchors = [
        "2019-03-10 02:00",
        "2019-04-01",
        "2019-11-03 01:00",
        "2020-01-01",
        "2020-02-29",
        "2020-03-01",
    ]
    anchors += ["2020-03-08 02:30", "2020-04-26 12:00", "2021-03-28", "2021-04-01"]
    offsets = [
        -600,
        -301,
        -300,
        -1,
        -0.5,
        0,
        0.25,
        60,
        120,
        180.000001,
        300,
        600,
        1200,
        1800,
        3600,
        5400.000001,
    ]
    edge_values = {
        "vendorid": [None, 2, 2, 2, 4, 2**31],
        "passenger_count": [
            None,
            nan,
            1.9,
            -1.9,
            0.5,
            2**31 - 0.5,
            -(2**31) - 0.5,
            2.0**31,
            inf,
        ],
        "trip_distance": [None, nan, inf, 0, -3.2, 2, 2.5, 5, 10, 10.01, 100, 2817.63],
        "ratecodeid": [None, nan, 0, 2, 2.7, 3, 4, 5, 6, 99],
        "store_and_fwd_flag": [None, "Y", "y", " N", "", "é"],
        "pulocationid": [None, 2, 2, 3, 4, 5, 6, 7, 8, 99, 2**31],
        "dolocationid": [None, 1, 1, 1, 3, 4, 5, 6, 9, 0, 2**32 + 1],
        "payment_type": [None, 0, 2, 3, 4, 5, 6, 7],
        "trip_type": [None, nan, 2, 3],
        "fare_amount": [None, 0, -10, 9.5, 10.1, 12, 14, 500, 699398.54],
        "total_amount": [None, 0, -17, -17, 17.004, 17.006, -5],
    }
    rows = []
    for _ in range(count):
        anchor = datetime.fromisoformat(rng.choice(anchors))
        pickup = anchor + timedelta(
            hours=rng.choice([0, 0, 0, -24, 23]), seconds=rng.choice(offsets)
        )
        row = make_trip(
            service,
            pickup.isoformat(),
            rng.choice([600] * 12 + [599, 599.5, 1200, 200_000, 0, -5, None]),
        )
        for field in service.fields:
            if field.usual_type != "timestamp_ntz" and rng.random() < (
                0.3 if field.name in edge_values else 0.05
            ):
                row[field.name] = rng.choice(
                    edge_values.get(field.name, [None, 0, -1, 2.75])
                )
        if rng.random() < 0.04:
            float_column = rng.choice(
                [field.name for field in service.fields if field.target_type == "float"]
            )
            row |= {float_column: rng.choice([nan, nan, inf]), "pulocationid": 3}
        if rng.random() < 0.15:
            row["file_date"] = datetime.fromisoformat(rng.choice(anchors)).date()
        if rng.random() < 0.04:
            row[service.pickup] = rng.choice(
                [None, None, datetime(1969, 12, 31, 23, 45), datetime(2087, 5, 19)]
            )
        rows += [row] * rng.choice([1] * 9 + [2])
    return rows


def _stringify_row(rng: random.Random, row: dict) -> dict:
    dirty_values = [
        "",
        " ",
        "N/A",
        "1,5",
        "$7.50",
        "nan",
        "1e3",
        "2.",
        ".5",
        "٣",
        "7\n",
        "\t7",
        "x" * 5000,
    ]
    dirty_values += ["+2.50", "-0.9"]
    dirty_values += [
        "2018-02-30 10:15:00",
        "14/09/2018 10:15",
        "2018-09-14 24:00:00",
        "2018-09-14",
        "2018-09-14T10:15:00.5",
    ]
    string_row = {
        name: (
            rng.choice(dirty_values)
            if rng.random() < 0.2
            else rng.choice(["{}", "  {} "]).format(value)
        )
        for name, value in row.items()
        if value is not None
    }
    return string_row | {"file_date": row["file_date"]}


def _apply_type_drift(rng: random.Random, row: dict) -> dict:
    return row | {
        "vendorid": rng.choice([1.0, 2.7, nan, 5e9, None]),
        "store_and_fwd_flag": rng.choice([True, False, None]),
        "ratecodeid": rng.choice([1, 2, 99, None]),
        "passenger_count": rng.choice([1, 2**32 + 1, -(2**31), None]),
        "ehail_fee": rng.choice([2, 2**24 + 1, None]),
        "fare_amount": rng.choice([Decimal("7.10"), Decimal("99999999.99"), None]),
        "meter_note": rng.choice(
            [None, "", " padded ", "two\nlines", "ünï", "long " * 2000]
        ),
    }


def _make_lookup_editions() -> list[dict]:
    editions = {
        date(2019, 4, 1): [
            '"Id","B","Z","S"',
            '1,"North","Harbour","Yellow Zone"',
            "2,North,Harbour,Boro Zone",
            "3,West",
        ],
        date(2020, 1, 1): [
            "id",
            "1,North,Harbour,Yellow Zone,surplus",
            "",
            "  ",
            '3,"West","",',
            "x17,A,B,C",
            ",,,",
        ],
        date(2020, 3, 1): ["header only"],
        date(2020, 3, 8): [
            "h",
            "1,North,Harbour,Yellow Zone",
            "2,Unknown,Old,",
            "12.5,A",
            " 4,A",
            "2147483648,A",
        ],
        date(2021, 4, 1): [
            "h",
            "+1,North,Harbour,Yellow Zone",
            "2,A,B,C",
            '2, East ,"Bay, Lower",',
            "4,South ",
            "-3,é",
        ],
    }
    return [
        {"edition_date": edition_date, "line_no": line_no, "line_text": text}
        for edition_date, lines in editions.items()
        for line_no, text in enumerate(lines, start=1)
    ]
