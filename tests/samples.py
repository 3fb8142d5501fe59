"""Test data builders. All names and values, including the corrupted ones, are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lineworks.functions.states import CHANGEOVER, MAINTENANCE, NO_ORDER
from lineworks.schema import (
    ALL_TABLES,
    CHANGES,
    DASHBOARD,
    EXPORT_LINES,
    FACT,
    MACHINES,
    PRODUCTS,
    TARGETS,
    get_table_schema,
)

RUNNING = "Producing"
HEADERS = {
    "fact": "Machine,StartDateTime,EndDateTime,Duration,TotalBiscuitsMade,GoodMadeBiscuits,OEE Category,Product",
    "machine": "Machine Name,Machine Type",
    "product": "Product Name,Bsicuits Per Pallet,Biscuits_PER_PACK,Biscuits_PER_CASE,Biscuits_PER_PALLET",
    "target_speeds": "Machine,Product,TARGET_Biscuits_per_hour",
}


def record(
    machine="Oven",
    start="2024-03-01 08:00",
    minutes=60,
    total=600,
    good=540,
    state=RUNNING,
    product="Wafer",
):
    start_ts = datetime.fromisoformat(start) if isinstance(start, str) else start
    return (
        machine,
        start_ts,
        start_ts and start_ts + timedelta(minutes=minutes),
        float(minutes),
        total,
        good,
        state,
        product,
    )


def create_arrow_table(table: str, rows) -> pa.Table:
    schema = get_table_schema(table)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_table_df(spark: SparkSession, table: str, rows) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table, rows), get_table_schema(table)
    )


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write every table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            create_arrow_table(table, rows_by_table.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def write_sheet(
    export_dir: Path, sheet: str, *lines: str, name: str = "export.csv"
) -> str:
    """Write a spreadsheet-style CSV file with CRLF line endings and no trailing newline."""
    (export_dir / sheet).mkdir(parents=True, exist_ok=True)
    (export_dir / sheet / name).write_bytes(
        "\r\n".join([HEADERS[sheet], *lines]).encode()
    )
    return str(export_dir / sheet)


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate tables for a few machines with every data quality issue of a real log, at a much higher rate.

    Timestamps are coarse-grained, so intervals are often tied, adjacent or overlapping. A third of the fact
    table consists of duplicates of a single record.
    """
    rng = random.Random(seed)
    machines = [
        "Mixer ",
        "Mixer ",
        "Mixer",
        " Mixer",
        "mixer",
        "Oven ",
        "Oven\t",
        "Övn ",
        "A|B",
        "A",
        " ",
        None,
    ]
    products = [
        "Wafer",
        "Wafer",
        "Wafer ",
        "WAFER",
        'Ring, 2" \\ mini',
        "Crème",
        "Crème",
        "B|C",
        "C",
        "",
        None,
    ]
    states = [
        *[RUNNING] * 5,
        "Ramp Up",
        *[CHANGEOVER] * 3,
        MAINTENANCE,
        MAINTENANCE,
        f"{MAINTENANCE} ",
        NO_ORDER,
        "0",
    ]
    base_dates = [*[datetime(2024, 3, 15)] * 20, datetime(1969, 12, 24)]

    def generate_record() -> tuple:
        start = rng.choice(base_dates) + timedelta(minutes=30 * rng.randrange(18 * 48))
        minutes = rng.choice([30, 30, 60, 60, 90, 120, 480, 0, -30]) * rng.choice(
            [*[1] * 40, 50]
        )
        total = rng.choice(
            [0, -10, *(rng.randrange(500, 700) for _ in range(20)), 9000]
        )
        good = total - rng.choice([0, -5, *(rng.randrange(60) for _ in range(10))])
        duration = (
            rng.choice([minutes, minutes + 0.25, minutes - 1, minutes + 1.25, 0.0])
            * 1.0
        )
        values = (
            rng.choice(machines),
            start,
            start + timedelta(minutes=minutes),
            duration,
            total,
            good,
        )
        return tuple(
            None if rng.random() < 0.03 else v
            for v in (*values, rng.choice(states), rng.choice(products))
        )

    fact = [generate_record() for _ in range(1500)]
    fact += rng.choices(fact, k=80) + [(None,) * 8] * 2
    fact += [(row[0] and f" {row[0]}", *row[1:]) for row in rng.choices(fact, k=40)]
    fact += [
        record("Oven ", "2024-03-31 02:30", 20, state=MAINTENANCE),
        record("Slow", "2024-01-01 00:00", 60 * 24 * 40, state=MAINTENANCE),
        ("Untimed", None, None, None, None, None, RUNNING, "remark " * 600),
    ]
    hot_record = record("Mixer ", "2024-03-29 10:00")
    fact += [hot_record] * (len(fact) // 2)
    rng.shuffle(fact)

    changes = []
    for change_id, target_row in enumerate(
        rng.choices(list(dict.fromkeys(fact))[:60] + [hot_record], k=200)
    ):
        key = (
            target_row[0] and target_row[0] + rng.choice(["", " "]),
            *target_row[1:3],
        )
        received_at = (target_row[2] or datetime(2024, 4, 1)) + timedelta(
            days=rng.choice([-1, 0, 1, 1, 7, 8])
        )
        operation = rng.choice(["upsert", "upsert", "amend", "delete"])
        changes.append(
            (
                change_id,
                received_at,
                operation,
                *key,
                *((None,) * 5 if operation == "delete" else generate_record()[3:]),
            )
        )
    changes += [
        (1000 + i, datetime(2024, 4, 2), "upsert", *generate_record())
        for i in range(30)
    ]
    changes += [
        (
            2000,
            datetime(2024, 4, 2),
            "delete",
            *record("Slow", "2024-01-01 00:00", 60 * 24 * 40),
        )
    ]
    changes += rng.choices(changes, k=30)
    rng.shuffle(changes)

    tables = {
        FACT: fact,
        MACHINES: [
            ("Mixer ", "Mixing"),
            ("Mixer", "Dough"),
            ("Oven ", None),
            ("Oven ", None),
            ("A", "Baking"),
        ]
        + [(None, "Spare"), (None, None), ("Unused", "Spare")],
        PRODUCTS: [
            ("Wafer", 2400, 4, 24, 100),
            ("Wafer", 2400, 6, 12, 200),
            ("wafer ", 9000, 0, 9, 1),
        ]
        + [
            ("Crème", 100, 3, 10, 10),
            (" C", None, 1, 1, 1),
            (None, 1, 1, 1, 1),
            ('Ring, 2" \\ mini', 50, 7, 20, 2),
        ],
        TARGETS: [
            (
                rng.choice(machines),
                rng.choice(products),
                rng.choice([600, 660, 0, -5, None]),
            )
            for _ in range(50)
        ]
        + [("A|B", "C", 500), ("Unused", "Wafer", 100)],
    }
    metrics = [
        ("machine", machine, "planned_min", 0.0, -5)
        for machine in [*machines, "Retired"]
    ]
    metrics += [
        ("state", state, "record_count", 100.0, -2) for state in [*states, None]
    ]
    metrics += [
        ("plant", None, "cc_share", 1.0, None),
        ("plant", None, "run_min", None, 0),
        (None,) * 5,
    ]
    dashboard_rows = [(i, *metric) for i, metric in enumerate(metrics)]
    return {
        **tables,
        CHANGES: changes,
        EXPORT_LINES: _generate_export_lines(rng, tables),
        DASHBOARD: dashboard_rows,
    }


def _generate_export_lines(
    rng: random.Random, tables: dict[str, list[tuple]]
) -> list[tuple]:
    dirty_values = [
        "NA",
        "#N/A",
        " NA",
        "12,400",
        "1.5",
        " 7 ",
        "+3",
        "1e2",
        "1e999",
        "inf",
        "9" * 20,
        "3d",
        "2/30/24 1:00",
    ]
    dirty_values += [
        "3/28/24 24:00",
        "3/28/2024 1:00",
        "3/31/24   2:5",
        "1/1/69 0:00",
        "1/1/68 0:00",
        "3/28/24 1:00 ",
        '"',
    ]

    def format_cell(value) -> str:
        if rng.random() < 0.08:
            return rng.choice(dirty_values)
        if isinstance(value, datetime):
            return f"{value.month}/{value.day}/{value:%y} {value.hour}:{value:%M}"
        return "" if value is None else str(value)

    def format_line(row: tuple) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            map(format_cell, row[: rng.choice([*[8] * 20, 1, 3])])
        )
        return buffer.getvalue()

    files = {
        "fact 1+1 (50%).csv": ("fact", tables[FACT][:200]),
        "fäct=2.csv": ("fact", tables[FACT][150:400]),
        "fact_3.csv": ("fact", []),
        "004": ("fact", tables[FACT][400:405]),
        "machines.csv": ("machine", tables[MACHINES]),
        "products.csv": ("product", tables[PRODUCTS]),
        "targets.csv": ("target_speeds", tables[TARGETS]),
    }
    lines = []
    for file_name, (sheet, rows) in files.items():
        file_lines = [
            HEADERS[sheet],
            *map(format_line, rows),
            *(["", "  ", "\t", ",", HEADERS[sheet]] if rows else []),
        ]
        lines += [
            (file_name, line_number, sheet, text)
            for line_number, text in enumerate(file_lines, start=1)
        ]
    rng.shuffle(lines)
    return lines
