"""Generate a small synthetic data estate covering the edge cases that the table constraints allow.

Most tables are skewed, with one key or one duplicated row making up a third of the data. Most nullable columns
contain nulls, and names, dates and numbers include boundary values for their types.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "NULL",
    "é",
    "é",
    "ÿ",
    "Ā",
    "布",
    "\U0001f9f5",
    "two\nlines",
    "x" * 5000,
]
DATABASES = ["erp_main", "big", "big", "Big", "b r"]
NAMES = [
    "t",
    "T",
    "t ",
    "1st",
    "",
    ".",
    "..",
    "a/b",
    "a\\b",
    "a]b",
    "ação",
    "line\n",
    "_ok",
    "50%",
    "orders",
]
MONEY = [
    None,
    Decimal("0.5000"),
    Decimal("-0.0001"),
    Decimal("12.0000"),
    Decimal("999999999999999.9999"),
]
DAYS = [
    None,
    *map(
        dt.date.fromisoformat,
        [
            "0001-01-01",
            "1000-01-01",
            "1500-02-28",
            "1500-03-01",
            "1582-10-04",
            "1582-10-05",
            "1582-10-14",
            "1582-10-15",
            "2024-02-29",
            "9999-12-31",
        ],
    ),
]
# Because of DST, 2025-03-09 02:30 does not exist and 2025-11-02 01:30 is ambiguous in the test session's time zone.
TIMES = [
    None,
    *map(
        dt.datetime.fromisoformat,
        [
            "1753-01-01",
            "1899-12-31 23:59:59.999999",
            "1900-01-01",
            "2025-03-09 02:30:00.000001",
            "2025-09-07 23:59:59",
            "2025-09-08",
            "2025-11-02 01:30",
            "2026-01-01 12:00",
            "2026-02-22 10:00",
            "2030-01-01",
        ],
    ),
]
RECORDED_TIMESTAMPS = [
    *map(
        dt.datetime.fromisoformat,
        [
            "2025-03-09 02:30",
            "2026-02-01 23:59:59.999999",
            "2026-02-02",
            "2026-02-15 23:59:59.999999",
            "2026-02-16",
            "2026-02-22 10:00",
            "2026-02-23",
            "2026-02-26",
            "2026-03-05",
        ],
    )
]
SNAPSHOT_DATES = [
    *map(
        dt.date.fromisoformat,
        [
            "2024-12-30",
            "2025-09-08",
            "2025-09-30",
            "2025-10-15",
            "2025-10-16",
            "2025-12-14",
            "2025-12-15",
            "2025-12-31",
            "2026-01-19",
            "2026-01-20",
            "2026-02-15",
            "2026-02-16",
            "2026-03-02",
        ],
    )
]


def write_estate(folder: Path, like: Path, seed: int = 7) -> None:
    """Write synthetic tables using the schemas in ``like``. For tables with no generator, copy the first 20 rows."""
    rng = random.Random(seed)
    generated = {
        **_generate_source_tables(rng),
        **_generate_history_tables(rng),
        **_generate_catalog_tables(rng),
        **_generate_lake_metadata_tables(rng),
    }
    for path in like.glob("*.parquet"):
        table = pq.read_table(path).slice(0, 20)
        if path.stem in generated:
            rng.shuffle(rows := generated[path.stem])
            records = [dict(zip(table.schema.names, row, strict=True)) for row in rows]
            table = pa.Table.from_pylist(records, table.schema)
        pq.write_table(table, folder / path.name)


def write_empty_estate(folder: Path, like: Path) -> None:
    for path in like.glob("*.parquet"):
        pq.write_table(pq.read_table(path).slice(0, 0), folder / path.name)


def _generate_partner_attributes(rng: random.Random) -> tuple:
    region = rng.choice([None, "S1", "S1 "])
    segment = rng.choice([None, "retail", "Retail"])
    active = rng.choice([None, True, False])
    days = rng.choice([None, 0, 30])
    return rng.choice(TEXTS), region, segment, rng.choice(MONEY), active, days


def _generate_receivable_attributes(rng: random.Random) -> tuple:
    status = rng.choice([None, "open", " OPEN ", "open\t", "PÁID", "páid", ""])
    debtor_id = rng.choice([None, 1, 1, rng.randrange(45)])
    return debtor_id, status, rng.choice(MONEY), rng.choice(MONEY), rng.choice(DAYS)


def _generate_source_tables(rng: random.Random) -> dict[str, list[tuple]]:
    stock_moves = [
        (
            rng.choice(
                [
                    -(2**63),
                    -1,
                    rng.randrange(100),
                    2**62 + rng.randrange(100),
                    2**63 - 1,
                ]
            ),
            rng.choice([None, -7, 1, rng.randrange(45), 10**12]),
            rng.choice(TEXTS),
            rng.choice([None, -32768, 1, 2]),
            rng.choice(TEXTS[:6]),
            rng.choice([None, Decimal("-0.001"), Decimal("999999999.999")]),
            rng.choice(MONEY),
            rng.choice(TIMES),
            rng.choice(RECORDED_TIMESTAMPS),
            rng.choice(TEXTS),
        )
        for _ in range(400)
    ]
    partners = [
        (
            *(
                key,
                9,
                *_generate_partner_attributes(rng),
                f"guid-{key}",
                rng.choice([None, 0.0, 0.1]),
            ),
            *(
                rng.choice(DAYS),
                rng.choice(TIMES),
                rng.choice(TEXTS),
                rng.choice([None, b"", b"\x00\xff"]),
            ),
        )
        for key in range(5, 60)
    ]
    variant_values = [
        [-(2**63), 0, 2**53 + 1],
        [Decimal("-0.30"), Decimal("0.00")],
        [True, False],
        DAYS,
        TEXTS,
    ]

    def generate_variant() -> tuple:
        return tuple(
            rng.choice(values) if rng.random() < 0.3 else None
            for values in variant_values
        )

    custom_fields = [
        (
            key,
            rng.choice([None, 1]),
            "field",
            rng.choice([None, generate_variant(), generate_variant()]),
            rng.choice(TIMES),
        )
        for key in range(200)
    ]
    return {
        "stock_moves": stock_moves + stock_moves[:1] * 200,
        "partners": partners,
        "custom_fields": custom_fields,
    }


def _generate_history_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_history(generate_attributes, dates: list[dt.date]) -> list[tuple]:
        rows = []
        for key in range(40):
            version, values = 0, generate_attributes(rng)
            for day in dates[:-1]:
                for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                    if rng.random() < 0.4:
                        version = version + 1
                        values = rng.choice([values, generate_attributes(rng)])
                    rows.append((key, day, version, *values))
        unchanged_snapshot = [
            (key, dates[-1], *rest) for key, day, *rest in rows if day == dates[-2]
        ]
        return rows + unchanged_snapshot + rows[:1] * (len(rows) // 2)

    return {
        "partner_history": generate_history(
            _generate_partner_attributes, sorted(rng.sample(SNAPSHOT_DATES[1:], 8))
        ),
        "receivable_history": generate_history(
            _generate_receivable_attributes, SNAPSHOT_DATES
        ),
    }


def _generate_catalog_tables(rng: random.Random) -> dict[str, list[tuple]]:
    schemas = ["dbo", "dbo", "DBO", "old"]
    qualified_names = {
        (rng.choice(DATABASES), rng.choice(schemas), rng.choice(NAMES))
        for _ in range(120)
    }
    qualified_names |= {
        ("erp_main", "dbo", name)
        for name in ("stock_moves", "partners", "custom_fields")
    }
    qualified_names |= {("big", "dbo", f"link_{i}") for i in range(60)}
    tables = [
        (key, *name_parts, RECORDED_TIMESTAMPS[0])
        for key, name_parts in zip(
            rng.sample(range(-50, 250), len(qualified_names)), sorted(qualified_names)
        )
    ]
    table_ids = [table[0] for table in tables]

    partition_table_ids = [
        *table_ids,
        *rng.choices([*table_ids, 999], k=200),
        *table_ids[:1] * 150,
    ]
    partitions = [
        (
            key,
            table_id,
            rng.choice([0, 1, 1, 2]),
            1,
            rng.choice([None, -3, 0, 3, 3, 1000, 10**15]),
        )
        for key, table_id in enumerate(partition_table_ids)
    ]
    column_names = [*NAMES, "YEAR", "Month", "day ", "100%s", "]]"]
    data_types = [
        "int",
        "sql_variant",
        "SQL_VARIANT",
        "decimal",
        "money",
        "hierarchyid",
        "time",
        "xml",
    ]
    columns = [
        (
            *table[1:4],
            ordinal,
            rng.choice(column_names),
            rng.choice(data_types),
            *rng.choices([None, -1, 9], k=3),
        )
        for table in tables
        for ordinal in range(1, rng.choice([1, 2, 4, 13]))
    ]

    chain_ids = [table[0] for table in tables if table[3].startswith("link_")]
    other_ids = [key for key in table_ids if key not in chain_ids]
    edges = [
        *zip(chain_ids, chain_ids[1:]),
        *zip(chain_ids[:8], chain_ids[2:]),
        *zip(other_ids[:5], [*other_ids[1:5], other_ids[0]]),
    ]
    edges += [(key, other_ids[-1]) for key in other_ids[40:]]
    edges += [
        (rng.choice([*other_ids, 999]), rng.choice([*other_ids[:45], 999]))
        for _ in range(25)
    ]
    foreign_keys = [(key, *edge, False) for key, edge in enumerate(edges + edges[:9])]
    foreign_keys.append((-1, chain_ids[-1], chain_ids[0], True))
    return {
        "sys_tables": tables,
        "sys_partitions": partitions,
        "info_columns": columns,
        "sys_foreign_keys": foreign_keys,
    }


def _generate_lake_metadata_tables(rng: random.Random) -> dict[str, list[tuple]]:
    tables = [("big", "t")] * 10 + [
        (rng.choice(DATABASES), rng.choice(NAMES)) for _ in range(20)
    ]
    messages = [
        None,
        "",
        "Permission Denied; DRIVER NOT FOUND",
        "sqlxvariant",
        "SQL_VARIANT",
        "permİssion denied",
    ]
    ingest_log = [
        (
            *(
                key,
                rng.randrange(6),
                *rng.choice(tables),
                rng.choice([*SNAPSHOT_DATES, dt.date(2026, 3, 9)]),
            ),
            rng.choice(TIMES[4:] + RECORDED_TIMESTAMPS),
            rng.choice(
                [
                    "written",
                    "written",
                    "written",
                    "failed",
                    "failed",
                    "skipped_empty",
                    "Failed",
                ]
            ),
            *(
                rng.choice([None, -1, 0, 7, 10**9]),
                rng.choice([None, 0, 4, 8, 9, 10**14]),
                rng.choice(messages),
            ),
        )
        for key in range(700)
    ]

    partition_paths = [
        f"year={day:%Y/month=%m/day=%d}" for day in SNAPSHOT_DATES
    ] * 3 + [
        "year=0000/month=01/day=01",
        "year=0001/month=01/day=01",
        "year=1582/month=10/day=10",
        "year=2025/month=02/day=29",
        "year=2025/month=9/day=08",
        "year=2025/month=13/day=00",
        "year=9999/month=12/day=31",
        "Year=2025/month=09/day=08",
        "year=٢٠٢٥/month=09/day=08",
    ]
    file_names = ["_SUCCESS", "part-0.parquet", "part-1.parquet"] * 4 + [
        "",
        "_SUCCESS\n",
        "_success",
        "_temporary",
        "_temporary/0/part-0.parquet",
        "part-.parquet",
        "part-0.parquet\n",
        "part-\n.parquet",
        "part-0/x.parquet",
        "x/_SUCCESS",
        "part-0xparquet",
    ]
    paths = {"", "bronze", "bronze/big/t/year=2025/month=09/day=08"}
    for _ in range(1500):
        layer = rng.choice(["bronze"] * 20 + ["/bronze", "silver"])
        paths.add(
            "/".join(
                [
                    layer,
                    *rng.choice(tables),
                    rng.choice(partition_paths),
                    rng.choice(file_names),
                ]
            )
        )
    files = [
        (
            path,
            rng.choice([-1, 0, 1, 2**20 - 1, 2**20]),
            rng.choice(RECORDED_TIMESTAMPS),
        )
        for path in sorted(paths)
    ]

    def generate_snapshot_columns() -> list | None:
        data_types = rng.choice(
            [
                ["int"],
                ["smallint", "int", "bigint"],
                ["float", "double"],
                ["int", "INT", None],
            ]
        )
        columns = [
            (
                rng.choice([None, "a", "A", "É", "é", data_types[0]]),
                rng.choice(data_types),
            )
            for _ in range(4)
        ]
        return rng.choice(
            [None, [], columns, columns, [None, *columns], [("a", "int")]]
        )

    schemas = [
        (*table, day, generate_snapshot_columns())
        for table in sorted(set(tables))
        for day in rng.sample(SNAPSHOT_DATES, 6)
    ]
    return {
        "ingest_log": ingest_log + ingest_log[:50] + ingest_log[:1] * 300,
        "lake_files": files,
        "snapshot_schemas": schemas,
    }
