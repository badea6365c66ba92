"""Edge-case input tables for tests. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.tables import (
    SALES_CORRECTIONS,
    SALES_CSV_FILES,
    SALES_FEED,
    SALES_RECORDS,
)

TABLES = (SALES_RECORDS, SALES_CSV_FILES, SALES_FEED, SALES_CORRECTIONS)

HEADER = (
    "YEAR,MONTH,SUPPLIER,ITEM CODE,ITEM DESCRIPTION,ITEM TYPE,"
    "RETAIL SALES,RETAIL TRANSFERS,WAREHOUSE SALES"
)

SUPPLIERS = [
    *(
        None,
        "",
        " ",
        "...",
        "ACME CO",
        "Acme Co",
        "ACME CO.",
        "ACME  CO ",
        "ACM CO",
        "ACNE CO",
    ),
    *("A", "B", "AB", "BA", "CAFÉ", "CAFE\u0301", "ＡＢ", "\U00020000B", 'Q"T, \\ INC'),
    *(f"FIRM {number * 111}" for number in range(1, 9)),
]
CODES = [
    None,
    "",
    "0000000",
    "004711",
    "4711",
    "10",
    "9",
    *(f"K{number}" for number in range(20)),
]
DESCRIPTIONS = [
    None,
    "",
    "COLA 1L",
    "cola 1l",
    ' SALT, "LIME" \\',
    "#5 柚子",
    "LONG " * 900,
]
TYPES = [None, "", "SODA", "soda", "TEA", "CRATES"]
PERIODS = [
    *(
        (year, month)
        for year in (2019, 2020, 2021, 2024)
        for month in range(1, 13)
        if month != 4
    ),
    *(
        (1900, 1),
        (2021, 13),
        (2020, 0),
        (-1, 12),
        (0, 1),
        (2**31 - 1, 12),
        (-(2**31), 1),
    ),
    *((None, 3), (2020, None)),
]
AMOUNTS = [
    None,
    float("nan"),
    float("inf"),
    1e12,
    -0.0,
    0.0,
    0.005,
    -0.005,
    1.005,
    0.000001,
    5.0,
]


def generate_tables():
    """Generate deterministic rows for each input table."""
    rng = random.Random(7)
    records = _generate_records(rng)
    return {
        "sales_records": records,
        "sales_csv_files": _generate_deliveries(),
        "sales_feed": _postings(rng),
        "sales_corrections": _generate_corrections(rng, records),
    }


def write_data_dir(data_dir, rows_by_table):
    """Write each input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for table in TABLES:
        schema = to_arrow_schema(table.schema)
        rows = [
            dict(zip(schema.names, row)) for row in rows_by_table.get(table.name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table.path(data_dir), row_group_size=500
        )
    return str(data_dir)


def _random_amount(rng):
    if rng.random() < 0.4:
        return rng.choice(AMOUNTS)
    return round(rng.paretovariate(1.0) - 2, rng.choice([0, 2, 6]))


def _random_record(rng, periods=PERIODS):
    text_fields = (
        rng.choice(values) for values in (SUPPLIERS, CODES, DESCRIPTIONS, TYPES)
    )
    return (
        *rng.choice(periods),
        *text_fields,
        *(_random_amount(rng) for _ in range(3)),
    )


def _generate_records(rng):
    records = [_random_record(rng) for _ in range(1200)]
    records += [
        (2021, 6, "ACME CO", "0000000", "OPEN ITEM", "SODA", 9e5, 1.0, 0.5)
    ] * 700
    records += [
        (2022, 5, name, "ZERO", "NONE", "SUPPLIES", 0.0, 3.0, None)
        for name in SUPPLIERS
    ]
    records += [(2023, 1, "A", "BACK", "CRATE", "CRATES", -4.0, -1.0, 4.0)]
    records += [(2019, 1, "CHAIN 0", "H0", None, "TEA", 3.0, 0.0, 0.0)]
    records += [(None,) * 9] * 3
    # Build chains of items transferred between suppliers and of renamed item codes.
    for step in range(40):
        for link in (step, step + 1):
            records.append(
                (2019, 4, f"CHAIN {step * 17 % 40}", f"H{link}", None, "TEA", 1.0, 0, 0)
            )
            records.append(
                (2020, 4, "RENAMER", f"R{step * 23 % 40}", f"V{link}", "TEA", 2.0, 0, 0)
            )
    rng.shuffle(records)
    return records


def _postings(rng):
    start = datetime(2024, 12, 29)
    delays_us = [
        0,
        48 * 3600 * 10**6,
        48 * 3600 * 10**6 + 1,
        -(10**6),
        20 * 86400 * 10**6,
    ]
    postings = []
    for record_id in range(400):
        posted_at = start + timedelta(hours=rng.randrange(0, 120, 12))
        received_at = posted_at + timedelta(microseconds=rng.choice(delays_us))
        sale = _random_record(rng, PERIODS[-12:] + [(2025, 1), (2025, 2)])
        postings.append(
            (record_id, None if record_id % 9 == 0 else posted_at, received_at, *sale)
        )
    large_sale = (2025, 1, "ACME CO", "0000000", "OPEN ITEM", "SODA", 9e6, 0.0, 1.0)
    postings += [(1000, start, start, *large_sale)] * 200 + [
        (1001, start, start, *large_sale)
    ]
    postings += rng.sample(postings, 60)
    rng.shuffle(postings)
    return postings


def _generate_corrections(rng, records):
    operations = [
        "upsert",
        "upsert",
        " Upsert ",
        "delete",
        "DELETE",
        "hold",
        "\tdelete",
        None,
    ]
    keys = [record[:4] for record in rng.sample(records, 60)] + [(2030, 1, None, "NEW")]
    corrections = []
    for correction_id in rng.sample(range(1000), 200):
        issued_at = datetime(2025, 1, 1) + timedelta(minutes=rng.randrange(4))
        sale = (*rng.choice(keys), *_random_record(rng)[4:])
        corrections.append((correction_id, issued_at, rng.choice(operations), *sale))
    # This delete leaves an entire period empty.
    corrections.append(
        (5000, datetime(2025, 2, 1), "delete", 2023, 1, "A", "BACK", *[None] * 5)
    )
    return corrections + rng.sample(corrections, 30)


def _generate_deliveries():
    numbers = [
        "03",
        "+4",
        "-0",
        "n/a",
        "NaN",
        "(12.00)",
        '"1,204.50"',
        "1e3",
        ".5",
        "5.",
        "1e12",
    ]
    numbers += [
        "2147483648",
        '" 7"',
        "Infinity",
        "1.5E-2",
        "0x1F",
        "1d",
        "٣",
        '""',
        "7 7",
    ]
    line = "2020,1,ACME,007,COLA,SODA,1.50,2,3"
    extra_columns = ",".join(f"EXTRA {number}" for number in range(30))
    escaped_text = '12\\" \\\\ \\"X\\"\\\\'
    bulk_lines = "".join(
        f"\n2022,{n % 3},S,{n % 50},D,T,{n},0,0.005" for n in range(4500)
    )
    csv_files = [
        ("plain", f"{HEADER}\n{line}\n{line}\n"),
        ("plain", f"{HEADER}\n{line}"),
        ("plain", "YEAR,MONTH\n2020,1\n"),
        ("withdrawn", f"{HEADER}\n{line}\n"),
        ("empty", ""),
        ("withdrawn", HEADER),
        ("blank", "\ufeff \r\n\t\n"),
        (
            "marked",
            f"\ufeff\r\n  \r\n{HEADER.lower()}\r\n\r\n  {line.replace(',', ' , ')} \r\n",
        ),
        ("twice", f"{HEADER},item_code\n{line},8\n"),
        ("unnamed", f"{HEADER},\n{line},x\n"),
        ("unnamed twice", f'{HEADER}, ,""\n{line}\n'),
        ("spaced", HEADER.replace("ITEM CODE", "ITEM  CODE")),
        (
            "ragged",
            f"{HEADER}\n2020\n2020,2,,5\n{line},surplus,more\n,,,,,,,,\n{HEADER}\n#{line}",
        ),
        (
            "quoted",
            f'" year "{HEADER[4:]}\n2020,3, " A, B " ,"1","{escaped_text}","",1,2,3',
        ),
        ("slashed", f'{HEADER}\n2020,3,A\\B,2,"C\\D", TÉA,1,2,3\n'),
        (
            "wide",
            f"{extra_columns},{HEADER}\n" + '"x,\\"",' * 30 + f"{line}\n" + "1," * 31,
        ),
        (
            "long",
            f'{HEADER}\n2020,4,A,3,"{"word, " * 9000}",T,1,2,3\n{line}{"," * 30000}\n',
        ),
        (
            "numbers",
            HEADER + "".join(f"\n2021,{n},A,{n},D,T,{n},1,{n}" for n in numbers),
        ),
        ("amounts", HEADER + "".join(f"\n2021,5,A,4,D,T,{n},1,{n}" for n in numbers)),
        (
            "typed",
            f"BATCH NO,HUGE,POSTED ON,DUE ON,{HEADER}\n"
            f"3000000000,99999999999999999999,2024-02-29,2023-02-29,2020,1,,1,D,T,NaN,1e999,\n"
            f"7,1,,2023-01-01,{line}\n",
        ),
        ("bulk", HEADER + bulk_lines),
    ]
    start = datetime(2024, 1, 1)
    return [
        (100 - index, f"{name}.csv", start + timedelta(days=index // 2 * 20), content)
        for index, (name, content) in enumerate(csv_files)
    ]
