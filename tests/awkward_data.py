"""Small edge-case input tables with nulls, duplicates, malformed strings and skewed keys.

All values are synthetic, and many are intentionally corrupted.
"""

import datetime as dt
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tablecraft.sources import inputs
from tablecraft.sources.tables import Source

NAN = float("nan")
COUNTS = [
    None,
    "",
    "n/a",
    "1,012",
    "12.",
    ".5",
    "1e3",
    "7\n",
    "9" * 20,
    " 12 ",
    "12.75",
    "-3.9",
    "+4",
    "0",
    "99",
]
MEASURES = [None, NAN, 0.0, -2.0, 0.5, 100.0, 250.0, 1000.5]
LOCATIONS = [
    None,
    "Asia",
    "Europe",
    "High income",
    "United States",
    "united states",
    "Free States ",
    "Ö",
    "🌍",
    "ｚ",
]
DAYS = [dt.date(2021, 3, day) for day in (1, 2, 3, 5, 8, 14, 15)]
PRODUCTS = [
    None,
    "",
    "Cable",
    "cable",
    "Cable ",
    "Kettle, Steel",
    '23" Display',
    "Café",
    "Lamp",
    "Plug",
]
PRICES = [None, "", "$9.99", "1,299.00", "NaN", "0", "2.5", " 4.25 ", "-1", "700"]
ORDER_DATES = [
    *[
        None,
        "Order Date",
        "or",
        "02/30/19 10:00",
        "01/13/19 24:00",
        "1/3/19 10:00",
        "03/07/19 18:05 ",
    ],
    *[
        "03/10/19 02:30",
        "11/03/19 01:30",
        "01/01/20 00:10",
        "01/31/19 23:59",
        "02/29/20 12:00",
        "07/04/99 09:15",
    ],
]
PURCHASE_ADDRESSES = [
    *[
        None,
        "",
        "no commas",
        "1 Oak Rd, Avon",
        "1 Oak Rd, , OH 1",
        "1 Oak Rd, Avon,  ",
        "2 Elm St,Avon,OH",
    ],
    *[
        "3 Elm St, Avon, ME 04101",
        "4 Elm St,  Port Ö ,  OH  44011, rear door, " + "x" * 2000,
    ],
]
ADDRESSES = [
    *[
        None,
        None,
        "",
        " ",
        "7 OAK RD, AVON",
        "7  oak rd ,avon",
        "7 OAK RD, AVO",
        "9 ÉLM ST., BÉA",
        "9 ELM ST., BEA",
    ],
    *["NO COMMA", "C/O X, 1 FIR LN, AVON, OH", "1 FIR LN,", "2 ASH CT, ZED"],
]
FILM_TEXTS = [
    None,
    "",
    "NA",
    "A",
    "a",
    " a ",
    "10",
    "9",
    'say "hi", \\n',
    "two\r\nlines",
    "🎬",
    "ｚ",
]
RELEASES = [
    None,
    "",
    "TBA",
    "1999 (Peru)",
    "May 1999 (X)",
    "May  4, 1999 (X)",
    "May 4, 2015 (New X)",
    "12345 2001",
]
CSV_HEADERS = [
    "Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address",
    '\ufeff"Order ID","Product","Quantity Ordered","Price Each","Order Date"',
    "Product,Order ID,Price Each,NA,Order Date,Purchase Address,Product",
]


def write_rows(data_dir: Path, source: Source, rows: Sequence[tuple]) -> str:
    """Write rows to the source's Parquet file in the data directory and return its path."""
    records = [dict(zip(source.schema.names, row, strict=True)) for row in rows]
    path = source.path_in(str(data_dir))
    table = pa.Table.from_pylist(records, to_arrow_schema(source.schema))
    pq.write_table(table, path)
    return path


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    pick = rng.choice

    def pick_skewed(hot_value, other_values):
        """Return the hot value with probability 1/3, otherwise a random choice from the others."""
        return hot_value if rng.random() < 1 / 3 else pick(other_values)

    def make_report(location, day):
        measures = [pick(MEASURES) for _ in range(3)]
        return (
            location,
            day,
            pick([None, "Asia", "Europe"]),
            *measures,
            pick(COUNTS),
            pick(COUNTS),
        )

    def make_key():
        return pick_skewed("Hotland", LOCATIONS), pick([None, *DAYS])

    def make_order_fields():
        if rng.random() < 0.03:
            return (None,) * 6
        order_id = pick_skewed("big", [None, "", *map(str, range(250))])
        return (
            order_id,
            pick(PRODUCTS),
            pick(COUNTS),
            pick(PRICES),
            pick(ORDER_DATES),
            pick(PURCHASE_ADDRESSES),
        )

    def make_csv_line():
        fields = [
            pick(["", "NA", "NULL"]) if field is None else field.strip("\n")
            for field in make_order_fields()
        ]
        quoted = ['"' + field.replace('"', '""') + '"' for field in fields]
        line = ",".join(quoted if rng.random() < 0.7 else fields)
        return pick(
            [line] * 8 + ["", ",,", line[:-1], f"{line},x,y", line.split(",")[0]]
        )

    def make_film():
        texts = [pick_skewed("same", FILM_TEXTS) for _ in range(8)]
        amounts = [
            None,
            NAN,
            float("inf"),
            1e19,
            0.0,
            7.9,
            *(1e6 * step for step in range(1, 20)),
        ]
        numbers = pick(MEASURES), pick(amounts), pick(amounts), pick(amounts)
        year = pick([None, 1999, 2001])
        return (
            *texts[:3],
            year,
            pick(RELEASES),
            *numbers[:2],
            *texts[3:7],
            *numbers[2:],
            texts[7],
            90.1,
        )

    def make_sale():
        sale_timestamp = pick(
            [
                None,
                *(dt.datetime(2015, 3, 8, hour, 30) for hour in (0, 2)),
                dt.datetime(2016, 12, 31, 23),
            ]
        )
        parcel_id = pick_skewed("P0", [None, "", *(f"P{i}" for i in range(1, 150))])
        address = (
            pick(ADDRESSES)
            if parcel_id in ("P0", "P1", None)
            else pick([None, f"{pick(range(200))} WAY, AVON"])
        )
        price = pick([None, NAN, 0.0, -0.0, 1500.0])
        flag = pick([None, "Y", "N", "Yes", "No", "y", "Unknown"])
        return (
            parcel_id,
            address,
            sale_timestamp,
            price,
            pick([None, "D1", "D1"]),
            flag,
            pick(ADDRESSES),
        )

    def make_clinic_record(period):
        clinic = pick_skewed("clinic 1", [None, "Clinic 1", "clinic 2", "clinic 3"])
        return (
            period,
            pick([None, 0, 20, 50, 80, 100, 200]),
            pick([None, 0, 1, 2, 5, 9, 30]),
            clinic,
        )

    issued_at = dt.datetime(2021, 4, 1)
    revisions = [
        (i, issued_at, *make_report(pick_skewed("Hotland", LOCATIONS[1:]), pick(DAYS)))
        for i in range(40)
    ]
    films = [make_film() for _ in range(150)]
    months = [None, *(dt.date(1847, month, 1) for month in range(1, 13))]
    files = [f"shop {i}.csv" for i in range(len(CSV_HEADERS))]
    csv_lines = [*zip(files, CSV_HEADERS, strict=True), ("bare.csv", "Order ID,Note")]
    csv_lines += [(pick(files), make_csv_line()) for _ in range(300)]

    tables = {
        inputs.DEATHS: [make_report(*make_key()) for _ in range(250)],
        inputs.VACCINATIONS: [
            (
                *make_key(),
                *(pick(COUNTS) for _ in range(4)),
                *(pick(MEASURES) for _ in range(3)),
            )
            for _ in range(250)
        ],
        inputs.REVISIONS: rng.choices(revisions, k=60),
        inputs.ORDER_LINES: [
            (3 * i - 500, pick(files), *make_order_fields()) for i in range(1100)
        ],
        inputs.ORDER_CSV_LINES: [(i, *line) for i, line in enumerate(csv_lines)],
        inputs.HOUSING_SALES: [(i - 5, *make_sale()) for i in range(600)],
        inputs.FILMS: [pick_skewed(films[0], films) for _ in range(300)],
        inputs.CLINIC_MONTHS: [make_clinic_record(pick(months)) for _ in range(300)],
        inputs.CLINIC_YEARS: [
            make_clinic_record(pick([None, *range(1837, 1847)])) for _ in range(60)
        ],
    }
    for source, rows in tables.items():
        write_rows(data_dir, source, rng.sample(rows, len(rows)))
