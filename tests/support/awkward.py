"""Generate small random dumps in which nearly every row covers an edge case.

All values are synthetic test data, including the corrupted ones.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stallbook.config import LISTED_STATUSES, NET_LINE_STATUSES
from stallbook.sources.tables import REPORT_EXTRACTS, TABLE_COLUMNS

EDGE_CASE_DATES = [
    None,
    "",
    "16/08/2017",
    "2018-1-05",
    "2018-13-01",
    "2018-00-10",
    " 2018-01-05",
    "0999-01-01",
    "2018-01",
    "2018-011",
    "2018-01-32",
    "2017-02-29",
    "2017-12-5",
    "2016-02-29",
    "1970-01-01",
    "2018-01-31T23:30:00-02:00",
    "2017-12-31 23:59:59",
    "2018-02-05",
    "2031-05-01",
    "２０１８-01-05",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "12,50",
    "12.50 €",
    "1e3",
    ".5",
    "5.",
    "NaN",
    "1234567890123",
    "7\n",
    "\t7",
    " 7.5 ",
    "+3",
    "-0.005",
    "0.005",
    "0.004",
    "-0",
    "0",
    "-40.50",
    "999999999999.995",
    "007.10",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "None",
    "na",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "crlf\r\nend",
    "ends\n",
    '"',
    '\n"',
    ",\n,",
    "a\n\nb,c\nd",
    "Zoé",
    "🛋️",
    "￠",
    "#note",
]
RATES = [
    None,
    "0.15",
    "0.175",
    " 0.2 ",
    "1",
    "1.00",
    "1.01",
    "0",
    "-0",
    "-0.1",
    "+0.5",
    "15%",
]
MONTHS = [
    "2016-12",
    "2017-01",
    "2017-06",
    "2017-08",
    "2017-09",
    "2017-10",
    "2017-11",
    "2018-02",
]
MALFORMED_RECORDS = [
    'a,"open',
    'a,b"c',
    '"a"b,c',
    'x,y"',
    '"',
    "",
    "   ",
    ",",
    "a",
    ",,,,,,,,,,,,",
]

MANAGERS = [
    ("a1", "Ada"),
    ("a2", "Zoé"),
    ("a3", "Ben"),
    ("a4", "Ada"),
    ("a5", "Zoe"),
    ("a6", "Ben "),
    ("a7", "Ada"),
    ("a7", "Ben"),
    ("a8", "Zoé"),
    ("a8", "Zoé"),
    ("a9", None),
    (None, "Ben"),
    (None, None),
    ("NA", 'Łucja, "L"\n🙂'),
    ("a1", "Other"),
    ("#\r", " a\r\n\x85\\"),
    ("shopless", "ADA"),
]


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all current and prior input tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in [*TABLE_COLUMNS, "prior_order_lines", "prior_products", "prior_shops"]:
        columns = TABLE_COLUMNS[name.removeprefix("prior_")]
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        schema = pa.schema([(column, pa.string()) for column in columns])
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_dump(
    folder: Path, seed: int, bare_line_breaks: bool = False
) -> str:
    """Write a dump with null, duplicate and colliding keys and a range of malformed values."""
    generator = _RowGenerator(seed)
    current = {
        "order_lines": generator.many(generator.order_line, 900),
        "products": generator.many(generator.product, 400),
        "shops": generator.many(generator.shop, 90),
    }
    row_factories = {
        "order_lines": generator.order_line,
        "products": generator.product,
        "shops": generator.shop,
    }
    prior = {
        f"prior_{name}": generator.earlier(rows, row_factories[name])
        for name, rows in current.items()
    }
    records = generator.extract_records(current)
    if bare_line_breaks:
        records += [(name, header, "a\nb\r\nc\r") for name, header, _ in records[::10]]
        records += [("message.txt", None, "two\nlines")]
    return write_tables(
        folder, managers=MANAGERS, extract_records=records, **current, **prior
    )


class _RowGenerator(random.Random):
    def key(self, prefix: str, cardinality: int) -> str | None:
        if self.random() < 0.12:
            return self.choice([None, None, "", f"{prefix}1 ", f"{prefix.upper()}1"])
        return f"{prefix}{0 if self.random() < 0.2 else self.randrange(cardinality)}"

    def date(self) -> str | None:
        if self.random() < 0.15:
            return self.choice(EDGE_CASE_DATES)
        month = self.choice(MONTHS if self.random() < 0.5 else ["2017-12", "2018-01"])
        return f"{month}-{self.randint(1, 28):02d}{self.choice(['', ' 10:00:00', 'T09:00:00Z'])}"

    def amount(self) -> str | None:
        return (
            self.choice(EDGE_CASE_AMOUNTS)
            if self.random() < 0.3
            else f"{self.randrange(40) * 2.5}"
        )

    def order_line(self) -> tuple:
        order_status = (
            "paid" if self.random() < 0.85 else self.choice([None, "Paid", "unpaid"])
        )
        line_status = self.choice([*NET_LINE_STATUSES, "CANCELLED", "new", None])
        keys = self.key("k", 150), self.key("u", 130)
        return (
            self.key("0", 400),
            self.date(),
            order_status,
            line_status,
            *keys,
            self.amount(),
        )

    def product(self) -> tuple:
        status = self.choice(
            [*LISTED_STATUSES, "published", "draft", "Published", None]
        )
        uploader = self.choice([None, None, None, "a1", f"u{self.randrange(900)}"])
        leading_fields = (
            f"p{self.randrange(600)}",
            self.key("k", 250),
            self.date(),
            status,
            uploader,
        )
        return (
            *leading_fields,
            self.key("s", 200),
            self.choice(EDGE_CASE_TEXTS),
            self.amount(),
        )

    def shop(self) -> tuple:
        type_fields = self.choice(["pro", "private", None]), self.choice(
            ["dealer", "maker", None]
        )
        attributes = (
            self.choice(EDGE_CASE_TEXTS),
            *type_fields,
            self.choice(RATES),
            self.choice(EDGE_CASE_TEXTS),
        )
        am_id = self.choice([None, *(f"a{digit}" for digit in "11222334567890")])
        return f"s{self.randrange(200)}", *attributes, self.key("u", 100), am_id

    def many(self, row_factory, count: int) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        return rows + self.sample(rows, count // 20)

    def earlier(self, rows: list[tuple], row_factory) -> list[tuple]:
        def mutate_row(row: tuple) -> tuple:
            index = self.randrange(1, len(row))
            return *row[:index], row_factory()[index], *row[index + 1 :]

        sampled_rows = [
            mutate_row(row) if self.random() < 0.3 else row
            for row in rows
            if self.random() < 0.9
        ]
        return sampled_rows + [row_factory() for _ in range(len(rows) // 10)]

    def field(self, value: str | None) -> str:
        if value is None:
            return self.choice(["", '""', "NA", '"null"', "#N/A N/A"])
        needs_quotes = any(char in value for char in ',"\r\n') or self.random() < 0.1
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    def extract_records(self, tables: dict[str, list[tuple]]) -> list[tuple]:
        records = []
        for extract in REPORT_EXTRACTS:
            columns = list(extract.columns)
            headers = [
                columns,
                columns,
                columns[::-1],
                [columns[1].upper(), *columns],
                columns[1:],
            ]
            for row in tables[extract.table]:
                header, values = self.choice(headers), dict(
                    zip(columns, row, strict=True)
                )
                fields = [self.field(values.get(name, "extra")) for name in header]
                record = ",".join(fields[: self.choice([None] * 20 + [3])])
                records.append((extract.name, ",".join(header), record))
            records += [
                (extract.name, ",".join(columns), record)
                for record in MALFORMED_RECORDS
            ]
            records += [
                (extract.name, None, "no,header"),
                (extract.name, "only,blank", " "),
            ]
        records += [
            ("message.txt", None, text) for text in [' a,"b ', "", "  ", "NA", "é"]
        ]
        records += [
            (
                "message.csv",
                "_id,createdAt,to,body",
                f"m1,2018-01-01,u1,{self.field(text)}",
            )
            for text in EDGE_CASE_TEXTS
        ]
        records += [("users.csv", None, "a,b"), ("addresses.csv", "a,b", "")]
        records += [
            ("Order.csv", "a", "b"),
            ("users.csv", "", "a"),
            ("users.csv", '"a,b"', "c,d"),
        ]
        self.shuffle(records)
        return records
