"""Parsing and validation for the CSV dialect of the extracts.

A field either contains no commas, quotes or line breaks, or is fully enclosed in double quotes with
inner quotes doubled. Anything else is malformed. Spark's CSV parser silently repairs such records,
which would shift values into the wrong columns, so they are detected here instead. The patterns use
possessive quantifiers, so they run in linear time and constant stack space for any field length.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Tokens that exporters and spreadsheets use for missing values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^,"\r\n]*+)'
_UP_TO_OPEN_QUOTE = f'(?:{_FIELD},)*+"{_QUOTED_TEXT}'


def parse_header(line: str) -> list[str]:
    """Parse column names from a header, falling back to a comma split if quoting is malformed."""
    fields = re.findall(r'("(?:[^"]|"")*"|[^,"\r\n]*),', f"{line},")
    if ",".join(fields) != line:
        return line.split(",")
    return [
        name[1:-1].replace('""', '"') if name.startswith('"') else name
        for name in fields
    ]


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return ltrim(text) == ""


def count_fields(record: Column) -> Column:
    """Count the fields in a record, returning null if its quoting is malformed."""
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    is_well_formed = record.rlike(rf"^{_FIELD}(?:,{_FIELD})*+\z")
    outside_quotes = regexp_replace(record, f'"{_QUOTED_TEXT}"', "")
    return (
        when(is_plain, _count_commas(record)).when(
            is_well_formed, _count_commas(outside_quotes)
        )
        + 1
    )


def split_fields(record: Column) -> Column:
    """Split a well-formed record into fields, preserving their quotes."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape its inner quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def null_if_missing(value: Column) -> Column:
    """Replace any value in ``NULL_TOKENS`` with null."""
    return when(~value.isin(*NULL_TOKENS), value)


def opens_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted field, assuming it starts a record."""
    return line.contains('"') & line.rlike(rf"^{_UP_TO_OPEN_QUOTE}\z")


def stays_in_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted field, assuming it starts inside one."""
    return ~line.contains('"') | line.rlike(
        rf'^{_QUOTED_TEXT}(?:",{_UP_TO_OPEN_QUOTE})?+\z'
    )


def ends_multiline_record(line: Column) -> Column:
    """Check whether a line completes the record, assuming it starts inside a quoted field."""
    return line.contains('"') & line.rlike(rf'^{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z')


def _count_commas(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(",")))
