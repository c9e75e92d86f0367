"""Display formatting for the report: decimal commas, and ``0`` for null values."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, translate

from stallbook.functions.amounts import MONEY

NULL_FILL_VALUE = "0"


def fill_missing_text(text: Column | str) -> Column:
    """Replace null text with ``NULL_FILL_VALUE``."""
    return coalesce(text, lit(NULL_FILL_VALUE))


def format_integer_text(number: str) -> Column:
    """Format an integer as an unpadded string."""
    return fill_missing_text(col(number).cast("string"))


def format_decimal_comma(amount: str) -> Column:
    """Format an amount with a decimal comma, dropping one trailing zero: ``45,25``, ``170,0``."""
    amount_text = col(amount).cast(MONEY).cast("string")
    return fill_missing_text(translate(regexp_replace(amount_text, "0$", ""), ".", ","))


def to_column_name(name: str) -> str:
    """Normalize a person's name to a lowercase, unaccented column name: ``Zoé`` to ``zoe``."""
    base_chars = (
        c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c)
    )
    return re.sub(r"\W+", "_", "".join(base_chars).lower())
