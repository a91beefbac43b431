"""Typing of feed text: doubles, truncated integers and calendar dates.

All parsing is regex-gated built-in expressions, so malformed text ('N/A',
'$3.49', '1,299.00', '03/01/2026 10:00', impossible dates) becomes NULL
without a Python round trip or an ANSI cast error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricedocs.schemas import FEED_COLUMNS

# A decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent; blanks around it are ignored.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# A calendar date yyyy-mm-dd, alone or followed by a blank or 'T' and a time.
DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]+[0-9]{1,2}:[0-9]{2}[0-9:.,]*[ ]*(?:Z|[+-][0-9:]+)?)?$"


def parse_double(text: Column) -> Column:
    # No match extracts '', which try_cast turns into NULL: one regex evaluation.
    return F.regexp_extract(text, NUMBER_PATTERN, 1).try_cast("double")


def parse_int(text: Column) -> Column:
    """Read as a double, truncate toward zero; NULL outside the 32-bit range."""
    return parse_double(text).try_cast("int")


def parse_date(text: Column) -> Column:
    return F.regexp_extract(text, DATE_PATTERN, 1).try_cast("date")


PARSERS = {
    "string": lambda c: c,
    "double": parse_double,
    "int": parse_int,
    "date": parse_date,
}


# The same parsers as SQL text, in two steps: the text each cast reads, and the cast itself.
# Extracting once and casting in a second projection keeps every regex evaluated once per field,
# and a field costs one call to the JVM, which counts where a stream plans a query for every file.
EXTRACTORS = {
    "string": lambda name: name,
    "double": lambda name: f"regexp_extract({name}, r'{NUMBER_PATTERN}', 1)",
    "int": lambda name: f"regexp_extract({name}, r'{NUMBER_PATTERN}', 1)",
    "date": lambda name: f"regexp_extract({name}, r'{DATE_PATTERN}', 1)",
}
CASTS = {
    "string": lambda name: name,
    "double": lambda name: f"try_cast({name} AS double)",
    "int": lambda name: f"try_cast(try_cast({name} AS double) AS int)",
    "date": lambda name: f"try_cast({name} AS date)",
}


def type_feed_records(records, keep=("file_name", "record_no"), columns=FEED_COLUMNS):
    """Typed staging rows from lower-case text records, one regex pass per field."""
    extracted = records.selectExpr(
        *keep, *[f"{EXTRACTORS[kind](name.lower())} AS {name}" for name, kind in columns])
    return extracted.selectExpr(*keep, *[f"{CASTS[kind](name)} AS {name}" for name, kind in columns])
