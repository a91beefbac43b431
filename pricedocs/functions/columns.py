"""Small column expressions: version flags, key concatenation and defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENT_FLAG = "dw_current_version_ind"
DELETE_FLAG = "dw_logical_delete_ind"

# Type of address coordinates, kept exact through the documents.
COORDINATE_TYPE = "decimal(38,9)"


def is_live(current: str = CURRENT_FLAG, deleted: str = DELETE_FLAG) -> Column:
    """True for a current, not logically deleted version; NULL flags are not live.

    Written as two equalities so that both reach the Parquet scan as pushed filters.
    """
    return (F.col(current) == F.lit(True)) & (F.col(deleted) == F.lit(False))


def concat_strict(*parts: Column, sep: str = "-") -> Column:
    """Parts joined by ``sep``; NULL when any part is NULL."""
    pieces = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(part)
    return F.concat(*pieces)


def concat_lenient(*parts: Column, sep: str = "-") -> Column:
    """Non-NULL parts joined by ``sep``; never NULL ('' when all parts are NULL)."""
    return F.concat_ws(sep, *[p.cast("string") for p in parts])


def default_string(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def default_decimal(c: Column, data_type: str = COORDINATE_TYPE) -> Column:
    return F.coalesce(c, F.lit(0).cast(data_type))


def load_timestamp(as_of: dt.datetime | None) -> Column:
    """The load time stamped on documents: ``as_of`` for repeatable runs, else now."""
    if as_of is None:
        return F.current_timestamp()
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")
