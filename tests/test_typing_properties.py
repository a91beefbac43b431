"""Typing of feed text against a plain-Python statement of the rules, on generated strings."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricedocs.functions.typing import type_feed_records
from pricedocs.schemas import FEED_TEXT

NUMBER = re.compile(r"[ \t]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*")
DATE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]+[0-9]{1,2}:[0-9]{2}[0-9:.,]*[ ]*(?:Z|[+-][0-9:]+)?)?")


def expected_double(text):
    m = NUMBER.fullmatch(text) if text is not None else None
    return float(m.group(1)) if m else None


def expected_int(text):
    value = expected_double(text)
    if value is None or math.isinf(value):
        return None
    truncated = math.trunc(value)
    return truncated if -2**31 <= truncated < 2**31 else None


def expected_date(text):
    m = DATE.fullmatch(text) if text is not None else None
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


NUMERIC_TEXT = st.text(alphabet="0123456789+-.eE $,NA\t", max_size=8)
DATE_TEXT = st.one_of(
    st.dates(min_value=dt.date(1900, 1, 1)).map(lambda d: d.isoformat() + " 10:00:00"),
    st.tuples(st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32))
    .map(lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}T08:00"),
    st.text(alphabet="0123456789-/ T:", max_size=12))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(NUMERIC_TEXT, DATE_TEXT), min_size=1, max_size=40))
def test_typing_matches_plain_rules(spark, values):
    # Made-up field texts: numbers with noise characters, and dates valid or not.
    rows = []
    for i, (number, day) in enumerate(values):
        row = {f.name: None for f in FEED_TEXT.fields}
        row.update(file_name="f", record_no=i, new_price=number, calculated_price=number,
                   export_time_stamp=day)
        rows.append(tuple(row[f.name] for f in FEED_TEXT.fields))
    typed = {r.record_no: r for r in type_feed_records(spark.createDataFrame(rows, FEED_TEXT)).collect()}
    for i, (number, day) in enumerate(values):
        got = typed[i]
        want = expected_double(number)
        assert (got.NEW_PRICE is None and want is None) or got.NEW_PRICE == want, (number, got.NEW_PRICE)
        assert got.CALCULATED_PRICE == expected_int(number), (number, got.CALCULATED_PRICE)
        assert got.EXPORT_TIME_STAMP == expected_date(day), (day, got.EXPORT_TIME_STAMP)
