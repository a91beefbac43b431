"""Rewriting a document collection: one commit, failures, later batches, JSON Lines."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import json

import pytest
from pyspark.sql import functions as F

from pricedocs.operators import audit
from pricedocs.schemas import AUDIT_DOCUMENT

DAY = dt.date(2026, 3, 1)


def _event(price, day=1, comment=None):
    return (price, None, None, None, dt.date(2026, 2, day), "OPEN", comment)


def _documents(spark, rows):
    """Made-up documents of (price area, current price, events)."""
    return spark.createDataFrame(
        [((area, "G", DAY), price, None, None, None, None, None, None, None, events,
          dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)) for area, price, events in rows], AUDIT_DOCUMENT)


def test_event_history_counts_first_appearances(spark):
    documents = _documents(spark, [("A", 1.0, [_event(1.0), _event(2.0)])] * 2 + [("B", 1.0, [])]) \
        .withColumn("batch_id", F.lit(10)).unionByName(
            _documents(spark, [("A", 1.0, [_event(2.0), _event(2.0), _event(3.0)])]).withColumn("batch_id", F.lit(20)))
    found = {r.priceAreaId: (r.batches, r.total_events, [tuple(run) for run in r.runs])
             for r in audit.audit_event_history(documents).collect()}
    assert found == {"A": (2, 3, [(10, 2, 2, 2), (20, 1, 2, 1)]), "B": (1, 0, [(10, 1, 0, 0)])}
