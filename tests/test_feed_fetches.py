"""Fetches that say "no holidays", odd JSON and odd names. All payloads are made up for the tests."""

import datetime as dt
import json

import pytest

from daybook.plans import dimension

SCHEMA = "payload_id long, country string, year int, fetched_at timestamp_ntz, http_status int, value string"
DAY = '[{"date": "2020-07-03", "localName": "A"}]'


def fetches(spark, *rows):
    return spark.createDataFrame([(i, "US", 2020, dt.datetime(2021, 1, i), 200, v) for i, v in rows], SCHEMA)


def test_a_range_may_cut_weeks_and_a_failed_build_changes_nothing(spark, scratch, monkeypatch):
    target = f"{scratch}/dim"
    assert dimension.build_date_dimension(spark, target, "2024-02-14", "2024-05-15").count() == 91
    monkeypatch.setattr(dimension, "validate_week_lengths", lambda dim: dim)
    with pytest.raises(ValueError, match="validation"):
        dimension.build_date_dimension(spark, target, "2024-01-01", "2025-01-01")
    assert spark.read.parquet(target).count() == 91
