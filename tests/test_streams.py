"""Test streaming/batch parity across arrival orders, micro-batch boundaries and restarts."""

from __future__ import annotations

import random
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from crosscurrent.jobs.repair import repair_late_news
from crosscurrent.jobs.replay import replay_bronze
from crosscurrent.lake import Table
from crosscurrent.lake.metrics import import_stored_days
from crosscurrent.operators.model import predict_crash
from crosscurrent.operators.predictions import PREDICTION_COLUMNS
from crosscurrent.plans.inputs import scored_ticks
from crosscurrent.streaming import news
from tests.support import assert_same_rows, column


def assert_scored_without_a_model(lake, expected):
    stored_df = lake.scored_ticks.read()
    assert_same_rows(
        stored_df.drop("metric_date", *PREDICTION_COLUMNS), expected("score_ticks")
    )
    assert set(column(stored_df, "confidence")) == {"unavailable"}


def test_totals_table_rejects_stream_with_different_checkpoint(sources, lake):
    news.stream_sentiment(sources, lake)
    shutil.rmtree(lake.progress_folder("sentiment"))
    with pytest.raises(StreamingQueryException, match="belongs to the writer"):
        news.stream_sentiment(sources, lake)


def assert_same_tables(lake, other_lake, *extra_tables):
    for name in ("live_results", "metrics", "events", "silver", *extra_tables):
        assert_same_rows(getattr(lake, name).read(), getattr(other_lake, name).read())
