"""Paths and schemas of the tables in the data lake."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from crosscurrent.lake.partitions import Grain
from crosscurrent.lake.table import Table
from crosscurrent.operators.features import GOLD_FEATURES, LAGS, ROLLING_MEANS
from crosscurrent.operators.training_sets import feature_schema
from crosscurrent.signals import DAY_KEY
from crosscurrent.sources.tables import DATA_SOURCES_TYPE, READINGS_TYPE

# Backfilled events have a null tick_id, and there is at most one per series and day.
EVENT_KEY = (*DAY_KEY, "tick_id")

_DAY_FIELDS = "series_id bigint, metric_date date"
_TICK_FIELDS = f"tick_id bigint, {_DAY_FIELDS}"
_SIGNAL_FIELDS = "sentiment double, market_return double, vix double"
_DECIMAL_SIGNAL_FIELDS = (
    "sentiment decimal(12,4), market_return decimal(12,4), vix decimal(8,2)"
)
_RISK_FIELDS = "risk_level string, divergence_type string"
_ANOMALY_FIELDS = f"anomaly_score int, is_anomaly boolean, {_RISK_FIELDS}"
_FETCH_FIELDS = f"{_DAY_FIELDS}, source string, fetched_at string, lake_key string"
_EVENT_FIELDS = f"{_TICK_FIELDS}, event_id string, event_at timestamp, anomaly_score int, {_RISK_FIELDS}"
_EVENT_DETAIL_FIELDS = (
    "crash_probability double, explanation string, backfilled boolean, lake_key string"
)
_TONE_TOTAL_FIELDS = "tone_count bigint, tone_millionths bigint, tone_trillionths bigint, batch_id bigint"
_MISSING_DATA_FIELDS = "archive_url string, sentiment_missing boolean, price_missing boolean, vix_missing boolean"
_PREDICTION_FIELDS = (
    "crash_probability double, crash_predicted boolean, confidence string"
)

BRONZE_DAILY_SCHEMAS = {
    "news": f"{_FETCH_FIELDS}, raw_tone double",
    "market": f"{_FETCH_FIELDS}, symbol string, daily_return_pct double",
    "vix": f"{_FETCH_FIELDS}, vix_code string, vix_value double",
}
BRONZE_LIVE_SCHEMA = f"{_TICK_FIELDS}, tick_at string, sources {READINGS_TYPE}, lake_key string, {_MISSING_DATA_FIELDS}"
SILVER_SCHEMA = f"""{_EVENT_FIELDS}, {_SIGNAL_FIELDS}, divergence_magnitude double, {_EVENT_DETAIL_FIELDS},
    detection_method string, data_sources {DATA_SOURCES_TYPE}"""

# origin records whether the explanation is generated, static or fallback text.
EVENTS_SCHEMA = f"""{_EVENT_FIELDS}, {_DECIMAL_SIGNAL_FIELDS}, divergence_magnitude decimal(12,4), {_EVENT_DETAIL_FIELDS},
    origin string, prompt string"""

# The backfill populates metric_id and data_sources; the live job populates data_source and tick_id.
METRICS_SCHEMA = f"""{_DAY_FIELDS}, recorded_at timestamp, {_DECIMAL_SIGNAL_FIELDS}, {_ANOMALY_FIELDS},
    divergence_magnitude decimal(12,4), backfilled boolean, metric_id string,
    data_sources {DATA_SOURCES_TYPE}, data_source string, tick_id bigint"""

# metric_date is the first of a month. days is a bitmask: bit n is set if day n + 1 has a metrics row.
METRIC_DAYS_SCHEMA = f"{_DAY_FIELDS}, days int"

GOLD_SCHEMA = f"""series_id bigint, did_crash int, crash_severity string, metric_date date,
    recorded_at timestamp, {feature_schema(GOLD_FEATURES)}, {_RISK_FIELDS}"""
PREDICTIONS_SCHEMA = f"""{_DAY_FIELDS}, did_crash int, split string, crash_probability double,
    crash_predicted boolean"""
BACKTEST_SCHEMA = f"""{_DAY_FIELDS}, cutoff_date date, train_rows bigint, train_crashes bigint, did_crash int,
    crash_probability double, crash_predicted boolean"""

LIVE_RESULTS_SCHEMA = f"""{_TICK_FIELDS}, tick_at timestamp, {_SIGNAL_FIELDS}, anomaly_score int, {_RISK_FIELDS},
    status string, {_PREDICTION_FIELDS}, explanation string, close_price double, {_MISSING_DATA_FIELDS}"""
SCORED_TICKS_SCHEMA = f"""{_TICK_FIELDS}, tick_at timestamp, {_SIGNAL_FIELDS}, used_default boolean, {_ANOMALY_FIELDS},
    divergence_magnitude double, {_PREDICTION_FIELDS}"""
DAILY_FEATURES_SCHEMA = (
    f"{_DAY_FIELDS}, {_SIGNAL_FIELDS}, {feature_schema([*ROLLING_MEANS, *LAGS])}"
)
ARTICLE_TOTALS_SCHEMA = f"{_DAY_FIELDS}, window_start timestamp, {_TONE_TOTAL_FIELDS}"
FEED_TOTALS_SCHEMA = f"""feed_name string, metric_date date, archive_count bigint,
    unreadable_count bigint, last_snapshot_at timestamp, {_TONE_TOTAL_FIELDS}"""


class Lake:
    """All tables under one root directory.

    ``grain`` is the partition granularity of new tables. A merge rewrites whole partitions, so daily
    partitions keep streaming micro-batches cheap, while monthly ones avoid hundreds of small files
    in a small lake. The silver table and the per-tick tables are always partitioned by day.
    """

    def __init__(self, spark: SparkSession, root: str, grain: Grain = "day") -> None:
        self.spark = spark
        self.root = root
        self.grain = grain

        def make_table(
            name: str, schema: str, key: tuple[str, ...], **options: str
        ) -> Table:
            return Table(
                spark, f"{root}/{name}", schema, key, **{"grain": grain, **options}
            )

        make_tick_table = partial(make_table, key=("tick_id",), grain="day")
        self.bronze_daily = {
            feed: make_table(f"bronze/{feed}", schema, DAY_KEY, format="json")
            for feed, schema in BRONZE_DAILY_SCHEMAS.items()
        }
        self.bronze_live = make_tick_table(
            "bronze/live", BRONZE_LIVE_SCHEMA, format="json"
        )
        self.bronze_repairs = make_tick_table(
            "bronze/repairs", BRONZE_LIVE_SCHEMA, format="json"
        )
        self.silver = make_table(
            "silver/anomalies", SILVER_SCHEMA, EVENT_KEY, grain="day", format="json"
        )
        self.gold = make_table("gold/training_set", GOLD_SCHEMA, DAY_KEY)
        self.predictions = make_table("gold/predictions", PREDICTIONS_SCHEMA, DAY_KEY)
        self.backtest = make_table("gold/backtest", BACKTEST_SCHEMA, DAY_KEY)
        self.metrics = make_table("tables/daily_metrics", METRICS_SCHEMA, DAY_KEY)
        self.metric_days = make_table(
            "tables/metric_days", METRIC_DAYS_SCHEMA, DAY_KEY, grain="month"
        )
        self.events = make_table("tables/anomaly_events", EVENTS_SCHEMA, EVENT_KEY)
        self.live_results = make_tick_table("tables/live_results", LIVE_RESULTS_SCHEMA)
        self.scored_ticks = make_tick_table("tables/scored_ticks", SCORED_TICKS_SCHEMA)
        self.daily_features = make_table(
            "tables/daily_features", DAILY_FEATURES_SCHEMA, DAY_KEY
        )
        self.article_totals = make_table(
            "tables/article_totals",
            ARTICLE_TOTALS_SCHEMA,
            ("series_id", "window_start", "batch_id"),
        )
        self.feed_totals = make_table(
            "tables/feed_totals",
            FEED_TOTALS_SCHEMA,
            ("feed_name", "metric_date", "batch_id"),
        )
        self.exports_folder = f"{root}/gold/exports"
        self.models_folder = f"{root}/models"

    def progress_folder(self, stream_name: str) -> str:
        """Return the directory where the given stream tracks its processed files."""
        return f"{self.root}/progress/{stream_name}"
