"""Query tests on small tables, with expected values calculated by hand independently of the SQL."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosscurrent.plans import named_query
from crosscurrent.sources.tables import SCHEMAS
from tests.support import collect_records

NOON = datetime(2024, 2, 13, 12)
HIGH_VIX_RESPONSE = '{"observations":[{"date":"2024-02-12","value":"41.5"}]}'
PRICE_DROP_RESPONSE = (
    '{"chart":{"result":[{"indicators":{"quote":[{"close":[100,null,90]}]}}]}}'
)

# Templates that embed a valid response in malformed JSON, so only part of the text is parseable.
MALFORMED_JSON_TEMPLATES = [
    '%s,"error":null',
    '0},{"document":%s',
    '0,"document":%s',
    "%s},null]",
    "%s,null]",
    "%s]",
    "%s,1",
    "%s}",
]


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Provide a function that runs a named query and returns selected columns as sorted tuples."""

    def run_query(query_name, columns, **tables):
        input_dir = tmp_path_factory.mktemp("worked")
        for table_name, schema in SCHEMAS.items():
            arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
            table = pa.Table.from_pylist(tables.get(table_name, []), arrow_schema)
            pq.write_table(table, input_dir / f"{table_name}.parquet")
        df = named_query(query_name)(spark, str(input_dir)).select(columns.split())
        return [tuple(row.values()) for row in collect_records(df.orderBy(df.columns))]

    return run_query


def make_poll_rows(column_name, values):
    return [
        {"poll_id": i, "series_id": 1, "polled_at": NOON, column_name: value}
        for i, value in enumerate(values)
    ]


def with_malformed_variants(response):
    return [response, *(template % response for template in MALFORMED_JSON_TEMPLATES)]


def stored_days(returns, vix_values, series_id=1):
    days = (date(2023, 3, 1) + timedelta(days=i) for i in range(len(returns)))
    return [
        {
            "series_id": series_id,
            "metric_date": str(day),
            "recorded_at": f"{day}T12:00:00+00:00",
            "sentiment": Decimal("-0.25"),
            "market_return": Decimal(market_return),
            "vix": Decimal(vix),
            "backfilled": True,
        }
        for day, market_return, vix in zip(days, returns, vix_values, strict=True)
    ]


# Only the first three of these ten days have a full forward horizon. The drop on day 3 is within
# the horizon of days 1 and 2. Day 2 scores 50 for its VIX, and day 3 scores 20 for its divergence.
TEN_DAY_HISTORY = stored_days([0, 0, -6, *[0] * 7], [10, 40, *[10] * 8])


def test_latest_vix_uses_default_for_malformed_json(answer):
    polls = make_poll_rows("vix_json", with_malformed_variants(HIGH_VIX_RESPONSE))
    actual = answer("latest_vix", "poll_id vix vix_missing", polls=polls)
    assert actual == [
        (0, 41.5, False),
        *((i + 1, 20.0, True) for i in range(len(MALFORMED_JSON_TEMPLATES))),
    ]


def test_latest_return_is_zero_for_malformed_json(answer):
    polls = make_poll_rows("chart_json", with_malformed_variants(PRICE_DROP_RESPONSE))
    actual = answer("latest_return", "poll_id market_return close_price", polls=polls)
    assert actual == [
        (0, -10.0, 90.0),
        *((i + 1, 0.0, 0.0) for i in range(len(MALFORMED_JSON_TEMPLATES))),
    ]


def test_parse_observations_skips_malformed_json(answer):
    payloads = [
        {"payload_id": i, "series_id": i, "fetched_at": NOON, "json_text": text}
        for i, text in enumerate(with_malformed_variants(HIGH_VIX_RESPONSE))
    ]
    actual = answer(
        "parse_observations", "series_id obs_date vix", vix_payloads=payloads
    )
    assert actual == [(0, date(2024, 2, 12), 41.5)]


def test_latest_archive_uses_first_gkg_entry_in_manifest(answer):
    manifests = [
        "1 a x.export.zip\r\n2 b a.gkg.csv.zip\r\n3 c b.gkg.csv.zip",
        "2\tb\tb.gkg.csv.zip",
    ]
    polls = make_poll_rows("manifest_text", [*manifests, "only a.gkg.csv.zip"])
    ingested_archives = [{"archive_url": "a.gkg.csv.zip"}]
    actual = answer(
        "latest_archive",
        "poll_id archive_url landed",
        polls=polls,
        news_archives=ingested_archives,
    )
    assert actual == [
        (0, "a.gkg.csv.zip", True),
        (1, "b.gkg.csv.zip", False),
        (2, None, False),
    ]


def test_price_bar_deduplication_keeps_all_fields_of_latest_record(answer):
    bar_values = [(21, 7.0, 1), (22, 8.0, 2), (22, float("nan"), 3)]
    bars = [
        {
            "bar_id": bar_id,
            "series_id": 1,
            "bar_date": date(2023, 12, day),
            "close_price": close,
            "volume": bar_id,
        }
        for day, close, bar_id in bar_values
    ]
    actual = answer("read_price_bars", "bar_date close_price volume", price_bars=bars)
    assert actual == [(date(2023, 12, 22), None, 3)]


def articles(*rows):
    return [
        {
            "article_id": i,
            "series_id": 1,
            "published": ts,
            "themes": themes,
            "tone_list": tone,
        }
        for i, (ts, themes, tone) in enumerate(rows)
    ]


def test_source_quality_classifies_feeds_as_real_failed_or_unavailable(answer):
    actual = answer(
        "source_quality",
        "feed status missing_days low_confidence_days",
        instruments=[{"series_id": 1}],
        articles=articles(
            (20240105120000, "STOCK", "1"), (20240106120000, "STOCK", "1")
        ),
        vix_payloads=[
            {"payload_id": 1, "series_id": 1, "fetched_at": NOON, "json_text": "{}"}
        ],
    )
    assert actual == [
        ("market", "unavailable", 262, None),
        ("news", "real", 261, 2),
        ("vix", "failed", 262, None),
    ]


def test_calibration_uses_only_prior_months(answer):
    rows = articles(
        *((20240101120000 + i * 10**6, "STOCK", str(i - 4.5)) for i in range(10))
    )
    columns = "month_start day_count sentiment_high sentiment_low"
    actual = answer(
        "calibrate_by_cutoff", columns, instruments=[{"series_id": 1}], articles=rows
    )
    assert actual[:2] == [
        (date(2024, 1, 1), 0, 0.0, -0.5),
        (date(2024, 2, 1), 10, 4.5, -3.5),
    ]


def test_live_theme_filter_matches_more_articles_than_backfill(answer):
    tone_by_theme = {
        "STOCK": "1",
        "TAX": "4",
        "ECON": "-2",
        "ECONOMY": "3",
        "SPORT": "9",
    }
    rows = articles(*((20240305120000, *item) for item in tone_by_theme.items()))
    columns = "backfill_articles live_articles backfill_sentiment live_sentiment"
    assert answer("theme_filter_gap", columns, articles=rows) == [(2, 4, 2.0, 1.5)]


def test_probability_equal_to_cutoff_predicts_no_crash(answer):
    samples = [(1, 0.9), (0, 0.7), (1, 0.29), (0, 0.0), (None, 0.5)]
    scores = [{"model_run": "a", "did_crash": y, "probability": p} for y, p in samples]
    actual = answer("cutoff_tradeoff", "cutoff_pct tn fp fn tp", holdout_scores=scores)
    assert [actual[cutoff][1:] for cutoff in (0, 28, 29, 70, 90)] == [
        *[(1, 1, 0, 2)] * 2,
        *((1, 1, 1, 1), (2, 0, 1, 1), (2, 0, 2, 0)),
    ]


def test_rule_score_auc_is_one_when_crash_row_ranks_first(answer):
    columns = "crash_rows normal_rows score_auc vix_auc"
    assert answer("rule_score_auc", columns, daily_signals=TEN_DAY_HISTORY) == [
        (1, 8, 1.0, 1.0)
    ]


def test_crash_rates_count_only_days_with_full_horizon(answer):
    columns = "risk_level day_count crash_days severe_days lift mean_forward_drop"
    actual = answer("rule_crash_rates", columns, daily_signals=TEN_DAY_HISTORY)
    assert actual == [("LOW", 2, 1, 1, 0.75, -3.0), ("MEDIUM", 1, 1, 1, 1.5, -6.0)]


def test_same_day_and_forward_labels_flag_different_days(answer):
    columns = "both_labels same_day_only forward_only neither_label"
    assert answer("label_agreement", columns, daily_signals=TEN_DAY_HISTORY) == [
        (0, 1, 2, 0)
    ]


def test_live_lag_feature_is_skewed_on_two_days_around_vix_spike(answer):
    columns = "feature_name row_count differing_rows max_gap"
    actual = answer("live_feature_skew", columns, daily_signals=TEN_DAY_HISTORY)
    for expected in (
        ("prev_day_vix", 9, 2, 30.0),
        ("div_high_vix", 9, 0, 0.0),
        ("vix", 9, 0, 0.0),
    ):
        assert expected in actual


def test_anomaly_timeline_breaks_worst_series_tie_by_lowest_id(answer):
    signals = [
        row
        for i, vix in enumerate([10, 40, 40, 10])
        for row in stored_days([0], [vix], i)
    ]
    columns = "series_count medium_count anomaly_pct mean_score worst_series_id"
    assert answer("anomaly_timeline", columns, daily_signals=signals) == [
        (4, 2, 50.0, 25.0, 1)
    ]


def test_anomaly_episode_ends_only_on_normal_tick_in_same_series(answer):
    readings = [
        (1, 0, 40),
        (1, 3, 40),
        (1, 3, 40),
        (1, 0, 10),
        (1, 0, 40),
        (2, 0, 40),
        (2, 0, 10),
    ]
    times = [NOON + timedelta(days=i) for i in range(len(readings))]
    ticks = [
        {
            "tick_id": i,
            "series_id": series_id,
            "tick_at": times[i],
            "sources": {
                "market": {"return_pct": market_return},
                "vix": {"reading": vix},
            },
        }
        for i, (series_id, market_return, vix) in enumerate(readings)
    ]
    columns = (
        "series_id episode_no started_at cleared_at tick_count high_ticks peak_tick_id"
    )
    assert answer("anomaly_episodes", columns, tick_records=ticks * 2) == [
        (1, 1, times[0], times[3], 3, 2, 1),
        (1, 2, times[4], None, 1, 0, 4),
        (2, 1, times[5], times[6], 1, 0, 5),
    ]
