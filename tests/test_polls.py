"""Test archive and poll queries against a brute-force reference on the same raw input."""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow as pa

from crosscurrent.plans import polls, stores
from crosscurrent.signals import DAY_KEY, MISSING_FLAGS, POLL_KEY, SIGNALS
from tests.brute_force import article_lines, economic_tones, reference_sentiment
from tests.support import (
    assert_same_rows,
    column,
    collect_by_key,
    only,
    collect_records,
)


def group_by_series_and_day(rows, key_col, timestamp_col):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key_col], row[timestamp_col].date()].append(row)
    return groups


def test_article_lines(spark, folder, archives):
    expected_rows = [
        {
            "archive_url": archive["archive_url"],
            "line_no": line_no,
            "themes": themes,
            "tone": None if tone is None else float(tone),
        }
        for archive in archives
        for line_no, themes, tone in article_lines(archive["zip_bytes"]) or []
    ]
    assert_same_rows(polls.read_article_archives(spark, folder), expected_rows)


def test_unreadable_archives_are_listed_with_a_reason(spark, folder, archives):
    actual_by_url = collect_by_key(
        polls.unreadable_archives(spark, folder), "archive_url"
    )
    unreadable_urls = {
        row["archive_url"]
        for row in archives
        if article_lines(row["zip_bytes"]) is None
    }
    assert actual_by_url.keys() == unreadable_urls
    assert all(row["problem"] for row in actual_by_url.values())


def test_snapshot_sentiment(spark, folder, archives):
    actual_by_url = collect_by_key(
        polls.snapshot_sentiment(spark, folder), "archive_url"
    )
    assert len(actual_by_url) == len(archives)
    for archive in archives:
        row = actual_by_url[archive["archive_url"]]
        tones = economic_tones(archive["zip_bytes"])
        assert row["readable"] == (article_lines(archive["zip_bytes"]) is not None)
        assert (row["article_count"], row["sentiment"]) == (
            len(tones),
            reference_sentiment(tones),
        )
        assert row["snapshot_at"] == archive["snapshot_at"]


def test_each_feed_falls_back_independently(spark, folder, scored_polls):
    expected_rows = only(
        scored_polls, *POLL_KEY, *SIGNALS, "close_price", *MISSING_FLAGS.values()
    )
    assert_same_rows(polls.assemble_ticks(spark, folder), expected_rows)


def test_tick_status_without_model(spark, folder, scored_polls):
    responses = collect_by_key(polls.tick_status(spark, folder), "poll_id")
    assert len(responses) == len(scored_polls)
    for poll in scored_polls:
        status = "anomaly" if poll["is_anomaly"] else "normal"
        _, *fields, body = responses[poll["poll_id"]].values()
        assert fields == [200, status, False, "unavailable"]
        assert json.loads(body) == {
            "status": status,
            **{signal: poll[signal] for signal in SIGNALS},
            "ml_crash_prob": None,
            "data_source": "news_archive",
        }


def test_feed_health(spark, folder, scored_polls):
    health = collect_by_key(polls.live_feed_health(spark, folder), *DAY_KEY)
    groups = group_by_series_and_day(scored_polls, "series_id", "polled_at")
    assert health.keys() == groups.keys()
    for key, daily_polls in groups.items():
        slots = {(ts.hour, ts.minute // 30) for ts in column(daily_polls, "polled_at")}
        flags = [column(daily_polls, flag) for flag in MISSING_FLAGS.values()]
        expected_counts = [
            len(daily_polls),
            48 - len(slots),
            *map(sum, flags),
            sum(map(all, zip(*flags))),
        ]
        assert list(health[key].values())[2:] == expected_counts


def test_unread_archives(spark, folder, archives, expected):
    referenced_urls = set(column(expected("latest_archive"), "archive_url"))
    actual_by_key = collect_by_key(
        polls.unread_archives(spark, folder), "feed_name", "snapshot_date"
    )
    groups = group_by_series_and_day(archives, "feed_name", "snapshot_at")
    assert actual_by_key.keys() == groups.keys()
    for key, daily_archives in groups.items():
        article_counts = {
            row["archive_url"]: len(economic_tones(row["zip_bytes"]))
            for row in daily_archives
        }
        unread_counts = [
            count for url, count in article_counts.items() if url not in referenced_urls
        ]
        expected_counts = [
            len(article_counts),
            len(unread_counts),
            sum(article_counts.values()),
            sum(unread_counts),
        ]
        assert list(actual_by_key[key].values())[2:] == expected_counts


def test_live_bronze_records_preserve_numeric_values(spark, folder, scored_polls):
    expected_rows = [
        {
            "poll_id": poll["poll_id"],
            "series_id": poll["series_id"],
            "metric_date": poll["polled_at"].date(),
            "polled_iso": f"{poll['polled_at'].isoformat()}+00:00",
            **{name: poll[name] for name in (*SIGNALS, "close_price")},
            "lake_key": f"raw/live/{poll['polled_at']:%Y-%m-%d/%H-%M-%S}.json",
        }
        for poll in scored_polls
    ]
    assert_same_rows(stores.write_bronze_live(spark, folder), expected_rows)


def test_live_rows_replace_backfilled_rows(spark, folder, scored_polls, expected):
    backfilled = collect_by_key(expected("detect_calibrated"), *DAY_KEY)
    live = {
        key: max(daily_polls, key=lambda poll: (poll["polled_at"], poll["poll_id"]))
        for key, daily_polls in group_by_series_and_day(
            scored_polls, "series_id", "polled_at"
        ).items()
    }
    stored_rows = collect_records(stores.union_backfill_live(spark, folder))
    assert (
        collect_by_key(stored_rows, *DAY_KEY).keys() == backfilled.keys() | live.keys()
    )
    for key, row in collect_by_key(stored_rows, *DAY_KEY).items():
        source_row = live.get(key) or backfilled[key]
        assert row["has_data_sources"] == row["backfilled"] == (key not in live)
        assert row["has_data_source"] == (row["metric_id"] is None) == (key in live)
        assert row["anomaly_score"] == source_row["anomaly_score"]
        assert float(row["vix"]) == round(source_row["vix"], 2)
        if key in live:
            assert row["recorded_at"] == source_row["polled_at"]
