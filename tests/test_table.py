"""Test that keyed writes are idempotent, survive interruption and skip unaffected partitions."""

from __future__ import annotations

import dataclasses
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error, when

from crosscurrent import files
from crosscurrent.lake import Table
from tests.support import make_df, collect_by_key

SCHEMA = "id bigint, metric_date date, amount int"
DATES_BY_ID = {
    1: date(2024, 1, 5),
    2: date(2024, 1, 6),
    3: date(2024, 2, 1),
    4: date(2024, 3, 1),
}


@pytest.fixture
def rows(spark):
    return lambda amounts: make_df(
        spark,
        SCHEMA,
        [(row_id, DATES_BY_ID[row_id], amount) for row_id, amount in amounts.items()],
    )


@pytest.fixture(params=["parquet", "json"])
def table(request, spark, tmp_path, rows):
    table = Table(
        spark, str(tmp_path / "table"), SCHEMA, ("id",), "month", request.param
    )
    assert table.read().isEmpty()
    table.append(rows({1: 10, 2: 20, 3: 30}))
    return table


def get_amounts_by_id(rows):
    return {key: row["amount"] for key, row in collect_by_key(rows, "id").items()}


def if_greater(stored, incoming):
    return when(incoming["amount"] > stored["amount"], incoming)


def test_insert_missing_does_not_update_existing_rows(table, rows):
    assert table.insert_missing(rows({1: 99, 4: 40})) == 1
    assert table.insert_missing(rows({1: 99, 4: 41})) == 0
    assert get_amounts_by_id(table.read()) == {1: 10, 2: 20, 3: 30, 4: 40}


def test_merge_rewrites_only_affected_partitions(table, rows):
    february_partition = Path(table.folder, "month=2024-02-01")
    files_before = set(february_partition.iterdir())
    assert table.merge(rows({1: 11, 2: 19, 4: 40}), if_greater) == 2
    assert get_amounts_by_id(table.read()) == {1: 11, 2: 20, 3: 30, 4: 40}
    assert set(february_partition.iterdir()) == files_before
    assert not any(Path(table.folder, "_drafts").iterdir())


def test_merge_skips_rewrite_unless_existing_row_is_updated(table, rows):
    files_before = set(Path(table.folder).glob("month=*/*"))
    assert table.merge(rows({1: 9, 3: 30}), if_greater) == 0
    assert set(Path(table.folder).glob("month=*/*")) == files_before
    assert table.merge(rows({1: 9, 3: 31}), if_greater) == 1
    assert {path.parent.name for path in files_before if path.exists()} == {
        "month=2024-01-01"
    }


def test_rewrite_writes_once_and_archives_only_original_files(table, rows, monkeypatch):
    original_files = {
        path.name for path in Path(table.folder).glob("month=2024-01-01/*")
    }
    writes, original_writer = [], Table._writer
    monkeypatch.setattr(
        Table, "_writer", lambda *args: writes.append(args) or original_writer(*args)
    )
    for amount in (11, 12, 13):
        table.merge(rows({1: amount}), if_greater)
    assert len(writes) == 3
    assert {
        path.name for path in Path(table.folder).glob("_retired/*/*/*")
    } == original_files


@pytest.mark.parametrize("moves_before_the_stop", range(4))
def test_interrupted_replace_leaves_no_stale_rows(
    table, rows, monkeypatch, moves_before_the_stop
):
    remaining_moves = [True] * moves_before_the_stop
    original_move = files.move

    def move_or_raise(*args):
        if not remaining_moves:
            raise InterruptedError
        remaining_moves.pop()
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_or_raise)
        table.replace(rows({1: 5}), keys=rows({1: 0, 3: 0}))
    assert get_amounts_by_id(table.read()) == {1: 5, 2: 20}

    dataclasses.replace(table).append(rows({4: 40}))
    assert get_amounts_by_id(
        table.spark.read.format(table.format).load(table.folder)
    ) == {1: 5, 2: 20, 4: 40}
    assert not any(Path(table.folder, "_drafts").iterdir())


def test_replace_can_empty_a_partition(table, rows):
    table.replace(rows({1: 5}), keys=rows({1: 0, 3: 0}))
    assert get_amounts_by_id(table.read()) == {1: 5, 2: 20}


def test_table_is_readable_with_standard_spark_reader(spark, table, rows):
    table.replace(rows({2: 21}))
    df = spark.read.format(table.format).load(table.folder)
    assert get_amounts_by_id(df) == {1: 10, 2: 21, 3: 30}


def test_read_days_prunes_partitions(table):
    january_df = table.read_days(date(2024, 1, 6), date(2024, 1, 31))
    assert get_amounts_by_id(january_df) == {2: 20}
    assert all("month=2024-01-01" in path for path in january_df.inputFiles())


def test_existing_table_preserves_partition_grain(table, rows):
    dataclasses.replace(table, grain="day").merge(rows({1: 11, 4: 40}), if_greater)
    assert not list(Path(table.folder).glob("day=*"))
    assert get_amounts_by_id(table.read()) == {1: 11, 2: 20, 3: 30, 4: 40}


def test_merge_failure_during_computation_leaves_table_unchanged(table, rows):
    with pytest.raises(Exception, match="lost"):
        table.merge(rows({1: 11}), lambda stored, incoming: raise_error("lost"))
    assert get_amounts_by_id(table.read()) == {1: 10, 2: 20, 3: 30}
    assert not any(Path(table.folder).glob("_drafts/*"))


def test_merge_interrupted_during_partition_swap_loses_no_data(
    table, rows, monkeypatch
):
    def delete_partition_and_raise(self, draft):
        shutil.rmtree(Path(self.folder, "month=2024-01-01"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", delete_partition_and_raise)
        table.merge(rows({1: 11}), if_greater)
    assert get_amounts_by_id(table.read()) == {1: 11, 2: 20, 3: 30}

    table.merge(rows({1: 12}), if_greater)
    table.insert_missing(rows({4: 40}))
    assert get_amounts_by_id(table.read()) == {1: 12, 2: 20, 3: 30, 4: 40}


def test_orphaned_files_from_killed_job_are_not_committed(table, rows):
    orphaned_dir = Path(
        table.folder, "_temporary/0/task_20240101_0001_m_000000/month=2024-02-01"
    )
    shutil.copytree(Path(table.folder, "month=2024-02-01"), orphaned_dir)
    table.insert_missing(rows({4: 40}))
    assert get_amounts_by_id(table.read()) == {1: 10, 2: 20, 3: 30, 4: 40}
