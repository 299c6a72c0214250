"""Tests that table writes are atomic and never delete data written by a previous run."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from cargoloom.files import RETAINED_VERSIONS, Folder
from cargoloom.operators.rows import RowsWithRejects
from cargoloom.session import run_concurrently
from cargoloom.sinks.warehouse import UNBATCHED_STAMP, Warehouse
from cargoloom.streaming.progress import Progress, list_started_jobs
from tests.compare import values


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root.path)


def test_replace_retains_versions_from_previous_runs(spark, warehouse):
    original_df = warehouse.replace("numbers", spark.range(2))
    later_run = reopen_warehouse(warehouse)
    for number in range(RETAINED_VERSIONS + 2):
        later_run.replace("numbers", spark.range(number, number + 1))
    assert values(reopen_warehouse(warehouse).read("numbers"), "id") == [
        RETAINED_VERSIONS + 1
    ]
    assert values(spark.read.parquet(warehouse.location("numbers")), "id") == [
        RETAINED_VERSIONS + 1
    ]
    assert values(original_df, "id") == [0, 1]
    assert len(warehouse.root.matching("numbers/*")) == 1 + RETAINED_VERSIONS


def test_replace_all_leaves_tables_unchanged_if_any_write_fails(spark, warehouse):
    warehouse.replace_all({"left": spark.range(1), "right": spark.range(1)})
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace_all({"left": spark.range(3), "right": failing_df})
    assert (
        values(warehouse.read("left"), "id")
        == values(warehouse.read("right"), "id")
        == [0]
    )
    assert warehouse.root.matching("*") == ["_versions", "left", "right"]


def test_replace_all_is_atomic_for_readers(spark, warehouse, monkeypatch):
    warehouse.put_batch(1, {"left": spark.range(1), "right": spark.range(1)})
    original_move, observed_counts = Folder.move, []

    def move_and_record_counts(folder, name, new_name):
        original_move(folder, name, new_name)
        observed_counts.append(
            tuple(
                reopen_warehouse(warehouse).read(table).count()
                for table in ("left", "right")
            )
        )

    monkeypatch.setattr(Folder, "move", move_and_record_counts)
    warehouse.replace_all({"left": spark.range(3), "right": spark.range(3)})
    assert observed_counts == [(1, 1), (1, 1), (3, 3)]


def test_concurrent_replacements_of_different_tables_all_commit(spark, warehouse):
    names = [f"table_{number}" for number in range(6)]
    run_concurrently(
        spark,
        [
            partial(reopen_warehouse(warehouse).replace, name, spark.range(1))
            for name in names
        ],
    )
    assert sorted(warehouse.versions()) == names


def test_batches_are_compacted_only_when_larger_than_base_data(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("cargoloom.sinks.warehouse._FOLDER_COST_BYTES", 0)
    warehouse.replace("numbers", spark.range(20_000))
    warehouse.put_batch(1, {"numbers": spark.range(1)})
    warehouse.fold(["numbers", "absent"], through=1)
    assert warehouse.stamps("numbers") == [UNBATCHED_STAMP, 1]
    warehouse.put_batch(2, {"numbers": spark.range(40_000)})
    warehouse.put_batch(3, {"numbers": spark.range(7)})
    warehouse.fold(["numbers"], through=2)
    assert (warehouse.stamps("numbers"), warehouse.read("numbers").count()) == (
        [UNBATCHED_STAMP],
        60_001,
    )


def test_failed_check_prevents_publishing(spark, warehouse):
    def failing_check(staged_df):
        raise ValueError(f"{staged_df.count()} rows")

    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(ValueError, match="3 rows"):
        warehouse.replace("numbers", spark.range(3), check=failing_check)
    assert values(warehouse.read("numbers"), "id") == [0]


def test_retried_batch_overwrites_previous_attempt(spark, warehouse):
    for stamp, number in [(9, 1), (10, 2), (10, 3)]:
        warehouse.put_batch(stamp, {"numbers": spark.range(number, number + 1)})
    assert warehouse.stamps("numbers") == [9, 10]
    assert values(warehouse.read("numbers"), "id") == [1, 3]
    assert values(warehouse.read("numbers", through=9), "id") == [1]


@pytest.mark.parametrize(
    ("condition", "accepted", "rejected"),
    [
        ("nullif(id, 0) = 2", [0, 1], [2]),
        ("id < 0", [0, 1, 2], []),
        ("id >= 0", [], [0, 1, 2]),
    ],
)
def test_accepted_and_rejected_tables_are_readable_even_when_empty(
    spark, warehouse, condition, accepted, rejected
):
    rows_with_rejects = RowsWithRejects(spark.range(3), F.expr(condition), "rejects")
    warehouse.replace("numbers", rows_with_rejects)
    warehouse.put_batch(1, {"numbers": rows_with_rejects})
    for table, expected_ids in (("numbers", accepted), ("rejects", rejected)):
        assert warehouse.stamps(table) == [UNBATCHED_STAMP, 1]
        assert values(reopen_warehouse(warehouse).read(table)) == [
            (number,) for number in sorted(expected_ids * 2)
        ]


def test_retention_removes_only_versions_from_current_run(spark, warehouse):
    warehouse.put_version(1, "state", spark.range(1), kept=2)
    later_run = reopen_warehouse(warehouse)
    for stamp in (2, 3, 4):
        later_run.put_version(stamp, "state", spark.range(1), kept=2)
    assert warehouse.stamps("state") == [1, 3, 4]


def test_unfinished_batch_keeps_its_stamp_across_restarts(warehouse):
    stamp = Progress(warehouse, "job").begin(files=["a"])
    restarted = Progress(warehouse, "job")
    assert (restarted.finished, restarted.begin(), restarted.notes) == (
        0,
        stamp,
        {"files": ["a"]},
    )
    restarted.finish(rows=3)
    assert Progress(warehouse, "job").finished == stamp < restarted.begin()
    assert list_started_jobs(warehouse) == ["job"]


def test_stamps_increase_when_clock_moves_backwards(warehouse, monkeypatch):
    progress = Progress(warehouse, "job")
    first_stamp = progress.begin()
    progress.finish()
    monkeypatch.setattr(
        "cargoloom.streaming.progress.now_us", lambda: first_stamp - 1000
    )
    assert progress.begin() == first_stamp + 1


def test_takeover_fences_previous_job_instance(warehouse):
    previous_instance = Progress(warehouse, "job")
    previous_instance.begin()
    Progress(warehouse, "job").take_over()
    with pytest.raises(FileExistsError):
        previous_instance.finish()


def test_stale_instance_is_fenced_after_another_commits_many_batches(warehouse):
    stale_instance = Progress(warehouse, "job")
    active_instance = Progress(warehouse, "job")
    for _ in range(5):
        active_instance.begin()
        active_instance.finish()
    with pytest.raises(FileExistsError):
        stale_instance.begin()
