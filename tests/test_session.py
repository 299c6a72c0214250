"""Tests for the shared checkpoint directory and the helpers that run Spark actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cargoloom import session
from tests.compare import values


def make_unconfigured_session(master: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf={})


def test_new_folders_are_unique_and_under_checkpoint_dir(spark):
    folders = {session.new_folder(spark, "scratch") for _ in range(2)}
    assert len(folders) == 2
    assert all(
        Path(folder).is_relative_to(spark.conf.get(session.CHECKPOINT_DIR))
        for folder in folders
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR):
        session.shared_folder(make_unconfigured_session(master))


@pytest.mark.parametrize("keep", [session.cut_lineage, session.scratch_table])
def test_dataframe_is_materialized_in_shared_folder(spark, keep):
    def list_part_files() -> set[Path]:
        return set(Path(session.shared_folder(spark)).rglob("part-*"))

    files_before = list_part_files()
    materialized_df = keep(spark.range(3).select("id", F.current_timestamp()))
    assert list_part_files() - files_before
    assert values(materialized_df) == values(materialized_df)


def test_defaults_preserve_user_settings_and_are_unset_on_exit(spark, setting):
    setting("spark.cargoloom.chosen", "mine")
    with session.default_settings(
        spark, {"spark.cargoloom.chosen": "default", "spark.cargoloom.open": "default"}
    ):
        assert (
            spark.conf.get("spark.cargoloom.chosen"),
            spark.conf.get("spark.cargoloom.open"),
        ) == ("mine", "default")
    assert spark.conf.get("spark.cargoloom.open", None) is None


def test_cached_dataframe_is_unpersisted_on_failure(spark):
    df = spark.range(3)
    with pytest.raises(OSError), session.cached(df):
        assert df.storageLevel.useDisk
        raise OSError
    assert not df.storageLevel.useDisk


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []

    def fail():
        raise OSError("first")

    with pytest.raises(OSError, match="first"):
        session.run_concurrently(
            spark, [fail, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
