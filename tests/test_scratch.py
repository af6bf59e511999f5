"""Tests that scratch tables use the shared directory and that cleanup leaves other data intact."""

from __future__ import annotations

import time
from types import SimpleNamespace

import pytest

from tillhouse.runtime import scratch
from tillhouse.runtime.session import run_concurrently


def mock_cluster_session(**settings: str) -> SimpleNamespace:
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.master": "yarn", **settings}, sparkContext=context
    )


def test_cluster_uses_checkpoint_dir_without_local_fallback():
    configured_session = mock_cluster_session(
        **{scratch.CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert scratch.shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(mock_cluster_session())


def test_scratch_scope_cleans_up_only_its_own_tables_across_threads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    existing_df = scratch.materialize(spark.range(3), "earlier")

    with scratch.scratch_scope():
        run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(5), "inner")] * 2
        )
        assert len(list(tmp_path.iterdir())) == 3

    assert len(list(tmp_path.iterdir())) == 1
    assert existing_df.count() == 3


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    finished = []

    def run_slow_action() -> None:
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, run_slow_action])
    assert finished
