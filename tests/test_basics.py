from pathlib import Path
from types import SimpleNamespace

import pytest

from touchline.concurrency import memoize_action, run_concurrently
from touchline.config import Scope
from touchline.scratch import checkpoint, scratch_root, stage


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(root.glob("*/rdd-*"))
    assert checkpoint(spark.range(3)).count() == 3
    assert set(root.glob("*/rdd-*")) - existing_checkpoints
    assert all(str(root) in file for file in stage(spark.range(3)).inputFiles())


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(conf={}, sparkContext=sc))


def test_memoized_action_runs_once_even_if_it_fails(spark):
    calls = []

    def fail():
        calls.append(1)
        raise KeyError

    memoized = memoize_action(fail)
    with pytest.raises(KeyError):
        run_concurrently(spark, memoized, memoized, memoized)
    assert calls == [1]


def test_ingest_scope_normalizes_and_validates_input():
    assert Scope.parse("2024, 2023,2024,", " GB1") == Scope(("2023", "2024"), ("GB1",))
    for seasons in ("", "2024/25"):
        with pytest.raises(ValueError, match="start years"):
            Scope.parse(seasons)
