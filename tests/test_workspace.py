import subprocess
import sys
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle

from tallyworks.operators.unpacking import inspect_text
from tallyworks.parallelism import concurrently
from tallyworks.sources.filesystem import FileSystem
from tallyworks.workspace import (
    cached,
    materialize,
    new_scratch_path,
    get_shared_folder,
    short_lived_scratch,
    write_table,
)


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir_unchanged():
    session = make_mock_session("yarn", "hdfs:///checkpoints")
    assert get_shared_folder(session) == "hdfs:///checkpoints"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn", None))


def test_local_session_creates_default_checkpoint_dir():
    session = make_mock_session("local[2]", None)
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_materialized_rows_are_read_from_shared_folder(spark):
    materialized_df = materialize(spark.range(10), "test")
    assert materialized_df.count() == 10
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_short_lived_scratch_deletes_only_folders_created_in_scope(spark):
    retained_df = materialize(spark.range(3), "test")
    with short_lived_scratch():
        path = new_scratch_path(spark, "test")
        write_table(spark.range(3), path)
    assert not FileSystem(spark, path).exists(path)
    assert retained_df.count() == 3


def test_executor_code_runs_without_package_installed(tmp_path):
    script = "import gzip, pickle, sys; print(next(pickle.load(sys.stdin.buffer)(gzip.compress(b'abc'), 'gz'))[0])"
    pickled_func = cloudpickle.dumps(inspect_text)
    result = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=pickled_func,
        cwd=tmp_path,
        capture_output=True,
    )
    assert result.stdout.strip() == b"3"


def test_cached_context_unpersists_on_exception(spark):
    with pytest.raises(ZeroDivisionError), cached(spark.range(3)) as df:
        assert df.is_cached
        raise ZeroDivisionError
    assert not df.is_cached


def test_concurrent_results_preserve_input_order(spark):
    assert concurrently(
        spark, lambda size: spark.range(size).count(), range(12)
    ) == list(range(12))
