"""Tests for the shared checkpoint directory and concurrent job execution."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.rows import listed
from wayhouse.session import (
    CHECKPOINT_DIR_KEY,
    MAX_CONCURRENT_JOBS,
    in_parallel,
    materialize,
    get_shared_dir,
    working_copy,
)


def mock_session_without_shared_dir(master: str) -> Mock:
    session = Mock(conf={"spark.master": master})
    checkpoint_dirs = [None]
    session.sparkContext = Mock(
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    return session


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert listed(materialized_df) == [0, 1, 2]
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in path
        for path in materialized_df.inputFiles()
    )


def test_working_copy_deletes_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    with working_copy(spark.range(3), "numbers") as temp_df:
        files = [Path(path.removeprefix("file:")) for path in temp_df.inputFiles()]
        assert all(path.exists() for path in files)
    assert not any(path.exists() for path in files) and materialized_df.count() == 3


def test_only_local_session_falls_back_to_temp_dir():
    local_session = mock_session_without_shared_dir("local[2]")
    assert (
        get_shared_dir(local_session) == get_shared_dir(local_session)
        and Path(get_shared_dir(local_session)).is_dir()
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(mock_session_without_shared_dir("yarn"))


def test_parallel_jobs_preserve_result_order_and_fail_fast(spark):
    assert in_parallel(spark, lambda size: spark.range(size).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    failing_job = Mock(side_effect=KeyError)
    with pytest.raises(KeyError):
        in_parallel(spark, failing_job, range(100))
    assert failing_job.call_count <= MAX_CONCURRENT_JOBS
