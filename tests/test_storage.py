"""Work folders, versioned tables and committed attempts."""

import os

import pytest

from quarry.session import job_dir, run_dir, work_root
from quarry.sources import storage


def test_folders_are_stable_per_job_and_new_per_run(spark):
    root = "/data/tables"
    assert job_dir(spark, "a", root) == job_dir(spark, "a", root)
    assert job_dir(spark, "a", root) != job_dir(spark, "b", root)
    assert job_dir(spark, "a", root).startswith(work_root(spark))
    assert run_dir(spark, "a", root) != run_dir(spark, "a", root)


def test_versions_become_visible_only_when_complete(spark, scratch_dir):
    base = os.path.join(scratch_dir, "table")
    with pytest.raises(FileNotFoundError):
        storage.read_latest_version(spark, base)
    storage.publish_version(spark.range(3), base)
    # A version folder without its completion marker, as left by an interrupted write.
    os.makedirs(os.path.join(base, "v=2"))
    assert storage.read_latest_version(spark, base).count() == 3
    path = storage.publish_version(spark.range(5), base)
    assert path.endswith("v=3") and storage.read_latest_version(spark, base).count() == 5


def test_last_committed_attempt_wins(spark, scratch_dir):
    base = os.path.join(scratch_dir, "job")
    first, second, lost = storage.new_attempt(), storage.new_attempt(), storage.new_attempt()
    storage.write_attempt(spark.range(2), base, "out", "batch_id", 1, first)
    storage.commit(spark, base, "batch_id", 1, first)
    storage.write_attempt(spark.range(7), base, "out", "batch_id", 1, second)
    storage.commit(spark, base, "batch_id", 1, second)
    storage.write_attempt(spark.range(4), base, "out", "batch_id", 2, lost)
    assert storage.committed(spark, base, "batch_id") == [(1, second)]
    rows = storage.read_committed(spark, base, "batch_id", "out")
    assert rows.count() == 7 and dict(rows.dtypes)["batch_id"] == "bigint"
    assert storage.read_committed(spark, base, "batch_id", "out", below=1) is None
