from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from meterbook.errors import MeterbookError
from meterbook.plans.parallel import run_in_parallel
from meterbook.plans.workspace import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)


def local_path(uri: str) -> Path:
    return Path(urlsplit(uri).path)


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(
            fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(MeterbookError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_cluster_session({}))


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(5), "test")
    assert df.count() == 5
    assert all(
        local_path(file).is_relative_to(local_path(get_shared_folder(spark)))
        for file in df.inputFiles()
    )


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    unscoped_folder = create_scratch_folder(spark, "test")
    with scratch_scope():
        scoped_folders = [
            create_scratch_folder(spark, "test"),
            *run_in_parallel(spark, lambda: create_scratch_folder(spark, "test")),
        ]
        assert all(local_path(folder).exists() for folder in scoped_folders)
    assert local_path(unscoped_folder).exists()
    assert not any(local_path(folder).exists() for folder in scoped_folders)


def test_run_in_parallel_raises_after_remaining_tasks_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
