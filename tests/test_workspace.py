from pathlib import Path
from types import SimpleNamespace

import pytest

from tallymart.workspace import (
    materialize,
    materialized,
    new_scratch_path,
    get_shared_folder,
)


def test_scratch_files_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3 and all(
        checkpoint_dir in uri for uri in materialized_df.inputFiles()
    )
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


def test_materialized_files_are_deleted_on_context_exit(spark):
    with materialized(spark.range(3)) as materialized_df:
        files = [
            Path(uri.removeprefix("file://")) for uri in materialized_df.inputFiles()
        ]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)


def test_cluster_does_not_fall_back_to_local_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
