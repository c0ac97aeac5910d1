"""Tests for the storage location of intermediate results."""

from types import SimpleNamespace

import pytest

from tillroll import workspace
from tillroll.errors import ConfigurationError


def test_intermediate_tables_are_written_to_the_shared_folder(spark):
    shared_folder = spark.conf.get(
        workspace.SHARED_FOLDER_SETTING, spark.sparkContext.getCheckpointDir()
    )
    materialized_df = workspace.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        shared_folder.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder(master):
    fake_spark = SimpleNamespace(
        conf={"spark.master": master},
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(fake_spark)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    actions = [spark.range(size).count for size in (3, 1, 2)]
    assert workspace.run_concurrently(spark, actions) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, [*actions, lambda: 1 / 0])
