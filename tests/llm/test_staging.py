"""Test skew join handling and cleanup for intermediate tables."""

import pytest
from pyspark.sql import functions as F

from meterlake.llm.staging import cached_on_disk, stored, workspace
from meterlake.session import temporary_settings
from meterlake.sources import storage

SMALL_TASK_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "32",
}


def test_skewed_join_key_is_split_across_tasks(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = spark.range(60_000).selectExpr("id AS key", "-id AS name")
    with temporary_settings(
        spark, {**SMALL_TASK_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = stored(
            skewed_df.join(lookup_df, "key").withColumn("task", F.spark_partition_id())
        )
    assert joined_df.count() == 60_000
    assert joined_df.filter("key = 0").select("task").distinct().count() >= 4


def test_cleans_up_cache_and_staged_files_on_failure(spark):
    with pytest.raises(ZeroDivisionError), workspace(spark) as materialize:
        with cached_on_disk(spark.range(3)) as cached_df:
            files = materialize(cached_df).inputFiles()
            raise ZeroDivisionError
    assert not cached_df.storageLevel.useDisk
    assert files
    assert not any(storage.exists(spark, path) for path in files)
