"""Test state isolation between streaming queries that share a SparkSession."""

import pytest
from pyspark.sql.functions import expr

from gableflow.streaming.running import StreamRun
from tests.helpers import collect_tuples


@pytest.fixture
def frequent_maintenance(spark):
    """Yield settings for frequent state store maintenance. The timer is process-wide and started by the first query."""
    state_store = spark._jvm.org.apache.spark.sql.execution.streaming.state.StateStore
    state_store.stop()
    yield {"spark.sql.streaming.stateStore.maintenanceInterval": "200ms"}
    state_store.stop()


def test_one_off_join_is_unaffected_by_earlier_query_state_maintenance(
    spark, tmp_path, output, frequent_maintenance
):
    spark.range(3).write.parquet(str(tmp_path / "keys"))
    keys_df = spark.readStream.schema("id bigint").parquet(str(tmp_path / "keys"))
    earlier_run = StreamRun(
        str(tmp_path / "earlier"), state_partitions=1, settings=frequent_maintenance
    )
    earlier_run.append_batches(
        keys_df.dropDuplicates(), str(tmp_path / "distinct")
    ).wait()

    # Sleep so that the join task is still running when the maintenance timer fires.
    joined_df = keys_df.join(keys_df, "id").withColumn(
        "pause", expr("reflect('java.lang.Thread', 'sleep', 1000L)")
    )
    one_off_run = StreamRun(str(tmp_path / "one-off"), state_partitions=1).holding(
        spark, 6
    )
    result_df = one_off_run.append_batches(joined_df, output).result()
    assert sorted(collect_tuples(result_df.select("id"))) == [(0,), (1,), (2,)]
