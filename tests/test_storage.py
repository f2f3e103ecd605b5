from gableflow.storage import write_table


def test_write_with_few_partitions_avoids_sort(spark, output):
    written_df = write_table(
        spark.range(1000).selectExpr("id", "id % 3 > 0 AS kept"), output, "kept"
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "InsertIntoHadoopFsRelation" in plan and "Sort" not in plan
    assert dict(written_df.groupBy("kept").count().collect()) == {True: 666, False: 334}
