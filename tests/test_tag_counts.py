"""Tests that tag counting and clustering process a bounded number of viewings per task."""

from pyspark.sql import functions as F

from nextreel.feedback import habits
from tests.support import assert_rows_equal


def test_partition_count_scales_with_viewings(spark, monkeypatch):
    monkeypatch.setattr(habits, "VIEWINGS_PER_TASK", 100, raising=False)
    light_viewings = spark.range(4000).selectExpr(
        "id div 2 AS user_id", "id % 2 AS item_id"
    )
    heavy_viewings = spark.range(150).selectExpr("-1L AS user_id", "id AS item_id")
    titles = spark.range(150).selectExpr(
        "id AS item_id", "array('a', 'a', NULL) AS tags"
    )
    counts = habits.count_user_tags(light_viewings.union(heavy_viewings), titles)
    assert_rows_equal(
        counts, [(-1, "a", 150), *[(user, "a", 2) for user in range(2000)]]
    )
    partition_sizes = counts.groupBy(F.spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] <= 100
