from pyspark.sql import functions as F

from scenelake import scaling
from scenelake.session import get_checkpoint_dir
from tests.compare import assert_rows


def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, session_conf):
    session_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    skewed_df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "1 AS salt"
    )
    lookup_df = spark.range(0, 200).selectExpr("id DIV 2 AS key", "id AS value")
    for how in ("inner", "left"):
        joined_df = scaling.salted_join(skewed_df, lookup_df, ["key"], "id", how)
        assert_rows(joined_df, skewed_df.join(lookup_df, "key", how).collect())
    hot_key_df = joined_df.withColumn("task", F.spark_partition_id()).where("key = 0")
    assert hot_key_df.select("task").distinct().count() > 2


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    staged_df = scaling.stage_as_parquet(spark.range(3))
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )
    assert scaling.stage_as_parquet(spark.range(0)).columns == ["id"]


def test_bloom_filter_split_assigns_each_row_to_exactly_one_output(spark, monkeypatch):
    monkeypatch.setattr(scaling, "SIEVE_PAGES", 1)
    df = spark.range(20_000).selectExpr(
        "nullif(id, 499) AS id", "1 AS page", "2 AS bitmap"
    )
    candidates_df, unmatched_df = scaling.split_by_bloom_filter(
        df, spark.range(10_000), ["id"]
    )
    assert_rows(candidates_df.union(unmatched_df), df.collect())
    assert (
        unmatched_df.where("id < 10000").isEmpty()
        and 10_000 < candidates_df.count() < 15_000
    )
