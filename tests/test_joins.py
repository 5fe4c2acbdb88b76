import random

from pyspark.sql import functions as F

from league_analytics.operators.joins import by_manager, salted_join


def test_salted_join_equals_plain_join(spark):
    rnd = random.Random(2)
    # One key holds most rows, as one very large league would.
    big = spark.createDataFrame(
        [(1 if rnd.random() < 0.8 else rnd.randint(2, 9), m) for m in range(2000)], "league_id bigint, manager_id bigint"
    )
    small = spark.createDataFrame([(k, k * 10) for k in range(1, 8)], "league_id bigint, total bigint")
    for how in ("inner", "left"):
        salted = salted_join(big, small, ["league_id"], F.col("manager_id"), how=how, buckets=7)
        plain = big.join(small, ["league_id"], how)
        assert sorted(salted.collect()) == sorted(plain.select(*salted.columns).collect())


def test_larger_tables_get_more_partitions_not_larger_ones(spark):
    for managers, parts in ((1_000, 10), (4_000, 40)):
        together = by_manager(spark.range(managers).select((F.col("id") % (managers // 2)).alias("manager_id")), managers, 100)
        found = together.groupBy(F.spark_partition_id().alias("part")).agg(F.count("*").alias("rows"), F.count_distinct("manager_id").alias("managers")).collect()
        assert together.rdd.getNumPartitions() == parts and max(row.rows for row in found) < 200
        assert sum(row.managers for row in found) == managers // 2
