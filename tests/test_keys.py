"""Dense ids are 1..n and do not depend on partitioning."""

from pyspark.sql import functions as F

from motorlake.operators.keys import distinct_rows, number_in_order, number_rows


def _rows(spark, input_parts):
    return spark.range(0, 5000, numPartitions=input_parts).select(
        (F.col("id") * 7919 % 5000).alias("k"), F.when(F.col("id") % 97 == 0, None).otherwise(F.col("id") % 13).alias("g"))


def _ordered(spark, parts, input_parts):
    found = number_in_order(_rows(spark, input_parts), "row_id", ["g", "k"], num_partitions=parts)
    return sorted((r["g"] is None, r["g"], r["k"], r["row_id"]) for r in found.collect())


def test_dense_and_ordered(spark):
    assert [x[3] for x in _ordered(spark, 7, 3)] == list(range(1, 5001))  # sorted by key (nulls last) gives 1..n


def test_independent_of_partitioning(spark):
    assert _ordered(spark, 7, 3) == _ordered(spark, 2, 11) == _ordered(spark, 1, 1)
    first, second = (sorted(tuple(r) for r in number_rows(_rows(spark, n), "row_id", ["g", "k"]).collect()) for n in (3, 11))
    assert first == second and [r[0] for r in first] == list(range(1, 5001))


def test_groups_are_numbered_by_themselves(spark):
    for parts in (1, 2, 9):
        found = number_in_order(_rows(spark, 4), "row_id", ["k"], within="g", num_partitions=parts).collect()
        for group in {r["g"] for r in found}:
            own = sorted((r["k"], r["row_id"]) for r in found if r["g"] == group)
            assert [i for _, i in own] == list(range(1, len(own) + 1))


def test_start_offset_and_empty(spark):
    assert sorted(r["i"] for r in number_rows(spark.range(10).toDF("k"), "i", ["k"], start=101).collect()) == list(range(101, 111))
    assert number_rows(spark.range(0).toDF("k"), "i", ["k"]).count() == 0
    assert number_in_order(spark.range(0).toDF("k"), "i", ["k"]).count() == 0


def test_repeated_rows_are_found_and_numbered_once(spark):
    rows = spark.createDataFrame([(1, 0.0), (1, -0.0), (None, 5.0), (None, 5.0), (2, None), (2, None), (2, 1.0)], "g int, k double").repartition(5)
    assert distinct_rows(rows).count() == 4
    found = number_rows(rows, "i", ["g", "k"], repeats=True)
    assert sorted(r["i"] for r in found.collect()) == [1, 2, 3, 4] and found.columns == ["i", "g", "k"]
