"""Tests for distributed row numbering."""

from pyspark.sql import Window
from pyspark.sql.functions import col, lit, row_number

from forecourt.llm.numbering import with_row_numbers
from tests.compare import assert_same_rows
from tests.plans import max_partition_rows


def test_row_numbers_match_window_function(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 600, 1, 5).selectExpr(
        "nullif(id % 3, 0) AS group", "string(nullif(id % 41, 0)) AS name"
    )
    order_by = [col("name").asc_nulls_last()]
    expected = df.withColumn(
        "n", row_number().over(Window.partitionBy("group").orderBy(*order_by)) - 1
    )
    assert_same_rows(with_row_numbers(df, ["group"], order_by, "n"), expected.collect())
    assert with_row_numbers(df.where("false"), [], order_by, "n").collect() == []


def test_identical_rows_are_numbered_across_multiple_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered = with_row_numbers(
        spark.range(0, 4000, 1, 16).select(lit("same").alias("name")), [], ["name"], "n"
    )
    assert sorted(row.n for row in numbered.collect()) == list(range(4000))
    assert max_partition_rows(numbered) <= 3000
