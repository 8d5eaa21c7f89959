"""Helpers for inspecting Spark query plans and execution metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def executed_plan(rows: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. After the DataFrame is collected, this is the final adaptive (AQE) plan."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), mode
    )


def sort_memory(rows: DataFrame) -> int:
    """Execute the DataFrame and return the peak memory of its Sort nodes in bytes, summed over all tasks."""
    plan = rows._jdf.queryExecution().executedPlan()
    plan.execute().count()
    nodes, total_bytes = [plan], 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Sort":
            total_bytes += node.metrics().apply("peakMemory").value()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total_bytes


def max_partition_rows(rows: DataFrame) -> int:
    """Return the row count of the largest output partition."""
    return max(
        count for _, count in rows.groupBy(spark_partition_id()).count().collect()
    )
