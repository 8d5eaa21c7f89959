"""Streaming aggregations that publish a full snapshot of a small report after every micro-batch.

State is one row per make or window. That is small enough to run without a watermark, so late rows are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.cleaning import clean
from forecourt.operators.makes import make_stats
from forecourt.operators.monitoring import gate_windows
from forecourt.rules import Rules
from forecourt.sinks.snapshots import publish_snapshot, read_snapshot
from forecourt.streaming.runner import start_stream


def start_make_stats(
    raw: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains price and mileage statistics per make."""
    return _start_report(make_stats(clean(raw)), folder, every)


def start_gate_windows(
    raw: DataFrame, folder: str, rules: Rules, every: str | None = None
) -> StreamingQuery:
    """Evaluate the quality gates over one-day sliding windows of posting time. Late rows update their windows."""
    return _start_report(gate_windows(clean(raw), rules), folder, every)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest report snapshot published by one of these streams."""
    return read_snapshot(spark, f"{folder}/report").rows


def _start_report(
    report_df: DataFrame, folder: str, every: str | None
) -> StreamingQuery:
    return start_stream(
        report_df,
        folder,
        lambda df, _: publish_snapshot(df, f"{folder}/report"),
        "complete",
        every,
    )
