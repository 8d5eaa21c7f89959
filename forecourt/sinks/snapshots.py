"""Versioned snapshots that can be republished without affecting concurrent readers."""

import uuid
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.sinks.journal import Journal


class Snapshot(NamedTuple):
    """A published DataFrame and its commit metadata."""

    rows: DataFrame
    notes: dict[str, Any]


def publish_snapshot(df: DataFrame, path: str, **notes: Any) -> None:
    """Write ``df`` as a new snapshot version, then atomically switch readers to it."""
    version = f"versions/{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{version}")
    Journal(df.sparkSession, f"{path}/journal").append(
        version=version, schema=df.schema.jsonValue(), notes=notes
    )


def read_snapshot(spark: SparkSession, path: str) -> Snapshot:
    """Read the latest published snapshot."""
    entry = Journal(spark, f"{path}/journal").last()
    if entry is None:
        raise FileNotFoundError(f"Nothing has been published at {path}")
    df = spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
        f"{path}/{entry['version']}"
    )
    return Snapshot(df, entry["notes"])
