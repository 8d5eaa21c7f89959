"""Batch and streaming readers for the Parquet landing tables, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.columns import RAW_SCHEMA
from forecourt.files import escape_glob

SCHEMAS = {
    "raw_listings": (
        "record_id bigint, listing_id bigint, seller_id bigint, relist_of bigint, posted_at timestamp, "
        f"landed_at timestamp, {RAW_SCHEMA}"
    ),
    "feed_files": "file_id bigint, seller_id bigint, file_path string, landed_at timestamp, csv_text string",
    "listing_removals": (
        "removal_id bigint, listing_id bigint, removed_at timestamp, landed_at timestamp, reason string"
    ),
    "sellers": "seller_id bigint, seller_name string, seller_kind string, market_area string",
    "model_catalog": (
        "model_id bigint, make_name string, model_name string, body_style string, first_year int, last_year int, "
        "list_price_usd double"
    ),
    "value_aliases": "alias_id bigint, field_name string, alias_text string, standard_text string",
}

# Limit the input per micro-batch so that a large backlog is committed incrementally.
BATCH_BYTES = 64 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet`` as a stream that picks up new files."""
    # The file stream source rejects a path to a single file, but accepts a glob pattern that matches it.
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
