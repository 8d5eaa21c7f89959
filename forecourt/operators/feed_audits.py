"""CSV feed audits for sellers: header errors, malformed records, schema drift, duplicate uploads and upload gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    col,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    element_at,
    explode,
    expr,
    lead,
    least,
    lit,
    lower,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from forecourt.columns import CRITICAL_FIELDS, HEADERS
from forecourt.functions.csv_text import is_unclosed
from forecourt.functions.dates import run_date, seconds_between
from forecourt.functions.expressions import (
    concat_matching_keys,
    evaluate_once,
    first_matching_key,
    is_true,
)
from forecourt.functions.hashing import sha256_digest
from forecourt.operators.joins import lookup
from forecourt.operators.ordered import SlicedOrder, time_slice
from forecourt.rules import Rules
from forecourt.scratch import materialize
from forecourt.sources.feeds import with_fields


def explode_header_names(headers: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per raw header name in each file, with its 1-based position and any ``extra_cols``."""
    names = headers.select(
        "file_id", posexplode("header").alias("pos", "header_name"), *extra_cols
    )
    return names.withColumn("pos", col("pos") + 1)


def find_header_errors(headers: DataFrame) -> DataFrame:
    """Find ``absent``, ``repeated`` and ``extra`` names in each header. Only extra names are non-blocking."""
    expected = lit(list(HEADERS))
    name = col("header_name")
    occurrences = col("occurrences")
    errors = array(
        when(occurrences == 0, "absent"),
        when(occurrences > 1, "repeated"),
        when(~array_contains(expected, name), "extra"),
    )
    # Missing names are appended after the actual header names and do not count as occurrences.
    all_names = posexplode(concat("header", array_except(expected, "header"))).alias(
        "place", "header_name"
    )
    return (
        headers.where((col("absent_names") > 0) | (size("header") > len(HEADERS)))
        .select("file_id", size("header").alias("written"), all_names)
        .groupBy("file_id", name)
        .agg(count_if(col("place") < col("written")).cast("int").alias("occurrences"))
        .select(
            "file_id", name, explode(array_compact(errors)).alias("fault"), occurrences
        )
        .withColumn("blocking", col("fault") != "extra")
    )


def renamed_columns_gate(headers: DataFrame) -> DataFrame:
    """Check that each file has the critical columns after case-insensitive header renaming.

    This is less strict than the raw header gate: headers that differ in case or already use the clean names pass.
    """
    missing_conditions = {
        field.clean: ~(
            array_contains("header", field.clean)
            | array_contains("lowered", field.header.lower())
        )
        for field in CRITICAL_FIELDS
    }
    return (
        headers.withColumn("lowered", transform("header", lower))
        .select(
            "file_id", concat_matching_keys(missing_conditions).alias("absent_columns")
        )
        .withColumn("passed", col("absent_columns") == "")
    )


def find_malformed_records(lines: DataFrame) -> DataFrame:
    """Find lines a permissive read would silently pad, truncate or treat as data, each with its first ``fault``."""
    field_count = size("fields")
    header_size = size("header")
    errors = {
        "unclosed_quote": is_unclosed(element_at("fields", -1)),
        "repeated_header": col("line_text") == col("header_line"),
        "short": field_count < header_size,
        "long": field_count > header_size,
    }
    flagged = with_fields(lines.where("record_no > 0")).select(
        "file_id",
        "record_no",
        first_matching_key(errors).alias("fault"),
        field_count.alias("field_count"),
        "line_text",
    )
    return evaluate_once(flagged, "fault").where("fault IS NOT NULL")


def detect_schema_drift(headers: DataFrame, slice_files: int = 100_000) -> DataFrame:
    """Find files whose header differs from the seller's previous file, either in ``names`` or only in ``layout``.

    A time bucket with more than ``slice_files`` files from one seller, such as a bulk upload, is further split by
    file ID range.
    """
    with_header = headers.where("seller_id IS NOT NULL AND size(header) > 0")
    time_bucket = time_slice(with_header, "landed_at").alias("stretch")
    files = materialize(
        with_header.select("file_id", "seller_id", "landed_at", "header", time_bucket)
    )
    hot_buckets = (
        files.groupBy("seller_id", "stretch").count().where(col("count") > slice_files)
    )
    with_counts = lookup(files, hot_buckets, ["seller_id", "stretch"])
    slice_no = expr(
        f"if(count IS NULL, stretch, xxhash64(landed_at, file_id DIV {slice_files}))"
    )
    by_seller = SlicedOrder(["seller_id"], ["landed_at", "file_id"], slice_no)
    paired = by_seller.with_previous(
        with_counts, struct("file_id", "header"), "previous"
    )
    changes = paired.where("header <> previous.header").selectExpr(
        "file_id",
        "seller_id",
        "previous.file_id AS previous_file_id",
        "size(array_except(header, previous.header)) AS added_names",
        "size(array_except(previous.header, header)) AS dropped_names",
    )
    return changes.selectExpr(
        "*", "if(added_names + dropped_names > 0, 'names', 'layout') AS change_kind"
    )


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Find uploads with the same content as an earlier one. Content is read once; only its digest is shuffled."""
    columns = ("landed_at", "file_id", "seller_id")
    files = materialize(
        uploads.where("csv_text <> ''").select(
            *columns, sha256_digest("csv_text").alias("digest")
        )
    )
    digests = files.groupBy("digest").agg(
        F.min(struct(*columns)).alias("first"), count("*").alias("times_sent")
    )
    duplicates = lookup(
        files, digests.where("times_sent > 1"), ["digest"], "inner"
    ).where("file_id <> first.file_id")
    return duplicates.select(
        "file_id",
        col("first.file_id").alias("first_file_id"),
        seconds_between("first.landed_at", "landed_at").alias("seconds_later"),
        is_true(col("seller_id") == col("first.seller_id")).alias("same_seller"),
    )


def find_upload_gaps(uploads: DataFrame, rules: Rules) -> DataFrame:
    """Find each seller's ranges of run dates without an upload, from its first file through the current run date.

    Uploads are deduplicated to one row per seller and date, so the window size does not depend on the file count.
    """
    days = (
        uploads.where("seller_id IS NOT NULL")
        .select("seller_id", run_date("landed_at").alias("day"))
        .distinct()
    )
    next_day = lead("day").over(Window.partitionBy("seller_id").orderBy("day"))
    gaps = days.select(
        "seller_id",
        date_add("day", 1).alias("first_missed"),
        least(date_sub(next_day, 1), lit(rules.run_time.date())).alias("last_missed"),
    )
    return gaps.withColumn(
        "missed_days", datediff("last_missed", "first_missed") + 1
    ).where("missed_days > 0")
