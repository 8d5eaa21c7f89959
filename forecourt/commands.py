"""CLI job implementations. Each function's docstring is used as its help text."""

import inspect
import logging
from argparse import Namespace
from dataclasses import fields
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.columns import RAW_COLUMNS
from forecourt.functions.dates import run_date
from forecourt.models.price import PriceModel
from forecourt.operators.cleaning import clean, curate
from forecourt.operators.feed_gates import enforce_file_gates
from forecourt.operators.versions import landed_between, latest_versions
from forecourt.plans import etl, statistics
from forecourt.plans.accounting import run_audited_etl, log_skipped_files
from forecourt.plans.backlog import Backlog
from forecourt.plans.daily import run_daily
from forecourt.plans.incremental import IncrementalLoad
from forecourt.plans.live import LiveAdverts, RunningMakeStats
from forecourt.plans.quarantine import (
    DailyBatches,
    replay_quarantine,
    load_with_quarantine,
)
from forecourt.queries.index import QUERIES
from forecourt.queries.period import Period
from forecourt.rules import RUN_HOUR, Rules
from forecourt.scratch import scratch_folder
from forecourt.sinks.batches import BatchedYears
from forecourt.sinks.compaction import compact_year_partitions
from forecourt.sinks.folders import overwrite_folder
from forecourt.sinks.warehouse import WarehouseTable
from forecourt.sources.csv_folder import folder_feed, read_export
from forecourt.sources.feeds import Feed, read_records, feed_from_uploads
from forecourt.sources.tables import read_table, stream_table
from forecourt.streaming.clock import RollingRules
from forecourt.streaming.dashboards import start_gate_windows, start_make_stats
from forecourt.streaming.ingest import (
    start_curating,
    start_dropping_resends,
    start_feed_ingest,
)
from forecourt.streaming.live import start_upserting
from forecourt.streaming.price_cuts import start_price_cuts
from forecourt.streaming.sale_matches import start_sale_matches

log = logging.getLogger(__name__)

_FEED_SOURCES = ("csv", "feed_files")

# Factories that bind each streaming job to its inputs, given a streaming table reader and the rules.
STREAMS = {
    "feed-ingest": lambda read_stream, rules: partial(
        start_feed_ingest, read_stream("feed_files"), rules=rules
    ),
    "curate": lambda read_stream, rules: partial(
        start_curating, read_stream("raw_listings"), rules=rules
    ),
    "drop-resends": lambda read_stream, _: partial(
        start_dropping_resends, read_stream("raw_listings")
    ),
    "make-stats": lambda read_stream, _: partial(
        start_make_stats, read_stream("raw_listings")
    ),
    "gate-windows": lambda read_stream, rules: partial(
        start_gate_windows, read_stream("raw_listings"), rules=rules
    ),
    "price-cuts": lambda read_stream, rules: partial(
        start_price_cuts, read_stream("raw_listings"), rules=rules
    ),
    "upsert": lambda read_stream, rules: partial(
        start_upserting,
        read_stream("raw_listings"),
        read_stream("listing_removals"),
        rules=rules,
    ),
    "sale-matches": lambda read_stream, rules: partial(
        start_sale_matches,
        read_stream("raw_listings"),
        read_stream("listing_removals"),
        rules=rules,
    ),
}


def validate(spark: SparkSession, options: Namespace) -> None:
    """Run the raw quality gates on the input files and fail on the first rejected file."""
    enforce_file_gates(_read_feed(spark, options).lines(), _rules(options))


def load(spark: SparkSession, options: Namespace) -> None:
    """Clean, validate and curate the records, overwrite the year partitions and reload the warehouse table."""
    etl_args = _table(options), _rules(options), options.watermark
    if options.source in _FEED_SOURCES:
        audit_path = options.account or f"{scratch_folder(spark, 'account')}/files"
        run_audited_etl(
            _read_feed(spark, options).lines(),
            options.output,
            audit_path,
            *etl_args,
            options.strict,
        )
    else:
        etl.run_etl(_read_input_records(spark, options), options.output, *etl_args)


def stats(spark: SparkSession, options: Namespace) -> None:
    """Write price and mileage statistics per make to a single file."""
    statistics.run_make_stats(
        clean(_read_input_records(spark, options)), options.output
    )


def stress(spark: SparkSession, options: Namespace) -> None:
    """Stress-test the per-make statistics on replicated data skewed towards one make."""
    clean_df = clean(_read_input_records(spark, options))
    statistics.run_stress_test(
        clean_df,
        options.output,
        options.hot_make,
        options.factor,
        options.share,
        options.seed,
    )


def daily(spark: SparkSession, options: Namespace) -> None:
    """Validate the files, load those that pass, then write their statistics."""
    result = run_daily(
        _read_feed(spark, options),
        options.output,
        _table(options),
        _rules(options),
        options.watermark,
    )
    log.info("%s", result)


def backlog(spark: SparkSession, options: Namespace) -> None:
    """Validate and load each file not yet recorded in the ledger."""
    feed = _read_feed(spark, options)
    Backlog(spark, options.output, _rules(options), feed.id_type).run(
        feed, options.files_per_batch
    )


def quarantine(spark: SparkSession, options: Namespace) -> None:
    """Write valid rows to OUTPUT/accepted, and invalid rows with their rejection reasons to OUTPUT/rejected."""
    records = _read_input_records(spark, options)
    load_with_quarantine(
        records,
        f"{options.output}/accepted",
        f"{options.output}/rejected",
        _rules(options),
    )


def replay(spark: SparkSession, options: Namespace) -> None:
    """Revalidate the quarantined rows at INPUT and load those that now pass into the year partitions at OUTPUT."""
    replay_quarantine(spark, options.output, options.input, _rules(options))


def load_days(spark: SparkSession, options: Namespace) -> None:
    """Append one batch of listings for each complete day not yet loaded, without running quality gates."""
    rules = _rules(options)
    DailyBatches(spark, options.output).load(
        _read_complete_days(spark, options, rules), rules
    )


def withdraw(spark: SparkSession, options: Namespace) -> None:
    """Move daily batches that fail a quality gate from the load-days table at OUTPUT to its holding directory."""
    rules = _rules(options)
    DailyBatches(spark, options.output).withdraw_failed(
        _read_complete_days(spark, options, rules), rules
    )


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Overwrite only the year partitions from the watermark onwards."""
    records = _read_input_records(spark, options).select(*RAW_COLUMNS)
    etl.refresh_recent_years(
        records, options.output, _rules(options), options.watermark
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the year partitions at INPUT: in place for batched tables, otherwise into OUTPUT."""
    table = BatchedYears(spark, options.input)
    if (table.last_batch() is None) == (options.output is None):
        raise ValueError(
            "Give --output for plain year folders, and none for those that a job adds batches to"
        )
    if options.output:
        compact_year_partitions(
            spark, options.input, options.output, options.file_bytes
        )
    else:
        table.compact(options.file_bytes)


def incremental(spark: SparkSession, options: Namespace) -> None:
    """Append the listings that have landed since the last run."""
    IncrementalLoad(spark, options.output).run(
        read_table(spark, options.input, "raw_listings"), _rules(options)
    )


def upsert(spark: SparkSession, options: Namespace) -> None:
    """Merge newly landed versions and removals into the live listings table."""
    rules = _rules(options)
    raw, removals = (
        _read_landed_rows(spark, options, table, rules)
        for table in ("raw_listings", "listing_removals")
    )
    LiveAdverts(spark, options.output).merge(raw, removals, rules)


def running_stats(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update the stored statistics for the latest listing versions with newly landed rows."""
    rules = _rules(options)
    RunningMakeStats(spark, options.output).update(
        _read_landed_rows(spark, options, "raw_listings", rules), rules
    )


def train_prices(spark: SparkSession, options: Namespace) -> None:
    """Train a fair asking price model on the latest listing versions and save it to OUTPUT."""
    PriceModel.train(
        _read_latest_listings(spark, options), options.output, _rules(options)
    )


def score_prices(spark: SparkSession, options: Namespace) -> None:
    """Score the latest listing versions with a saved model and write them with their predicted fair price."""
    overwrite_folder(
        PriceModel.load(spark, options.model).score(
            _read_latest_listings(spark, options)
        ),
        options.output,
    )


def report(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query for the period ending at the run time and write the result as Parquet."""
    query = QUERIES[options.name]
    if "period" in inspect.signature(query).parameters:
        query = partial(query, period=Period(_rules(options), options.watermark))
    overwrite_folder(query(spark, options.input), options.output)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job until all available data is processed or, with --every, until it is stopped."""
    rules = _rules(options, Rules if options.run_time else RollingRules)
    start_query = STREAMS[options.name](
        partial(stream_table, spark, options.input), rules
    )
    start_query(folder=options.output, every=options.every).awaitTermination()


def _rules(options: Namespace, rules_cls: type[Rules] = Rules) -> Rules:
    overrides = {rule.name: getattr(options, rule.name) for rule in fields(Rules)}
    return rules_cls(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _table(options: Namespace) -> WarehouseTable:
    return WarehouseTable(options.table, options.table_location, options.table_format)


def _read_feed(spark: SparkSession, options: Namespace) -> Feed:
    if options.source == "feed_files":
        return feed_from_uploads(
            read_table(spark, options.input, "feed_files"), options.block_lines
        )
    return folder_feed(spark, options.input)


def _read_input_records(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.source == "raw_listings":
        return read_table(spark, options.input, "raw_listings")
    if options.source == "export":
        return read_export(spark, options.input)
    lines = _read_feed(spark, options).lines()
    log_skipped_files(lines)
    return read_records(lines)


def _read_landed_rows(
    spark: SparkSession, options: Namespace, table_name: str, rules: Rules
) -> DataFrame:
    return landed_between(
        read_table(spark, options.input, table_name), options.since, rules.run_time
    )


def _read_complete_days(
    spark: SparkSession, options: Namespace, rules: Rules
) -> DataFrame:
    last_run_date = (rules.run_time - timedelta(hours=RUN_HOUR)).date()
    return read_table(spark, options.input, "raw_listings").where(
        run_date("landed_at") <= last_run_date
    )


def _read_latest_listings(spark: SparkSession, options: Namespace) -> DataFrame:
    return latest_versions(
        curate(read_table(spark, options.input, "raw_listings"), _rules(options))
    )
