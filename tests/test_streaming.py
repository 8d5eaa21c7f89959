"""Test that streaming queries match their batch results despite out-of-order data, restarts and crashes."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from forecourt.columns import RAW_COLUMNS
from forecourt.functions.dates import DAY_MICROS
from forecourt.operators.cleaning import curate, rejected_rows
from forecourt.plans.backlog import FeedIntake
from forecourt.queries import streams
from forecourt.queries.feeds import VALIDATE_FEED_FILES_SQL
from forecourt.queries.index import get_reference_sql
from forecourt.queries.period import raw_rows
from forecourt.sinks.journal import Journal
from forecourt.sources.tables import stream_table
from forecourt.streaming import dashboards, ingest, price_cuts, sale_matches
from forecourt.streaming.clock import RollingRules
from tests.builders import (
    RULES,
    SimulatedCrash,
    advert,
    at,
    make_df,
    append_to_table,
    make_raw_df,
    make_removal,
    stop,
)
from tests.compare import as_tuples, assert_matches_sql, assert_same_rows
from tests.odd_tables import make_edge_case_tables
from tests.plans import executed_plan, max_partition_rows

MATCH_WINDOW_MICROS = 30 * DAY_MICROS


@pytest.fixture
def output(monkeypatch, tmp_path):
    """Pin the predefined streaming queries to one output directory so each run resumes from the previous one."""
    monkeypatch.setattr(streams, "scratch_folder", lambda *_: str(tmp_path / "output"))
    return str(tmp_path / "output")


@pytest.fixture
def run_roughly(spark, monkeypatch, tmp_path, output):
    """Stream the edge-case tables over three runs, crashing the second after it writes but before it checkpoints."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise SimulatedCrash("killed after writing")

        return original_foreach_batch(writer, write_and_crash)

    def run(query):
        for run_index in range(3):
            for table, rows in make_edge_case_tables().items():
                data_dir = append_to_table(
                    tmp_path / "input", table, rows[run_index::3]
                )
            if run_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="killed after"
                ):
                    patch.setattr(
                        DataStreamWriter, "foreachBatch", foreach_batch_with_crash
                    )
                    query(spark, data_dir)
            else:
                result_df = query(spark, data_dir)
        return result_df, data_dir

    return run


def assert_each_version_once(result_df, raw_df):
    output_rows = as_tuples(result_df)
    input_rows = as_tuples(
        raw_df.select("listing_id", "posted_at", *RAW_COLUMNS, "record_id")
    )
    assert set(output_rows) <= set(input_rows)
    assert_same_rows(
        [row[:-1] for row in output_rows], {row[:-1] for row in input_rows}
    )


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_make_stats,
        streams.stream_gate_windows,
        streams.stream_listings_upsert,
        streams.stream_price_cuts,
        streams.stream_sale_matches,
    ],
)
def test_stream_matches_reference_sql_after_restart_and_replay(run_roughly, query):
    result_df, data_dir = run_roughly(query)
    assert_matches_sql(result_df, get_reference_sql(query), data_dir)


def test_feed_ingest_loads_files_exactly_once_and_records_rejections(
    spark, run_roughly, output
):
    result_df, data_dir = run_roughly(streams.stream_feed_ingest)
    assert_matches_sql(result_df, streams.STREAM_FEED_INGEST_SQL, data_dir)
    rejected_df = (
        FeedIntake(spark, output, RULES).verdicts().where("rejected_as = 'raw'")
    )
    expected_sql = f"SELECT file_id, failed_check FROM ({VALIDATE_FEED_FILES_SQL}) WHERE NOT passed"
    assert_matches_sql(
        rejected_df.select("file_id", "failed_check"), expected_sql, data_dir
    )


def test_each_record_is_curated_or_quarantined_exactly_once(spark, run_roughly, output):
    result_df, data_dir = run_roughly(streams.stream_curate_listings)
    assert_matches_sql(result_df, streams.STREAM_CURATE_LISTINGS_SQL, data_dir)
    quarantine_df = ingest.read_quarantine(spark, output)
    assert_same_rows(
        quarantine_df,
        rejected_rows(raw_rows(spark, data_dir).distinct(), RULES).select(
            *quarantine_df.columns
        ),
    )


def test_deduplication_drops_late_arriving_duplicates(spark, run_roughly):
    result_df, data_dir = run_roughly(streams.stream_drop_resends)
    assert_each_version_once(result_df, raw_rows(spark, data_dir))


def test_deduplication_drops_duplicates_from_full_dataset(spark, data_dir):
    assert_each_version_once(
        streams.stream_drop_resends(spark, data_dir), raw_rows(spark, data_dir)
    )


def test_deduplication_keeps_near_duplicate_versions(spark, tmp_path):
    variants = [
        {"color_raw": None, "fuel_raw": "x"},
        {"color_raw": "x", "fuel_raw": None},
        {"color_raw": "x", "fuel_raw": ""},
        {"color_raw": "x", "fuel_raw": "null"},
        {"posted_at": at("2024-10-05T12:00:00.000001")},
        {"posted_at": None},
        {},
    ]
    data_dir = append_to_table(
        tmp_path,
        "raw_listings",
        [advert(n, listing_id=1, **overrides) for n, overrides in enumerate(variants)],
    )
    assert streams.stream_drop_resends(spark, data_dir).count() == len(variants)


def test_deduplication_does_not_materialize_backlog_and_hashes_after_shuffle(
    spark, monkeypatch, tmp_path, output
):
    plans_by_row_count = {}
    original_stored = ingest.stored

    def capture_plan(df):
        plans_by_row_count[df.count()] = executed_plan(df)
        return original_stored(df)

    def append_and_run(record_ids):
        return streams.stream_drop_resends(
            spark,
            append_to_table(
                tmp_path / "input", "raw_listings", map(advert, record_ids)
            ),
        )

    monkeypatch.setattr(ingest, "stored", capture_plan)
    assert append_and_run(range(5)).count() == 5
    assert not any(plans_by_row_count)
    assert append_and_run(range(3, 9)).count() == 9
    pre_shuffle_plan = plans_by_row_count[6].partition("Exchange")[2]
    assert "partial_first" in pre_shuffle_plan and "sha2" not in pre_shuffle_plan


def test_blank_versions_are_deduplicated_after_empty_batch_and_crash(
    spark, monkeypatch, tmp_path, output
):
    def append_and_run(*id_prefixes):
        blanks = [
            {"posted_at": None} | dict.fromkeys(RAW_COLUMNS, value)
            for value in (None, "")
        ]
        rows = [
            advert(10 * n + i, listing_id=1, **overrides)
            for n in id_prefixes
            for i, overrides in enumerate([*blanks, {}])
        ]
        return streams.stream_drop_resends(
            spark, append_to_table(tmp_path / "input", "raw_listings", rows)
        )

    assert append_and_run().count() == 0
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Journal, "append", stop)
        append_and_run(1, 1)
    assert_same_rows(
        append_and_run(2, 3).select("record_id", "make_raw"),
        [(10, None), (11, ""), (12, "Arvo")],
    )


def test_price_cut_changes_are_emitted_per_micro_batch(spark, tmp_path, output):
    for record_id, (day, price) in enumerate(
        [(10, 10000), (11, 9000), (12, 8000), (13, 9001), (1, 20000)]
    ):
        version = advert(
            record_id,
            listing_id=1,
            posted_at=at(f"2024-10-{day:02}"),
            price_raw=str(price),
        )
        streams.stream_price_cuts(
            spark, append_to_table(tmp_path / "input", "raw_listings", [version])
        )
    assert_same_rows(
        price_cuts.read_changes(spark, output).select(
            "batch", "change", "first_price", "last_price"
        ),
        [
            (1, "added", 10000.0, 9000.0),
            (2, "updated", 10000.0, 8000.0),
            (3, "withdrawn", 10000.0, 9001.0),
            (4, "added", 20000.0, 9001.0),
        ],
    )


def test_backlog_is_processed_in_multiple_micro_batches(spark, tmp_path, output):
    for record_id in range(3):
        data_dir = append_to_table(
            tmp_path / "input", "raw_listings", [advert(record_id)]
        )
    query = dashboards.start_make_stats(
        stream_table(spark, data_dir, "raw_listings", batch_bytes=1), output
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]
    assert dashboards.read_report(spark, output).first().total_listings == 3


def test_streams_accept_new_model_year_after_year_rollover(spark, tmp_path):
    for record_id, (ts, price) in enumerate(
        [("2024-12-31T23:59", 9000), ("2025-01-01", 8000), ("2025-01-02", 700)]
    ):
        timestamps = {"posted_at": at(ts), "landed_at": at(ts)}
        version = advert(
            record_id, listing_id=1, year_raw="2025", price_raw=str(price), **timestamps
        )
        data_dir = append_to_table(tmp_path / "input", "raw_listings", [version])
    raw_df = stream_table(spark, data_dir, "raw_listings", batch_bytes=1)
    rules = RollingRules(clock=col("landed_at"))
    ingest.start_curating(raw_df, f"{tmp_path}/curated", rules).awaitTermination()
    price_cuts.start_price_cuts(raw_df, f"{tmp_path}/cuts", rules).awaitTermination()

    audit_df = ingest.read_curated(spark, f"{tmp_path}/curated").select(
        "record_id", "audit_timestamp"
    )
    assert_same_rows(audit_df, [(1, datetime(2025, 1, 1)), (2, datetime(2025, 1, 2))])
    assert (
        price_cuts.read_price_cuts(spark, f"{tmp_path}/cuts").first().first_price
        == 8000
    )


def test_audit_timestamp_advances_per_batch_and_is_stable_on_replay(
    spark, monkeypatch, tmp_path, output
):
    rules = RollingRules()

    def append_and_curate(record_id):
        raw_df = stream_table(
            spark,
            append_to_table(tmp_path / "input", "raw_listings", [advert(record_id)]),
            "raw_listings",
        )
        ingest.start_curating(raw_df, output, rules).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Journal, "append", stop)
        append_and_curate(1)
    (first_attempt_ts,) = as_tuples(
        spark.read.parquet(f"{output}/listings").select("audit_timestamp")
    )
    append_and_curate(2)
    replay_ts, next_ts = as_tuples(
        ingest.read_curated(spark, output)
        .orderBy("record_id")
        .select("audit_timestamp")
    )
    assert first_attempt_ts == replay_ts < next_ts


def test_hot_keys_are_deduplicated_before_shuffle_without_python_udfs(
    spark, monkeypatch, tmp_path
):
    plans = []
    output_counts = []
    original_stored = ingest.stored
    monkeypatch.setattr(
        ingest,
        "stored",
        lambda df: plans.append(executed_plan(df)) or original_stored(df),
    )
    write_batch = ingest.deduplicating_writer(
        lambda df, _: output_counts.append(df.count()), str(tmp_path), ["id"]
    )
    for batch_id, num_keys in [(0, 3), (1, 5), (1, 5)]:
        write_batch(
            spark.range(0, 9000, 1, 4).selectExpr(
                f"id % {num_keys} AS id", "'text' AS text"
            ),
            batch_id,
        )
    assert output_counts == [3, 2]
    assert "partial_first" in plans[0].partition("Exchange")[2]
    assert not [plan for plan in plans if "Arrow" in plan or "Python" in plan]


def make_sale_events(versions, sales):
    return sale_matches.sale_events(
        curate(make_raw_df(versions), RULES),
        make_df("listing_removals", sales),
        MATCH_WINDOW_MICROS,
    )


def test_late_event_does_not_trigger_scan_of_intermediate_partitions(spark, tmp_path):
    event_table = sale_matches.event_table(spark, str(tmp_path))
    event_table.append(
        make_sale_events(
            [
                advert(n, listing_id=1, posted_at=at(f"2024-{n:02}-10"))
                for n in range(1, 13)
            ],
            [],
        )
    )
    # Corrupt the intermediate period partitions so the read fails unless they are pruned.
    for partition_dir in sorted(tmp_path.rglob("period=*"))[2:-3]:
        for path in partition_dir.glob("part-*"):
            path.write_text("no Parquet")
    batch_df = make_sale_events(
        [], [make_removal(1, 1, at("2024-01-11")), make_removal(2, 1, at("2024-12-11"))]
    )
    matches_df = sale_matches.new_matches(
        sale_matches.events_in_match_window(event_table, batch_df),
        batch_df,
        MATCH_WINDOW_MICROS,
    )
    assert_same_rows(matches_df.select("removal_id", "record_id"), [(1, 1), (2, 12)])


def test_hot_key_matches_are_spread_across_partitions():
    sales = [make_removal(removal_id, 1, at("2024-10-06")) for removal_id in range(200)]
    batch_df = make_sale_events(
        [advert(record_id, listing_id=1) for record_id in range(200)], sales
    )
    matches_df = sale_matches.new_matches(
        batch_df.limit(0), batch_df, MATCH_WINDOW_MICROS, rows_per_tile=25
    )
    assert matches_df.count() == matches_df.distinct().count() == 40_000
    assert max_partition_rows(matches_df) < 12_000
