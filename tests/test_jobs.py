"""Tests for batch job behaviour on quality gate failures, mid-run crashes and reruns."""

from dataclasses import replace
from random import Random

import pyarrow.parquet as pq
import pytest

from forecourt.operators.gates import GateError
from forecourt.plans import etl, incremental
from forecourt.plans.backlog import Backlog
from forecourt.plans.daily import DailyReport, run_daily
from forecourt.plans.live import LiveAdverts, RunningMakeStats
from forecourt.queries import jobs
from forecourt.sinks.warehouse import WarehouseTable
from tests.builders import (
    RECORD,
    RULES,
    SimulatedCrash,
    advert,
    at,
    csv_text,
    data_files,
    make_feed,
    make_df,
    make_raw_df,
    make_removal,
    stop,
    stopped_at_commit,
)
from tests.compare import as_tuples, assert_matches_sql, assert_same_rows
from tests.odd_tables import make_edge_case_tables

# Synthetic CSVs: one with 100 valid records out of 101, one with too few rows, and one with all years out of range.
VALID_CSV = csv_text(*[RECORD] * 100, "Brio,Lumen,2018,ask,1")
SINGLE_RECORD_CSV = csv_text(RECORD)
OLD_YEAR_CSV = csv_text(*[RECORD.replace("2018", "1950")] * 100)


@pytest.fixture
def table(tmp_path):
    return WarehouseTable("job_cars", str(tmp_path / "table"))


def test_etl_is_idempotent(spark, tmp_path, table):
    raw_df = make_raw_df(advert(i, price_raw=str(490 + i)) for i in range(110))
    for _ in range(2):
        assert (
            etl.run_etl(raw_df, str(tmp_path / "years"), table, RULES, "2020-01-01")
            == 100
        )
        assert_same_rows(
            table.read(spark).select("price_usd"), zip(map(float, range(500, 600)))
        )


def test_watermark_after_run_time_leaves_table_empty(spark, tmp_path, table):
    assert (
        etl.run_etl(
            make_raw_df(map(advert, range(100))),
            str(tmp_path / "years"),
            table,
            RULES,
            "2024-12-02",
        )
        == 0
    )
    assert table.read(spark).isEmpty()


@pytest.mark.parametrize(
    ("rows", "watermark", "failure"),
    [(99, None, "min_rows"), (100, "01/01/2020", "watermark")],
)
def test_failed_etl_writes_no_output(tmp_path, table, rows, watermark, failure):
    with pytest.raises(ValueError, match=failure):
        etl.run_etl(
            make_raw_df(map(advert, range(rows))),
            str(tmp_path / "years"),
            table,
            RULES,
            watermark,
        )
    assert not list(tmp_path.iterdir())


def test_daily_run_writes_stats_only_after_load_and_can_be_retried(
    spark, monkeypatch, tmp_path, table
):
    feed = make_feed(VALID_CSV, SINGLE_RECORD_CSV, VALID_CSV)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(WarehouseTable, "load", stop)
        run_daily(feed, str(tmp_path), table, RULES)
    assert not (tmp_path / "make_stats").exists()

    assert run_daily(feed, str(tmp_path), table, RULES) == DailyReport(
        2, {"min_rows": 1}, loaded_rows=200, makes=2
    )
    assert table.read(spark).count() == 200
    assert len(data_files(tmp_path / "make_stats")) == 1


@pytest.mark.parametrize(
    ("texts", "failure"),
    [
        ((), "No input"),
        ((SINGLE_RECORD_CSV,), "No file passed"),
        ((VALID_CSV, OLD_YEAR_CSV), "year_range"),
    ],
)
def test_failed_stage_aborts_daily_run(tmp_path, table, texts, failure):
    with pytest.raises(GateError, match=failure):
        run_daily(make_feed(*texts), str(tmp_path), table, RULES)
    assert [path.name for path in tmp_path.iterdir()] == ["verdicts"]


@pytest.mark.parametrize("entry", [1, 2])
def test_backlog_loads_exactly_once_after_crash(spark, tmp_path, entry):
    backlog = Backlog(spark, str(tmp_path), RULES)
    with stopped_at_commit(entry):
        backlog.run(make_feed(VALID_CSV, SINGLE_RECORD_CSV))
    assert backlog.ledger().isEmpty()
    assert backlog.listings().isEmpty()

    full_feed = make_feed(VALID_CSV, SINGLE_RECORD_CSV, OLD_YEAR_CSV, VALID_CSV)
    backlog.run(full_feed)
    files_before = data_files(tmp_path / "listings")
    backlog.run(full_feed)

    assert data_files(tmp_path / "listings") == files_before
    assert_same_rows(
        backlog.listings().groupBy("file_id").count(), [(0, 100), (3, 100)]
    )
    assert_same_rows(
        backlog.ledger(),
        [
            (0, "loaded", 101, 100),
            (1, "raw_rejected", 1, 0),
            (2, "clean_rejected", 100, 0),
            (3, "loaded", 101, 100),
        ],
    )


def test_backlog_restart_preserves_committed_batches(spark, tmp_path):
    backlog = Backlog(spark, str(tmp_path), RULES)
    feed = make_feed(VALID_CSV, VALID_CSV, VALID_CSV)
    with stopped_at_commit(4):
        backlog.run(feed, files_per_batch=1)
    assert as_tuples(backlog.ledger()) == [(0, "loaded", 101, 100)]
    (committed_file,) = data_files(tmp_path / "listings" / "year=2018" / "batch=1")

    backlog.run(feed, files_per_batch=1)
    assert committed_file.exists()
    assert_same_rows(
        backlog.listings().groupBy("file_id").count(), [(0, 100), (1, 100), (2, 100)]
    )


def test_backlog_resume_fails_if_claimed_file_is_missing(spark, tmp_path):
    backlog = Backlog(spark, str(tmp_path), RULES)
    backlog.claim(make_feed(SINGLE_RECORD_CSV, VALID_CSV))
    with pytest.raises(FileNotFoundError, match="File 1"):
        backlog.run(make_feed(SINGLE_RECORD_CSV))


def test_watermark_advances_only_after_rows_are_written(spark, tmp_path):
    days = [at("2024-10-10"), at("2024-10-20"), at("2024-10-30")]
    raw_df = make_raw_df(
        advert(i, landed_at=day) for i, day in enumerate([at("2024-10-01"), *days])
    )
    first_rules, second_rules, third_rules = (
        replace(RULES, run_time=day) for day in days
    )
    job = incremental.IncrementalLoad(spark, str(tmp_path))
    assert job.watermark() is None
    assert job.run(raw_df, first_rules) == 1

    with stopped_at_commit(2):
        job.run(raw_df, second_rules)
    assert job.watermark() == days[0]
    assert job.listings().count() == 1

    assert [
        job.run(raw_df, rules) for rules in (third_rules, third_rules, second_rules)
    ] == [2, 0, 0]
    assert job.watermark() == days[2]
    assert_same_rows(
        job.listings().select("record_id", "audit_timestamp"), enumerate(days)
    )


def test_removed_advert_is_restored_only_by_version_posted_after_removal(
    spark, tmp_path
):
    adverts = LiveAdverts(spark, str(tmp_path))

    def merge_and_read_ids(versions, removals=()):
        raw_df = make_raw_df(
            advert(record_id, listing_id=1, posted_at=at(day))
            for record_id, day in versions
        )
        adverts.merge(raw_df, make_df("listing_removals", removals), RULES)
        return as_tuples(adverts.read().select("record_id"))

    assert merge_and_read_ids([(1, "2024-10-05")]) == [(1,)]
    with stopped_at_commit(1):
        merge_and_read_ids([(2, "2024-10-06")])
    assert merge_and_read_ids([]) == [(1,)]
    assert merge_and_read_ids([], [make_removal(1, 1, at("2024-10-10"))]) == []
    assert merge_and_read_ids([(3, "2024-10-01"), (4, "2024-10-10")]) == []
    assert merge_and_read_ids([(0, "2024-10-11")]) == [(0,)]


def test_merged_state_is_independent_of_batch_boundaries_order_and_replays(
    spark, tmp_path, odd_dir
):
    tables = make_edge_case_tables()
    adverts = LiveAdverts(spark, str(tmp_path / "live"))
    stats = RunningMakeStats(spark, str(tmp_path / "stats"))
    Random(7).shuffle(tables["raw_listings"])
    for batch in (slice(100, None), slice(2, 100), slice(100, 300), slice(2)):
        raw_df = make_raw_df(tables["raw_listings"][batch])
        adverts.merge(
            raw_df,
            make_df("listing_removals", tables["listing_removals"][batch]),
            RULES,
        )
        stats.update(raw_df, RULES)
    assert_matches_sql(adverts.read(), jobs.LISTINGS_UPSERT_SQL, odd_dir)
    assert_matches_sql(stats.read(), jobs.INCREMENTAL_MAKE_STATS_SQL, odd_dir)


def test_superseded_version_is_retracted_from_stats_despite_crash(spark, tmp_path):
    stats = RunningMakeStats(spark, str(tmp_path))
    stats.update(
        make_raw_df(
            [
                advert(1, price_raw="600", mileage_raw="900000"),
                advert(2, make_raw="arvo"),
            ]
        ),
        RULES,
    )
    updates_df = make_raw_df([advert(3, listing_id=1), advert(4, listing_id=2)])
    with stopped_at_commit(1):
        stats.update(updates_df, RULES)
    stats.update(updates_df, RULES)
    assert_same_rows(
        stats.read(), [("Arvo", 2, 12000.0, 120000.0, 0.0, 60000.0, 12000.0)]
    )


def test_merge_writes_only_changed_rows(spark, tmp_path):
    base_df = make_raw_df(map(advert, range(5000)))
    updates_df = make_raw_df(advert(9000 + i, listing_id=500 * i) for i in range(10))
    adverts = LiveAdverts(spark, str(tmp_path / "live"))
    stats = RunningMakeStats(spark, str(tmp_path / "stats"))
    adverts.merge(base_df, None, RULES)
    stats.update(base_df, RULES)
    files_before = set(data_files(tmp_path))
    adverts.merge(updates_df, None, RULES)
    stats.update(updates_df, RULES)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in set(data_files(tmp_path)) - files_before
        )
        == 10 + 10 + 1
    )
    assert adverts.read().where("record_id >= 9000").count() == 10
    assert adverts.read().count() == stats.read().first().total_listings == 5000


def test_retraction_skips_recompute_when_min_and_max_are_unaffected(
    spark, monkeypatch, tmp_path
):
    def make_adverts(first_id, *values):
        return [
            advert(first_id + i, listing_id=i, price_raw=str(x), mileage_raw=str(x))
            for i, x in enumerate(values)
        ]

    stats = RunningMakeStats(spark, str(tmp_path))
    stats.update(make_raw_df(make_adverts(0, 1500, 1000, 3000)), RULES)
    monkeypatch.setattr(RunningMakeStats, "_adverts_of", stop)
    stats.update(make_raw_df(make_adverts(10, 2000)), RULES)
    assert_same_rows(
        stats.read(), [("Arvo", 3, 2000.0, 6000.0, 1000.0, 3000.0, 1000.0)]
    )
