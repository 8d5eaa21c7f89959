"""Tests for auditing, quarantine and rollback on synthetic data, with simulated crashes at each commit."""

import logging
from dataclasses import replace
from datetime import date, datetime

import pytest

from forecourt.operators.gates import GateError
from forecourt.plans import quarantine
from forecourt.plans.accounting import run_audited_etl
from forecourt.plans.backlog import Backlog
from forecourt.plans.incremental import IncrementalLoad
from forecourt.plans.quarantine import (
    DailyBatches,
    SplitCounts,
    replay_quarantine,
    load_with_quarantine,
)
from forecourt.sinks.batches import BatchedYears
from forecourt.sinks.warehouse import WarehouseTable
from tests.builders import (
    HEADER,
    RECORD,
    RULES,
    advert,
    at,
    csv_text,
    data_files,
    make_feed,
    make_raw_df,
    stopped_at_commit,
)
from tests.compare import assert_same_rows

VALID_CSV = csv_text(*[RECORD] * 100, "Brio,Lumen,2018,ask,1", "Brio,Lumen,2018,499,1")
INVALID_CSVS = (
    None,
    csv_text(RECORD).replace("YEAR ", "YEAR"),
    csv_text(RECORD, RECORD, header=HEADER + ",a,a"),
)
EXPECTED_SKIPPED_FILES = [
    (0, "no_header", 0, 0, 0, 0, 0),
    (1, "absent_columns", 1, 1, 0, 0, 0),
    (2, "repeated_columns", 2, 2, 0, 0, 0),
]
NEW_YEAR_RULES = replace(RULES, run_time=at("2025-01-01T06:00"))


@pytest.fixture
def load_accounted(tmp_path):
    def load(*csv_contents, **options):
        table = WarehouseTable("accounted_cars", str(tmp_path / "table"))
        paths = f"{tmp_path}/years", f"{tmp_path}/account"
        return run_audited_etl(
            make_feed(*csv_contents).lines(), *paths, table, RULES, **options
        )

    return load


def test_audit_covers_every_file_and_record(spark, caplog, tmp_path, load_accounted):
    caplog.set_level(logging.INFO, "forecourt")
    assert load_accounted(*INVALID_CSVS, VALID_CSV, HEADER) == 100
    expected_used_files = [(3, "used", 102, 0, 1, 1, 100), (4, "used", 0, 0, 0, 0, 0)]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/account"),
        EXPECTED_SKIPPED_FILES + expected_used_files,
    )
    assert "Skipped 1 files with 2 records: repeated_columns" in caplog.text
    assert "passed min_rows: measured 102" in caplog.text


def test_audit_is_written_even_when_gate_fails(spark, tmp_path, load_accounted):
    with pytest.raises(GateError, match="min_rows"):
        load_accounted(*INVALID_CSVS, csv_text(RECORD))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/account"),
        [*EXPECTED_SKIPPED_FILES, (3, "run_failed", 1, 1, 0, 0, 0)],
    )
    assert [path.name for path in tmp_path.iterdir()] == ["account"]


def test_strict_load_reports_file_and_missing_column(tmp_path, load_accounted):
    with pytest.raises(GateError, match=r"File 1 lacks the columns \['YEAR '\]"):
        load_accounted(VALID_CSV, INVALID_CSVS[1], strict=True)
    assert not (tmp_path / "years").exists()


def test_rows_filtered_by_watermark_count_as_skipped(spark, tmp_path, load_accounted):
    assert load_accounted(VALID_CSV, watermark="2024-12-02") == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/account"), [(0, "used", 102, 100, 1, 1, 0)]
    )


def test_quarantine_reconciles_row_counts(monkeypatch, tmp_path):
    raw_df = make_raw_df([advert(1), advert(1), advert(2, year_raw=None)])
    paths = (f"{tmp_path}/in", f"{tmp_path}/out")
    assert load_with_quarantine(raw_df, *paths, RULES) == SplitCounts(
        accepted=2, rejected=1
    )
    monkeypatch.setattr(quarantine, "rejected_rows", lambda df, _: df)
    with pytest.raises(RuntimeError, match="do not add up to 3"):
        load_with_quarantine(raw_df, *paths, RULES)


@pytest.mark.parametrize("commit", [1, 2])
def test_quarantine_replay_loads_exactly_once_after_crash(spark, tmp_path, commit):
    future_row = advert(2, year_raw="2025")
    paths = f"{tmp_path}/accepted", f"{tmp_path}/rejected"
    load_with_quarantine(
        make_raw_df(
            [
                advert(1),
                future_row,
                future_row,
                advert(3, year_raw="2025", price_raw="9"),
            ]
        ),
        *paths,
        RULES,
    )
    with stopped_at_commit(commit):
        replay_quarantine(spark, *paths, NEW_YEAR_RULES)
    replay_quarantine(spark, *paths, NEW_YEAR_RULES)
    assert replay_quarantine(spark, *paths, NEW_YEAR_RULES) == SplitCounts(
        accepted=0, rejected=1
    )

    replayed_row = (2, 2025, datetime(2025, 1, 1, 6))
    accepted_df = BatchedYears(spark, paths[0]).read(
        "record_id bigint, year int, audit_timestamp timestamp"
    )
    assert_same_rows(
        accepted_df, [(1, 2018, datetime(2024, 12, 1, 6)), replayed_row, replayed_row]
    )
    quarantined_df = spark.read.parquet(paths[1])
    assert_same_rows(
        quarantined_df.select("record_id", "price_raw", "reasons"),
        [(3, "9", "price_range")],
    )


@pytest.mark.parametrize("compacted", [False, True])
def test_failed_batch_is_rolled_back_without_rewriting_data_files(
    spark, tmp_path, compacted
):
    raw_df = make_raw_df(
        [*map(advert, range(100)), advert(100, landed_at=at("2024-10-07"))]
    )
    batches = DailyBatches(spark, str(tmp_path))
    assert [batches.load(raw_df, RULES) for _ in range(2)] == [101, 0]
    if compacted:
        BatchedYears(spark, f"{tmp_path}/listings").compact()
    files_before = data_files(tmp_path / "listings")

    with stopped_at_commit(1):
        batches.withdraw_failed(raw_df, RULES)
    assert (batches.listings().count(), batches.withdrawn().count()) == (101, 0)
    assert [batches.withdraw_failed(raw_df, RULES) for _ in range(2)] == [1, 0]

    assert_same_rows(
        batches.listings().groupBy("run_date").count(), [(date(2024, 10, 6), 100)]
    )
    withdrawn_df = batches.withdrawn().select(
        "record_id", "year", "run_date", "failed_check"
    )
    assert_same_rows(withdrawn_df, [(100, 2018, date(2024, 10, 7), "min_rows")])
    assert data_files(tmp_path / "listings") == files_before


def test_incremental_load_continues_after_interrupted_and_completed_compactions(
    spark, tmp_path
):
    raw_df = make_raw_df(
        advert(i, landed_at=at(f"2024-10-0{i // 2 + 1}"), year_raw=str(2001 + i % 2))
        for i in range(8)
    )
    job = IncrementalLoad(spark, str(tmp_path))

    def load_day(day):
        job.run(raw_df, replace(RULES, run_time=at(f"2024-10-0{day}T06:00")))
        assert_same_rows(job.listings().select("record_id"), zip(range(2 * day)))

    load_day(1)
    load_day(2)
    with stopped_at_commit(1):
        job.table.compact()
    assert_same_rows(job.table.file_counts(), [(2001, 2), (2002, 2)])
    for day in (2, 3, 4):
        job.table.compact()
        assert_same_rows(job.table.file_counts(), [(2001, 1), (2002, 1)])
        load_day(day)

    partitions = sorted(
        path.partition("/year=")[2] for path in job.table.current_folders()
    )
    assert partitions == [
        "2001/batch=3",
        "2001/batch=4",
        "2002/batch=3",
        "2002/batch=4",
    ]
    assert_same_rows(
        job.table.read("record_id bigint, batch bigint"),
        [(i, i // 2 + 1) for i in range(8)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/listings").select("record_id"), zip(range(8))
    )


def test_backlog_continues_after_compaction_and_batch_replay_is_idempotent(
    spark, tmp_path
):
    backlog = Backlog(spark, str(tmp_path), RULES)
    backlog.run(make_feed(VALID_CSV))
    backlog.table.compact()
    backlog.load(make_feed(VALID_CSV), 1)
    backlog.table.commit(1)
    backlog.run(make_feed(VALID_CSV, VALID_CSV))
    assert_same_rows(
        backlog.listings().groupBy("file_id").count(), [(0, 100), (1, 100)]
    )


def test_compaction_skips_large_files(spark, tmp_path):
    table = BatchedYears(spark, str(tmp_path))
    for batch_id, row_count in enumerate([5000, 10]):
        table.write(
            spark.range(row_count).selectExpr("xxhash64(id) AS id", "2001 AS year"),
            batch_id,
        )
        table.commit(batch_id)
        table.compact(file_bytes=60_000)
    assert [path.rpartition("_merged/")[2] for path in table.current_folders()] == [
        "year=2001/batch=0",
        "year=2001/batch=1",
    ]
    assert table.read("id bigint").count() == 5010
