"""End-to-end CLI tests that check outputs and exit codes using synthetic CSV files and tables."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forecourt.cli import main
from forecourt.commands import STREAMS
from forecourt.plans.etl import run_etl
from forecourt.sinks.warehouse import WarehouseTable
from tests.builders import (
    RECORD,
    RULES,
    advert,
    at,
    csv_text,
    data_files,
    append_to_table,
    make_raw_df,
    make_removal,
    make_upload,
)

VALID_CSV = csv_text(*[RECORD] * 100, "Brio,Lumen,2018,ask,1")


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in box"
    folder.mkdir()
    (folder / "cars.csv").write_text(VALID_CSV)
    return folder


@pytest.fixture
def tables(tmp_path):
    versions = [
        advert(1, price_raw="20000", posted_at=at("2024-10-01")),
        advert(2, listing_id=1),
        advert(3),
    ]
    append_to_table(tmp_path / "tables", "raw_listings", versions)
    append_to_table(
        tmp_path / "tables", "listing_removals", [make_removal(1, 3, at("2024-10-09"))]
    )
    return append_to_table(
        tmp_path / "tables", "feed_files", [make_upload(1, VALID_CSV)]
    )


def count_parquet_rows(folder):
    return sum(pq.read_metadata(path).num_rows for path in data_files(folder))


def run(command, source, output):
    return main([*command.split(), "--input", str(source), "--output", str(output)])


@pytest.mark.parametrize(
    ("command", "place", "rows"),
    [
        ("load --watermark 2020-01-01", "year=2018", 100),
        ("load --source export", "year=2018", 100),
        ("stats", "", 2),
        ("stress --hot-make Corda --factor 500", "", 3),
        ("daily", "make_stats", 2),
        ("backlog", "listings", 100),
        ("quarantine", "rejected", 1),
        ("quarantine --max-price 11999.5", "rejected", 101),
        ("refresh --watermark 2018-01-01", "year=2018", 100),
    ],
)
def test_jobs_on_csv_files(inbox, tmp_path, command, place, rows):
    assert run(command, inbox, tmp_path / "out") == 0
    assert count_parquet_rows(tmp_path / "out" / place) == rows


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("stats --source raw_listings", 1),
        ("stats --source feed_files", 2),
        ("incremental --run-time 2024-10-06", 3),
        ("incremental --run-time 2024-10-05T14:00+02:00", 0),
        ("upsert", 2),
        ("upsert --since 2024-10-10", 1),
        ("running-stats", 3),
        ("load-days --run-time 2024-10-06T06:00", 3),
        ("load-days --run-time 2024-10-06T05:59", 0),
        ("report row_loss_funnel", 8),
    ],
)
def test_jobs_on_tables(tables, tmp_path, command, rows):
    assert run(command, tables, tmp_path / "out") == 0
    assert count_parquet_rows(tmp_path / "out") == rows


@pytest.mark.parametrize("name", STREAMS)
def test_streams_process_available_data_and_stop(tables, tmp_path, name):
    assert run(f"stream {name}", tables, tmp_path / "out") == 0
    assert count_parquet_rows(tmp_path / "out") > 0


def test_downstream_jobs_read_upstream_output(tables, tmp_path):
    assert run("train-prices", tables, tmp_path / "model") == 0
    assert (
        run(f"score-prices --model {tmp_path}/model", tables, tmp_path / "scores") == 0
    )
    assert pq.read_table(tmp_path / "scores")[
        "predicted_price"
    ].to_pylist() == pytest.approx([12000, 12000])

    assert run("incremental", tables, tmp_path / "loads") == 0
    assert main(["compact", "--input", f"{tmp_path}/loads/listings"]) == 0
    assert (
        count_parquet_rows(tmp_path / "loads" / "listings" / "_merged" / "year=2018")
        == 3
    )
    assert run("compact", tmp_path / "loads" / "listings", tmp_path / "compact") == 1

    assert run("refresh --source raw_listings", tables, tmp_path / "plain") == 0
    assert run("compact", tmp_path / "plain", tmp_path / "compact") == 0
    assert count_parquet_rows(tmp_path / "compact" / "year=2018") == 3

    assert (
        run(
            "quarantine --source raw_listings --max-price 15000",
            tables,
            tmp_path / "split",
        )
        == 0
    )
    assert (
        run("replay", tmp_path / "split" / "rejected", tmp_path / "split" / "accepted")
        == 0
    )
    assert (
        count_parquet_rows(tmp_path / "split" / "accepted"),
        count_parquet_rows(tmp_path / "split" / "rejected"),
    ) == (3, 0)

    assert (
        run("load-days", tables, tmp_path / "days")
        == run("withdraw", tables, tmp_path / "days")
        == 0
    )
    assert count_parquet_rows(tmp_path / "days" / "holding") == 3


def test_report_respects_run_time(tmp_path):
    tables = append_to_table(
        tmp_path / "tables",
        "raw_listings",
        [advert(1, year_raw="2026", posted_at=at("2026-02-27"))],
    )
    for table in ("listing_removals", "sellers"):
        append_to_table(tmp_path / "tables", table, [])
    cases = [
        ("curate_listings", 2025, 0),
        ("curate_listings", 2026, 1),
        ("daily_stock", 2026, 3),
    ]
    for report, year, expected_count in cases:
        assert (
            run(
                f"report {report} --run-time {year}-03-01T06:00",
                tables,
                tmp_path / "out",
            )
            == 0
        )
        assert count_parquet_rows(tmp_path / "out") == expected_count


@pytest.mark.parametrize("job", ["load", "stats", "quarantine", "refresh"])
def test_jobs_log_skipped_files(caplog, inbox, tmp_path, job):
    (inbox / "renamed.csv").write_text(csv_text(RECORD, RECORD, header="make,model"))
    assert run(job, inbox, tmp_path / "out") == 0
    assert "Skipped 1 files with 2 records: absent_columns" in caplog.text


def test_job_fails_on_gate_failure_or_missing_input(caplog, inbox, tmp_path):
    assert main(["validate", "--input", str(inbox)]) == 0
    assert "1 files passed min_rows: measured 101 to 101" in caplog.text
    (inbox / "short.csv").write_text(csv_text(RECORD))
    assert main(["validate", "--input", str(inbox)]) == 1
    assert "short.csv failed min_rows" in caplog.text

    assert run("load --min-rows 500", inbox, tmp_path / "out") == 1
    assert run("daily", tmp_path / "nowhere", tmp_path / "out") == 1
    assert not (tmp_path / "out").exists()


def test_malformed_watermark_fails_argument_parsing(capsys, inbox, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        run("load --watermark 2020-13-01", inbox, tmp_path / "out")
    assert "not a valid date" in capsys.readouterr().err


def test_new_process_overwrites_existing_table(spark, monkeypatch, inbox, tmp_path):
    table = WarehouseTable(
        "left_cars", str(tmp_path / "spark-warehouse" / "car_listings")
    )
    run_etl(
        make_raw_df([advert(1, year_raw="2001")] * 200),
        str(tmp_path / "years"),
        table,
        RULES,
    )
    monkeypatch.setenv("PYTHONPATH", str(Path(__file__).parent.parent), prepend=":")
    command = [
        sys.executable,
        "-m",
        "forecourt",
        "load",
        "--input",
        str(inbox),
        "--output",
        "years",
    ]
    subprocess.run(command, cwd=tmp_path, check=True, timeout=300)
    table.attach(spark)
    assert table.read(spark).groupBy("listing_year").count().collect() == [(2018, 100)]
