"""Tests for reading CSV from uploads and folders. Inputs are synthetic, and many are deliberately malformed."""

import bz2
import csv
import gzip
import re
import zlib
from itertools import product

import pytest
from pyspark.sql.functions import element_at, substring_index, transform

from forecourt.functions.csv_text import is_unclosed, split_fields, unquote
from forecourt.scratch import materialize
from forecourt.sources import csv_folder
from forecourt.sources.csv_folder import folder_feed, read_export
from forecourt.sources.feeds import read_records, feed_from_uploads
from forecourt.sources.literals import create_local_df
from forecourt.sources.tables import read_table
from tests.builders import (
    HEADER,
    RECORD,
    csv_text,
    make_df,
    append_to_table,
    make_upload,
)
from tests.compare import as_tuples, assert_same_rows
from tests.plans import executed_plan, max_partition_rows, sort_memory

FIELDS = ("Arvo", "Lumen", "2018", "$12,000", "60000 km", "Red", "Petrol", "2")
NUMBERED_RECORDS = [f"{RECORD}{number}" for number in range(40)]
LINE_ENDINGS = ("\n", "\r\n", "\r")
CSV_CASES = {
    "plain": csv_text(*NUMBERED_RECORDS),
    "windows": csv_text(*NUMBERED_RECORDS, line_end="\r\n"),
    "old-mac": csv_text(*NUMBERED_RECORDS, line_end="\r"),
    "gappy": "\n" * 700 + csv_text(*NUMBERED_RECORDS, line_end="\n\r\n\n"),
    "cut-off": csv_text(*NUMBERED_RECORDS) + 'Arvo,"Lu',
    "marked": "\ufeff" + csv_text(*NUMBERED_RECORDS),
    "marked-and-cut-off": "\ufeff" + csv_text(*NUMBERED_RECORDS) + "Crème",
    "marked-windows": "\ufeff" + csv_text(*NUMBERED_RECORDS, line_end="\r\n"),
    "marked-old-mac": "\ufeff" + csv_text(*NUMBERED_RECORDS, line_end="\r"),
    "marked-twice": "\ufeff\ufeff" + csv_text(*NUMBERED_RECORDS, "\ufeff"),
    "marked-too-late": "\n\ufeff" + csv_text(*NUMBERED_RECORDS),
    **{
        f"mark-alone-{len(end)}{ord(end[0])}": f"\ufeff{end}{csv_text(*NUMBERED_RECORDS, line_end=end)}"
        for end in LINE_ENDINGS
    },
    "mark-only": "\ufeff",
    "header-again": csv_text(HEADER, *NUMBERED_RECORDS, HEADER),
    "header-only": HEADER,
    "blank": "\r\n\n",
    "empty": "",
}


def expected_lines(file_id, text):
    lines = re.findall(r"[^\r\n]+", text or "") or [None]
    return [
        (file_id, record_no, line, lines[0]) for record_no, line in enumerate(lines)
    ]


def test_field_parsing_matches_stdlib_csv_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    fields = split_fields("line")
    parsed_df = create_local_df(spark, zip(lines), "line string").select(
        transform(fields, unquote), is_unclosed(element_at(fields, -1))
    )
    # csv.reader continues an unclosed quoted field onto the next line, so the two lines parse as one record.
    expected = [
        (next(csv.reader([line])), len(list(csv.reader([line, "a"]))) == 1)
        for line in lines
    ]
    assert as_tuples(parsed_df) == expected


def test_long_quoted_field_is_not_truncated():
    long_value = 'so "good", ' * 50_000
    quoted = '"' + long_value.replace('"', '""') + '"'
    uploads_df = make_df(
        "feed_files", [make_upload(1, csv_text(RECORD.replace("Lumen", quoted)))]
    )
    assert as_tuples(read_records(feed_from_uploads(uploads_df).lines())) == [
        (1, 1, "Arvo", long_value, *FIELDS[2:])
    ]


@pytest.mark.parametrize("lines_per_block", [None, 1, 7])
def test_upload_lines_are_independent_of_block_size(spark, tmp_path, lines_per_block):
    texts = dict(enumerate([None, *CSV_CASES.values()]))
    append_to_table(
        tmp_path, "feed_files", [make_upload(*entry) for entry in texts.items()]
    )
    feed = feed_from_uploads(
        read_table(spark, str(tmp_path), "feed_files"), lines_per_block
    )
    lines_df = feed.lines().select("file_id", "record_no", "line_text", "header_line")
    assert_same_rows(
        lines_df, [line for entry in texts.items() for line in expected_lines(*entry)]
    )


@pytest.mark.parametrize("parts", [1, 20])
def test_uploads_use_single_scan_without_shuffle_for_any_file_count(
    spark, tmp_path, parts
):
    for file_id in range(parts):
        append_to_table(
            tmp_path, "feed_files", [make_upload(file_id, CSV_CASES["plain"])]
        )
    plan = executed_plan(
        read_records(
            feed_from_uploads(read_table(spark, str(tmp_path), "feed_files")).lines()
        )
    )
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_large_upload_is_split_across_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    uploads_df = make_df("feed_files", [make_upload(1, csv_text(*[RECORD] * 8000))])
    assert (
        max_partition_rows(feed_from_uploads(uploads_df, lines_per_block=50).lines())
        < 2000
    )


@pytest.mark.parametrize("split_bytes", ["500", "128m"])
def test_folder_lines_are_independent_of_split_size_and_compression(
    spark, configure, tmp_path, split_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "in box 100%").mkdir()
    compressors = {
        "": bytes,
        ".gz": gzip.compress,
        ".bz2": bz2.compress,
        ".deflate": zlib.compress,
    }
    texts = {}
    for (name, text), (extension, compress) in product(
        CSV_CASES.items(), compressors.items()
    ):
        (tmp_path / "in box 100%" / f"{name}{extension}").write_bytes(
            compress(text.encode())
        )
        texts[name + extension] = text

    lines_df = folder_feed(spark, str(tmp_path)).lines()
    actual_df = lines_df.select(
        substring_index("file_id", "/", -1), "record_no", "line_text", "header_line"
    )
    assert_same_rows(
        actual_df, [line for entry in texts.items() for line in expected_lines(*entry)]
    )


def test_bom_is_detected_in_lz4_and_snappy_files(spark, tmp_path):
    for codec, header in product(["lz4", "snappy"], ["a,b", "\ufeffa,b"]):
        create_local_df(spark, [(header,)], "line string").write.mode("append").text(
            str(tmp_path), compression=codec
        )
    assert_same_rows(
        folder_feed(spark, str(tmp_path)).lines().select("header_line"),
        [("a,b",), ("\ufeffa,b",)] * 2,
    )


@pytest.mark.parametrize("line_end", LINE_ENDINGS)
def test_large_file_is_read_once_in_parallel_without_sort(
    spark, configure, tmp_path, line_end
):
    configure({"spark.sql.files.maxPartitionBytes": "50k"})
    (tmp_path / "cars.csv").write_bytes(
        csv_text(*[RECORD] * 8000, line_end=line_end).encode()
    )
    records_df = read_records(folder_feed(spark, str(tmp_path)).lines())
    assert_same_rows(records_df.select("record_no"), zip(range(1, 8001)))
    assert max_partition_rows(records_df) < 2000
    assert not [
        node
        for node in ("FileScan text", "Sort", "hashpartitioning")
        if node in executed_plan(records_df)
    ]


@pytest.mark.parametrize("too_many_to_broadcast", [False, True])
def test_folder_read_sort_memory_does_not_grow_with_file_size(
    spark, configure, monkeypatch, tmp_path, too_many_to_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Even an empty sort allocates memory, so give both sizes the same tasks: same file name, one split, no coalescing.
    configure(
        {
            "spark.sql.files.openCostInBytes": "64m",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    if too_many_to_broadcast:
        monkeypatch.setattr(csv_folder, "_BROADCAST_BYTES", 0)

    def measure_sort_memory(record_count):
        path, intermediate_dfs = tmp_path / "cars.csv", []
        path.write_text(csv_text(*[RECORD] * record_count))
        monkeypatch.setattr(
            csv_folder,
            "materialize",
            lambda df: intermediate_dfs.append(df) or materialize(df),
        )
        lines_df = folder_feed(spark, str(path)).lines()
        assert lines_df.count() == record_count + 1
        return sum(map(sort_memory, [*intermediate_dfs, lines_df]))

    assert measure_sort_memory(100_000) <= measure_sort_memory(100)


def test_folder_lines_are_unchanged_when_splits_exceed_broadcast_threshold(
    spark, configure, monkeypatch, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    monkeypatch.setattr(csv_folder, "_BROADCAST_BYTES", 0)
    for name, text in CSV_CASES.items():
        (tmp_path / name).write_bytes(text.encode())

    lines_df = folder_feed(spark, str(tmp_path)).lines()
    actual_df = lines_df.select(
        substring_index("file_id", "/", -1), "record_no", "line_text", "header_line"
    )
    assert_same_rows(
        actual_df,
        [line for entry in CSV_CASES.items() for line in expected_lines(*entry)],
    )
    assert "Broadcast" not in executed_plan(actual_df)


def test_columns_are_resolved_by_header_per_file():
    reversed_header = ",".join(["extra", *reversed(HEADER.split(","))])
    uploads = [
        make_upload(1, csv_text(RECORD + ",surplus", "Arvo,,2018")),
        make_upload(
            2,
            csv_text(
                'x,2,Petrol,Red,60000 km,"$12,000",2018,Lumen,Arvo',
                header=reversed_header,
            ),
        ),
        make_upload(3, csv_text(RECORD, header=HEADER.replace("YEAR ", "YEAR"))),
        make_upload(4, csv_text(RECORD, header=HEADER + ",note,note")),
    ]
    records_df = read_records(feed_from_uploads(make_df("feed_files", uploads)).lines())
    assert_same_rows(
        records_df,
        [(1, 1, *FIELDS), (1, 2, "Arvo", None, "2018", *[None] * 5), (2, 1, *FIELDS)],
    )


@pytest.mark.parametrize("read", [folder_feed, read_export])
@pytest.mark.parametrize("place", ["", "/nowhere", "/*.csv"])
def test_read_raises_without_input_files(spark, tmp_path, read, place):
    with pytest.raises(FileNotFoundError, match="No input has landed"):
        read(spark, f"{tmp_path}{place}")


@pytest.mark.parametrize("header", [HEADER, HEADER.upper()])
def test_export_is_read_as_strings_with_case_insensitive_headers(
    spark, tmp_path, header
):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(csv_text(RECORD, header=header))
    assert as_tuples(read_export(spark, str(tmp_path))) == [FIELDS, FIELDS]


def test_export_requires_only_critical_columns(spark, tmp_path):
    (tmp_path / "lean.csv").write_text(
        "year,car_make,model_name,price_usd,mileage_km\n2018,Arvo,Lumen,900,1\n"
    )
    (tmp_path / "poor.csv").write_text(
        "year,car_make,model_name,price_usd\n2018,Arvo,Lumen,900\n"
    )
    assert as_tuples(read_export(spark, f"{tmp_path}/lean.csv")) == [
        ("Arvo", "Lumen", "2018", "900", "1", *[None] * 3)
    ]
    with pytest.raises(ValueError, match="Mileage"):
        read_export(spark, f"{tmp_path}/poor.csv")
