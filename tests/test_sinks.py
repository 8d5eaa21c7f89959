"""Test contents, layout, reruns and crash recovery for file sinks, the warehouse table, compaction and stored state."""

from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forecourt.files import publish_json, read_json
from forecourt.operators.cleaning import curate
from forecourt.operators.graph import connected_components
from forecourt.queries import jobs
from forecourt.scratch import cached, materialize, get_checkpoint_dir
from forecourt.sinks import folders
from forecourt.sinks.compaction import compact_year_partitions
from forecourt.sinks.deltas import DeltaTable
from forecourt.sinks.journal import Journal
from forecourt.sinks.snapshots import publish_snapshot, read_snapshot
from forecourt.sinks.warehouse import WarehouseTable
from forecourt.sources.literals import create_local_df
from tests.builders import (
    RULES,
    SimulatedCrash,
    advert,
    data_files,
    make_raw_df,
    stop,
    stopped_at_commit,
)
from tests.compare import as_tuples, assert_same_rows

STATE_SCHEMA = "listing_id bigint, note string"


def make_curated_cars(*years):
    return curate(
        make_raw_df(advert(n, year_raw=str(year)) for n, year in enumerate(years)),
        RULES,
    )


def list_subdirectories(directory):
    return sorted(path.name for path in directory.iterdir() if path.is_dir())


def test_overwrite_removes_stale_year_partitions(spark, configure, tmp_path):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    folders.overwrite_partitioned_by_year(make_curated_cars(2001, 2002), str(tmp_path))
    df = make_curated_cars(2002, 2003, 2003)
    assert folders.overwrite_partitioned_by_year(df, str(tmp_path)) == 3
    assert list_subdirectories(tmp_path) == ["year=2002", "year=2003"]
    assert_same_rows(folders.read_folder(spark, str(tmp_path), df.schema), df)


def test_replace_year_partitions_leaves_other_partitions_untouched(spark, tmp_path):
    folders.overwrite_partitioned_by_year(
        make_curated_cars(2001, 2002, 2002), str(tmp_path)
    )
    original_files = data_files(tmp_path / "year=2001")
    folders.replace_year_partitions(make_curated_cars(2002, 2003), str(tmp_path))
    assert data_files(tmp_path / "year=2001") == original_files
    stored_df = folders.read_folder(spark, str(tmp_path), "record_id bigint, year int")
    assert_same_rows(stored_df, [(0, 2001), (0, 2002), (1, 2003)])


def test_skewed_year_partition_is_written_by_multiple_tasks(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"})
    df = spark.range(0, 80_000, 1, 8).selectExpr(
        "id", "if(id % 100 = 0, 2001, 2002) AS year"
    )
    folders.overwrite_partitioned_by_year(df, str(tmp_path))
    assert len(data_files(tmp_path / "year=2002")) >= 4


def test_replace_batches_is_idempotent(spark, tmp_path):
    for batch_id in (1, 2, 2):
        folders.replace_batches(
            make_curated_cars(2001, 2002).selectExpr("*", f"{batch_id} AS batch"),
            str(tmp_path),
        )
    assert folders.read_folder(spark, str(tmp_path), "record_id bigint").count() == 4
    second_batch_df = folders.read_folder(
        spark, str(tmp_path), "record_id bigint, year int, batch int", batch=2
    )
    assert_same_rows(second_batch_df, [(0, 2001, 2), (1, 2002, 2)])


@pytest.mark.parametrize("size", [0, 1000])
def test_overwrite_single_file_leaves_exactly_one_file(spark, tmp_path, size):
    spark.range(0, 50, 1, 5).write.mode("overwrite").parquet(str(tmp_path))
    assert (
        folders.overwrite_single_file(spark.range(0, size, 1, 4), str(tmp_path)) == size
    )
    assert len(data_files(tmp_path)) == 1


def test_warehouse_load_replaces_partitions_and_clusters_table(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    makes = ["Zorvane", "Arvo", "Zorvane", "Brio", "Zorvane", "Corda"]
    df = curate(
        make_raw_df(
            advert(n, make_raw=makes[n % 6], fuel_raw=f"fuel {n % 5}")
            for n in range(600)
        ),
        RULES,
    )
    table = WarehouseTable("clustered_cars", str(tmp_path / "table"))
    for source_df in (make_curated_cars(2001), df):
        folders.overwrite_partitioned_by_year(source_df, str(tmp_path / "years"))
        table.load(spark, str(tmp_path / "years"), source_df.schema)

    assert_same_rows(table.read(spark).select(*df.columns), df)
    assert [
        column.name
        for column in spark.catalog.listColumns(table.name)
        if column.isPartition
    ] == ["listing_year"]
    assert list_subdirectories(tmp_path / "table" / "b") == ["listing_year=2018"]
    files = data_files(tmp_path / "table" / "b")
    keys_per_file = [
        as_tuples(pq.read_table(path, columns=["car_make", "fuel_type"]))
        for path in files
    ]
    assert len(keys_per_file) > 4
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert all(
        prev_keys[-1] <= next_keys[0]
        for prev_keys, next_keys in pairwise(keys_per_file)
    )


def test_failed_warehouse_load_keeps_previous_data_queryable(spark, tmp_path):
    table = WarehouseTable("lasting_cars", str(tmp_path / "it's a table"))
    source_dir = tmp_path / "years"
    schema = make_curated_cars().schema
    folders.overwrite_partitioned_by_year(make_curated_cars(2001), str(source_dir))
    table.load(spark, str(source_dir), schema)
    folders.overwrite_partitioned_by_year(
        make_curated_cars(2002, 2003), str(source_dir)
    )
    with stopped_at_commit(1):
        table.load(spark, str(source_dir), schema)
    assert_same_rows(spark.table("lasting_cars").select("listing_year"), [(2001,)])

    # Inject a corrupt file, and drop the catalog entry to simulate a new process.
    (source_dir / "year=2003" / "part-broken.parquet").write_text("no Parquet")
    spark.sql("DROP TABLE lasting_cars")
    with pytest.raises(Exception, match="part-broken"):
        table.load(spark, str(source_dir), schema)
    assert_same_rows(spark.table("lasting_cars").select("listing_year"), [(2001,)])

    folders.overwrite_partitioned_by_year(make_curated_cars(2004), str(source_dir))
    table.load(spark, str(source_dir), schema)
    assert_same_rows(spark.table("lasting_cars").select("listing_year"), [(2004,)])


def test_warehouse_load_rejects_existing_table_with_different_schema(spark, tmp_path):
    spark.range(3).write.saveAsTable("other_things", path=str(tmp_path / "other"))
    folders.overwrite_partitioned_by_year(
        make_curated_cars(2001), str(tmp_path / "years")
    )
    with pytest.raises(ValueError, match="other columns"):
        WarehouseTable("other_things").load(
            spark, str(tmp_path / "years"), make_curated_cars().schema
        )
    assert spark.table("other_things").count() == 3


def test_warehouse_rejects_local_path_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="local to one machine"):
        WarehouseTable().attach(spark)


def test_compaction_preserves_nested_partitions(spark, tmp_path):
    df = spark.range(0, 40, 1, 4).selectExpr(
        "id", "2001 AS year", "if(id % 2 = 0, 'north', NULL) AS area"
    )
    df.write.partitionBy("year", "area").parquet(str(tmp_path / "small"))
    assert_same_rows(
        compact_year_partitions(
            spark, str(tmp_path / "small"), str(tmp_path / "large")
        ),
        [(2001, 8, 2)],
    )
    assert list_subdirectories(tmp_path / "large" / "year=2001") == list_subdirectories(
        tmp_path / "small" / "year=2001"
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "large")), df)


def test_compaction_uses_target_file_size_and_preserves_rows(spark, tmp_path):
    source = tmp_path / "small"
    target = tmp_path / "large"
    df = spark.range(0, 20_000, 1, 10).selectExpr(
        "xxhash64(id) AS id", "if(id % 500 = 0, 2001, 2002) AS year"
    )
    df.write.partitionBy("year").parquet(str(source))
    original_files = data_files(source)

    for _ in range(2):
        file_counts = compact_year_partitions(
            spark, str(source), str(target), file_bytes=60_000
        )
        assert_same_rows(file_counts, [(2001, 10, 1), (2002, 10, 3)])
    assert_same_rows(spark.read.parquet(str(target)), df)
    assert data_files(source) == original_files


@pytest.mark.parametrize("target", ["years", "years/inner", "."])
def test_compaction_rejects_overlapping_source_and_target(spark, tmp_path, target):
    with pytest.raises(ValueError, match="apart"):
        compact_year_partitions(
            spark, str(tmp_path / "years"), f"file:{tmp_path / target}"
        )


def test_small_deltas_are_compacted_without_rewriting_large_delta(spark, tmp_path):
    max_note = F.max("note").alias("note")
    table = DeltaTable(
        spark,
        str(tmp_path),
        STATE_SCHEMA,
        lambda df: df.groupBy("listing_id").agg(max_note),
    )
    table.append(spark.range(1000).selectExpr("id AS listing_id", "'0' AS note"))
    (large_delta_dir,) = table.current_folders()
    for n in range(1, 10):
        table.append(create_local_df(spark, [(n % 3, str(n))], STATE_SCHEMA), number=n)
    assert (
        len(table.current_folders()) == 3 and large_delta_dir in table.current_folders()
    )
    assert table.notes() == {"number": 9}
    assert_same_rows(
        table.read().where("listing_id < 4"), [(0, "9"), (1, "7"), (2, "8"), (3, "0")]
    )


def test_lookup_reads_only_batch_key_ranges(spark, tmp_path):
    table = DeltaTable(spark, str(tmp_path), STATE_SCHEMA)
    table.append(
        spark.range(-50_000, 50_000).selectExpr("id AS listing_id", "'a' AS note")
    )
    clustered_keys_df = create_local_df(
        spark, zip([-49_000, *range(40_000, 40_010)]), "listing_id bigint"
    )
    assert table.near(clustered_keys_df).count() == 11
    scattered_keys_df = spark.range(-70_000, 70_000, 100).toDF("listing_id")
    assert table.matching(scattered_keys_df).count() == 1000


def test_failed_publish_preserves_previous_snapshot(spark, monkeypatch, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, str(tmp_path))
    publish_snapshot(spark.range(2), str(tmp_path), edition=1)
    monkeypatch.setattr(Journal, "append", stop)
    with pytest.raises(SimulatedCrash):
        publish_snapshot(spark.range(5), str(tmp_path), edition=2)
    df, metadata = read_snapshot(spark, str(tmp_path))
    assert (df.count(), metadata) == (2, {"edition": 1})


def test_journal_returns_latest_entry_and_ignores_partial_writes(spark, tmp_path):
    journal_dir = tmp_path / "runs [a]"
    journal = Journal(spark, str(journal_dir))
    assert journal.last() is None
    for n in range(11):
        journal.append(number=n)
    (journal_dir / "000000000012.json.0.draft").write_text("{")
    assert journal.last() == {"number": 10}


def test_publish_json_does_not_overwrite_existing_file(spark, tmp_path):
    publish_json(spark, f"{tmp_path}/entry.json", "first")
    with pytest.raises(FileExistsError):
        publish_json(spark, f"{tmp_path}/entry.json", "second")
    assert read_json(spark, f"{tmp_path}/entry.json") == "first"


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(uri.startswith(checkpoint_uri) for uri in materialized_df.inputFiles())


def test_connected_components_cleans_up_intermediate_checkpoints(spark):
    edges_df = materialize(
        spark.range(300).selectExpr("id * 7 % 307 AS a", "(id + 1) * 7 % 307 AS b")
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    components_df = connected_components(edges_df)
    assert (
        paths_before < set(checkpoint_dir.iterdir())
        and len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    )
    assert components_df.where("root = 0").count() == 300


def test_warehouse_load_query_leaves_catalog_unchanged(spark, odd_dir):
    tables_before = spark.catalog.listTables()
    totals_df = jobs.warehouse_load(spark, odd_dir)
    assert spark.catalog.listTables() == tables_before and totals_df.count()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_cached_unpersists_on_failure(spark):
    df = spark.range(7)
    with pytest.raises(SimulatedCrash), cached(df):
        assert df.storageLevel.useMemory
        stop()
    assert not df.storageLevel.useMemory
