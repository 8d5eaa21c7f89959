"""Test data builders for the source tables. Each row builder returns a valid row with the given overrides applied."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.queries.period import SAMPLE
from forecourt.sinks.journal import Journal
from forecourt.sources.feeds import Feed, feed_from_uploads
from forecourt.sources.tables import SCHEMAS

RULES = SAMPLE.rules
HEADER = "Car Make,model_NAME,YEAR ,price($),Mileage(km) ,colour/Color, fuel_Type,No. of Owners"
RECORD = 'Arvo,Lumen,2018,"$12,000",60000 km,Red,Petrol,2'


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_arguments: object, **_options: object) -> None:
    """Raise :class:`SimulatedCrash`. Patch this over the step where the job should fail."""
    raise SimulatedCrash


@contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Simulate a crash in the enclosed block just before journal commit ``number`` (1-based)."""
    side_effects = iter([Journal.append] * (number - 1) + [stop])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            Journal,
            "append",
            lambda journal, **entry: next(side_effects)(journal, **entry),
        )
        yield


def at(moment: str) -> datetime:
    """Parse an ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(moment).replace(tzinfo=UTC)


def advert(record_id: int, **changes: object) -> dict:
    """Build a ``raw_listings`` row, by default the only version of its advert."""
    return {
        "record_id": record_id,
        "listing_id": record_id,
        "seller_id": 1,
        "relist_of": None,
        "posted_at": at("2024-10-05T12:00"),
        "landed_at": at("2024-10-05T12:30"),
        "make_raw": "Arvo",
        "model_raw": "Lumen",
        "year_raw": "2018",
        "price_raw": "$12,000",
        "mileage_raw": "60000 km",
        "color_raw": "Red",
        "fuel_raw": "Petrol",
        "owners_raw": "2",
    } | changes


def make_removal(
    removal_id: int, listing_id: int, removed_at: datetime | None, **changes: object
) -> dict:
    """Build a ``listing_removals`` row."""
    base_row = {
        "removal_id": removal_id,
        "listing_id": listing_id,
        "removed_at": removed_at,
    }
    return base_row | {"landed_at": at("2024-10-20"), "reason": "sold"} | changes


def make_upload(file_id: int, text: str | None, **changes: object) -> dict:
    """Build a ``feed_files`` row."""
    base_row = {
        "file_id": file_id,
        "seller_id": 1,
        "file_path": "in box/cars.csv",
        "landed_at": at("2024-10-05"),
    }
    return base_row | {"csv_text": text} | changes


def csv_text(*records: str, header: str = HEADER, line_end: str = "\n") -> str:
    """Build the contents of a seller's CSV file."""
    return "".join(line + line_end for line in (header, *records))


def make_df(table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from the rows using the table's schema."""
    return SparkSession.active().createDataFrame(
        _arrow_table(table, rows), StructType.fromDDL(SCHEMAS[table])
    )


def make_raw_df(rows: Iterable[dict]) -> DataFrame:
    """Create a ``raw_listings`` DataFrame."""
    return make_df("raw_listings", rows)


def make_feed(*texts: str | None) -> Feed:
    """Build a feed with one upload per text and file IDs starting at 0."""
    return feed_from_uploads(
        make_df("feed_files", [make_upload(*entry) for entry in enumerate(texts)])
    )


def append_to_table(folder: Path, table: str, rows: Iterable[dict]) -> str:
    """Append the rows to the table in ``folder`` as a new Parquet file, and return the folder path."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(folder)


def data_files(folder: Path) -> list[Path]:
    """Recursively list the Parquet part files under a folder."""
    return sorted(folder.rglob("part-*.parquet"))


def _arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )
