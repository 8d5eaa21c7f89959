"""The warehouse table that analysts query."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year
from pyspark.sql.types import StructType

from forecourt.functions.hashing import row_position_hash
from forecourt.session import is_local_mode, lent_settings
from forecourt.sinks.journal import Journal

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WarehouseTable:
    """A catalog table, partitioned by ``listing_year`` and clustered for data skipping.

    Loads alternate between two directories under ``location`` (blue-green). Each writes to the inactive one and then
    atomically switches the table to it, so readers never see a partial load and a failed load changes nothing.

    ``location`` defaults to a directory under the database's location. ``format`` must be a file format.
    """

    name: str = "car_listings"
    location: str | None = None
    format: str = "parquet"
    clustered_by: tuple[str, ...] = ("car_make", "fuel_type")

    def load(self, spark: SparkSession, source_path: str, schema: StructType) -> None:
        """Fully refresh the table from the year partitions at ``source_path``, creating it if it does not exist."""
        df = self.arrange(
            spark.read.schema(schema).parquet(source_path).select(*schema.names)
        )
        self._check_existing(df)
        inactive_side = "b" if self.attach(spark) == "a" else "a"
        writer = (
            df.write.format(self.format)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.partitionBy("listing_year").save(f"{self._root(spark)}/{inactive_side}")
        self._journal(spark).append(
            side=inactive_side, columns=df.schema.toNullable().toDDL()
        )
        self.attach(spark)
        log.info("Loaded table %s from %s", self.name, source_path)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort a Parquet scan so that each file covers a narrow range of the clustering keys.

        A hash of the row's position in its source file salts the range key, so even rows with identical keys can span
        multiple files.
        """
        sort_cols = ("listing_year", *self.clustered_by)
        salted_df = df.withColumns(
            {"listing_year": year("listing_date"), "place": row_position_hash()}
        )
        return (
            salted_df.repartitionByRange(*sort_cols, "place")
            .drop("place")
            .sortWithinPartitions(*sort_cols)
        )

    def attach(self, spark: SparkSession) -> str | None:
        """Point the table at the last completed load and return its directory name, or None if there is none.

        This also re-registers a table that is missing from an in-memory catalog.
        """
        entry = self._journal(spark).last()
        if entry is None:
            return None
        escaped_path = f"{self._root(spark)}/{entry['side']}".replace(
            "\\", "\\\\"
        ).replace("'", "\\'")
        if spark.catalog.tableExists(self.name):
            spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{escaped_path}'")
        else:
            # Use partition discovery instead of catalog-managed partitions, so that they follow a location change.
            with lent_settings(
                spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}
            ):
                table_clauses = f"USING {self.format} PARTITIONED BY (listing_year) LOCATION '{escaped_path}'"
                spark.sql(
                    f"CREATE TABLE {self.name} ({entry['columns']}) {table_clauses}"
                )
        return entry["side"]

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the table as a DataFrame."""
        return spark.table(self.name)

    def _check_existing(self, df: DataFrame) -> None:
        spark = df.sparkSession
        if not spark.catalog.tableExists(self.name):
            return
        details = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        if (
            self.read(spark).dtypes != df.dtypes
            or details.get("Provider") != self.format
        ):
            raise ValueError(
                f"The table {self.name} exists with other columns or in another format"
            )
        if details.get("Partition Provider") == "Catalog":
            raise ValueError(
                f"The catalog tracks the partitions of {self.name}, so it cannot be switched in one step"
            )

    def _journal(self, spark: SparkSession) -> Journal:
        return Journal(spark, f"{self._root(spark)}/journal")

    def _root(self, spark: SparkSession) -> str:
        if self.location:
            return self.location
        database, _, table = self.name.rpartition(".")
        db_uri = spark.catalog.getDatabase(
            database or spark.catalog.currentDatabase()
        ).locationUri
        if db_uri.startswith("file:") and not is_local_mode(spark):
            raise RuntimeError(
                f"{db_uri} is local to one machine; give {self.name} a location that all can reach"
            )
        return f"{db_uri}/{table}"
