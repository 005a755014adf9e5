"""The warehouse: seven catalog tables, partitioned by run date."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fleetwake.schemas import WAREHOUSE_TABLE_SCHEMAS
from fleetwake.sources import files
from fleetwake.sources.folders import DatePartitionedFolder


def register_folder(folder: DatePartitionedFolder, table: str) -> None:
    """Register a folder as an external table and recover its existing partitions."""
    spark = folder.spark
    folder_exists = folder.holds()
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({folder.schema.toNullable().toDDL()})
            USING parquet PARTITIONED BY ({", ".join(folder.partition_by)}) LOCATION :path""",
        {"table": table, "path": files.ensure_folder(spark, folder.path)},
    )
    if folder_exists:
        spark.catalog.recoverPartitions(table)


def _insert(statement: str, table: str, df: DataFrame) -> None:
    df.sparkSession.sql(
        statement + " BY NAME SELECT * FROM {rows}", {"table": table}, rows=df
    )


def overwrite_date_partition(table: str, day: date, df: DataFrame) -> None:
    """Overwrite a table's ``day`` partition with that date's rows from ``df``, matching columns by name.

    The statement uses a static partition spec, so the partition is truncated if no rows match.
    """
    partition_df = df.filter(col("date") == day).drop("date")
    _insert(
        f"INSERT OVERWRITE IDENTIFIER(:table) PARTITION (date = '{day}')",
        table,
        partition_df,
    )


def append_to_table(table: str, df: DataFrame) -> None:
    """Append ``df`` to a catalog table, matching columns by name."""
    _insert("INSERT INTO IDENTIFIER(:table)", table, df)


@dataclass(frozen=True)
class Warehouse:
    """The catalog tables in ``database``, stored under ``path``."""

    spark: SparkSession
    database: str
    path: str

    def full_name(self, table: str) -> str:
        """Return the database-qualified name of ``table``."""
        return f"{self.database}.{table}"

    def create_database(self) -> None:
        """Create the catalog database if it is missing."""
        sql_args = {
            "name": self.database,
            "path": files.ensure_folder(self.spark, self.path),
        }
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path", sql_args
        )

    def create_tables(
        self, tables: Iterable[str] = tuple(WAREHOUSE_TABLE_SCHEMAS)
    ) -> None:
        """Create any tables missing from the catalog, preserving existing data at their locations."""
        self.create_database()
        for table in tables:
            self.create_table(table, WAREHOUSE_TABLE_SCHEMAS[table])

    def create_table(self, table: str, schema: StructType) -> None:
        """Create a table partitioned by ``date`` if it is not already in the catalog."""
        if not self.spark.catalog.tableExists(self.full_name(table)):
            register_folder(
                DatePartitionedFolder(self.spark, f"{self.path}/{table}", schema),
                self.full_name(table),
            )

    def read(self, table: str) -> DataFrame:
        """Read a table with its columns in declared schema order."""
        return self.spark.table(self.full_name(table)).select(
            *WAREHOUSE_TABLE_SCHEMAS[table].names
        )

    def folder(self, table: str) -> DatePartitionedFolder:
        """Return the folder backing a table. Call :meth:`refresh` after modifying existing partitions directly."""
        return DatePartitionedFolder(
            self.spark, f"{self.path}/{table}", WAREHOUSE_TABLE_SCHEMAS[table]
        )

    def refresh(self) -> None:
        """Invalidate the session's cached file listings for all warehouse tables."""
        for table in WAREHOUSE_TABLE_SCHEMAS:
            self.spark.catalog.refreshTable(self.full_name(table))

    def dates(self, table: str) -> list[date]:
        """List a table's partition dates from the catalog."""
        partitions_df = self.spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:name)", {"name": self.full_name(table)}
        )
        return [
            date.fromisoformat(name.removeprefix("date="))
            for (name,) in partitions_df.collect()
        ]

    def replace_date(self, table: str, day: date, df: DataFrame) -> None:
        """Overwrite one date partition, truncating it if ``df`` has no rows for that date."""
        overwrite_date_partition(
            self.full_name(table), day, df.select(*WAREHOUSE_TABLE_SCHEMAS[table].names)
        )

    def overwrite_dates(self, table: str, df: DataFrame) -> None:
        """Dynamically overwrite the date partitions present in ``df`` in one pass, leaving all others untouched."""
        statement = "INSERT OVERWRITE IDENTIFIER(:table) WITH (partitionOverwriteMode = 'dynamic')"
        _insert(
            statement,
            self.full_name(table),
            df.select(*WAREHOUSE_TABLE_SCHEMAS[table].names),
        )
