"""Write the result of a stored SQL query to a table, one run date at a time."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fleetwake.sources.warehouse import append_to_table, overwrite_date_partition

UPDATES_PER_VEHICLE = Path(__file__).with_name("stored") / "updates_per_vehicle.sql"


def run_stored_query(
    spark: SparkSession, query_file: str | Path, run_date: date
) -> DataFrame:
    """Run the Spark SQL query in ``query_file`` with ``:date`` bound to the run date."""
    return spark.sql(Path(query_file).read_text(encoding="utf-8"), {"date": run_date})


def write_query_result(
    spark: SparkSession,
    query_file: str | Path,
    table: str,
    run_date: date,
    append: bool = False,
) -> None:
    """Run a stored query for a run date and write the result to ``table``, which is partitioned by ``date``.

    By default, the result rows for that date overwrite its partition, which is emptied if there are none.
    Other partitions are left unchanged. With ``append``, the entire result is appended and nothing is removed.
    """
    result = run_stored_query(spark, query_file, run_date)
    if append:
        append_to_table(table, result)
    else:
        overwrite_date_partition(table, run_date, result)
