"""Writing the yearly report as a set of named Parquet datasets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from deskstat.operators.report import REPORT_ORDER
from deskstat.schemas import REPORT_CELLS


def write_report(tables: Mapping[str, DataFrame], path: str) -> dict[str, str]:
    """Write each report table to ``<path>/<table>``, partitioned by its archive keys.

    Dynamic partition overwrite replaces the archives present in this run and
    leaves other archives of the same report folder untouched. Rows are
    written in key order within each file.
    """
    written = {}
    for name, df in tables.items():
        target = f"{path.rstrip('/')}/{name}"
        keys = [k for k in ("mailbox", "archive_year") if k in df.columns]
        order = [c for c in REPORT_ORDER.get(name, ()) if c in df.columns]
        writer = (df.sortWithinPartitions(*keys, *order).write.mode("overwrite")
                  .option("partitionOverwriteMode", "dynamic"))
        if keys:
            writer = writer.partitionBy(*keys)
        writer.parquet(target)
        written[name] = target
    return written


def read_report(spark: SparkSession, paths: Mapping[str, str],
                tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Read written tables back with the columns they were written with, also empty ones."""
    return {name: spark.read.schema(tables[name].schema).parquet(path).select(tables[name].columns)
            for name, path in paths.items()}


def write_sheets(sheets: Mapping[str, DataFrame], path: str) -> dict[str, str]:
    """Write labelled sheets as headed UTF-8 CSV folders named after each sheet."""
    written = {}
    for sheet, df in sheets.items():
        target = f"{path.rstrip('/')}/{sheet.replace(' ', '_')}"
        df.write.mode("overwrite").options(header="true", encoding="UTF-8").csv(target)
        written[sheet] = target
    return written


def write_cells(cells: DataFrame, path: str) -> None:
    """Write report cells, replacing the reports of the archives present and no others."""
    keys = ["mailbox", "archive_year"]
    (cells.select(*REPORT_CELLS.fieldNames()).hint("rebalance", *keys)
     .sortWithinPartitions(*keys, "sheet", "line")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path))


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Written report cells, headings (line 0) included."""
    return spark.read.schema(REPORT_CELLS).parquet(path).select(*REPORT_CELLS.fieldNames())
