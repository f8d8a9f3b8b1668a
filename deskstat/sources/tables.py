"""Reading the mailbox tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskstat.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the mailbox tables, read as Parquet with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def mail_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "mail_items")


def mail_folders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "mail_folders")


def address_book(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "address_book")


def mail_desks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "mail_desks")


def extracted_mail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged message rows, every field as text, never inferred."""
    return read_table(spark, base_dir, "extracted_mail")


def filed_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queries that desks filed by hand, whose folder names their business area."""
    return read_table(spark, base_dir, "filed_queries")
