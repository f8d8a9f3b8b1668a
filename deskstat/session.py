"""Session-level helpers: the shared work folder and bounded broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, DecimalType, MapType, StringType, StructField, StructType,
)

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Dimension tables above this many rows, or this many bytes of column values,
# are left to the planner instead of being broadcast; folders, directory
# entries and desks stay far below both.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024

# Parquet looks at the size of a page or row group only every 100 rows or more,
# and Spark reads up to 4096 rows of a group at once. Rows of megabytes need
# small groups, and a look after each row.
_LARGE_ROWS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``, which the cluster sets when the
    session starts. Only a local session without it gets a fresh folder of its
    own, registered as the context's checkpoint folder; a cluster session must
    name one, since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="deskstat-"))
        path = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage", large_rows: bool = False) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    The plan runs once, and later jobs read the written files, so a lost
    executor never makes them recompute the plan that produced ``df``.
    With ``large_rows``, writers and readers hold only a few rows at a time.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.options(**(_LARGE_ROWS if large_rows else {})).parquet(path)
    return spark.read.parquet(path)


def _value_bytes(field: StructField) -> F.Column:
    """Bytes one value of ``field`` takes.

    Text by its length, nested values by their JSON text, and fixed-width
    values as 8 bytes (16 for decimals), an upper bound for each of them.
    """
    col = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (StringType, BinaryType)):
        size = F.octet_length(col)
    elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
        size = F.octet_length(F.to_json(F.struct(col)))
    else:
        size = F.lit(16 if isinstance(field.dataType, DecimalType) else 8)
    return F.coalesce(size, F.lit(0)).cast("long")


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast a dimension only after checking its size.

    Every task counts its rows and the bytes of their values, so the check
    moves no rows; a side with more rows or more bytes than allowed is
    returned as is and joined by shuffle.
    """
    row_bytes = sum((_value_bytes(f) for f in df.schema.fields), F.lit(0).cast("long"))
    size = df.agg(F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")).first()
    if size["rows"] <= max_rows and (size["bytes"] or 0) <= max_bytes:
        return F.broadcast(df)
    return df
