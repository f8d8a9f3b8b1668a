"""The 14-column message file: one headed UTF-8 CSV per mailbox archive year.

The writer quotes fields that hold commas, quotes or line breaks, doubles
embedded quotes, and keeps leading and trailing spaces; the reader takes a
declared all-text schema and allows line breaks inside quoted fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from deskstat.config import DEFAULT_RULES, MESSAGE_CSV_HEADER, Rules
from deskstat.functions.timefmt import format_sent
from deskstat.schemas import MESSAGE_CSV
from deskstat.session import bounded_broadcast
from deskstat.sources import large_csv

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
}

PARTITION_COLUMNS = ("mailbox", "archive_year")


def _flag_text(col) -> F.Column:
    return F.when(col, F.lit("True")).otherwise(F.lit("False"))


def to_file_rows(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Message rows as the text fields of the message file, header names kept."""
    fields = [
        format_sent(F.col("sent_at")),
        F.coalesce(F.col("ticket_id"), F.lit("NA")),
        F.col("subject"), F.col("sender"), F.col("recipients"), F.col("body"), F.col("cc"),
        F.col("folder_path"), F.col("conversation_id"),
        _flag_text(F.col("is_final_reply")), _flag_text(F.col("is_direct_reply")),
        _flag_text(F.col("is_media")), _flag_text(F.col("is_crm")),
        F.lpad(F.col("month").cast("string"), 2, "0"),
    ]
    return messages.select(
        *PARTITION_COLUMNS,
        *[c.alias(name) for c, name in zip(fields, MESSAGE_CSV_HEADER)],
    )


def _file_parts(rows: DataFrame, rows_per_file: int) -> DataFrame:
    """Add ``_part``: which of its archive's files a row goes to.

    Each archive gets ``ceil(rows / rows_per_file)`` files. The per-archive
    counts are one small row per archive, broadcast after a size check; a
    row's part is a hash of its text, so a retried task sends every row to the
    same file again.
    """
    sizes = rows.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("_rows"))
    parts = F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(rows_per_file)))
    text = F.xxhash64(*[F.col(f"`{h}`") for h in MESSAGE_CSV_HEADER])
    return (rows.join(bounded_broadcast(sizes), list(PARTITION_COLUMNS))
            .withColumn("_part", F.pmod(text, parts))
            .drop("_rows"))


def write_message_files(messages: DataFrame, path: str, mode: str = "overwrite",
                        rules: Rules = DEFAULT_RULES, rows_per_file: int | None = None) -> None:
    """Write headed message files under ``mailbox=<m>/archive_year=<y>/``.

    By default each archive year is one file, as the report stage reads it, so
    each archive's rows are brought to one writer task and stream through it
    without sorting. With ``rows_per_file``, a large archive is split into
    several headed files of at most that many rows, written by as many tasks, so
    a mailbox that holds most of the mail does not leave one task writing it
    all; the reader takes every file of a folder.
    """
    rows = to_file_rows(messages, rules)
    options = dict(_CSV_OPTIONS)
    if rows_per_file is None:
        rows = rows.repartition(*PARTITION_COLUMNS)
    else:
        if rows_per_file < 1:
            raise ValueError("rows_per_file must be at least 1")
        rows = _file_parts(rows, rows_per_file)
        rows = rows.repartition(*PARTITION_COLUMNS, "_part").drop("_part")
        # A task that ends up with several parts of one archive still starts
        # a new headed file every rows_per_file rows.
        options["maxRecordsPerFile"] = str(rows_per_file)
    (rows.write.mode(mode)
         .partitionBy(*PARTITION_COLUMNS)
         .options(**options)
         .csv(path))


def read_message_files(spark: SparkSession, path: str) -> DataFrame:
    """Read message files back as text with the declared 14-field schema.

    The archive columns come back from the folder names. Files larger than
    ``spark.sql.files.maxPartitionBytes`` are shared among tasks (``large_csv``),
    so that what one task reads does not grow with an archive.
    """
    schema = StructType([*MESSAGE_CSV.fields, StructField("mailbox", StringType()),
                         StructField("archive_year", IntegerType())])
    files = (spark.read.schema(schema)
             .options(**_CSV_OPTIONS)
             .option("multiLine", "true")
             .csv(path))
    large = F.col("_metadata.file_size") > large_csv.split_bytes(spark)
    if files.where(large).isEmpty():
        return files
    folders = [files.schema[c] for c in spark.read.text(path).columns if c != "value"]
    lines = (spark.read.schema(StructType([StructField("value", StringType()), *folders]))
             .text(path, lineSep="\n"))
    records = large_csv.parse_lines(lines.where(large), MESSAGE_CSV.names)
    return files.where(~large).unionByName(records, allowMissingColumns=True)


# Staged column of each message-file field, in header order.
_STAGED_NAMES = (
    "received_time", "id", "subject", "sender", "recipients", "body", "cc", "full_path",
    "conversation_id", "is_final_reply", "is_direct_reply", "is_media", "is_crm", "months",
)


def as_staged_rows(files: DataFrame) -> DataFrame:
    """Message-file rows renamed to the staged columns, NULL text as empty text."""
    return files.select(
        "mailbox", "archive_year",
        *[F.coalesce(F.col(f"`{h}`"), F.lit("")).alias(n)
          for h, n in zip(MESSAGE_CSV_HEADER, _STAGED_NAMES)])
