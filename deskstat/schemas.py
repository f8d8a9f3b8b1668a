"""Declared schemas of every input and output table; nothing is inferred."""

from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MAIL_ITEMS = _schema(
    ("message_id", LongType()),
    ("mailbox", StringType()),
    ("archive_year", IntegerType()),
    ("folder_id", LongType()),
    ("item_class", IntegerType()),
    ("sent_at", TimestampNTZType()),
    ("subject", StringType()),
    ("body", StringType()),
    ("sender_entry_id", StringType()),
    ("sender_address", StringType()),
    ("recipient_entry_ids", ArrayType(StringType(), True)),
    ("to_text", StringType()),
    ("cc_text", StringType()),
    ("conversation_id", StringType()),
    ("exported_at", TimestampNTZType()),
)

MAIL_FOLDERS = _schema(
    ("folder_id", LongType()),
    ("parent_id", LongType()),
    ("name", StringType()),
    ("path", StringType()),
)

ADDRESS_BOOK = _schema(
    ("entry_id", StringType()),
    ("kind", StringType()),
    ("display_name", StringType()),
    ("smtp", StringType()),
)

MAIL_DESKS = _schema(
    ("mailbox", StringType()),
    ("desk_marker", StringType()),
    ("display_name", StringType()),
)

# Queries that a desk filed by hand, first message only.
FILED_QUERIES = _schema(
    ("query_id", LongType()),
    ("mailbox", StringType()),
    ("received_at", TimestampNTZType()),
    ("subject", StringType()),
    ("body", StringType()),
    ("folder_id", LongType()),
)

# Staged message rows as the message file holds them: every field is text.
EXTRACTED_MAIL = _schema(
    ("archive_year", IntegerType()),
    ("received_time", StringType()),
    ("id", StringType()),
    ("subject", StringType()),
    ("sender", StringType()),
    ("recipients", StringType()),
    ("body", StringType()),
    ("cc", StringType()),
    ("full_path", StringType()),
    ("conversation_id", StringType()),
    ("is_final_reply", StringType()),
    ("is_direct_reply", StringType()),
    ("is_media", StringType()),
    ("is_crm", StringType()),
    ("months", StringType()),
)

# Typed message rows, the table that extraction writes and reporting reads.
MESSAGES = _schema(
    ("message_id", LongType()),
    ("mailbox", StringType()),
    ("archive_year", IntegerType()),
    ("sent_at", TimestampNTZType()),
    ("ticket_id", StringType()),
    ("subject", StringType()),
    ("sender", StringType()),
    ("recipients", StringType()),
    ("body", StringType()),
    ("cc", StringType()),
    ("folder_path", StringType()),
    ("conversation_id", StringType()),
    ("is_final_reply", BooleanType()),
    ("is_direct_reply", BooleanType()),
    ("is_media", BooleanType()),
    ("is_crm", BooleanType()),
    ("month", IntegerType()),
)

MESSAGE_COLUMNS = [f.name for f in MESSAGES.fields]

REJECTS = _schema(
    ("message_id", LongType()),
    ("mailbox", StringType()),
    ("archive_year", IntegerType()),
    ("folder_id", LongType()),
    ("reason", StringType()),
)

# The 14 text fields of the message CSV, in header order.
MESSAGE_CSV = StructType([StructField(n, StringType(), True) for n in (
    "Received Time", "ID", "Subject", "Sender", "Recipients", "Body", "CC", "Full path",
    "conversationID", "is_final_reply", "is_direct_reply", "is_media", "is_crm", "months",
)])

TABLE_SCHEMAS = {
    "mail_items": MAIL_ITEMS,
    "mail_folders": MAIL_FOLDERS,
    "address_book": ADDRESS_BOOK,
    "mail_desks": MAIL_DESKS,
    "extracted_mail": EXTRACTED_MAIL,
    "filed_queries": FILED_QUERIES,
}

# Cells of the labelled report sheets; line 0 holds a sheet's headings.
REPORT_CELLS = _schema(
    ("mailbox", StringType()),
    ("archive_year", IntegerType()),
    ("sheet", StringType()),
    ("line", IntegerType()),
    ("label", StringType()),
    ("heading", StringType()),
    ("value", StringType()),
)
