"""Column helpers that the corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\v\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"

# One document in this many is held out of all learning, by the checksum of its id.
HELD_OUT_SHARE = 5


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def unused_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that no column of ``rows`` has, in any case."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def held_out(doc_id: Column) -> Column:
    """True for documents that no model may learn from; false for a null id."""
    share = F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_SHARE
    return F.coalesce(share == 0, F.lit(False))


# Text sent to a Python worker at once. Spark's own default is several times as
# much, which a worker and its executor then hold more than once.
_BATCH_SETTING, _BATCH_DEFAULT, _BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b", "8192k"
# The same for functions whose result is several times as large as the text.
_EXPANDING_BATCH_BYTES = "1024k"


def bound_batches(expanding: bool = False) -> None:
    """Lower the session's Arrow batch size, unless the user has set it."""
    settings = SparkSession.active().conf
    if settings.get(_BATCH_SETTING, _BATCH_DEFAULT) in (_BATCH_DEFAULT, _BATCH_BYTES, _EXPANDING_BATCH_BYTES):
        settings.set(_BATCH_SETTING, _EXPANDING_BATCH_BYTES if expanding else _BATCH_BYTES)


def text_udf(function: Callable[..., pa.Array], returns: str, expanding: bool = False) -> Callable[..., Column]:
    """An Arrow function over texts, in batches of bounded size that leave no memory behind.

    Lowers the session's Arrow batch size, unless the user has set it; further
    for an ``expanding`` function, whose result is several times its input.
    """
    bound_batches(expanding)

    def bounded(*columns: pa.Array) -> pa.Array:
        result = function(*columns)
        pa.default_memory_pool().release_unused()
        # This one returns what numpy and Python have freed, too.
        pa.system_memory_pool().release_unused()
        return result
    return F.arrow_udf(bounded, returns)
