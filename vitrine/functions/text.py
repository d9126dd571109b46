"""Parsing of raw text columns: ids, scores and timestamps of landed files.

The raw review file carries every column as text.  These expressions type it
the way the source database did with its ``TRY_CAST``: a value that does not
parse becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_LENGTH = 32

# Optionally signed whole number, surrounding spaces allowed.
_WHOLE_NUMBER = r"^ *[+-]?[0-9]+ *\z"
# Blank or all-space text.
_BLANK = r"^ *\z"
# 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' with an optional fraction.
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"
# What the source database stored for a blank date.
BLANK_TIMESTAMP = "1900-01-01 00:00:00"


def truncate_id(c: Column, n: int = ID_LENGTH) -> Column:
    """First ``n`` characters; NULL stays NULL."""
    return F.substring(c, 1, n)


def parse_whole_number(c: Column) -> Column:
    """Whole number text to int; blank reads as 0; anything else gives NULL."""
    return (F.when(c.rlike(_BLANK), F.lit(0))
             .when(c.rlike(_WHOLE_NUMBER), F.trim(c).try_cast("int")))


def parse_timestamp(c: Column) -> Column:
    """Date or date-time text to ``timestamp_ntz``; blank reads as 1900-01-01.

    Impossible dates such as 2018-02-30 and any other text give NULL.
    """
    # Longer fractions are cut to microseconds.
    text = F.regexp_replace(c, r"(\.[0-9]{6})[0-9]+\z", "$1")
    return (F.when(c.rlike(_BLANK), F.lit(BLANK_TIMESTAMP).cast("timestamp_ntz"))
             .when(c.rlike(_TIMESTAMP_TEXT), text.try_cast("timestamp_ntz")))
