"""Cleansing of landed source data: typed reviews and one point per zip prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import parse_timestamp, parse_whole_number, truncate_id
from vitrine.operators.dedup import dedup_by_key, latest_per_key

REVIEW_COLUMNS = ("review_id", "order_id", "review_score", "review_comment_title",
                  "review_comment_message", "review_creation_date", "review_answer_timestamp")
# Order of versions of one raw review: the answer-time text first, then the
# remaining columns as tie-breakers; greater is newer and NULL is lowest.
REVIEW_VERSION_ORDER = ("review_answer_timestamp", "order_id", "review_score",
                        "review_comment_title", "review_comment_message", "review_creation_date")


def type_reviews(raw: DataFrame) -> DataFrame:
    """Raw text reviews to typed columns: ids cut to 32 characters, score and dates parsed.

    Unparsable values become NULL; no row is dropped here.
    """
    return raw.select(
        truncate_id(F.col("review_id")).alias("review_id"),
        truncate_id(F.col("order_id")).alias("order_id"),
        parse_whole_number(F.col("review_score")).alias("review_score"),
        F.col("review_comment_title"),
        F.col("review_comment_message"),
        parse_timestamp(F.col("review_creation_date")).alias("review_creation_date"),
        parse_timestamp(F.col("review_answer_timestamp")).alias("review_answer_timestamp"),
    )


def clean_reviews_typed(raw: DataFrame) -> DataFrame:
    """Every raw review whose score parses, typed; repeated rows and ids stay."""
    return type_reviews(raw).where(F.col("review_score").isNotNull())


def clean_reviews_latest(raw: DataFrame) -> DataFrame:
    """The latest landed version of each raw review id, typed.

    Versions are ranked by the raw answer-time text (NULL lowest) within the
    uncut id, ties going to the greatest remaining columns; the kept version
    is dropped when its id is missing or its score does not parse, even if an
    older version would have parsed.  Rows without an id are removed before
    ranking: they would all be dropped anyway, and this keeps a large NULL-id
    group out of the window.
    """
    ranked = latest_per_key(raw.where(F.col("review_id").isNotNull()), ["review_id"],
                            [F.col(c).desc_nulls_last() for c in REVIEW_VERSION_ORDER])
    typed = type_reviews(ranked)
    return typed.where(F.col("review_id").isNotNull() & F.col("review_score").isNotNull())


def clean_geolocation(geo: DataFrame) -> DataFrame:
    """One whole input point per non-NULL zip prefix (exact text), so the prefix is a key."""
    points = geo.where(F.col("geolocation_zip_code_prefix").isNotNull())
    return dedup_by_key(points, ["geolocation_zip_code_prefix"]).select(*geo.columns)


# Typing of raw review rows in DuckDB SQL; __SOURCE__ names the raw rows.
_TYPED_REVIEWS_SQL = r"""
SELECT left(review_id, 32) AS review_id,
       left(order_id, 32) AS order_id,
       CASE WHEN regexp_full_match(review_score, ' *') THEN 0
            WHEN regexp_full_match(review_score, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(trim(review_score) AS INTEGER) END AS review_score,
       review_comment_title,
       review_comment_message,
       CASE WHEN regexp_full_match(review_creation_date, ' *') THEN TIMESTAMP '1900-01-01'
            WHEN regexp_full_match(review_creation_date,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
            THEN TRY_CAST(regexp_replace(review_creation_date, '(\.[0-9]{6})[0-9]+$', '\1')
                          AS TIMESTAMP) END AS review_creation_date,
       CASE WHEN regexp_full_match(review_answer_timestamp, ' *') THEN TIMESTAMP '1900-01-01'
            WHEN regexp_full_match(review_answer_timestamp,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
            THEN TRY_CAST(regexp_replace(review_answer_timestamp, '(\.[0-9]{6})[0-9]+$',
                                         '\1') AS TIMESTAMP) END AS review_answer_timestamp
FROM __SOURCE__
"""

# Reference SQL (DuckDB) of the latest version per raw review id, typed and filtered;
# ties on the answer time go to the greatest remaining columns, as in Spark.
REVIEW_CLEANSE_LATEST_SQL = (
    "SELECT * FROM ("
    + _TYPED_REVIEWS_SQL.replace("__SOURCE__", """(
        SELECT * FROM review_lines
        QUALIFY row_number() OVER (
            PARTITION BY review_id
            ORDER BY review_answer_timestamp DESC NULLS LAST, order_id DESC NULLS LAST,
                     review_score DESC NULLS LAST, review_comment_title DESC NULLS LAST,
                     review_comment_message DESC NULLS LAST,
                     review_creation_date DESC NULLS LAST) = 1)""")
    + ") WHERE review_id IS NOT NULL AND review_score IS NOT NULL")

# Reference SQL (DuckDB) of the typed reviews: every raw row whose score parses.
REVIEW_CLEANSE_TYPED_SQL = (
    "SELECT * FROM (" + _TYPED_REVIEWS_SQL.replace("__SOURCE__", "review_lines")
    + ") WHERE review_score IS NOT NULL")
