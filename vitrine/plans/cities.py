"""One standard name for each city, however accounts and geolocation points spell it.

Within a state, spellings are the same city if they are equal in lower case, without outer
white space, with inner white space as single spaces and without accents.  The name elected is
the one that most rows use, accents included, so "sao paulo" becomes "são paulo" and not the reverse.
Spellings are counted before they are compared, so a city with a third of all rows is a few rows here.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.sources.tables import read_source

LETTERS = "abcdefghijklmnopqrstuvwxyz"
ACCENTS = "\u0300\u0301\u0302\u0303\u0308\u0327"     # grave, acute, circumflex, tilde, diaeresis, cedilla

# Every single character that is a letter with one or two of the accents, and its letter.
ACCENTED = {character: letter for letter in LETTERS for first in ACCENTS for second in ("", *ACCENTS)
            if len(character := unicodedata.normalize("NFC", letter + first + second)) == 1}

# The city and state columns of each table that names cities.
CITY_COLUMNS = {
    "buyers": ("customer_city", "customer_state"),
    "merchants": ("seller_city", "seller_state"),
    "geo_points": ("geolocation_city", "geolocation_state"),
}


def plain_name(city: Column) -> Column:
    """Lower case, without outer white space of any kind and with single spaces inside."""
    return F.trim(F.regexp_replace(F.lower(city), r"(?U)\s+", " "))


def without_accents(text: Column) -> Column:
    """Lower-case ``text`` with ``ACCENTS`` taken off a to z, written as one character or as two."""
    letters = F.translate(text, "".join(ACCENTED), "".join(ACCENTED.values()))
    return F.regexp_replace(letters, f"([a-z])[{ACCENTS}]+", "$1")


def standard_cities(cities: DataFrame) -> DataFrame:
    """(state, spelling, rows, standard_city) of ``cities`` (city, state); rows without a city don't count."""
    spellings = (cities.where(F.col("city").isNotNull()).groupBy(F.upper("state").alias("state"), F.col("city").alias("spelling"))
                 .agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("plain", plain_name(F.col("spelling"))).withColumn("same", without_accents(F.col("plain"))))
    used = F.sum("rows").over(Window.partitionBy("state", "same", "plain"))
    elected = F.min(F.struct(-F.col("used"), "plain")).over(Window.partitionBy("state", "same"))
    return spellings.withColumn("used", used).select("state", "spelling", "rows", elected["plain"].alias("standard_city"))


def city_spelling_cleanse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The standard name of every spelling in buyers, sellers and geolocation points."""
    named = [read_source(spark, source_dir, table).select(F.col(city).alias("city"), F.col(state).alias("state"))
             for table, (city, state) in CITY_COLUMNS.items()]
    return standard_cities(named[0].unionAll(named[1]).unionAll(named[2]))
