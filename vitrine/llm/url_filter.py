"""Judging urls by rules, and by the words in their names where no rule fits.

Host names run words together.  A unigram model of the words in page titles
splits them by the Viterbi algorithm, and multinomial naive Bayes scores the
words of host and path.  It learns from the urls themselves: those with a word
of ``UNWANTED`` in their host are examples of what to block, the others of what
to allow, so words that go with unwanted ones count too.  Both models keep every
word, as tables: each different name is split with the counts of just those title
words that it contains, and each address is joined to the weights of its own words.

A rule is a host and the start of a path; it fits its host and all subdomains,
and the longest that fits decides.  A url without ``://``, or null, has neither
host nor path and is allowed.  Repeated rows are judged alike; extra columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.lineage import saved

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
UNWANTED = ("ads", "casino", "cheap", "pills", "porn", "spam", "track", "viagra")
LONGEST_WORD = 24
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

NAME = r"[\p{L}\p{Nl}\p{No}]+"      # what lies between digits and signs in host and path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, start = rule.split("/", 1)
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def title_words(pages: DataFrame) -> DataFrame:
    """(word, count) of the words in the titles of ``pages`` (html)."""
    title = F.lower(F.regexp_extract("html", r"(?is)<title[^>]*>(.*?)</title>", 1))
    words = pages.select(F.explode(F.regexp_extract_all(title, F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    return words.groupBy("word").count()


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words of ``name``; unknown ones cost more with every letter.

    ``counts`` has the title words that occur in it, of ``total`` in all titles.
    """
    cost = {word: -log(n / total) for word, n in counts.items()}
    # unwanted words are known, if only as rare ones
    cost |= {word: min(cost.get(word, 99), log(total)) for word in UNWANTED}
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(min((best[start][0] + cost.get(name[start:end], log(total) + 3 * (end - start)), start)
                        for start in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def split_names(names: DataFrame, titles: DataFrame) -> DataFrame:
    """(name, words) of each of the different ``names`` (name)."""
    total = (titles.agg(F.sum("count")).first()[0] or 0) + 1
    parts = F.flatten(F.transform(F.sequence(F.lit(1), F.length("name")), lambda start: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - start + 1)),
        lambda size: F.substring("name", start, size))))
    known = (names.select("name", F.explode(F.array_distinct(parts)).alias("word")).join(titles, "word")
             .groupBy("name").agg(F.collect_list("word").alias("known"), F.collect_list("count").alias("counts")))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [split_name(name, dict(zip(known or [], counts or [], strict=True)), total) for name, known, counts in zip(
                *(batch.column(c).to_pylist() for c in ("name", "known", "counts")), strict=True)]
            yield pa.record_batch({"name": batch.column("name"), "words": pa.array(words, pa.list_(pa.string()))})

    return names.join(known, "name", "left").select("name", "known", "counts").mapInArrow(split, "name string, words array<string>")


def address_words(urls: DataFrame, titles: DataFrame) -> DataFrame:
    """(host, path, urls, words, unwanted) of each different address; words of the path start with a slash."""
    names = lambda text, mark: F.transform(F.regexp_extract_all(text, F.lit(NAME), F.lit(0)),
                                           lambda name: F.struct(F.lit(mark).alias("mark"), name.alias("name")))
    named = (urls.groupBy("host", "path").agg(F.count("*").alias("urls"))
             .select("host", "path", "urls", F.explode_outer(F.concat(names(F.col("host"), ""), names(F.lower("path"), "/"))).alias("at"))
             .select("host", "path", "urls", "at.mark", "at.name"))
    split = split_names(named.select("name").where("name is not null").distinct(), titles)
    words = F.transform("words", lambda word: F.concat("mark", word))
    return (named.join(split, "name", "left").groupBy("host", "path")
            .agg(F.max("urls").alias("urls"), F.flatten(F.collect_list(words)).alias("words"))
            .withColumn("unwanted", F.arrays_overlap("words", F.array(*map(F.lit, UNWANTED)))))


def unwanted_addresses(addresses: DataFrame) -> DataFrame:
    """(host, path) of those ``addresses`` whose words are likelier among unwanted ones."""
    of_kind = lambda unwanted: F.coalesce(F.sum(F.when(F.col("unwanted") == unwanted, F.col("urls"))), F.lit(0))
    both = of_kind(False).alias("fine"), of_kind(True).alias("bad")
    urls = addresses.agg(*both).first()
    prior = log((urls.bad + 1) / (urls.fine + 1))
    spread = addresses.select("host", "path", "urls", "unwanted", F.explode("words").alias("word"))
    counts = saved(spread.groupBy("word").agg(*both))
    fine, bad, different = counts.agg(F.sum("fine"), F.sum("bad"), F.count("*")).first()
    weight = F.log((F.col("bad") + 1) / F.lit((bad or 0) + different)) - F.log((F.col("fine") + 1) / F.lit((fine or 0) + different))
    # decimals, so that the order of adding changes nothing
    weights = counts.select("word", weight.cast("decimal(18,12)").alias("weight"))
    scores = spread.join(weights, "word").groupBy("host", "path").agg(F.sum("weight").cast("double").alias("score"))
    return (addresses.select("host", "path").join(scores, ["host", "path"], "left")
            .where(F.coalesce("score", F.lit(0.0)) + prior > 0).select("host", "path"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages`` (page_id, url, html)."""
    host, path = url_parts(F.col("url"))
    urls = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    blocked = unwanted_addresses(saved(address_words(urls, saved(title_words(pages)))))
    judged = urls.join(blocked.withColumn("blocked", F.lit(True)), ["host", "path"], "left")
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    return (judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", "rule",
                    F.coalesce(by_rule, F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict")))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet"), RULES)
