"""CSV files are split among tasks only where that gives the same rows."""

from __future__ import annotations

from pathlib import Path

from vitrine.sources.csv_files import CORRUPT, csv_options, has_fields_across_lines, parse_csv
from vitrine.sources.schemas import SOURCE_SCHEMAS

SCHEMA = SOURCE_SCHEMAS["category_names"]
HEADER = "﻿product_category_name,product_category_name_english\n"


def test_files_with_whole_lines_are_split(spark, scratch_dir):
    # made-up lines: quoted comma, doubled quotes, an empty field, a field too many
    text = HEADER + 'cama,"bed, double"\nmesa,"table ""wood"""\nvazio,\na,b,c\n' + "porta,door\n" * 500
    path = f"{scratch_dir}/whole.csv"
    Path(path).write_text(text, encoding="utf-8")
    assert not has_fields_across_lines(spark, path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        found = parse_csv(spark, path, SCHEMA)
        assert found.rdd.getNumPartitions() > 1
        rows = sorted(map(str, found.select(*SCHEMA.names, CORRUPT).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    whole = spark.read.schema(found.select(*SCHEMA.names, CORRUPT).schema).options(**csv_options(True)).csv(path)
    assert len(rows) == 504
    assert rows == sorted(map(str, whole.collect()))


def test_line_break_in_quotes_keeps_its_field_whole(spark, scratch_dir):
    path = f"{scratch_dir}/broken.csv"
    Path(path).write_text(HEADER + '"la\nmpada",lamp\n', encoding="utf-8")
    assert has_fields_across_lines(spark, path)
    assert [r[0] for r in parse_csv(spark, path, SCHEMA).collect()] == ["la\nmpada"]
