"""Spellings of cities against a plain count of every row."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from tests.conftest import sample_dirs
from vitrine.plans.cities import ACCENTS, CITY_COLUMNS, city_spelling_cleanse, standard_cities
from vitrine.sources.tables import read_source


def _plain(city: str) -> str:
    return " ".join(city.lower().split())


def _same(plain: str) -> str:
    return re.sub(f"(?<=[a-z])[{ACCENTS}]+", "", unicodedata.normalize("NFD", plain))


def _expected(rows: list[tuple]) -> set[tuple]:
    counts = Counter((state and state.upper(), city) for city, state in rows if city is not None)
    used = defaultdict(Counter)
    for (state, city), n in counts.items():
        used[state, _same(_plain(city))][_plain(city)] += n
    names = {group: min(forms, key=lambda form: (-forms[form], form)) for group, forms in used.items()}
    return {(state, city, n, names[state, _same(_plain(city))]) for (state, city), n in counts.items()}


def test_accents_case_and_space_do_not_split_a_city(spark):
    rows = [("São Paulo", "SP"), ("São  Paulo ", "sp"), ("SAO PAULO", "SP"), ("são paulo\n", "SP"), ("Sao Paulo", None),
            ("Açu", "RN"), ("ACU", "RN"), ("åre", "RN"), ("are", "RN"), ("", "RN"), ("  ", "RN"), (None, "RN"), ("Ấb", "RN"), ("ab", "RN"),
            ("n\u0303a", "X"), ("\u00f1a", "X"), ("na", "X"), ("o'b", "X"), ("ob", "X")]
    found = {tuple(r) for r in standard_cities(spark.createDataFrame(rows, "city string, state string")).collect()}
    names = {(state, spelling): name for state, spelling, _, name in found}
    assert {names["SP", s] for s in ("São Paulo", "SAO PAULO", "são paulo\n")} == {"são paulo"}
    assert names["SP", "São  Paulo "] == "são paulo" and names[None, "Sao Paulo"] == "sao paulo"
    assert names["RN", "Açu"] == "acu"                                   # a tie goes by code point
    assert names["RN", "åre"] == "åre" and names["RN", "are"] == "are"   # a ring is no accent that is ignored
    assert names["RN", "Ấb"] == names["RN", "ab"] == "ab" and names["X", "o'b"] == "o'b"
    assert len({names["X", s] for s in ("n\u0303a", "\u00f1a", "na")}) == 1 and len(found) == len(rows) - 1


@pytest.mark.parametrize("source_dir", sample_dirs())
def test_every_spelling_gets_the_name_most_rows_use(spark, source_dir):
    rows = [tuple(r) for table, columns in CITY_COLUMNS.items() for r in read_source(spark, source_dir, table).select(*columns).collect()]
    assert {tuple(r) for r in city_spelling_cleanse(spark, source_dir).collect()} == _expected(rows)
