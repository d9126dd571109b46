"""Lexical search, main text of pages and the prefix trie against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import lexical_search, prefix_trie
from vitrine.llm.lexical_search import best_documents
from vitrine.llm.main_text import extract_main_text, main_text

# The texts, pages and conversations in this file are made up for the tests.
RANDOM = np.random.default_rng(3)
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def _best(documents: list[tuple], queries: list[tuple], places: int) -> list[tuple]:
    counts = [(i, Counter(_terms(text))) for i, text, *_ in documents]
    filled, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    asked, rows = defaultdict(set), []
    for item, text, *_ in queries:
        asked[item].update(_terms(text))
    for item, terms in asked.items():
        scores = []
        for i, c in counts:
            length, score = sum(c.values()), 0
            for term in terms & set(c):
                weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * sum(term in d for _, d in counts) + 1)))
                score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 20 * (50 + 50 * length * filled // total)))
            scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate([x for x in sorted(scores) if x[0]][:places], 1)]
    return rows


@pytest.mark.parametrize("at_once", [1 << 20, 50])
def test_search_finds_what_scoring_every_document_finds(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "POSTINGS_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "FIRST_READ", 2)
    words = [f"W{i}" for i in range(60)] + ["Äpfel", "x_y", "äpfel", "naïve", "it's"]
    weights = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(RANDOM.choice(words, int(n), p=weights / weights.sum())) for n in RANDOM.integers(1, 80, 150)]
    texts += [None, "", " -_- ", texts[0], texts[0], "W3 " * 20_000]
    documents = [(i, text, "x", 1) for i, text in enumerate(texts)]
    queries = [(i, f"{texts[i]} unknown") for i in range(12)] + [(20, None), (21, ""), (22, "w40 W40"), (22, "w41"), (None, "w2")]
    df = spark.createDataFrame(documents, "doc_id long, text string, score string, rank int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = [tuple(r) for r in best_documents(df, asked, 7).collect()]
    assert sorted(found, key=str) == sorted(_best(documents, queries, 7), key=str)
    assert best_documents(df.where("false"), asked).count() == 0 and best_documents(df, asked.where("false")).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>Site: a, b, c.</title><script>var a = "</p> x, y, z.";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home, sweet home.</a></ul></nav>{}
<div class="cookie-notice">We use cookies, as others do. Agree, please, to all of them.</div>
<form><p>Your name, please, and your address.</p></form><section id="comments"><p>Nice, really. Thanks, all of you!</section>
<footer>&copy; us, since 1999. All rights, all of them, reserved.</footer></body></html>"""
STORY = ("<h2>Big  news</h2><p>The <b>cat</b> sat,\n as cats do &amp; must, on the mat.<br>It was warm; it slept.<p>Then, after an hour, "
         "it woke up. <a href='/food'>Hungry</a>, it went for food.<ul><li>One thing<li>Other thing</ul>")
TEXT = ("Big news\n\nThe cat sat, as cats do & must, on the mat. It was warm; it slept.\n\n"
        "Then, after an hour, it woke up. Hungry, it went for food.\n\nOne thing\n\nOther thing")


@pytest.mark.parametrize("container", ["<article>{}</article>", "<main id=menu>{}</main>", "<div class='text no-sidebar'>{}</div>"])
def test_main_text_is_the_article_alone(container):
    assert main_text(PAGE.format(container.format(STORY))) == TEXT


def test_short_articles_stay_whole():
    assert main_text(PAGE.format("<article><h1>Hm</h1><p>Yes</p></article>")) == "Hm\n\nYes"


@pytest.mark.parametrize("broken", ["<" * 100_000, "<a " * 100_000, "<div>" * 50_000, "</p>" * 100_000, "<!--" * 100_000,
                                    "<script>" * 50_000, "&" * 100_000, '<a href="' * 50_000])
def test_broken_markup_neither_fails_nor_hides_what_came_before(broken):
    assert main_text(f"<article><p>One, two.</p></article>{broken}").startswith("One, two.")


def test_pages_of_any_kind_give_one_row_each(spark):
    pages = [(1, "u", PAGE.format(f"<main>{STORY}</main>"), "x")] * 2 + [(2, None, None, None), (3, "v", "", "y"),
             (4, "w", "<article>" + "<p>long, text.</p>" * 50_000, "z")]
    rows = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()
    assert [(r.page_id, r.url) for r in rows] == [(p[0], p[1]) for p in pages]
    assert [r.text for r in rows[:4]] == [TEXT, TEXT, "", ""] and rows[4].text == "\n\n".join(["long, text."] * 50_000)
    assert all(r.n_chars == len(r.text) for r in rows)


def _nodes(turns: list[tuple], ids: set[int]) -> list[tuple]:
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {conv: tuple(t[2:] for t in sorted(own[conv])) for conv in ids | set(own)}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, sequence in sorted(whole.items()):
        ends[sequence].append(conv)
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(conv)
    children, leaves, saved = Counter(node[:-1] for node in members if node), Counter(), Counter()
    for node, begun in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(begun) - 1) * len(node[-1][1].split()) if node else 0
    return sorted((begun[0], len(node), members[node[:-1]][0] if node else -1, len(begun), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest()) for node, begun in members.items())


@pytest.mark.parametrize("part", [3, 20, 4096])
def test_trie_matches_a_trie_of_whole_conversations(spark, monkeypatch, part):
    monkeypatch.setattr(prefix_trie, "PART", part)
    monkeypatch.setattr(prefix_trie, "IDS_JOINED", 8)
    turns = [(c, t, "user" if t % 2 else None, f"word {RANDOM.integers(0, 2)} " * (t % 3)) for c in range(60) for t in range(RANDOM.integers(1, 7))]
    turns += [(c, t, "user", "hello there") for c in range(100, 130) for t in range(3)]     # copies
    turns += [(200, t, "user", f"long {t}") for t in range(150)] + [(201, None, "b", "x"), (201, None, "a", None), (201, 1, "a", "y"), (201, 1, "a", "y")]
    df = spark.createDataFrame([(*t, 7) for t in turns], "conv_id long, turn long, role string, text string, depth int").repartition(4)
    ids = spark.createDataFrame([(i,) for i in [*range(60), 300, 300]], "conv_id long").union(df.select("conv_id"))
    found = prefix_trie.prefix_trie(df, ids).withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.lit(-1))).collect()
    assert sorted(map(tuple, found)) == _nodes(turns, {300})
    assert prefix_trie.prefix_trie(df.where("false")).count() == 0


def test_subtree_totals_of_a_chain_a_star_and_a_random_forest():
    for parents in ([i - 1 for i in range(500)], [-1] + [0] * 500, [-1, -1] + [int(RANDOM.integers(0, i)) for i in range(2, 500)]):
        values = RANDOM.integers(0, 9, (len(parents), 2))
        wanted = values.copy()
        for node in range(len(parents) - 1, 0, -1):
            if parents[node] >= 0:
                wanted[parents[node]] += wanted[node]
        assert (prefix_trie.subtree_totals(parents, values) == wanted).all()
