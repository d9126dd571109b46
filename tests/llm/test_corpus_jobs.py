"""Corpus jobs against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitrine.llm import decision_rules, neighbours, quality_compression, repeated_passages, toxicity, url_filter
from vitrine.llm.components import connected_components
from vitrine.llm.near_duplicates import near_duplicate_groups
from vitrine.llm.repeated_passages import WINDOW, SuffixAutomaton, remove_repeated_passages
from vitrine.llm.sequence_packing import default_ranks_file, pack_examples
from vitrine.llm.sharding import shard_documents
from vitrine.llm.source_mixing import mix_sources, mixed_documents, source_budgets

# The texts, labels and ids in this file are made up for the tests.
RANDOM = np.random.default_rng(1)
WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, source string, score string, size string, shard string"


def _text(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS, n))


def _rows() -> list[tuple]:
    long, passage = _text(5000), _text(60)
    texts = [None, None, "", " \t\n ", "one", "One", "two words", long, long + " end", _text(300)]
    texts += [f"{_text(40)} {passage}\n{_text(40)}" for _ in range(8)] + [texts[9]] * 12
    base = texts[9].split()
    texts += [" ".join(base[:i] + ["other"] + base[i + 1:]) for i in range(0, 300, 30)]
    return [(i * 3, t, (None, "a", "b", "ä")[i % 4], "x", "y", "z") for i, t in enumerate(texts)]


ROWS = _rows()


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_near_duplicates_match_a_comparison_of_all_pairs(documents, nothing):
    sets = {}
    for i, text, *_ in ROWS:
        words = _words(text.lower() if text else text)
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicate_groups(nothing).count() == 0


def _changed(words: list[str], places: range, by: str) -> list[str]:
    return [f"{by}{i}" if i in places else w for i, w in enumerate(words)]


def test_pairs_that_are_nearer_to_each_other_than_to_their_template_are_linked(spark):
    template, texts, groups = ROWS[9][1].split(), [], []
    for i in range(24):      # copies at 0.97 of the template
        texts.append(_changed(template, range(10 * i, 10 * i + 1), "copy"))
        groups.append(0)
    for i in range(60):      # two texts at 0.74 of the template and 0.76 of each other
        places = range(5 + i % 18, 290, 22)
        both = _changed(template, places[:5], f"both{i}x")
        texts += [_changed(both, places[5:9], f"one{i}x"), _changed(both, places[9:13], f"two{i}x")]
        groups += [len(texts) - 2] * 2
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(groups))


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], "a long, b long")
    found = {r.id: r.component for r in connected_components(chain).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


@pytest.mark.parametrize("most", [repeated_passages.MOST, 3])
def test_repeated_passages_match_a_set_of_windows(documents, nothing, monkeypatch, most):
    monkeypatch.setattr(repeated_passages, "MOST", most)     # 3: the shared passage's edges are spread
    seen, wanted = set(), {}
    for i, text, *_ in ROWS:
        words = _words(text)
        windows = [tuple(words[k:k + WINDOW]) for k in range(len(words) - WINDOW + 1)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(WINDOW)}
        seen.update(windows)
        wanted[i] = len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(documents).collect()}
    assert found == wanted
    assert any(n for _, n, _ in wanted.values())
    assert remove_repeated_passages(nothing).count() == 0


def test_automaton_finds_the_first_sequence_with_each_window():
    automaton, sequences = SuffixAutomaton(), [[b"ab"[k:k + 1] for k in RANDOM.integers(0, 2, 30)] for _ in range(20)]
    for number, sequence in enumerate(sequences):
        windows = [sequence[k:k + 6] for k in range(25)]
        first = [next((n for n, s in enumerate(sequences[:number]) if any(s[k:k + 6] == w for k in range(25))), -1) for w in windows]
        assert automaton.matches(sequence, 6) == first
        automaton.add(sequence, number)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("limits", [{}, {"segments": 3}, {"prompt": "size", "loss_tokens": 500}])
def test_packed_pieces_make_up_every_document(documents, nothing, limits):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    pieces = pack_examples(documents, default_ranks_file(), **limits).toPandas()
    prompt = encode("y").ids if "prompt" in limits else []
    for i, text, *_ in ROWS:
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = [*prompt, *encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert own.start.tolist() == [0, *np.cumsum(own.ids.str.len() // 4)[:-1]]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        lengths = sequence.ids.str.len() // 4
        assert lengths.sum() <= 2048 and len(sequence) <= limits.get("segments", 64)
        assert sequence.offset.tolist() == [0, *np.cumsum(lengths)[:-1]]
        loss = lengths - np.clip(len(prompt) - sequence.start, 0, lengths)
        assert loss.sum() <= limits.get("loss_tokens", 2048)
    assert pack_examples(nothing, default_ranks_file()).count() == 0


def test_budgets_pass_on_what_small_sources_cannot_use(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 100), (None, 0)], "source string, source_size long")
    found = {r.source: r.target for r in source_budgets(sizes).collect()}
    assert found["a"] == 20 and found[None] == 0
    assert sum(found.values()) == pytest.approx(1.5 * 1110)


def test_mix_takes_each_budget_to_the_word(documents, nothing):
    mixed = mix_sources(documents).toPandas()
    assert len(mixed) == len(ROWS) and (mixed.taken <= 2 * mixed["size"]).all()
    for _, own in mixed.groupby("source", dropna=False):
        assert own.taken.sum() == pytest.approx(own.target.iloc[0], abs=1)
    assert sum(len(_words(r.text)) for r in mixed_documents(documents).collect()) == mixed.taken.sum()
    assert mix_sources(nothing).count() == 0 and mixed_documents(nothing).count() == 0


def test_shards_keep_copies_together_unless_no_shard_could_hold_them(spark, nothing):
    rows = [(i, f"text {i // 2}") for i in range(4000)] + [(i, "hot") for i in range(4000, 6000)] + [(6000, None)]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).toPandas()
    assert len(placed) == len(rows)
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
        assert abs(len(shard) - len(rows) / 8) < 20
    assert (placed[placed.text != "hot"].groupby("text").shard.nunique() == 1).all()
    assert shard_documents(nothing).count() == 0


def test_copies_of_one_text_spread_over_all_shards(spark):
    rows = [(i, "the same", i, "x") for i in range(8000)]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, first long, Size string"), 8).toPandas()
    assert placed.groupby("shard").size().between(900, 1100).all() and placed.shard.nunique() == 8
    assert (placed["first"] == placed.doc_id).all()


def _labelled(spark, good: str, bad: str, label: str):
    rows = [(i, " ".join(f"{(bad if i % 3 == 0 else good)}{w}" if k % 4 == 0 else w for k, w in enumerate(_text(60).split())))
            for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    return docs, docs.select("doc_id", (F.col("doc_id") % 3 != 0 if label == "quality" else F.col("doc_id") % 3 == 0).cast("int").alias(label)).where("doc_id < 600")


@pytest.mark.parametrize("score, label", [(quality_compression.score_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_classifiers_hold_on_texts_they_have_not_seen(spark, nothing, score, label):
    docs, labels = _labelled(spark, "", "zz!!", label)
    scored = score(docs, labels, F.col("doc_id") % 5 != 0).join(labels, "doc_id", "left").toPandas()
    assert scored.score.between(0, 1).all() and len(scored) == 602
    unseen = scored[(scored.doc_id % 5 == 0) & (scored.doc_id < 600)]
    assert ((unseen.score >= 0.7) == (unseen[label] == 1)).mean() > 0.9
    assert score(docs, labels.where("false")).where("score is null").count() == 0
    assert score(nothing, labels).count() == 0


def test_text_counts_match_plain_loops(documents):
    for r in decision_rules.count_texts(documents).collect():
        text = dict((i, t) for i, t, *_ in ROWS)[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = defaultdict(list)
        for k in range(len(words) - 2):
            places[tuple(words[k:k + 3])].append(k)
        repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))


def test_rules_find_the_thresholds_that_labels_follow():
    examples = pd.DataFrame(RANDOM.random((900, len(decision_rules.RATIOS))), columns=list(decision_rules.RATIOS))
    examples["bad"] = (examples.symbols_per_word > 0.7) | (examples.chars_per_word < 0.2)
    rules = decision_rules.learn_rules(examples)
    found = np.any([decision_rules._covered(rule, examples) for rule in rules], axis=0)
    assert (found == examples.bad).mean() > 0.98
    assert decision_rules.learn_rules(examples.head(0)) == []


def test_longest_rule_decides_and_unwanted_names_are_blocked(spark):
    urls = {"http://a.example.net/en/1": "allow", "https://example.net/de/?q": "block", "http://x.org/fr/": "allow",
            "HTTP://X.Example.COM/de/1": "block", "http://cheappills.example.org/en": "block", "http://good.example.org/en": "allow",
            "no host": "allow", None: "allow", "": "allow"}
    rows = [(i, u, f"<title>good words {i}</title>") for i, u in enumerate([*urls, *["http://good.example.org/en"] * 30])]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), url_filter.RULES)
    assert {r.page_id: r.verdict for r in found.where(f"page_id < {len(urls)}").collect()} == dict(enumerate(urls.values()))
    assert [tuple(r) for r in found.where("page_id = 3").select("host", "path").collect()] == [("x.example.com", "/de/1")]


def test_rare_words_count_however_many_others_there_are(spark):
    words = ["".join("abcdefghij"[int(d)] for d in str(n)) for n in range(100_000, 160_000)]
    pages = spark.createDataFrame([(0, "http://viagra/", "")], "page_id long, url string, html string").union(
        spark.createDataFrame([(" ".join(words[i::60]),) for i in range(60)], "words string")
        .select(F.explode(F.split("words", " ")).alias("word"))
        .select(F.lit(1), F.concat(F.lit("http://good.example.org/"), "word", F.lit("/"), "word"), F.lit("<title>good</title>")))
    pages = pages.union(spark.range(40_000).select(F.lit(2), F.lit("http://cheap/"), F.lit("")))
    found = url_filter.judge_urls(pages, {}).select("page_id", "verdict").distinct().collect()
    assert sorted(map(tuple, found)) == [(0, "block"), (1, "allow"), (2, "block")]


def test_nearest_vectors_reach_brute_force(spark):
    vectors = RANDOM.standard_normal((600, 16))
    vectors[40:60] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (750, [0.0] * 16), (800, [float("nan")] * 16), (850, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(df, F.col("vec_id") % 50 == 0, 5).toPandas()
    hits = 0
    for q in range(0, 600, 50):
        score = neighbours.cosines(vectors[q], vectors)
        score[q] = -2
        own = found[found.query_id == q].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(600), -score))[:5]))
    assert found.query_id.nunique() == 12 and hits >= 0.9 * 60
    assert neighbours.nearest_vectors(df.where("false"), F.lit(True), 5).count() == 0
