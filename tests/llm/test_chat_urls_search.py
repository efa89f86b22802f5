"""Dialogues, web addresses and vectors on small tables. All of them are made up for the tests."""

from __future__ import annotations

import math
import random

from lodgekit.llm import chat, search, urls


def test_every_speaker_gets_a_perspective(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hé"), (1, 2, "bob", "Hé"), (1, 300, "ann", None), (1, None, None, "?"), (None, 1, "ann", "lost")]
    rows = chat.render_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    got = {(r["speaker"], r["part"]): r for r in rows}
    assert set(got) == {(s, p) for s in ("ann", "bob") for p in (0, 1, None)}
    first = got["bob", 0]
    assert first["text"] == "<|system|>\nBe kind.<|end|>\n<|user:ann|>\nHi<|end|>\n<|assistant|>\nHé<|end|>\n"
    assert [first["text"][s["start"] : s["end"]] for s in first["trained"]] == ["Hé<|end|>\n"]
    assert got["ann", None]["text"] == "<|user:unknown|>\n?<|end|>\n" and got["ann", None]["trained"] == []


def test_longest_rule_wins_and_the_model_judges_the_rest(spark):
    cases = {
        "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://EXAMPLE.net/x?/en/": ("example.net", "/x", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://www.example.com/de/#a": ("www.example.com", "/de/", "example.com/de/", "block"),
        "https://best-casino.example.org/en/": ("best-casino.example.org", "/en/", None, "block"),
        "https://city-library.example.org": ("city-library.example.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)], "page_id long, url string, host string")
    labels = spark.createDataFrame(urls.starter_labels(), "url string, label int")
    got = [tuple(r)[1:5] for r in urls.judge_urls(pages, labels, urls.RULES).orderBy("page_id").collect()]
    assert got == list(cases.values())


def test_without_rules_the_model_judges_all(spark):
    pages = spark.createDataFrame([(1, "http://example.net/en/"), (2, None)], "page_id long, url string")
    labels = spark.createDataFrame([("http://example.net/en/", 0), ("http://bad.example.com/", 1)], "url string, label int")  # made up
    judged = urls.judge_urls(pages, labels, []).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in judged] == [(None, "allow"), (None, "allow")]


def test_nearest_vectors_are_exact(spark):
    rng = random.Random(8)
    vectors = [(i, [rng.gauss(0, 0.2) for _ in range(8)]) for i in range(700)] + [(i, [0.5] * 8) for i in range(700, 720)]
    odd = [(900, None), (901, [None] * 8), (902, [math.nan] * 8), (903, [math.inf] * 8), (904, []), (None, [9.0] * 8), (0, vectors[0][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    scaled = {i: [math.floor(1024 * x) for x in v] for i, v in vectors} | {904: [0] * 8}
    got: dict = {}
    for r in search.nearest(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for query in range(0, 800, 100):
        scores = sorted((-sum(a * b for a, b in zip(scaled[query], v)), i) for i, v in scaled.items() if i != query) if query in scaled else None
        assert got.get(query) == (scores and [(i, -s) for s, i in scores[:10]])
