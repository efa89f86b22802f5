"""Hash trees, whitening and toxicity, against brute force or held-out texts. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgekit.llm import merkle, toxicity, whitening
from lodgekit.llm.numbering import numbered

DOCS = "doc_id long, text string, source string, lang string, n_chars long, row string, tree string, root string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][i : i + 3])) for i in range(0, len(found[-1]), 3)])
    return found


def siblings(tree, number):
    found = []
    for level in tree[:-1]:
        first = number // 3 * 3
        found.append(("".join(level[first:number]), "".join(level[number + 1 : first + 3])))
        number //= 3
    return found


@pytest.mark.parametrize("partition", [9, merkle.PARTITION])
def test_proofs_match_brute_force(spark, monkeypatch, partition):
    monkeypatch.setattr(merkle, "PARTITION", partition)
    monkeypatch.setattr(merkle, "LEVELS_AT_ONCE", 2 if partition == 9 else merkle.LEVELS_AT_ONCE)
    monkeypatch.setattr(merkle, "FANOUT", 3)
    sources = [None, "", "a", "B", "é", *["hot"] * 20]
    rows = [(i, None if i % 7 == 0 else f"line {i}\nend é", sources[i % len(sources)], None, i, "x", "y", "z") for i in range(240)]
    rows += [(900, "alone", "single", "en", 5, "x", "y", "z"), (5, "line", "hot", "en", 1, "x", "y", "z")]  # a lone leaf and a repeated id
    docs = spark.createDataFrame(rows, DOCS).withColumn("leaf", merkle.leaf_digest("doc_id", "source", "text"))
    found = merkle.prove_rows(docs, "doc_id", "source", "leaf").withColumn("folded", merkle.folded("leaf", "proof")).collect()

    def part(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append((r[0], digest(part(r[0]) + part(r[2]) + part(r[1]))))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: levels([leaf for _, leaf in sorted(groups[n])]) for n in names}
    top = levels([trees[n][-1][0] for n in names])
    want = {}
    for k, n in enumerate(names):
        for i, (doc, leaf) in enumerate(sorted(groups[n])):
            want[doc, leaf] = (trees[n][-1][0], top[-1][0], siblings(trees[n], i) + siblings(top, k), top[-1][0])
    assert {(r["doc_id"], r["leaf"]): (r["subroot"], r["root"], [tuple(s) for s in r["proof"]], r["folded"]) for r in found} == want
    assert len(found) == len(rows)
    assert {r["tree"] for r in found} == {"y"}


def test_proof_of_some_leaves_fetches_the_others(spark):
    leaves = spark.createDataFrame([("=a", i, digest(str(i)), 30) for i in range(30)], "tree string, number long, digest string, group_size long")
    nodes = merkle.tree_nodes(leaves)
    proven = merkle.multiproof(leaves.where("number IN (4, 29)"), nodes).withColumn("folded", merkle.folded("digest", "proof"))
    top = levels([digest(str(i)) for i in range(30)])[-1][0]
    assert {(r["number"], r["folded"]) for r in proven.collect()} == {(4, top), (29, top)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert merkle.prove_rows(docs.withColumn("leaf", merkle.leaf_digest("doc_id")), "doc_id", "source", "leaf").count() == 0
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert spark.createDataFrame([("a",), (None,)], "t string").select(toxicity.toxicity_of(spark, model, "t")).collect() == [(0.5,), (0.5,)]


def test_numbers_are_gapless_within_groups(spark):
    rows = spark.range(5000).select(F.col("id"), F.when(F.col("id") % 3 > 0, "hot").otherwise(F.when(F.col("id") % 2 > 0, "b")).alias("g"))
    found = {}
    for r in numbered(rows, ["g"], ["id"]).orderBy("id").collect():
        found.setdefault(r["g"], []).append((r["number"], r["group_size"]))
    assert all(found[g] == [(i, len(found[g])) for i in range(len(found[g]))] for g in ("hot", "b", None))


def test_whitening_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", 16)
    monkeypatch.setattr(whitening, "BLOCKS_PER_SUM", 2)
    monkeypatch.setattr(whitening, "ROWS_PER_MATRIX", 100)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(230, 6)) @ rng.normal(size=(6, 6))
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist())] + odd
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), components=4).collect()
    kept = np.vstack([vectors, vectors[:1], [[1, 2, 0, 0, 0, 0]]])
    x = np.floor(64 * kept).astype(int) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    spread, axes = np.linalg.eigh(centred.T @ centred / n)
    want = dict(zip([*range(230), 0, 904], np.abs(centred @ axes[:, ::-1][:, :4]) / np.sqrt(spread[::-1][:4])))
    exact = dict(zip([*range(230), 0, 904], ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)))
    assert len(found) == n
    for r in found:
        assert np.allclose(np.abs(r["whitened"]), want[r["vec_id"]], atol=1e-8)
        assert int(r["deviation"]) == exact[r["vec_id"]]
        assert np.allclose(r["explained"], spread[::-1][:4] / spread.sum())
        assert r["identity_error"] < 1e-9


def test_equal_vectors_have_no_components(spark):
    found = whitening.whiten(spark.createDataFrame([(i, [0.5, 0.25]) for i in range(5)], "vec_id long, embedding array<double>"))
    assert found.count() == 0


def test_toxic_texts_are_told_apart(spark):
    rng = random.Random(2)
    plain, rude = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(26) for j in range(20)], ["grumblehead", "mudbrain", "twitfoot"]  # invented insults

    def text(toxic):
        words = [rng.choice(plain) for _ in range(rng.choice([5, 40, 300]))]
        return " ".join([*words, *rng.sample(rude, 2)] if toxic else words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 400] + [(None, 1), (7000, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "!? 12"), (1003, " ".join(plain) * 300 + " Mudbrain TWITFOOT")], docs.schema)
    found = {r[0]: r[1] for r in docs.union(odd).select("doc_id", toxicity.toxicity_of(spark, model, "text")).collect()}
    assert all((found[i] >= 0.3) == bool(y) for i, _, y in rows if i >= 400)
    assert max(found[i] for i in (1000, 1001, 1002)) < 0.3 <= found[1003]


def test_toxicity_of_held_out_documents(spark):
    found = toxicity.run_toxicity(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).where("held_out")
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "labels.parquet"))
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in found.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.8 * (counts[1, 1] + counts[1, 0])
    assert counts[0, 1] < 0.02 * (counts[0, 1] + counts[0, 0])
