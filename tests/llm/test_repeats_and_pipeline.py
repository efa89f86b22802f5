"""Repeated ids and turns, discovered identifiers, very long texts, and the whole pipeline. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from lodgekit.llm import chat, mixing, personal, pieces


def test_a_repeated_id_is_mixed_row_by_row(spark):
    rows = [(i, "one two", "a") for i in range(30)] + [(7, "one", "a"), (7, "one", "a"), (None, "x y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs)
    assert mixed.agg(F.sum("rows")).first()[0] == len(rows)
    assert mixed.select("id", "source", "size").distinct().count() == mixed.count() == 32
    drawn = mixing.draw_mix(docs)
    assert drawn.count() == mixed.agg(F.sum(F.col("rows") * F.col("times"))).first()[0]
    assert drawn.columns == docs.columns


def test_equal_turns_without_a_number_all_stay(spark):
    turns = [(1, None, "ann", "yes"), (1, None, "bob", "sure?"), (1, None, "ann", "yes"), (2, 0, "ann", "no"), (2, 0, "ann", "no")]
    found = chat.render_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {(r["conv_id"], r["speaker"]): r["n_turns"] for r in found} == {(1, "ann"): 3, (1, "bob"): 3, (2, "ann"): 1}


def test_context_gives_unseen_identifiers_away(spark):
    rng = random.Random(4)

    def key():
        return "".join(rng.choice("0123456789") + rng.choice("abcdef") for _ in range(20))  # an invented access key

    texts = [f'some words token = "{key()}" more words' for _ in range(8)] + ['then token = "7481-9920" here', "nothing of 1999 here", "the token was lost"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in personal.mask_personal_data(docs).collect()}
    assert masked[0] == "some words token = <OTHER> more words"
    assert masked[8] == "then token = <OTHER> here"
    assert (masked[9], masked[10]) == tuple(texts[9:])


def test_many_spans_in_one_text(spark):
    text = " ".join(f"é to user{i}@mail.example.com" for i in range(1000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = docs.select(personal.base_spans("text").alias("s")).first()["s"]
    assert [text[s["start"] : s["end"]] for s in spans] == [f"user{i}@mail.example.com" for i in range(1000)]
    assert personal.mask_personal_data(docs).first()["text"] == " ".join(["é to <EMAIL>"] * 1000)


def test_a_very_long_text_is_encoded_whole(spark):
    text = "some quite ordinary words, 12 of them é\n" * 125_000
    found = pieces.encode_documents(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).select("doc_id", "n_ids", "exact").collect()
    assert [r["exact"] for r in sorted(found)] == [True] * 3
    assert min(found)["n_ids"] > 1_000_000


def test_pipeline_keeps_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
    found = corpus_pipeline.run(spark, folder)
    assert found.where("exact").count() == found.count() > 0.5 * docs.count()
