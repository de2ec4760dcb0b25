"""Toxicity on texts made up for these tests; the insults are invented words."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverwise.llm import toxicity

PLAIN = "the weather in the valley was mild and people walked along the river until late".split()


def text(k):
    words = [PLAIN[(k * 7 + i * (k % 5 + 1)) % len(PLAIN)] for i in range(12)]
    return " ".join([*words[:6], *(["Zorgbrain!"] if k % 2 else []), *words[6:]])


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame([(k, text(k)) for k in range(60)], "doc_id long, text string")
    return toxicity.train_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"), F.lit(1).alias("text")))


def test_word_ngrams_are_those_inside_words():
    buckets, owners = toxicity.word_ngrams(["ab", "abc"])
    alone = [toxicity.word_ngrams([w])[0] for w in ("ab", "abc")]
    assert sorted(buckets[owners == 0]) == sorted(alone[0]) and sorted(buckets[owners == 1]) == sorted(alone[1])
    assert [len(a) for a in alone] == [2 + 1, 3 + 2 + 1]
    assert len(set(alone[0]) & set(alone[1])) == 1  # " ab"


def test_one_insult_decides_whatever_the_length(spark, model):
    long = " ".join(PLAIN * 2000)
    rows = [(1, "a zorgbrain said so"), (2, long), (3, f"{long} zorgbrains {long}"), (4, None), (5, ""), (6, "zorgbrain"), (6, "zorgbrain"), (None, "mild river")]
    docs = spark.createDataFrame([(*r, 0.0) for r in rows], "doc_id long, text string, score double")
    found = toxicity.toxicity(docs, model).collect()
    high = [(r.doc_id, r.score >= toxicity.MIN_TOXICITY) for r in found]
    assert high == [(1, True), (2, False), (3, True), (4, False), (5, False), (6, True), (6, True), (None, False)]
    assert found[3].score == found[4].score


def test_without_both_labels_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "x"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 1)], [(1, None), (2, 0)]):
        model = toxicity.train_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r.score for r in toxicity.toxicity(docs, model).collect()] == [0.5, 0.5]
    assert toxicity.toxicity(docs.limit(0), model).count() == 0


def test_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = toxicity.run_toxicity(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert found["predicted"][found["toxic"] == 0].mean() < 0.01
    # 75 of the 144 held-out texts labelled toxic hold an insult; nothing tells the others from clean ones.
    assert found["predicted"][found["toxic"] == 1].sum() >= 73
    assert np.all((found["score"] >= 0) & (found["score"] <= 1))
