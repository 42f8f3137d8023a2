"""The quality model on labelled texts that were made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

from cadlake.llm import quality, queries

WORDS = "stone river light over under seven bright small house garden winter table paper green letter corner".split()


def _labelled(number, seed):
    """Plain prose (1), and prose with stray signs, shouting or one word over and over (0)."""
    rng = random.Random(seed)
    out = []
    for k in range(number):
        words = [rng.choice(WORDS) + rng.choice(["", "s", "er"]) for _ in range(rng.randrange(20, 80))]
        spoilt = k % 4
        if spoilt == 1:
            words = [w + rng.choice(["%%%", "###"]) for w in words]
        elif spoilt == 2:
            words = [rng.choice(words)] * 30
        elif spoilt == 3:
            words = [w.upper() + "!!" for w in words]
        out.append((k, " ".join(words), int(spoilt == 0)))
    return out


@pytest.fixture(scope="module")
def model(spark):
    rows = spark.createDataFrame(_labelled(400, 1), "doc_id long, text string, quality int")
    return quality.fit_quality(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))


def test_unseen_texts_are_told_apart(spark, model):
    rows = _labelled(200, 2)
    docs = spark.createDataFrame([(i, t, 1.0) for i, t, _ in rows], "doc_id long, text string, score double").repartition(3)
    got = {r["doc_id"]: r["score"] for r in quality.quality(docs, model).collect()}
    assert sum((got[i] >= 0.5) == bool(label) for i, _, label in rows) >= 196


def test_texts_share_a_batch_without_touching():
    texts = [t.split() for _, t, _ in _labelled(20, 3)] + [[], ["one"], "a b b c".split(), ["x" * 5000], []]
    text, row = quality.features(texts)
    for k, own in enumerate(texts):
        assert sorted(row[text == k]) == sorted(quality.features([own])[1])
        assert (text == k).sum() == sum(map(len, own)) + len(own) + max(len(own) - 1, 0)


def test_features_name_pieces_words_and_gaps():
    def rows(text):
        return set(quality.features([text.split()])[1].tolist())

    assert rows("green tea") & rows("greens")  # shared pieces
    assert len(rows("aaaa aaaa") - rows("aaaa")) == 1  # said again
    assert rows("aaaa aaaa") - rows("aaaa") == rows("bbb bbb") - rows("bbb")
    assert rows("ab cd") - rows("ab") - rows("cd") == rows("xb cy") - rows("xb") - rows("cy")


def test_odd_rows_and_missing_labels(spark, model):
    rows = [(1, None), (1, None), (2, ""), (None, " \n"), (3, "word " * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r["doc_id"], r["score"]) for r in quality.quality(docs, model).collect()}
    assert len(got) == 4 and all(0 <= score <= 1 for _, score in got)
    assert quality.quality(docs.limit(0), model).collect() == []
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    untaught = quality.fit_quality(docs, labels)
    assert {r["score"] for r in quality.quality(docs, untaught).collect()} == {0.5}


def test_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("quality is not null")
    judged = queries.text_quality(spark, folder).filter("held_out").join(labels, "doc_id")
    right = judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.95
