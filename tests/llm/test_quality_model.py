"""The factorisation machine against all pairs written out, odd rows and held-out accuracy."""

import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sightline.llm import quality_model
from sightline.llm.words import WordHashes

DOCS = "doc_id long, text string, n_chars long, label int, score int"
LABELS = "doc_id long, quality int"


def test_machine_output_equals_all_pairs():
    draw = np.random.default_rng(2)
    weights, factors = draw.normal(size=quality_model.SLOTS), draw.normal(size=(quality_model.SLOTS, 3))
    slots, values = quality_model.features("Some words, some | WORDS\nand 12 more", WordHashes(), 37)
    pairs = sum(factors[a] @ factors[b] * x * y for (a, x), (b, y) in combinations(zip(slots, values), 2))
    assert quality_model.machine_output(slots, values, weights, factors, 0.5) == pytest.approx(0.5 + weights[slots] @ values + pairs)
    assert len(set(slots)) == len(slots) and slots.max() < quality_model.SLOTS


def test_learns_from_labels_and_scores_odd_rows(spark):
    good = lambda i: " ".join(f"word{(i * 7 + k) % 90}" for k in range(40)) + "."
    bad = lambda i: f"BUY{i % 5} | " * 30
    texts = [bad(i) if i % 4 == 0 else good(i) for i in range(120)]
    odd = [None, "", " \n", "x", "long text " * 100_000, texts[0], texts[1]]
    docs = spark.createDataFrame([(i, t, len(t) if t else None, 5, 5) for i, t in enumerate(texts + odd)] + [(None, texts[1], 1, 5, 5)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(80)] + [(None, 0), (90, None), (3, 1)], LABELS)
    found = quality_model.score_quality(docs, labels, F.lit(True)).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == 128 and all(0 <= r.score <= 1 for r in found)
    assert all((scores[i] >= 0.3) == (i % 4 > 0) for i in range(120))
    assert scores[125] == pytest.approx(scores[0]) and scores[126] == pytest.approx(scores[1])


def test_one_class_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 3, 0, 0), (2, None, None, 0, 0)], DOCS)
    one_class = spark.createDataFrame([(1, 1)], LABELS)
    assert [r.score for r in quality_model.score_quality(docs, one_class, F.lit(True)).collect()] == pytest.approx([2 / 3] * 2)
    assert [r.score for r in quality_model.score_quality(docs, one_class, F.lit(False)).collect()] == pytest.approx([0.5] * 2)
    assert quality_model.score_quality(docs.limit(0), one_class, F.lit(True)).count() == 0


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = quality_model.quality_scores_job(spark, sf001).where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(rows) > 50
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
