import os

import numpy as np
from pyspark.sql import functions as F

from productgraph.llm import quality_classifier, quality_rules
from productgraph.llm.boosting import train


def test_monotonic_scores():
    pick = np.random.default_rng(1)
    rows = pick.random((2000, 3))
    labels = (rows[:, 0] + 0.3 * np.sin(9 * rows[:, 0]) + 0.2 * pick.random(2000) > 0.6).astype(float)
    trees = train(rows, labels, monotone={0: 1})
    line = np.column_stack([np.linspace(0, 1, 300), np.full(300, 0.5), np.full(300, 0.2)])
    assert (np.diff(trees.probability(line)) >= -1e-12).all()
    assert ((trees.probability(rows) > 0.5) == labels).mean() > 0.9


def test_training_without_rows_or_with_one_class():
    assert train(np.zeros((0, 2)), np.zeros(0)).probability(np.zeros((3, 2))).tolist() == [0.5] * 3
    assert train(np.ones((4, 2)), np.ones(4)).probability(np.ones((1, 2)))[0] > 0.8


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    documents, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    even = F.col("doc_id") % 2 == 0
    for scored in (
            lambda: F.col("text").isNotNull() & quality_rules.judged(F.col("text"), quality_rules.train_rules(
                documents, labels.where(even)))["kept"],
            lambda: quality_classifier.quality_score(F.col("text"), quality_classifier.train_classifier(
                documents, labels.where(even))) >= 0.3):
        found = documents.join(labels.where(~even), "doc_id").select((scored() == (F.col("quality") == 1)).alias("right"))
        assert found.agg(F.avg(F.col("right").cast("double"))).first()[0] > 0.9


def test_odd_documents_keep_their_columns(spark, documents):
    labels = spark.createDataFrame([(6, 1), (13, 0), (None, 1), (1, None)], "doc_id long, quality int")
    trees = quality_rules.train_rules(documents, labels)
    judged = documents.select("doc_id", quality_rules.judged(F.col("text"), trees).alias("x")).select("doc_id", "x.*")
    rows = {r.doc_id: r for r in judged.collect()}
    assert rows[1].base_failed and rows[2].n_words == 0 and not rows[4].kept
    for keep in (quality_rules.keep_good, quality_classifier.keep_good):
        assert keep(documents, trees).columns == documents.columns
        assert keep(documents, trees, 0.0).count() == documents.count()
        assert keep(documents.limit(0), trees).count() == 0
