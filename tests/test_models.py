"""Held-out accuracy of the learned type classifiers on the largest local tables."""

import os

from pyspark.sql import functions as F

from civiclake.operators import classify as C
from civiclake.plans import classify as PC


def _held_out(df):
    test = df.filter((F.col("split") == "test") & F.col("label").isNotNull())
    n = test.count()
    acc = test.filter(F.col("label") == F.col("predicted_type")).count() / n
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / n
    return n, acc, majority


def test_text_classifier_accuracy(spark, data_dir):
    df = PC.train_type_classifier(spark, os.path.join(data_dir, "sf0.1")).cache()
    assert df.count() == df.select("ticket_id").distinct().count()
    assert df.filter(~F.col("predicted_type").isin("P", "Q", "R", "S")).count() == 0
    assert df.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    n, acc, majority = _held_out(df)
    assert n >= 200 and acc >= 0.75 and acc >= majority + 0.2


def test_embedding_classifier_accuracy(spark, data_dir):
    df = PC.classify_embeddings(spark, os.path.join(data_dir, "sf0.1")).cache()
    n, acc, _ = _held_out(df)
    assert n >= 200 and acc >= 0.8


def test_models_in_pairs(spark):
    rows = [("P", "P", "P", "Q"), ("P", "Q", "P", "P"), ("Q", "Q", "Q", "Q"), ("R", "P", "R", None)]
    labelled = spark.createDataFrame(rows, "label string, a string, b string, c string")
    got = {(r["model_a"], r["model_b"]): r for r in C.compare_models(labelled, ["a", "b", "c"]).collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    r = got["a", "b"]
    assert (r["tickets"], r["accuracy_a"], r["accuracy_b"], r["only_a"], r["only_b"], r["difference"]) == (4, 0.5, 1.0, 0, 2, 0.5)
    assert abs(r["high"] - (0.5 + 1.96 * ((0.5 - 0.25) / 4) ** 0.5)) < 1e-12 and r["low"] < r["difference"] < r["high"]
    assert got["a", "c"]["only_a"] == got["a", "c"]["only_b"] == 1
    none = C.compare_models(labelled.limit(0), ["a", "b", "c"]).collect()
    assert len(none) == 3 and all(r["tickets"] == r["only_a"] == 0 and r["difference"] is None for r in none)


def test_comparisons_are_kept_by_run(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.01")
    first, again = (sorted(PC.compare_models(spark, base, run, str(tmp_path)).collect()) for run in ("a", "b"))
    assert first == again and len(first) == 3
    confusion = spark.read.parquet(str(tmp_path / "confusion"))
    per_model = {tuple(r) for r in confusion.groupBy("run_id", "model").agg(F.sum("tickets")).collect()}
    assert per_model == {(run, m, first[0]["tickets"]) for run in "ab" for m in PC.MODELS}
    assert spark.read.parquet(str(tmp_path / "scores")).select("run_id", "model", "model_version").distinct().count() == 6


def test_topics(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    found = PC.assign_topics(spark, base).cache()
    judged = found.filter("known_topic is not null")
    assert judged.count() >= 200 and judged.filter("topic = known_topic").count() >= 0.9 * judged.count()
    subject = F.regexp_replace(F.lower(F.regexp_replace("subject", "^RE: ", "")), " ", "_")
    named = PC.silver_email(spark, base).select(F.col("event_id").alias("item_id"), subject.alias("named")).join(found.filter("source = 'email'"), "item_id")
    named = named.join(found.select(F.col("topic").alias("named")).distinct(), "named")
    assert named.count() >= 200 and named.filter("topic = named").count() >= 0.9 * named.count()
    assert found.select("source", "item_id").distinct().count() == found.count()
