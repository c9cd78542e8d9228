"""Named classification and email jobs."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import storage
from civiclake.operators import classify as C
from civiclake.operators import email as EM
from civiclake.operators import topics as T
from civiclake.operators.silver import payload, pget, with_payload
from civiclake.plans.layers import DEFAULT_AS_OF, DEFAULT_INGESTED_AT, DEFAULT_RUN_ID, Lake

TEXT_MODEL_VERSION = "tfidf_logreg_v1"


def ticket_texts(lake: Lake) -> DataFrame:
    """Subject and text of each ticket's winning creation event, joined by a space."""
    v = payload()
    text = F.concat_ws(" ", F.coalesce(pget(v, "subject"), F.lit("")), F.coalesce(pget(v, "text"), F.lit("")))
    return lake.creations().transform(with_payload).select("ticket_id", text.alias("text"))


def classify_rules(spark: SparkSession, base: str) -> DataFrame:
    """Keyword-rule type and priority prediction for each ticket's subject and text."""
    lake = Lake.of(spark, base)
    return lake._layer("rules_predictions", lambda: C.classify_rules(ticket_texts(lake)))


def classification_metrics(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Daily count and mean score of rule predictions by type, priority and run."""
    lake = Lake.of(spark, base)
    return lake._layer("classification_metrics", lambda: C.classification_metrics(classify_rules(spark, base), lake.tickets(), run_id), run_id)


def _labels(lake: Lake) -> DataFrame:
    return C.review_labels(lake.table("ticket_reviews"))


def evaluate_classifiers(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall, F1 and accuracy of upstream and rule predictions against reviews."""
    lake = Lake.of(spark, base)
    upstream = lake.preclassification().select(F.lit("upstream").alias("model"), "ticket_id", "predicted_type")
    rules = classify_rules(spark, base).select(F.lit("rules").alias("model"), "ticket_id", "predicted_type")
    return C.evaluate(upstream.unionByName(rules), _labels(lake))


def _model_folder(spark: SparkSession, base: str, version: str) -> str:
    return storage.scratch_folder(spark, "models", storage.token(base), version)


def train_type_classifier(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """Train TF-IDF + logistic regression on labelled train tickets; predict every ticket."""
    lake = Lake.of(spark, base)
    data = ticket_texts(lake).join(_labels(lake), "ticket_id", "left").withColumn("split", C.split_of(F.col("ticket_id")))
    model = C.train_text_classifier(data.filter((F.col("split") == "train") & F.col("label").isin(C.TYPES)))
    folder = model_dir or _model_folder(spark, base, TEXT_MODEL_VERSION)
    model.write().overwrite().save(os.path.join(folder, TEXT_MODEL_VERSION))
    preds = C.predict_text(model, data)
    return preds.select("ticket_id", "split", "label", "predicted_type", "probability",
                        F.lit(TEXT_MODEL_VERSION).alias("model_version"))


MODELS = ["upstream", "rules", "tfidf_lr"]


def compare_models(spark: SparkSession, base: str, run_id: str | None = None, root: str | None = None) -> DataFrame:
    """The three type classifiers in pairs on the same reviewed test tickets, and whether one leads by more than chance.

    A confusion matrix and the accuracy and F1 of each model version are stored under the run's own id, so
    earlier runs stay.
    """
    lake = Lake.of(spark, base)
    learned = lake._layer("type_predictions", lambda: train_type_classifier(spark, base))
    upstream, rules = lake.preclassification(), classify_rules(spark, base)
    parts = [df.select(F.lit(m).alias("model"), "ticket_id", "predicted_type", "model_version")
             for m, df in zip(MODELS, (upstream, rules, learned))]
    predictions = reduce(DataFrame.unionByName, parts)
    test = learned.filter((F.col("split") == "test") & F.col("label").isNotNull()).select("ticket_id", "label")

    root, run_id = root or storage.scratch_folder(spark, "evaluations", storage.token(base)), run_id or uuid.uuid4().hex
    versions = predictions.groupBy("model").agg(F.max("model_version").alias("model_version"))
    for name, table in (("confusion", C.confusion_matrix(predictions, test)), ("scores", C.evaluate(predictions, test))):
        table.join(versions, "model").write.mode("errorifexists").parquet(os.path.join(root, name, f"run_id={run_id}"))

    labelled = test
    for model, df in zip(MODELS, (upstream, rules, learned)):
        labelled = labelled.join(df.select("ticket_id", F.col("predicted_type").alias(model)), "ticket_id", "left")
    return C.compare_models(labelled, MODELS)


TOPIC_MODEL_VERSION = "topics_bayes_v1"
TOPICS = "source string, item_id string, known_topic string, topic string, probability double, model_version string"


def assign_topics(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """The topic of each email, and of each ticket without a known topic or set aside to judge the model by."""
    lake = Lake.of(spark, base)
    tickets = T.ticket_topics(lake.creations())
    known = F.col("topic").isNotNull()
    model = T.train_topics(tickets.filter(known & ~F.col("set_aside")))
    if model is None:
        return spark.createDataFrame([], TOPICS)
    folder = model_dir or _model_folder(spark, base, TOPIC_MODEL_VERSION)
    model.write().overwrite().save(os.path.join(folder, TOPIC_MODEL_VERSION))
    emails = T.email_words(silver_email(spark, base)).withColumn("topic", F.lit(None).cast("string")).withColumn("source", F.lit("email"))
    items = emails.unionByName(tickets.filter(~known | F.col("set_aside")).drop("set_aside").withColumn("source", F.lit("ticket")))
    return lake._layer("topics", lambda: T.assign_topics(model, items).withColumn("model_version", F.lit(TOPIC_MODEL_VERSION)))


def classify_embeddings(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """Train a logistic regression on 32-value text vectors of labelled train tickets; predict all."""
    lake = Lake.of(spark, base)
    emb = lake.table("ticket_embeddings").filter(F.col("embedding").isNotNull() & (F.size("embedding") == 32))
    emb = emb.dropDuplicates(["ticket_id", "model_version"])
    data = emb.join(_labels(lake), "ticket_id", "left").withColumn("split", C.split_of(F.col("ticket_id")))
    model = C.train_vector_classifier(data.filter((F.col("split") == "train") & F.col("label").isin(C.TYPES)))
    folder = model_dir or _model_folder(spark, base, "embedding_logreg_v1")
    model.write().overwrite().save(os.path.join(folder, "embedding_logreg_v1"))
    preds = C.predict_vectors(model, data)
    return preds.select("ticket_id", "model_version", "split", "label", "predicted_type", "probability")


def bronze_email(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """The email feed flattened to bronze rows with normalised sender, UTC times and counts, stored by day of receipt."""
    lake = Lake.of(spark, base)
    return lake._layer("bronze_email", lambda: EM.bronze_email(lake.table("raw_emails"), run_id), run_id, partition_by=("day",))


def email_places(spark: SparkSession, base: str) -> DataFrame:
    """The municipalities that each email names in its subject or body, with their city codes."""
    lake = Lake.of(spark, base)
    return lake._layer("email_places", lambda: EM.email_places(bronze_email(spark, base), lake.dim_geo()))


def silver_email(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN_ID, inference_timestamp=DEFAULT_INGESTED_AT) -> DataFrame:
    """One classified row per distinct email, with priority score and entities."""
    lake = Lake.of(spark, base)
    return lake._layer("silver_email", lambda: EM.silver_email(
        bronze_email(spark, base, run_id), email_places(spark, base), run_id, inference_timestamp), run_id, inference_timestamp)


def email_daily_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Daily email totals per tenant by type, with priority averages and ratios."""
    return Lake.of(spark, base)._layer("gold_daily_kpis", lambda: EM.email_daily_kpis(silver_email(spark, base)))


def email_priority_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Daily emails per tenant and priority score, with their share."""
    return EM.email_priority_distribution(silver_email(spark, base))


def email_sla_metrics(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Answers and missed deadlines of the requests that came by email, per day and tenant."""
    replies = Lake.of(spark, base).table("email_replies")
    return EM.email_sla_metrics(silver_email(spark, base), bronze_email(spark, base), replies, as_of)
