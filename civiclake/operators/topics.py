"""Topics of emails and tickets, learned from tickets that carry one.

Naive Bayes over hashed word counts. Counts are whole numbers, so the model is the same whatever order or
partitions its rows come in. Words of the subject count apart from those of the text, as subjects name topics
and texts only touch on them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.text import blank_to_null
from civiclake.functions.words import tokens
from civiclake.operators.classify import split_of
from civiclake.operators.silver import payload, pget, with_payload

FEATURES = 1 << 16


def _words(subject: Column, text: Column) -> Column:
    return F.concat(F.transform(tokens(subject), lambda w: F.concat(F.lit("subject "), w)), tokens(text))


def ticket_topics(creations: DataFrame) -> DataFrame:
    """(item_id, topic, set_aside, words) of each winning creation event; about a fifth of the known topics are set aside."""
    v = payload()
    topic = blank_to_null(pget(v, "topic_preclassified"))
    return creations.transform(with_payload).select(
        F.col("ticket_id").alias("item_id"), topic.alias("topic"), (split_of(F.col("ticket_id")) == "test").alias("set_aside"),
        _words(pget(v, "subject"), pget(v, "text")).alias("words"))


def train_topics(known: DataFrame) -> PipelineModel | None:
    """The model of rows (topic, words); None without any. Topics are few, so their names fit the model."""
    if known.limit(1).count() == 0:
        return None
    indexer = StringIndexer(inputCol="topic", outputCol="label", stringOrderType="alphabetAsc").fit(known)
    counted = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES)
    classify = NaiveBayes(modelType="multinomial", smoothing=0.1)
    model = Pipeline(stages=[counted, classify]).fit(indexer.transform(known).select("label", "words"))
    names = IndexToString(inputCol="prediction", outputCol="assigned", labels=indexer.labels)
    return PipelineModel([*model.stages, names])


def assign_topics(model: PipelineModel, items: DataFrame) -> DataFrame:
    """`items` without their words, with the likeliest topic and its probability."""
    scored = model.transform(items.withColumnRenamed("topic", "known_topic"))
    return scored.select("source", "item_id", "known_topic", F.col("assigned").alias("topic"),
                         F.array_max(vector_to_array("probability")).alias("probability"))


def email_words(emails: DataFrame) -> DataFrame:
    """(item_id, words) of each email. Answers and forwards name their topic after a prefix, which no topic is learned from."""
    return emails.select(F.col("event_id").alias("item_id"), _words(F.col("subject"), F.col("body")).alias("words"))
