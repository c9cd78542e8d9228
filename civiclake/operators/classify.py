"""Ticket classification: keyword rules, learned text and embedding models, evaluation."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.words import normalise_text, normalise_word, tokens

RULES_VERSION = "rules_pqrs_v1"
# Keyword rules per ticket type, in tie-break order: petition, complaint, claim, suggestion.
TYPE_KEYWORDS = {
    "P": ["solicito", "solicitud", "requiero", "información", "certificación"],
    "Q": ["queja", "maltrato", "funcionario", "irrespeto"],
    "R": ["reclamo", "incumplimiento", "cobro", "factura", "error"],
    "S": ["sugiero", "propuesta", "mejorar", "idea"],
}
# Keyword rules per priority, in tie-break order.
PRIORITY_KEYWORDS = {
    "alta": ["urgente", "riesgo", "fraude", "tutela"],
    "media": ["pronto", "reitero", "molestia"],
    "baja": ["informativo", "sugerencia"],
}
TYPES = ["P", "Q", "R", "S"]
PRIORITY_SCORE = {"baja": 0.0, "media": 0.5, "alta": 1.0}


def _hits(toks: Column, words: list[str]) -> Column:
    norm = F.array(*[F.lit(normalise_word(w)) for w in words])
    return F.size(F.filter(toks, lambda t: F.array_contains(norm, t)))


def _best(rules: dict[str, list[str]], prefix: str) -> tuple[Column, Column]:
    """(best rule struct, total hits) from per-rule hit columns `<prefix><label>`; ties go to the earlier rule."""
    ranked = F.array(*[F.struct(F.col(f"{prefix}{label}").alias("h"), F.lit(-i).alias("o"), F.lit(label).alias("label"))
                       for i, label in enumerate(rules)])
    total = sum((F.col(f"{prefix}{label}") for label in list(rules)[1:]), F.col(f"{prefix}{list(rules)[0]}"))
    return F.array_max(ranked), total


def with_classification(df: DataFrame, text_col: str) -> DataFrame:
    """Add predicted_type, predicted_priority, score and matched_keywords for the text in `text_col`.

    Tokens, then hit counts, then the choice are computed in separate projections so
    each text is tokenised once.
    """
    all_type_words = F.array(*[F.lit(normalise_word(w)) for ws in TYPE_KEYWORDS.values() for w in ws])
    staged = df.withColumn("_toks", tokens(F.col(text_col)))
    toks = F.col("_toks")
    staged = staged.select(
        "*",
        *[_hits(toks, words).alias(f"_t_{label}") for label, words in TYPE_KEYWORDS.items()],
        *[_hits(toks, words).alias(f"_p_{label}") for label, words in PRIORITY_KEYWORDS.items()],
        F.array_sort(F.array_distinct(F.filter(toks, lambda t: F.array_contains(all_type_words, t)))).alias(
            "matched_keywords"),
    )
    best_t, total_t = _best(TYPE_KEYWORDS, "_t_")
    best_p, total_p = _best(PRIORITY_KEYWORDS, "_p_")
    staged = staged.select("*", best_t.alias("_bt"), total_t.alias("_nt"), best_p.alias("_bp"), total_p.alias("_np"))
    nt, np_ = F.col("_nt"), F.col("_np")
    out = staged.select(
        "*",
        F.when(nt > 0, F.col("_bt.label")).otherwise(F.lit("P")).alias("predicted_type"),
        F.when(np_ > 0, F.col("_bp.label")).otherwise(F.lit("media")).alias("predicted_priority"),
        F.when(nt > 0, F.col("_bt.h") / nt).otherwise(F.lit(0.0)).cast("double").alias("score"),
    )
    helper = [c for c in out.columns if c.startswith("_t_") or c.startswith("_p_")] + ["_toks", "_bt", "_nt", "_bp", "_np"]
    return out.drop(*helper)


def classify_rules(texts: DataFrame) -> DataFrame:
    """`texts` has ticket_id and text; one prediction per ticket."""
    out = with_classification(texts, "text")
    return out.select("ticket_id", "predicted_type", "predicted_priority", "score", "matched_keywords",
                      F.lit(RULES_VERSION).alias("model_version"))


def classification_metrics(predictions: DataFrame, tickets: DataFrame, run_id: str) -> DataFrame:
    from civiclake.functions.time import utc_day

    j = predictions.join(tickets.select("ticket_id", "created_at"), "ticket_id").filter(F.col("created_at").isNotNull())
    return j.groupBy(utc_day("created_at").alias("day"), "predicted_type", "predicted_priority").agg(
        F.count(F.lit(1)).alias("count"), F.bround(F.avg("score"), 4).alias("avg_score")
    ).select("day", "predicted_type", "predicted_priority", F.lit(run_id).alias("run_id"), "count", "avg_score")


def review_labels(reviews: DataFrame) -> DataFrame:
    """Each ticket's label: the latest review by time, ties to the smallest type."""
    order = F.struct((-F.unix_micros("reviewed_at")).alias("t"), F.col("reviewed_type"))
    return reviews.groupBy("ticket_id").agg(F.min_by("reviewed_type", order).alias("label"))


def split_of(ticket_id: Column, train_pct: int = 80) -> Column:
    """'train' or 'test' from a hash of the ticket id alone (order- and partition-independent)."""
    return F.when(F.pmod(F.xxhash64(ticket_id), F.lit(100)) < train_pct, "train").otherwise("test")


def _label_index(label: Column) -> Column:
    return F.array_position(F.array(*[F.lit(t) for t in TYPES]), label).cast("double") - 1


def _predicted(prediction: str = "prediction", probability: str = "probability") -> list[Column]:
    idx = F.col(prediction).cast("int")
    return [
        F.element_at(F.array(*[F.lit(t) for t in TYPES]), idx + 1).alias("predicted_type"),
        F.element_at(vector_to_array(F.col(probability)), idx + 1).alias("probability"),
    ]


def train_text_classifier(examples: DataFrame, num_features: int = 1 << 16) -> PipelineModel:
    """TF-IDF over normalised words and a multinomial logistic regression.

    `examples` has `text` and `label`. Hashing keeps the feature space fixed, so no
    vocabulary is gathered to the driver.
    """
    train = examples.select(normalise_text(F.coalesce("text", F.lit(""))).alias("norm"), _label_index(F.col("label")).alias("y"))
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="norm", outputCol="words", pattern=" ", gaps=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=0),
        LogisticRegression(featuresCol="features", labelCol="y", family="multinomial", maxIter=50, regParam=0.01,
                           elasticNetParam=0.0),
    ])
    return pipe.fit(train)


def predict_text(model: PipelineModel, texts: DataFrame) -> DataFrame:
    scored = model.transform(texts.withColumn("norm", normalise_text(F.coalesce("text", F.lit("")))))
    return scored.select(*[c for c in texts.columns if c != "text"], *_predicted())


def train_vector_classifier(examples: DataFrame):
    train = examples.select(array_to_vector("embedding").alias("features"), _label_index(F.col("label")).alias("y"))
    lr = LogisticRegression(featuresCol="features", labelCol="y", family="multinomial", maxIter=200, regParam=0.001)
    return lr.fit(train)


def predict_vectors(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows.withColumn("features", array_to_vector("embedding")))
    return scored.select(*[c for c in rows.columns if c != "embedding"], *_predicted())


def evaluate(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Per (model, type): support, predicted, correct, precision, recall, F1; per-model accuracy.

    `predictions` has model, ticket_id, predicted_type; only labelled tickets count.
    """
    spark = predictions.sparkSession
    j = predictions.join(labels, "ticket_id")
    models = predictions.select("model").distinct()
    grid = models.join(F.broadcast(spark.createDataFrame([(t,) for t in TYPES], "pqrs_type string")), how="inner")
    support = j.groupBy("model", F.col("label").alias("pqrs_type")).agg(F.count(F.lit(1)).alias("support"))
    predicted = j.groupBy("model", F.col("predicted_type").alias("pqrs_type")).agg(F.count(F.lit(1)).alias("predicted"))
    correct = j.filter(F.col("label") == F.col("predicted_type")).groupBy("model", F.col("label").alias("pqrs_type")).agg(
        F.count(F.lit(1)).alias("correct")
    )
    acc = j.groupBy("model").agg((F.count_if(F.col("label") == F.col("predicted_type")) / F.count(F.lit(1))).alias("accuracy"))
    out = grid.join(support, ["model", "pqrs_type"], "left").join(predicted, ["model", "pqrs_type"], "left").join(
        correct, ["model", "pqrs_type"], "left"
    ).join(acc, "model", "left")
    s, p, c = (F.coalesce(F.col(x), F.lit(0)).cast("bigint") for x in ("support", "predicted", "correct"))
    prec = F.when(p > 0, c / p)
    rec = F.when(s > 0, c / s)
    return out.select(
        "model", "pqrs_type", s.alias("support"), p.alias("predicted"), c.alias("correct"),
        prec.alias("precision"), rec.alias("recall"),
        F.when(prec.isNotNull() & rec.isNotNull() & ((prec + rec) > 0), 2 * prec * rec / (prec + rec)).alias("f1"),
        F.col("accuracy"),
    )


def confusion_matrix(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """(model, label, predicted_type, tickets) over labelled tickets; a ticket without a prediction has a null one."""
    models = predictions.select("model").distinct()
    found = labels.join(F.broadcast(models), how="cross").join(predictions, ["model", "ticket_id"], "left")
    return found.groupBy("model", "label", "predicted_type").agg(F.count(F.lit(1)).alias("tickets"))


def compare_models(labelled: DataFrame, models: list[str]) -> DataFrame:
    """Each pair of models on the same tickets: accuracies, tickets that only one gets right, and their difference.

    `labelled` has `label` and a column of predicted types for each model. The difference of accuracies comes
    with its 95% interval, from the variance of paired answers. One pass counts all pairs.
    """
    right = {m: F.coalesce(F.col(m) == F.col("label"), F.lit(False)) for m in models}
    pairs = [(a, b) for i, a in enumerate(models) for b in models[i + 1 :]]
    counts = [F.count(F.lit(1)).alias("tickets"), *[F.count_if(right[m]).alias(f"right_{m}") for m in models]]
    counts += [F.count_if(right[a] & ~right[b]).alias(f"{a}_not_{b}") for m, n in pairs for a, b in ((m, n), (n, m))]
    rows = F.explode(F.array(*[
        F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), F.col(f"right_{a}").alias("right_a"), F.col(f"right_{b}").alias("right_b"),
                 F.col(f"{a}_not_{b}").alias("only_a"), F.col(f"{b}_not_{a}").alias("only_b")) for a, b in pairs]))
    n, one = F.nullif(F.col("tickets"), F.lit(0)), F.col("only_a") + F.col("only_b")
    out = labelled.agg(*counts).select("tickets", rows.alias("r")).select("tickets", "r.*").withColumn(
        "difference", (F.col("only_b") - F.col("only_a")) / n)
    d = F.col("difference")
    half = 1.96 * F.sqrt((one / n - d * d) / n)
    return out.select("model_a", "model_b", "tickets", (F.col("right_a") / n).alias("accuracy_a"), (F.col("right_b") / n).alias("accuracy_b"),
                      "only_a", "only_b", "difference", (d - half).alias("low"), (d + half).alias("high"))


def priority_score(priority: Column) -> Column:
    pairs = [x for k, v in PRIORITY_SCORE.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), priority)
