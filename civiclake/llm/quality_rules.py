"""Quality rules: repetition and length of a text, then how surprising its characters are.

Two language models counted over the whole corpus give each text a perplexity: one of folded characters
(`language_model`) and one of all n-grams in other texts (`byte_grams`). Texts far above their language's
usual one in either are noise, texts far below it in the folded one are repetitive filler; both are
rejected, as are texts that fail the base rules. A text far below in the other model has copies, which
says nothing about its quality. Nothing here looks at labels.

A null or empty text has no words and fails the base rules. A null language is a language of its own.
An empty table gives an empty result.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.byte_grams import ByteGrams, chunks, train
from civiclake.llm.tables import written
from civiclake.llm.words import as_bytes, char_count

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
#: Half the width of the accepted band, in median absolute deviations of the language's texts.
BAND_WIDTH = 5.0
#: A text of this many words has a band wider by the square root of two, as short texts vary more.
SHORT_TEXT = 200
#: The least deviation, in bits a byte, assumed for a language with few or very similar texts.
MIN_SPREAD = 0.02
SYMBOLS = b"#*$%&|<>"
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, folded double, entropy double"
#: Mean bits a byte under the folded model and under that of all n-grams.
ENTROPIES = ("folded", "entropy")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three that occurs twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    seen: set = set()
    repeated = {x for x in windows if x in seen or seen.add(x)}
    if not repeated:
        return 0
    count = covered = 0
    for i, window in enumerate(windows):
        if window in repeated:
            count += i + 3 - max(covered, i)
            covered = i + 3
    return count


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def text_statistics(data: bytes) -> tuple[int, int, int, int, int]:
    words = data.split()
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(words), char_count(b"".join(words)), symbols, repeated_lines(data), repeated_words(words)


def with_statistics(docs: DataFrame, model: ByteGrams, text: str = "text") -> DataFrame:
    """`docs` with a struct column `statistics`: the base counts and the mean bits a byte under both models."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(STATISTICS)
    def measure(texts: pa.Array) -> pa.Array:
        rows = [(*text_statistics(x), shared.value.base.entropy(x), entropy)
                for part in chunks(as_bytes(texts)) for x, entropy in zip(part, shared.value.entropies(part))]
        columns = list(zip(*rows)) or [[]] * 7
        kinds = [pa.int64()] * 5 + [pa.float64()] * 2
        names = [x.split()[0] for x in STATISTICS.split(", ")]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.withColumn("statistics", measure(text))


def fails_base_rules(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (n_repeat_words > MAX_REPEATED_SHARE * n_words)


def perplexity_bands(measured: DataFrame) -> DataFrame:
    """Median and median deviation of both entropies, by language, over the texts that pass the base rules."""
    usable = measured.where(~fails_base_rules(F.col("n_words"), F.col("n_repeat_words")))
    middle = usable.groupBy("lang").agg(*[F.percentile_approx(c, 0.5).alias(f"{c}_middle") for c in ENTROPIES])
    joined = usable.alias("t").join(middle.alias("m"), F.col("t.lang").eqNullSafe(F.col("m.lang")))
    middles = [f"{c}_middle" for c in ENTROPIES]
    return joined.groupBy("m.lang", *middles).agg(*[
        F.greatest(F.lit(MIN_SPREAD), F.percentile_approx(F.abs(F.col(c) - F.col(m)), 0.5)).alias(f"{c}_spread")
        for c, m in zip(ENTROPIES, middles)])


def judge(measured: DataFrame, bands: DataFrame) -> DataFrame:
    """Adds `base_failed` and `kept` to rows with lang, both entropies and the base counts."""
    bands = bands.withColumnRenamed("lang", "band_lang")
    failed = fails_base_rules(F.col("n_words"), F.col("n_repeat_words"))
    width = BAND_WIDTH * F.sqrt(1 + SHORT_TEXT / F.greatest("n_words", F.lit(1)))
    above = {c: (F.col(c) - F.col(f"{c}_middle")) / F.col(f"{c}_spread") for c in ENTROPIES}
    inside = F.coalesce((F.abs(above["folded"]) <= width) & (above["entropy"] <= width), F.lit(False))
    return (measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & inside)
            .drop(*bands.columns))


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, lang, the base counts, both entropies, base_failed and kept."""
    docs = docs.select("doc_id", "lang", "text")
    measured = written(with_statistics(docs, train(docs)).select("doc_id", "lang", "statistics.*"), "text-statistics")
    return judge(measured, written(perplexity_bands(measured), "perplexity-bands"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that the rules keep, with all their columns.

    Rows are stored with their statistics, so each text is measured once.
    """
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")
    measured = with_statistics(docs.select(row), train(docs), "row.text").select("row", "row.lang", "statistics.*")
    measured = written(measured, "measured-documents")
    return judge(measured, written(perplexity_bands(measured), "perplexity-bands")).where("kept").select("row.*")
