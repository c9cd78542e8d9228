"""Municipalities named in texts, and the municipality of each ticket.

`dim_geo` is the municipality list (about a thousand rows, fixed by geography). Joins to it leave the choice
of a broadcast to Spark, which checks its size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.text import clean_city_code
from civiclake.functions.words import plain_name, tokens

NO_CITY = "00000"
#: The ways to locate a ticket, in the order they are tried.
METHODS = ("code", "city_department", "city")


def place_names(dim_geo: DataFrame) -> DataFrame:
    """(name, n_words, dane_city_codes): each city name in normalised words, with all codes it stands for."""
    words = tokens(F.col("city_name"))
    names = dim_geo.select(F.array_join(words, " ").alias("name"), F.size(words).alias("n_words"), "dane_city_code")
    return names.filter(F.col("n_words") > 0).groupBy("name", "n_words").agg(
        F.collect_set("dane_city_code").alias("dane_city_codes"))


def _choose(matches: Column) -> Column:
    """Of matches (at, -n_words, name, codes) in that order, those that begin after the one before has ended."""
    first = F.struct(F.lit(-1).alias("end"), F.array().cast("array<struct<name:string,dane_city_codes:array<string>>>").alias("kept"))

    def step(state: Column, m: Column) -> Column:
        found = F.struct(m["name"].alias("name"), m["dane_city_codes"].alias("dane_city_codes"))
        taken = F.struct((m["at"] + m["n_words"] - 1).cast("int").alias("end"), F.array_append(state["kept"], found).alias("kept"))
        return F.when(m["at"] > state["end"], taken).otherwise(state)

    return F.aggregate(matches, first, step, lambda s: s["kept"])


def find_places(texts: DataFrame, dim_geo: DataFrame, key: str = "event_id") -> DataFrame:
    """(key, places, dane_city_codes) for every row (key, text): the municipalities that a text names, in order.

    Each run of words as long as some name is looked up among the names. Reading from the start, the longest
    name at a word wins and its words are not used again. Texts that name no place have empty lists.
    """
    names = place_names(dim_geo)
    lengths = sorted(r["n_words"] for r in names.select("n_words").distinct().collect())  # a few small numbers
    worded = texts.select(key, tokens(F.col("text")).alias("_words"))

    def runs(n: int) -> Column:
        starts = F.when(F.size("_words") >= n, F.sequence(F.lit(1), F.size("_words") - (n - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.struct(at.alias("at"), F.array_join(F.slice("_words", at, n), " ").alias("name")))

    every = F.concat(*[runs(n) for n in lengths]) if lengths else F.array().cast("array<struct<at:int,name:string>>")
    looked_up = worded.select(key, F.explode(every).alias("_run")).select(key, "_run.*").join(names, "name")
    order = F.struct("at", (-F.col("n_words")).alias("shorter"), "n_words", "name", "dane_city_codes")
    found = looked_up.groupBy(key).agg(_choose(F.array_sort(F.collect_list(order))).alias("_found"))
    empty = F.array().cast("array<string>")
    return texts.select(key).join(found, key, "left").select(
        key, F.coalesce(F.array_distinct("_found.name"), empty).alias("places"),
        F.coalesce(F.array_sort(F.array_distinct(F.flatten("_found.dane_city_codes"))), empty).alias("dane_city_codes"))


def locate_tickets(tickets: DataFrame, dim_geo: DataFrame) -> DataFrame:
    """(ticket_id, dane_city_code, method): each ticket's municipality by its code, its city and department, or its city alone.

    A way counts only if it leads to a single code; without any the code is null and the method 'none'.
    """
    dim = dim_geo.filter(F.col("dane_city_code") != NO_CITY).select(
        "dane_city_code", plain_name("city_name").alias("_city"), plain_name("department_name").alias("_department"))
    keys = {"code": ["_code"], "city_department": ["_city", "_department"], "city": ["_city"]}
    located = tickets.select("ticket_id", clean_city_code("dane_city_code").alias("_code"), plain_name("city_name").alias("_city"),
                             plain_name("department_name").alias("_department"))
    for method, key in keys.items():
        single = dim.withColumn("_code", F.col("dane_city_code")).groupBy(*key).agg(
            F.min("dane_city_code").alias(method), F.max("dane_city_code").alias("_other")).filter(F.col(method) == F.col("_other"))
        located = located.join(single.drop("_other"), key, "left")
    way = reduce(lambda rest, m: F.when(F.col(m).isNotNull(), m).otherwise(rest), reversed(METHODS), F.lit("none"))
    return located.select("ticket_id", F.coalesce(*METHODS).alias("dane_city_code"), way.alias("method"))
