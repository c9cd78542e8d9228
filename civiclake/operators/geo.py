"""Geography: the municipality dimension, city weights, ticket enrichment and map queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.numeric import ratio_half_away, to_cents
from civiclake.functions.text import blank_to_null, fit_length, pad_digits, strip_unicode
from civiclake.functions.time import utc_day
from civiclake.operators.serving import NO_FILTER, DashboardFilter

# Department codes of each of Colombia's six natural regions; any other code is 'Sin_Region'.
REGION_DEPARTMENTS = {
    "Andina": ["05", "11", "15", "17", "25", "41", "54", "63", "66", "68", "73"],
    "Caribe": ["08", "13", "20", "23", "44", "47", "70"],
    "Amazonia": ["18", "86", "91", "94", "95", "97"],
    "Pacifica": ["19", "27", "52", "76"],
    "Orinoquia": ["50", "81", "85", "99"],
    "Insular": ["88"],
}
NO_REGION = "Sin_Region"


def region_of(department_code: Column) -> Column:
    """Region name of a two-character department code (a small literal map, no join)."""
    pairs = [x for region, codes in REGION_DEPARTMENTS.items() for code in codes for x in (F.lit(code), F.lit(region))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), department_code), F.lit(NO_REGION))


def _padded_code(c: str, width: int) -> Column:
    """Trimmed code left-padded with zeros to `width`; longer values are kept whole, blank gives zeros."""
    v = F.coalesce(strip_unicode(c), F.lit(""))
    return F.when(F.length(v) < width, F.lpad(v, width, "0")).otherwise(v)


def build_dim_geo(municipalities: DataFrame) -> DataFrame:
    """One dimension row per municipality row that has both names: padded codes, trimmed names, region."""
    dep_code = _padded_code("codigo_departamento", 2)
    rows = municipalities.select(
        dep_code.alias("dane_department_code"),
        _padded_code("codigo_municipio", 5).alias("dane_city_code"),
        strip_unicode("nombre_departamento").alias("department_name"),
        strip_unicode("nombre_municipio").alias("city_name"),
        F.col("latitud").alias("latitude"),
        F.col("longitud").alias("longitude"),
    ).filter((F.length("department_name") > 0) & (F.length("city_name") > 0))
    return rows.select(
        region_of(F.col("dane_department_code")).alias("region_name"),
        "department_name", "city_name", "dane_department_code", "dane_city_code", "latitude", "longitude",
    )


def consolidate_city_weights(weights: DataFrame) -> DataFrame:
    """One normalised probability per city code; blank codes and non-positive weights dropped.

    The grand total is a one-row aggregate joined back by broadcast.
    """
    prob_text = strip_unicode("probability")
    prob = F.when(prob_text == "", F.lit(0.0)).otherwise(prob_text.try_cast("double"))
    kept = weights.select(
        strip_unicode("dane_city_code").alias("dane_city_code"),
        strip_unicode("city_name").alias("city_name"),
        strip_unicode("department_name").alias("department_name"),
        prob.alias("p"),
    ).filter((F.length("dane_city_code") > 0) & F.col("p").isNotNull() & ~F.isnan("p") & (F.col("p") > 0) & (F.col("p") < float("inf")))
    if kept.limit(1).count() == 0:
        raise ValueError("no usable city weight: every row has a blank code or a non-positive probability")
    per_code = kept.groupBy("dane_city_code").agg(
        F.sum("p").alias("w"),
        F.min(F.struct("department_name", "city_name")).alias("_names"),
    )
    total = per_code.agg(F.sum("w").alias("total"))
    return per_code.join(F.broadcast(total), how="inner").select(
        "dane_city_code", F.col("_names.city_name").alias("city_name"),
        F.col("_names.department_name").alias("department_name"), (F.col("w") / F.col("total")).alias("probability"),
    )


def unique_dim_by_code(dim_geo: DataFrame) -> DataFrame:
    """One dimension row per city code: the smallest (department_name, city_name)."""
    return dim_geo.groupBy("dane_city_code").agg(
        F.min(F.struct("department_name", "city_name", "region_name")).alias("_d")
    ).select("dane_city_code", "_d.*")


def enrich_tickets_geo(tickets: DataFrame, dim_geo: DataFrame) -> DataFrame:
    """Region, department and city names from the dimension, falling back to the ticket's own.

    The dimension is a municipality list (about a thousand rows, fixed by geography), so
    it is broadcast.
    """
    dim = unique_dim_by_code(dim_geo).select(
        F.col("dane_city_code").alias("_code"), F.col("region_name").alias("d_region"),
        F.col("department_name").alias("d_department"), F.col("city_name").alias("d_city"),
    )
    t = tickets.select("ticket_id", "region", "department_name", "city_name", "dane_city_code",
                       strip_unicode("dane_city_code").alias("_code"))
    j = t.join(F.broadcast(dim), "_code", "left")

    def first_nonblank(*cols):
        return F.coalesce(*[blank_to_null(c) for c in cols])

    return j.select(
        "ticket_id",
        fit_length(first_nonblank("d_region", "region"), 50).alias("region_name"),
        fit_length(first_nonblank("d_department", "department_name", "region"), 50).alias("department_name"),
        fit_length(first_nonblank("d_city", "city_name"), 100).alias("city_name"),
        F.col("dane_city_code"),
    )


def _department_measures(rows: DataFrame) -> list[Column]:
    cents = to_cents("within_sla_pct")
    return [
        F.sum("tickets_count").cast("bigint").alias("tickets_count"),
        F.sum(F.coalesce("backlog_count", F.lit(0))).cast("bigint").alias("backlog_count"),
        (ratio_half_away(F.sum(F.coalesce(cents, F.lit(0))), F.count(F.lit(1)), 0) / 100).alias("within_sla_pct"),
        F.sum(F.coalesce("overdue_count", F.lit(0))).cast("bigint").alias("overdue_count"),
    ]


def geo_metrics_by_department(geo_daily: DataFrame, dim_geo: DataFrame, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    """Per-department measures with the mean position of joined dimension rows (weighted by rows)."""
    dim = dim_geo.select(F.col("dane_city_code"), "latitude", "longitude")
    rows = flt.apply(geo_daily).join(F.broadcast(dim), "dane_city_code", "left")
    agg = rows.groupBy("department_name").agg(
        F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"), *_department_measures(rows)
    )
    return agg.select("department_name", "lat", "lon", "tickets_count", "backlog_count", "within_sla_pct",
                      "overdue_count").orderBy(F.col("tickets_count").desc(), "department_name")


def department_map(geo_daily: DataFrame, dim_geo: DataFrame, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    """Department measures inner-joined to each department's plain mean city position."""
    rows = flt.apply(geo_daily)
    measures = rows.groupBy("department_name").agg(*_department_measures(rows))
    pos = (
        dim_geo.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("department_name")
        .agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))
    )
    return measures.join(F.broadcast(pos), "department_name", "inner").select(
        "department_name", "lat", "lon", "tickets_count", "backlog_count", "within_sla_pct", "overdue_count"
    ).orderBy(F.col("tickets_count").desc(), "department_name")


def map_layer_scaling(metrics: DataFrame, metric: str = "tickets_count") -> DataFrame:
    """Min-max scale a department metric to circle radius and colour (span 1 when flat)."""
    kept = metrics.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    bounds = kept.agg(F.min(metric).cast("double").alias("_lo"), F.max(metric).cast("double").alias("_hi"))
    j = kept.join(F.broadcast(bounds), how="inner")
    span = F.when(F.col("_hi") == F.col("_lo"), F.lit(1.0)).otherwise(F.col("_hi") - F.col("_lo"))
    i = (F.col(metric).cast("double") - F.col("_lo")) / span
    s = j.select("department_name", "lat", "lon", i.alias("intensity"))
    x = F.col("intensity")
    return s.select(
        "department_name", "lat", "lon", "intensity",
        (F.lit(20000.0) + F.lit(70000.0) * x).alias("radius"),
        (F.lit(250.0) - F.lit(20.0) * x).cast("int").alias("r"),
        (F.lit(180.0) - F.lit(150.0) * x).cast("int").alias("g"),
        (F.lit(60.0) - F.lit(40.0) * x).cast("int").alias("b"),
        F.lit(180).alias("alpha"),
    )


def geo_drilldown(enriched: DataFrame) -> DataFrame:
    """Ticket totals by city, department, region and overall (a roll-up with a level label)."""
    levels = {0: "city", 1: "department", 3: "region", 7: "total"}
    rolled = enriched.rollup("region_name", "department_name", "city_name").agg(
        F.count(F.lit(1)).alias("tickets"), F.grouping_id().alias("_g")
    )
    label = F.create_map(*[x for k, v in levels.items() for x in (F.lit(k), F.lit(v))])
    return rolled.select(
        F.element_at(label, F.col("_g").cast("int")).alias("level"), "region_name", "department_name", "city_name",
        F.col("tickets").cast("bigint"),
    )


def top_cities_by_department(enriched: DataFrame, n: int = 5) -> DataFrame:
    """Per department, the n cities with the most tickets (ties by code)."""
    counts = enriched.groupBy("department_name", "dane_city_code", "city_name").agg(F.count(F.lit(1)).alias("tickets"))
    w = Window.partitionBy("department_name").orderBy(F.col("tickets").desc(), F.col("dane_city_code").asc(),
                                                      F.col("city_name").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n).select(
        "department_name", "rank", "dane_city_code", "city_name", F.col("tickets").cast("bigint")
    )


def tickets_per_100k(tickets: DataFrame, population: DataFrame) -> DataFrame:
    """Tickets per 100,000 inhabitants by city and year of creation (population-matched only)."""
    t = tickets.filter(F.col("created_at").isNotNull()).select(
        pad_digits(strip_unicode("dane_city_code"), 5).alias("dane_city_code"),
        F.year(utc_day("created_at")).alias("year"),
    )
    counts = t.groupBy("dane_city_code", "year").agg(F.count(F.lit(1)).alias("tickets"))
    pop = population.dropDuplicates(["dane_city_code", "year"])
    return counts.join(pop, ["dane_city_code", "year"], "inner").select(
        "dane_city_code", F.col("year").cast("int"), F.col("tickets").cast("bigint"), "population",
        (F.lit(100000.0) * F.col("tickets") / F.col("population")).alias("rate"),
    )
