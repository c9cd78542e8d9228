import pytest
from pyspark.sql import functions as F

from civiclake.operators import classify as C
from civiclake.operators import geo as GEO


def test_rules_examples(spark):
    texts = spark.createDataFrame(
        [("a", "reclamo por error de factura"), ("b", "queja por cobro"), ("c", "hola"),
         ("d", "Solicito INFORMACIÓN urgente"), ("e", "Solicito información")],
        "ticket_id string, text string",
    )
    got = {r["ticket_id"]: r for r in C.classify_rules(texts).collect()}
    assert (got["a"]["predicted_type"], got["a"]["score"]) == ("R", 1.0)
    assert (got["b"]["predicted_type"], got["b"]["score"]) == ("Q", 0.5)
    assert (got["c"]["predicted_type"], got["c"]["score"], got["c"]["predicted_priority"]) == ("P", 0.0, "media")
    assert got["d"]["predicted_priority"] == "alta" and got["d"]["matched_keywords"] == ["informacion", "solicito"]
    assert got["e"]["matched_keywords"] == ["informacion", "solicito"]


def test_labels_and_split(spark):
    import datetime as dt

    reviews = spark.createDataFrame(
        [("t1", "Q", dt.datetime(2026, 1, 1)), ("t1", "R", dt.datetime(2026, 1, 2)),
         ("t2", "S", dt.datetime(2026, 1, 1)), ("t2", "P", dt.datetime(2026, 1, 1))],
        "ticket_id string, reviewed_type string, reviewed_at timestamp",
    )
    assert dict(C.review_labels(reviews).collect()) == {"t1": "R", "t2": "P"}
    ids = spark.range(2000).select(F.col("id").cast("string").alias("ticket_id"))
    a = ids.select("ticket_id", C.split_of(F.col("ticket_id")).alias("s"))
    b = ids.repartition(7).select("ticket_id", C.split_of(F.col("ticket_id")).alias("s"))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.filter("s = 'train'").count() / 2000
    assert 0.75 < share < 0.85


def test_city_weights(spark):
    """Shares of three cities, one of them on two rows, beside rows that carry no usable share."""
    shares = {"05001": ["3", "1"], "76001": ["4"], "08001": ["8"]}
    rows = [("", f"dept {c}", c, f"city {i}", p) for c, ps in shares.items() for i, p in enumerate(ps)]
    rows += [("", "none", "99001", "none", p) for p in ("0", "-3", "", "unknown", "Infinity", "NaN")] + [("", "none", "\t", "none", "5")]
    w = spark.createDataFrame(
        rows, "dane_department_code string, department_name string, dane_city_code string, city_name string, probability string")
    got = {r["dane_city_code"]: r["probability"] for r in GEO.consolidate_city_weights(w).collect()}
    assert got == {"05001": pytest.approx(0.25), "76001": pytest.approx(0.25), "08001": pytest.approx(0.5)}


def test_dim_geo(spark):
    m = spark.createDataFrame(
        [("5", "5001", " Antioquia ", "Medellin", -75.5, 6.2), ("98", "98001", "X", "Y", None, None),
         ("11", "11001", "Bogota", " ", 1.0, 1.0), ("", "", "Z", "W", 0.0, 0.0)],
        "codigo_departamento string, codigo_municipio string, nombre_departamento string, nombre_municipio string, "
        "longitud double, latitud double",
    )
    got = [tuple(r) for r in GEO.build_dim_geo(m).orderBy("dane_city_code").collect()]
    assert got == [
        ("Sin_Region", "Z", "W", "00", "00000", 0.0, 0.0),
        ("Andina", "Antioquia", "Medellin", "05", "05001", 6.2, -75.5),
        ("Sin_Region", "X", "Y", "98", "98001", None, None),
    ]
