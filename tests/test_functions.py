import datetime as dt

from pyspark.sql import functions as F

from civiclake.functions import add_business_days, clean_city_code, clean_text, ratio_half_away, ratio_half_even
from civiclake.functions.time import parse_iso_instant
from civiclake.functions.words import normalise_word


def test_business_days(spark):
    cases = [
        ("2026-01-02 10:00:00", 1, "2026-01-05 10:00:00"),  # Friday + 1 = Monday
        ("2026-01-03 08:30:00", 5, "2026-01-09 08:30:00"),  # Saturday + 5 = Friday
        ("2026-01-03 08:30:00", 0, "2026-01-03 08:30:00"),  # n = 0 keeps the time
        ("2026-01-05 00:00:00", 15, "2026-01-26 00:00:00"),
        ("2026-01-04 12:00:00", 1, "2026-01-05 12:00:00"),  # Sunday + 1 = Monday
    ]
    df = spark.createDataFrame([(dt.datetime.fromisoformat(a), n) for a, n, _ in cases], "t timestamp, n int")
    got = [r[0] for r in df.select(add_business_days(F.col("t"), F.col("n"))).collect()]
    assert got == [dt.datetime.fromisoformat(e) for _, _, e in cases]


def test_business_days_brute_force(spark):
    import numpy as np

    start = dt.datetime(2025, 12, 1, 9, 15)
    rows = [(start + dt.timedelta(days=d), n) for d in range(14) for n in range(0, 25, 3)]
    df = spark.createDataFrame(rows, "t timestamp, n int")
    got = [r[0] for r in df.select(add_business_days(F.col("t"), F.col("n"))).collect()]
    for (t, n), g in zip(rows, got):
        if n == 0:
            assert g == t
            continue
        day = np.busday_offset(np.datetime64(t.date()), 0, roll="backward") if np.is_busday(np.datetime64(t.date())) else None
        d = np.datetime64(t.date())
        expected = d
        for _ in range(n):
            expected = np.busday_offset(expected + np.timedelta64(1, "D"), 0, roll="forward")
        assert g.date() == expected.astype(dt.date), (t, n, g, day)


def test_city_code_and_clean(spark):
    df = spark.createDataFrame([(None,), (" 5001 ",), ("1100123",), ("AB",), ("\t",)], "c string")
    assert [r[0] for r in df.select(clean_city_code("c")).collect()] == ["00000", "05001", "11001", "AB", "00000"]
    df2 = spark.createDataFrame([(" a ",), ("",), (None,), ("\tX",)], "c string")
    assert [r[0] for r in df2.select(clean_text("c")).collect()] == ["a", "unknown", "unknown", "X"]


def test_rounding(spark):
    df = spark.createDataFrame([(100, 32), (-150, 8), (2675, 1000), (2665, 1000), (1, 3)], "n long, d long")
    even = [r[0] for r in df.select(ratio_half_even("n", "d", 2)).collect()]
    away = [r[0] for r in df.select(ratio_half_away("n", "d", 2)).collect()]
    assert even == [3.12, -18.75, 2.68, 2.66, 0.33]
    assert away == [3.13, -18.75, 2.68, 2.67, 0.33]


def test_keyword_normalisation():
    assert normalise_word("Información") == "informacion"
    assert normalise_word("certificación") == "certificacion"


def test_instants_with_a_zone_are_read_without_rewriting_their_text(spark):
    assert "regexp_replace" not in str(parse_iso_instant("s"))
    rows = spark.createDataFrame([("2025-09-01T03:12:34Z",), ("2025-08-31T22:12:34-05:00",), ("2025-09-01 03:12:34Z",), ("2025-09-01T03:12:34",)], "s string")
    assert [r[0] for r in rows.select(F.unix_seconds(parse_iso_instant("s"))).collect()] == [1756696354, 1756696354, None, None]
