def test_quality_report_catches_planted_faults(spark):
    import datetime as dt
    import os
    import tempfile

    from civiclake.plans import quality
    from tests.helpers import line

    # A made-up input folder: one ticket closes before it is created, one has an unknown
    # type and a city missing from the dimension, and a third of the lines are broken.
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    created = {"source_channel": "email", "pqrs_type": "P", "dane_city_code": "11001",
               "closed_at": "2026-01-01T00:00:00Z"}
    lines = [
        line("e1", "t1", "TICKET_CREATED", "2026-01-05T10:00:00Z", created),
        line("e2", "t2", "TICKET_CREATED", "2026-01-05T10:00:00Z", {"pqrs_type": "X", "dane_city_code": "99999"}),
        "{not json",
    ]
    rows = [("f.jsonl", i + 1, dt.date(2026, 1, 5), text) for i, text in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, load_day date, line string").write.parquet(
        os.path.join(base, "event_lines.parquet"))
    spark.createDataFrame([("11", "11001", "Bogota", "Bogota", -74.0, 4.6)],
                          "codigo_departamento string, codigo_municipio string, nombre_departamento string, "
                          "nombre_municipio string, longitud double, latitud double").write.parquet(
        os.path.join(base, "municipalities.parquet"))
    report = {r["check_name"]: r for r in quality.quality_report(spark, base).collect()}
    assert report["reject_share"]["status"] == "FAIL"
    assert report["closed_before_created_share"]["status"] == "FAIL"
    assert report["known_type_share"]["status"] == "FAIL"
    assert report["geo_coverage"]["status"] == "FAIL" and report["geo_coverage"]["value"] == 0.5
    assert report["tickets_unique"]["status"] == "PASS"
    assert report["volume_reconciles"]["status"] == "PASS"


def test_drift_checks_catch_a_drop_and_a_shift(spark):
    """Ten weeks of steady intake; in the last one most tickets are missing, or all are of one type."""
    import datetime as dt

    from civiclake.operators.drift import intake_drift

    def last_week(p: int, q: int):
        start, rows = dt.date(2025, 9, 1), []
        for i in range(70):
            counts = (p, q) if i >= 63 else (60 + i % 3, 40)
            rows += [(start + dt.timedelta(i), t, "email", n) for t, n in zip("PQ", counts)]
        days = intake_drift(spark.createDataFrame(rows, "day date, pqrs_type string, channel string, tickets_count long")).collect()
        return [(r["volume_alert"], r["mix_alert"]) for r in sorted(days)]

    assert not any(a or b for a, b in last_week(60, 40))
    assert [a for a, _ in last_week(6, 4)[-7:]] == [True] * 7
    shifted = last_week(100, 0)
    assert shifted[-1] == (False, True) and not any(b for _, b in shifted[:63])
