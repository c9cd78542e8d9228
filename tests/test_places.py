"""Place names in texts and the municipality of tickets, on made-up rows."""

from civiclake.operators import places as P
from tests.helpers import tickets_df

GEO = "city_name string, department_name string, dane_city_code string"


def test_longest_name_wins(spark):
    dim = spark.createDataFrame([("San José", "A", "05001"), ("San José del Guaviare", "G", "95001"), ("SAN JOSE", "B", "08001"),
                                 ("Cali", "V", "76001"), (" - ", "X", "99999")], GEO)
    texts = {
        "a": "RE: Daño en san jose\nDEL GUAVIARE, y en Cali.", "b": "San José, Cali y san-josé", "c": None, "d": "calima san", "e": "cali cali san jose del",
    }
    rows = spark.createDataFrame(list(texts.items()), "event_id string, text string")
    got = {r["event_id"]: (r["places"], r["dane_city_codes"]) for r in P.find_places(rows, dim).collect()}
    assert got == {
        "a": (["san jose del guaviare", "cali"], ["76001", "95001"]), "b": (["san jose", "cali"], ["05001", "08001", "76001"]),
        "c": ([], []), "d": ([], []), "e": (["cali", "san jose"], ["05001", "08001", "76001"])}
    assert {r["places"] == [] for r in P.find_places(rows, dim.limit(0)).select("places").collect()} == {True}


def test_places_equal_a_plain_search(spark):
    import random

    r = random.Random(3)
    words = ["el", "la", "rio", "san", "paz", "oro"]
    names = sorted({" ".join(r.choices(words, k=r.randint(1, 4))) for _ in range(25)})
    texts = [" ".join(r.choices(words + ["x"], k=r.randint(0, 60))) for _ in range(60)]

    def search(text):
        left, found = text.split(), []
        while left:
            n = max((k for k in range(1, 5) if " ".join(left[:k]) in names and len(left) >= k), default=0)
            found += [" ".join(left[:n])] if n else []
            left = left[n or 1 :]
        return list(dict.fromkeys(found))

    dim = spark.createDataFrame([(n, "d", str(i)) for i, n in enumerate(names)], GEO)
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "event_id string, text string")
    assert {r["event_id"]: r["places"] for r in P.find_places(rows, dim).collect()} == {str(i): search(t) for i, t in enumerate(texts)}


def test_tickets_are_located_in_turn(spark):
    dim = spark.createDataFrame([("Bogotá", "Cundinamarca", "11001"), ("La Unión", "Nariño", "52399"), ("La Unión", "Valle", "76400"),
                                 ("Tunja", "Boyacá", "15001"), ("Nowhere", "N", "00000")], GEO)
    tickets = tickets_df(spark, [
        {"ticket_id": "code", "dane_city_code": " 11001", "city_name": "Tunja"},
        {"ticket_id": "both", "dane_city_code": "999", "city_name": "LA  UNION", "department_name": "narino "},
        {"ticket_id": "city", "city_name": "\tTunja", "department_name": "?"}, {"ticket_id": "unclear", "city_name": "La Unión"},
        {"ticket_id": "none", "dane_city_code": ""}])
    got = {r["ticket_id"]: (r["dane_city_code"], r["method"]) for r in P.locate_tickets(tickets, dim).collect()}
    assert got == {"code": ("11001", "code"), "both": ("52399", "city_department"), "city": ("15001", "city"), "unclear": (None, "none"), "none": (None, "none")}
