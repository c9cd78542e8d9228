"""The corpus operators against plain readings of their rules, on small made-up rows with odd cases."""

import hashlib
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from civiclake.llm import byte_grams, licenses, mixing, packing, personal_data, quality_classifier, quality_rules, simhash, syncmers, toxicity
from civiclake.llm.components import connected_components
from civiclake.llm.language_model import CLASSES, ORDER, train

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string"  # `size` clashes with a working column


def sentence(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choices(["ta", "ro", "min", "el", "su", "ka", "dor"], k=r.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up prose with near copies, repeated rows, nulls, an empty text and a long one."""
    r = random.Random(5)
    texts = [sentence(r, r.randint(60, 300)) for _ in range(60)]
    texts += [texts[0] + " end", texts[1], texts[2].replace("ta", "TA"), None, "", " \n\t", "one", sentence(r, 9000), "tok " * 80]
    out = [(i, t, ["en", "de", None][i % 3], ["b", "a", None, "c"][i % 4], "x") for i, t in enumerate(texts)]
    return [*out, out[5], (None, texts[7], "en", "a", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash_equals_brute_force(docs, rows):
    def expected(text):
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(r[0], expected(r[1])) for r in rows]
    group = list(range(len(prints)))
    for _ in prints:
        for i, (_, a) in enumerate(prints):
            for j, (_, b) in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    first = {g: min((prints[i][0] for i in range(len(prints)) if group[i] == g and prints[i][0] is not None), default=None) for g in group}
    want = Counter((i, p, first[g]) for (i, p), g in zip(prints, group))
    got = Counter((r[0], r[1] % 2**64, r[2]) for r in simhash.near_duplicates(docs).collect())
    assert got == want


def test_crowded_grid_points_lose_no_link(spark, monkeypatch):
    """Fingerprints a few bits apart in a long chain stay one group when blocks hold only a few of them."""
    monkeypatch.setattr(simhash, "BLOCK", 8)
    values, x = [], 0
    for i in range(60):
        x ^= 0b111 << (i % 60)
        values.append(x - (1 << 64) if x >> 63 else x)
    values = sorted(set(values))
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "value long"))
    assert connected_components(links).select("component").distinct().count() == 1
    assert connected_components(links).count() == len(values)


def test_near_copies_leave_one(docs, rows):
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == SCHEMA.replace(",", "").split()[::2]
    ids = [r[0] for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and {0, 1, 2, 5} <= set(ids) and not {60, 61, 62} & set(ids)


def test_language_model_is_a_distribution(docs):
    model = train(docs)
    chance = np.exp(model.score(np.arange(CLASSES**ORDER))).reshape(-1, CLASSES).sum(axis=1)
    assert np.allclose(chance, 1, atol=1e-4)
    assert model.entropy(b"") == 0 and model.entropy(b"zqx jjw @@") > model.entropy(b"taro minel suka")


def test_all_ngrams_are_counted_and_tell_scripts_apart(spark):
    """The table grows with new text, and words of no other text stand out where all letters fold alike."""
    r = random.Random(7)
    words = ["".join(chr(0x4E00 + 4 * r.randint(0, 900)) for _ in range(3)) for _ in range(60)]  # made-up words
    texts = ["".join(r.choices(words, k=100)) for _ in range(40)]
    noise = "".join(chr(0x4E00 + 4 * r.randint(0, 900)) for _ in range(300))
    docs = spark.createDataFrame([(x,) for x in [*texts, noise, texts[0], None]], "text string")
    want = Counter(g for x in [*texts, noise, texts[0]] for b in [b"\n" * 5 + x.encode()] for g in (b[i : i + 6] for i in range(len(b) - 5)))
    assert {r["gram"].to_bytes(6): r["n"] for r in byte_grams.count_grams(docs).collect()} == want
    *usual, odd, _ = byte_grams.train(docs).entropies([x.encode() for x in [*texts, noise]] + [b""])
    assert odd > 1.5 * max(usual)


def test_base_counts_by_hand():
    def windows(words):
        seen = Counter(zip(words, words[1:], words[2:]))
        return len({i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)})

    r = random.Random(1)
    for _ in range(300):
        text = "".join(r.choices(["a ", "b ", "é ", "\n", "# ", "a b a\n", " "], k=r.randint(0, 40)))
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), windows(words))
        assert quality_rules.text_statistics(text.encode()) == want


def test_quality_rules_keep_prose_and_drop_noise(spark, docs, rows, empty):
    r = random.Random(2)
    noise = spark.createDataFrame([(1000 + i, "".join(chr(r.randint(35, 95)) + r.choice(["", " "]) for _ in range(900)), "en", "a", "x")
                                   for i in range(3)], SCHEMA)
    kept = {x[0] for x in quality_rules.keep_good_documents(docs.unionByName(noise)).select("doc_id").collect()}
    assert set(range(60)) <= kept and not kept & {63, 64, 65, 66, 68, 1000, 1001, 1002}
    assert quality_rules.keep_good_documents(empty).count() == 0
    assert quality_rules.score_documents(docs).count() == len(rows)


def test_mix_meets_targets(docs, rows, empty):
    mixed = mixing.mix_sizes(docs).collect()
    key = lambda r: (r["doc_id"] or -1, r["size"], r["taken"])
    assert sorted(mixed, key=key) == sorted(mixing.mix_sizes(docs).collect(), key=key)
    assert len(mixed) == len(rows) and all(0 <= r["taken"] <= 3 * r["size"] for r in mixed)
    sources = {(r["source_size"], r["target"]) for r in mixed}
    assert len(sources) == 4 and sum(t for _, t in sources) == pytest.approx(sum(r["size"] for r in mixed))
    for size, target in sources:
        taken = sum(r["taken"] for r in mixed if r["source_size"] == size)
        assert abs(taken - target) <= 5
    assert mixing.mix_sizes(empty).count() == 0 and mixing.mix(empty).count() == 0


def test_mixed_texts_have_the_words_taken(docs):
    want = {r[0]: r[1] for r in mixing.mix_sizes(docs).where("doc_id is not null").groupBy("doc_id").agg(F.sum("taken")).collect() if r[1]}
    got: Counter = Counter()
    for doc_id, text in mixing.mix(docs).select("doc_id", "text").where("doc_id is not null").collect():
        got[doc_id] += len(WORD.findall(text or ""))
    assert {k: v for k, v in got.items() if v} == want


def test_targets_share_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.targets(sizes).collect()}
    assert got["a"] == 30 and got[None] == 0 and got["b"] == pytest.approx(1980 * 2 / 3) and got["c"] == pytest.approx(1980 / 3)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_packing_round_trip(docs, rows, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = packing.pack(docs, file).collect()
    want: Counter = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.update((doc_id, at, len(ids[at : at + 4096]), crc32(ids[at : at + 4096].tobytes()), len(ids)) for at in range(0, len(ids), 4096))
    assert Counter(tuple(p)[:5] for p in pieces) == want
    filled: dict = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= 4096
    assert packing.pack(empty, file).count() == 0


def test_packed_sequences_hold_the_ids_of_their_texts(docs, rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = packing.pack(docs.where("doc_id not in (5, 7)"), file).orderBy("sequence_id", "offset").collect()
    sequences: dict = {}
    for p in pieces:
        sequences[p["sequence_id"]] = sequences.get(p["sequence_id"], b"") + bytes(p["ids"])
    texts: dict = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        at = 4 * p["offset"]
        texts[p["doc_id"]] = texts.get(p["doc_id"], b"") + sequences[p["sequence_id"]][at : at + 4 * p["length"]]
    want = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for i, text, *_ in rows if i not in (None, 5, 7)}
    assert {i: np.frombuffer(ids, "<u4").tolist() for i, ids in texts.items()} == want


def test_personal_data_spans(spark, empty):
    # Made-up personal data and credentials for the test.
    texts = ["mail a.b+c@mail.example.com now", "x@y no, 1.2.3.4 and 300.1.1.1", "card 4111 1111 1111 1111 é +1 (555) 010-9999.", None, "",
             "key token = \"9f86d081884c7d659a2feaa0c55ad015\" end", "a@b.c_d@e.f", "5" * 3000 + " " + "a" * 3000]
    found = personal_data.find_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = dict(found.select("doc_id", personal_data.written_out("spans")).collect())
    assert got == {0: "email:5:27", 1: "ip:8:15", 2: "card:5:24,phone:27:44", 3: "", 4: "", 5: "secret:13:45", 6: "email:0:5,email:5:11", 7: ""}
    masked = dict(personal_data.mask(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert masked[0] == "mail <EMAIL> now" and masked[2] == "card <CARD> é <PHONE>." and masked[3] is None and masked[7] == texts[7]
    assert personal_data.mask(empty).count() == 0


def test_credentials_around_a_card_number_are_masked_whole(spark):
    # Made-up tokens whose digits pass the check of card numbers, and a made-up card number.
    texts = ['token = "ab4111111111111111cd7e8f9a0b1c2d3e4f" end', 'token = "4111111111111111cd7e8f9a0b1c2d3e4fab" end', 'token = "4111111111111111" end']
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(personal_data.find_spans(docs).select("doc_id", personal_data.written_out("spans")).collect())
    assert got == {0: "secret:9:45,card:11:27", 1: "card:9:25,secret:9:45", 2: "card:9:25"}
    masked = dict(personal_data.mask(docs).collect())
    assert masked == {0: 'token = "<SECRET>" end', 1: 'token = "<CARD>" end', 2: 'token = "<CARD>" end'}


def test_fingerprints_follow_the_next_document(docs, rows, empty):
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    want: Counter = Counter()
    for a, b in zip(order, order[1:] + order[:1]):
        text, cut = a[1] or "", len(a[1] or "") // 4
        want[a[0], len(text), hashlib.sha256((text[: len(text) - cut] + (b[1] or "")[:cut]).encode()).hexdigest()] += 1
    found = syncmers.compare_neighbours(docs).collect()
    assert Counter(tuple(r)[:3] for r in found) == want
    assert np.mean([r["near_edited"] for r in found if r["n_chars"] > 500]) > 0.6 > 0.1 > np.mean([r["near_next"] for r in found])
    assert syncmers.compare_neighbours(docs).select(F.spark_partition_id()).distinct().count() > 1
    assert syncmers.compare_neighbours(empty).count() == 0


def test_syncmers_do_not_depend_on_context():
    r = random.Random(3)
    text = sentence(r, 200).encode()
    own = set(syncmers.anchors(text)[0].tolist())
    assert own <= set(syncmers.anchors(b"something before " + text + b" and after")[0].tolist())


def test_long_texts_with_a_common_passage_are_alike():
    r = random.Random(8)
    passage = sentence(r, 150)
    a, b = (syncmers.fingerprint(f"{sentence(r, 9000)} {passage} {sentence(r, 9000)}".encode()) for _ in range(2))
    own = set(syncmers.anchors(passage.encode())[0].tolist())
    assert own <= set(a[:, 0].tolist()) & set(b[:, 0].tolist()) and syncmers.likeness(a, b) > 0


def test_toxicity_learns_from_documents(spark, empty):
    # Made-up insults stand for toxic words.
    r = random.Random(4)
    make = lambda bad: " ".join(w if not bad or r.random() > 0.03 else r.choice(["vilewort", "vilegrub"]) for w in sentence(r, 150).split())
    rows = [(i, make(i % 4 == 0), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(bad)) for i, _, bad in rows] + [(1, None), (3, 0)], "doc_id long, toxic int")
    scored = toxicity.score_documents(docs, labels, F.col("doc_id") % 5 == 0).collect()
    texts = {i: t for i, t, _ in rows}
    right = [r["predicted"] == (r["doc_id"] % 4 == 0) for r in scored if r["held_out"] and r["doc_id"] < 400]
    assert np.mean(right) > 0.95 and len(scored) == 401 and all(0 <= r["score"] <= 1 for r in scored)
    assert all("vile" in texts[r["doc_id"]][a:b] for r in scored for a, b in r["spans"])
    assert toxicity.score_documents(empty, labels, F.lit(False)).count() == 0
    assert {r["score"] for r in toxicity.score_documents(docs, labels.limit(0), F.lit(False)).collect()} == {0.0}


def test_discriminant_separates_held_out_noise(spark, empty):
    r = random.Random(6)
    rows = [(i, sentence(r, 80) if i % 3 else " ".join(w.upper() + "###" for w in sentence(r, 80).split())) for i in range(300)]
    docs = spark.createDataFrame([*rows, (999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows] + [(5, None)], "doc_id long, quality int")
    scored = quality_classifier.score_documents(docs, labels, F.col("doc_id") % 4 == 0).collect()
    assert np.mean([r["predicted"] == int(r["doc_id"] % 3 > 0) for r in scored if r["held_out"] and r["doc_id"] < 999]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert quality_classifier.score_documents(empty, labels, F.lit(False)).count() == 0
    assert {r["score"] for r in quality_classifier.score_documents(docs, labels.limit(0), F.lit(False)).collect()} == {0.5}


def test_license_notices(spark):
    texts = ["é intro. Released under the MIT License.", "licensed under the apache license version 2.0 and more", None, "under the sea", "Licensed under CC BY-NC 4.0"]
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["license"], texts[r["doc_id"]][r["start"] : r["end"]]) for r in sorted(got)] == [
        (0, "MIT", "Released under the MIT License"), (1, "Apache-2.0", "licensed under the apache license version 2.0"),
        (4, "CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0")]


def test_licenses_are_told_apart(spark, empty):
    full = licenses.full_texts()
    changed = lambda text: "\n\nAdded by the maintainers of this made-up project, see there.\n\n".join(text.rsplit("\n\n", 3))
    want = {
        "Licensed under the BSD License.": [], "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0-only"],
        "Released under the GNU Lesser General Public License v2.1 or later": ["LGPL-2.1-or-later"],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"], "Licensed under CC BY 4.0.": ["CC-BY-4.0"], "licensed under the Foo License, version 2": [],
        full["GPL-2.0"] + "\n" + full["LGPL-2.1"]: ["GPL-2.0", "LGPL-2.1"], **{f"Start. {changed(t)} End.": [name] for name, t in full.items()},
    }
    docs = spark.createDataFrame(list(enumerate([*want, *want])), "doc_id long, text string").selectExpr("*", "1 AS license", "2 AS start")
    got = {i: [] for i in range(2 * len(want))}
    for r in sorted(licenses.find_licenses(docs).collect(), key=lambda r: r["start"]):
        got[r["doc_id"]].append(r["license"])
    assert list(got.values()) == [*want.values(), *want.values()]
    assert licenses.find_licenses(empty).count() == 0


def test_spans_of_exact_kinds_equal_plain_patterns(spark):
    """Random made-up texts of the characters that addresses and numbers consist of, some of them long."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0

    def expected(text):
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        kinds = {
            "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m[0].split("."))),
            "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
            "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
        }
        found = [(m.start(), i, m.end(), kind) for i, (kind, (pattern, valid)) in enumerate(kinds.items()) for m in re.finditer(pattern, text) if valid(m)]
        return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))

    r = random.Random(9)
    texts = ["".join(r.choices(chars, k=r.randint(1, 120))) for chars in ("0123456789 -", "012.5 ", "ab1@.- ", "+12 ().-3é", "01a@.+ -\n") for _ in range(150)]
    texts += ["4111111111111111 " * 3, "".join(r.choices("0123456789 .,-", k=200_000)), "a@b.co, " * 3000]
    marked = personal_data.with_base_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = dict(marked.select("doc_id", personal_data.written_out("base")).collect())
    assert got == dict(enumerate(map(expected, texts)))


def test_ngram_chances_equal_a_plain_model(docs, rows):
    """Each text is judged by the counts of all others, and the chances of what may follow a context sum to 1."""
    model = byte_grams.train(docs)
    grams = lambda text: Counter(int.from_bytes(b[i : i + 6]) for b in [b"\n" * 5 + text.encode()] for i in range(len(b) - 5))
    every = sum((grams(r[1] or "") for r in rows), Counter())
    text = rows[3][1]
    others = every - grams(text)
    after = {}
    for gram, n in others.items():
        after.setdefault(gram >> 8, {})[gram] = n

    def chance(gram):
        seen = after.get(gram >> 8, {})
        base = model._base_chance(np.array([gram]))[0]
        if not seen:
            return base
        taken = lambda n: model.discounts[min(n, 3)]
        n = seen.get(gram, 0)
        return (n - taken(n) + sum(map(taken, seen.values())) * base) / sum(seen.values())

    bits = -sum(n * np.log2(chance(g)) for g, n in grams(text).items()) / len(text.encode())
    assert model.entropies([text.encode()])[0] == pytest.approx(bits, rel=1e-6)
    context = next(g >> 8 for g in grams(text) if len(after.get(g >> 8, {})) > 2)
    assert sum(chance(context << 8 | b) for b in range(256)) == pytest.approx(1, abs=1e-4)
