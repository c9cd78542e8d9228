"""Personal data and secrets in texts, found with DataFrame functions alone.

Four kinds have exact patterns (e-mail, IP address, payment card, phone number); a match that fails its
kind's check is dropped. Credentials have no single pattern, so every run of letters and digits that
could be one is put to simple labelers: known shapes (regex), names of credentials before it (gazetteer)
and how it is assigned or quoted (context). Their votes are counted by pattern over the whole corpus;
expectation-maximisation on those few counts estimates how reliable each labeler is, and a logistic span
classifier trained on the resulting probabilities decides.

Positions are code points, ends exclusive. A null or empty text has no spans. Repeated rows are judged
alike. An empty table trains nothing and gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
#: Characters of private use that mark matches while they are located; a text's own are read as OTHER.
OPEN, CLOSE, OTHER = "\ue000", "\ue001", "\ue002"
SPAN = "array<struct<start:int,kind:int,end:int>>"
#: Matches of a text that are gathered together.
BLOCK = 512
# The look-behinds only skip starts inside a run that failed as a whole, and `++` never gives back what
# cannot help, so no text takes more than a few passes.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
#: A run that could be a credential, with the name, sign and quote before it.
CANDIDATE = r"(?:[A-Za-z_]{3,20} ?[=:] ?)?[\"']?(?<![A-Za-z0-9_+/.@-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+(?![.@])[\"']?"
CREDENTIAL = r"[A-Za-z0-9_+/-]{12,}"
#: Each labeler sees the matched candidate.
LABELERS = {
    "shape": r"(?:AKIA[0-9A-Z]{16}|gh[a-z]_[A-Za-z0-9]{30,}|sk[-_][A-Za-z0-9_-]{16,}|(?<![A-Za-z0-9])[0-9a-f]{16,})[\"']?$",
    "name": r"(?i)(?:password|passwd|pwd|secret|token|api_?key|access_?key|credential)",
    "assigned": r"[=:]",
    "mixed": r"[0-9][A-Za-z]+[0-9]+[A-Za-z]+[0-9]",
}
#: How often a labeler is taken to be right before any votes are seen, and the share of true credentials.
PRIOR_HIT, PRIOR_FALSE, PRIOR_SHARE = 0.7, 0.1, 0.5


def _matches(text: Column, pattern: str, possible: Column, counts: Callable[[Column], Column]) -> Column:
    """Array of (start, found) for the leftmost matches of a pattern that do not overlap and count.

    Matches are gathered in blocks and the blocks joined, as each append copies its array.
    """
    plain = F.translate(text, OPEN + CLOSE, OTHER + OTHER)
    pieces = F.split(F.regexp_replace(plain, pattern, f"{OPEN}$0{CLOSE}"), OPEN)
    empty = F.array().cast("array<struct<start:int,found:string>>")

    def step(state: Column, piece: Column) -> Column:
        found = F.substring_index(piece, CLOSE, 1)
        kept = F.array_append(state["found"], F.struct(state["at"].alias("start"), found.alias("found")))
        return F.struct((state["at"] + F.length(piece) - 1).cast("int").alias("at"),
                        F.when(counts(found), kept).otherwise(state["found"]).alias("found"))

    def join(state: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda m: F.struct((m["start"] + state["at"]).cast("int").alias("start"), m["found"].alias("found")))
        return F.struct((state["at"] + block["at"]).cast("int").alias("at"),
                        F.when(F.size(moved) > 0, F.array_append(state["blocks"], moved)).otherwise(state["blocks"]).alias("blocks"))

    starts = F.when(F.size(pieces) > 1, F.sequence(F.lit(2), F.size(pieces), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
    blocks = F.transform(starts, lambda i: F.aggregate(F.slice(pieces, i, F.lit(BLOCK)), F.struct(F.lit(0).alias("at"), empty.alias("found")), step))
    first = F.struct(F.length(pieces[0]).cast("int").alias("at"), F.array().cast("array<array<struct<start:int,found:string>>>").alias("blocks"))
    return F.when(possible, F.aggregate(blocks, first, join, lambda s: F.flatten(s["blocks"]))).otherwise(empty)


def _is_valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(OCTETS)
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def with_base_spans(docs: DataFrame) -> DataFrame:
    """Adds `base`, the spans of the four exact kinds by start, and `candidates` for credentials that none of them covers wholly."""
    text = F.coalesce("text", F.lit(""))
    has_digit = text.rlike("[0-9]")
    possible = {"email": F.contains(text, F.lit("@")), "ip": has_digit, "card": has_digit, "phone": F.contains(text, F.lit("+"))}
    for kind, pattern in PATTERNS.items():
        docs = docs.withColumn(f"_{kind}", _matches(text, pattern, possible[kind], partial(_is_valid, kind)))
    docs = docs.withColumn("_secret", _matches(text, CANDIDATE, has_digit, lambda found: F.lit(True)))

    def spans(kind: str) -> Column:
        return F.transform(f"_{kind}", lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
            (m["start"] + F.length(m["found"])).cast("int").alias("end"))).cast(SPAN)

    docs = docs.withColumn("base", F.array_sort(F.concat(*[spans(k) for k in PATTERNS])))
    votes = lambda m: sum((m["found"].rlike(p).cast("int") * 2**i for i, p in enumerate(LABELERS.values())), F.lit(0))
    candidates = F.transform("_secret", lambda m: F.struct(
        (m["start"] + F.length(m["found"]) - F.length(F.regexp_extract(m["found"], CREDENTIAL + "[\"']?$", 0))).cast("int").alias("start"),
        F.length(F.regexp_extract(m["found"], f"({CREDENTIAL})[\"']?$", 1)).alias("length"), votes(m).alias("votes")))
    free = F.filter("candidates", lambda c: ~F.exists(
        "base", lambda b: (b["start"] <= c["start"]) & (c["start"] + c["length"] <= b["end"])))
    return docs.withColumn("candidates", candidates).withColumn("candidates", free).drop(*[f"_{k}" for k in KINDS])


def estimate(counts: dict[int, int], rounds: int = 50) -> dict[int, float]:
    """Probability that a candidate with each pattern of votes is a credential, by expectation-maximisation."""
    n = len(LABELERS)
    share, hit, false = PRIOR_SHARE, [PRIOR_HIT] * n, [PRIOR_FALSE] * n
    chance: dict[int, float] = {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = share, 1 - share
            for i in range(n):
                voted = votes >> i & 1
                yes *= hit[i] if voted else 1 - hit[i]
                no *= false[i] if voted else 1 - false[i]
            chance[votes] = yes / (yes + no)
        true = sum(c * chance[v] for v, c in counts.items())
        total = sum(counts.values())
        share = (true + 1) / (total + 2)
        for i in range(n):  # the priors count as ten candidates of either kind
            voted = [(c, chance[v]) for v, c in counts.items() if v >> i & 1]
            hit[i] = (sum(c * p for c, p in voted) + 10 * PRIOR_HIT) / (true + 10)
            false[i] = (sum(c * (1 - p) for c, p in voted) + 10 * PRIOR_FALSE) / (total - true + 10)
    return chance


def train_span_classifier(counts: dict[int, int], steps: int = 500) -> list[float]:
    """Logistic weights (bias first) over the labelers' votes, fitted to the estimated probabilities."""
    weights = [0.0] * (len(LABELERS) + 1)
    chance, total = estimate(counts), sum(counts.values())
    for _ in range(steps if total else 0):
        slope = [0.01 * w for w in weights]
        for votes, count in counts.items():
            x = [1] + [votes >> i & 1 for i in range(len(LABELERS))]
            p = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x))))
            slope = [s + count / total * (p - chance[votes]) * v for s, v in zip(slope, x)]
        weights = [w - 2 * s for w, s in zip(weights, slope)]
    return weights


def find_spans(docs: DataFrame) -> DataFrame:
    """Adds `base` and `spans` (all kinds, by start) to `docs`."""
    return with_credentials(with_base_spans(docs))


def with_credentials(marked: DataFrame) -> DataFrame:
    """Trains on the candidates of all rows and adds `spans`: `base` and the credentials that the classifier accepts."""
    votes = marked.select(F.explode("candidates.votes").alias("votes")).groupBy("votes").count()
    counts = {v: c for v, c in votes.collect()}  # one row for each pattern of votes: 16 at most
    weights = train_span_classifier(counts) if counts else [-1.0] + [0.0] * len(LABELERS)
    accepted = [v for v in range(2 ** len(LABELERS)) if weights[0] + sum(w for i, w in enumerate(weights[1:]) if v >> i & 1) > 0]
    secrets = F.transform(F.filter("candidates", lambda c: c["votes"].isin(accepted)), lambda c: F.struct(
        c["start"].alias("start"), F.lit(KINDS.index("secret")).alias("kind"), (c["start"] + c["length"]).cast("int").alias("end")))
    return marked.withColumn("spans", F.array_sort(F.concat("base", secrets.cast(SPAN)))).drop("candidates")


def written_out(spans: Column | str) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def mask(docs: DataFrame) -> DataFrame:
    """`docs` with each span in `text` replaced by its kind in angle brackets; overlapping spans are one, of the first one's kind."""
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    text = F.col("text")

    def step(state: Column, span: Column) -> Column:
        """Spans that begin after all before them have ended, with the end of all that overlap them."""
        begins = F.array_append(state["apart"], F.struct(state["end"].alias("after"), span["start"].alias("start"), span["kind"].alias("kind")))
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"),
                        F.when(span["start"] >= state["end"], begins).otherwise(state["apart"]).alias("apart"))

    apart = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<after:int,start:int,kind:int>>").alias("apart"))
    replace = lambda s: F.concat(F.substring(text, s["after"] + 1, s["start"] - s["after"]), F.element_at(names, s["kind"] + 1))
    masked = F.aggregate("spans", apart, step, lambda s: F.concat(
        F.array_join(F.transform(s["apart"], replace), ""), F.substring(text, s["end"] + 1, F.length(text))))
    columns = docs.columns
    found = find_spans(docs.select(F.struct(*[docs[f"`{c}`"] for c in columns]).alias("row"), "text"))
    masked = F.when(F.size("spans") > 0, masked).otherwise(text)
    return found.select(F.col("row").withField("text", masked).alias("row")).select("row.*")
