"""Conversation repair against a search through all edits, on made-up conversations."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from heapq import heappop, heappush

from civiclake.llm import conversation_repair


def cheapest(turns):
    """(cost, edits' initials, repaired turns) by trying repairs in the order of cost and initials."""
    queue, done = [(0, "", 0, "", [])], set()
    while queue:
        cost, audit, at, roles, out = heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, out
        state = (at, roles[-1:])
        if state in done:
            continue
        done.add(state)
        name = "assistant" if roles.endswith("u") else "user"
        heappush(queue, (cost + 2, audit + "I", at, roles + name[0], [*out, f"{name}:"]))
        if at < len(turns):
            role, text, fault = turns[at]
            heappush(queue, (cost + 3, audit + "D", at + 1, roles, out))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                heappush(queue, (cost + 2 + cut, audit + "R", at + 1, roles + name[0], [*out, f"{name}:{text}"]))
                if role[:1] == name[0] or role[:1] == "s" and not roles:
                    heappush(queue, (cost + cut, audit + "K", at + 1, roles + role[0], [*out, f"{role}:{text}"]))


def expected(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        judged, seen, faults = [], set(), Counter()
        for _, role, text in turns:
            end = text.rstrip(" \t\n\v\f\r")[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "sound" if end in ".!?" else "truncated"
            seen.add((role, text))
            faults[fault] += 1
            judged.append((role, text, fault))
        numbers = {t for t, *_ in turns if t is not None}
        illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, *_), (b, *_) in zip(judged, judged[1:]))
        cost, audit, repaired = cheapest(judged)
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        yield (conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit,
               sha256("\n".join(repaired).encode()).hexdigest() if repaired else None)


def test_repairs_equal_a_search(spark):
    r = random.Random(5)
    role = lambda: r.choices(["user", "assistant", "system", "tool", None, ""], [8, 8, 3, 1, 1, 1])[0]
    text = lambda: r.choices(["Yes.", "no", "Why? ", " \n", None, "é!", f"n{r.random()}."], [2, 2, 2, 1, 1, 1, 6])[0]
    rows = [(c, r.choice([t, t, t, None, t + 1]), role(), text()) for c in range(150) for t in range(r.randint(1, 9))]
    rows += [(1000, t, ["user", "assistant"][t % 2], f"{t}.") for t in range(3000)] + rows[:40]  # a long one, and repeated rows
    rows += [(None, 1, "user", "Hi.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS at", "2 AS letter").repartition(3)
    repaired, report = conversation_repair.repair(turns)
    found = conversation_repair.side_by_side(report, conversation_repair.digests(repaired))
    assert Counter(map(tuple, found.collect())) == Counter(expected(rows))
    long = repaired.where("conv_id = 1000")
    assert long.count() == 3000 and repaired.select("at").distinct().count() > 3000


def test_empty_table(spark):
    repaired, report = conversation_repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repaired.count() == report.count() == conversation_repair.digests(repaired).count() == 0
