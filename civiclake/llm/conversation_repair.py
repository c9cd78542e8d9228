"""Conversations with lost, repeated, cut or misattributed turns, repaired by the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user's and an assistant's turn, or
nothing. A turn is blank (no text), a duplicate (role and text seen earlier in the conversation), truncated
(it ends without a full stop, exclamation or question mark) or free of faults. Keeping a turn is free,
giving it the role user or assistant costs 2, deleting it 3, inserting an empty turn 2, and a truncated turn
that stays 1 more. Blank turns and duplicates must go. Of equally cheap repairs the one whose edits' initials
(Delete, Insert, Keep, Rerole) come first in the alphabet is taken.

The cheapest repair depends on each turn's role and fault alone. Written as one letter a turn, all
conversations' signatures form an automaton that shares their ends: a node stands for one way to go on
until the end. The cost from there, and the edit to begin with, is found once for each node and state of the
grammar, whichever conversations lead there. Signatures are sorted from their ends, so those that share a
node follow each other and a task holds one path of nodes.

Turns are taken by number, nulls first, then by role and text. A long conversation is spread over many tasks
by range of turns; only its signature, one letter a turn, comes together. A null role or text is empty: such a
turn's role is none of the three, or it is blank.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civiclake.llm.tables import written

BLANKS = " \t\n\x0b\x0c\r"
FAULTS = ("sound", "truncated", "duplicate", "blank")
#: A turn's letter by role (system, user, assistant, any other) and fault, as the role is with the same fault in FAULTS.
LETTERS = {"s": "sSdb", "u": "uUfh", "a": "aAgj", "x": "xXkl"}
ALL = "".join(LETTERS.values())
#: The letters as roles alone, and as all that edits depend on: turns that must go are alike.
ROLES_ALONE = "".join(role * 4 for role in LETTERS)
MUST_GO = "".join(letters[:2] + "dd" for letters in LETTERS.values())

#: States of the grammar: at the start, after a system turn, after a user's, after an assistant's. For each, the role
#: that a turn is given or inserted with and the state that leads to, and the turns that may stay and where they lead.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
STAYS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: What an edit is written as: its initial, or for a role given or inserted a letter that names the role too.
GIVEN = {"user": "U", "assistant": "A"}
INSERTED = {"user": "u", "assistant": "a"}
NEVER = 1 << 60
#: For each state: cost until the end, the first edit's initial, how it is written, the next state, whether it uses up a turn.
Node = list[tuple[int, str, str, int, bool]]


def _with_insertions(node: Node) -> Node:
    """Inserting turns may be cheaper than what a node has so far; two insertions lead from any state to any other."""
    for _ in range(3):
        node = [min(own, (2 + node[FOLLOWS[state][1]][0], "I", INSERTED[FOLLOWS[state][0]], FOLLOWS[state][1], False))
                for state, own in enumerate(node)]
    return node


END = _with_insertions([(0 if state in (START, ASSISTANT) else NEVER, "", "", state, True) for state in range(4)])


def node_before(letter: str, after: Node) -> Node:
    """The node whose next turn has this letter and then leads to `after`."""
    node = []
    for state in range(4):
        options = [(3 + after[state][0], "D", "D", state, True)]
        if letter != "d":
            cut = int(letter.isupper())
            role, then = FOLLOWS[state]
            options.append((2 + cut + after[then][0], "R", GIVEN[role], then, True))
            if letter.lower() in STAYS[state]:
                then = STAYS[state][letter.lower()]
                options.append((cut + after[then][0], "K", "K", then, True))
        node.append(min(options))
    return _with_insertions(node)


def edits(path: list[Node]) -> list[str]:
    """Each turn's edits from the start, `path` holding the node after each number of turns from the end.

    Turns inserted before a turn go with it, those after the last turn with that one.
    """
    out, state, left, inserted = [], START, len(path) - 1, ""
    while True:
        _, initial, edit, state, uses = path[left][state]
        if not initial:
            return [*out[:-1], out[-1] + inserted]
        if uses:
            out.append(inserted + edit)
            left, inserted = left - 1, ""
        else:
            inserted += edit


def number_turns(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) with `at`, which counts up through all conversations in order, and their letter."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role"]
    ranged = rows.repartitionByRange(*order, F.substring("text", 1, 64)).sortWithinPartitions(*order, "text")
    placed = written(ranged.withColumn("at", F.monotonically_increasing_id()), "turns")

    firsts = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(end == "", 3).when(F.col("is_first").isNull(), 2).when(~end.isin(*".!?"), 1).otherwise(0)
    initial = F.substring("role", 1, 1)
    letters = F.lit("xXkl")
    for role in "sua":
        letters = F.when(initial == role, LETTERS[role]).otherwise(letters)
    return placed.join(firsts, "at", "left").withColumn("letter", F.substring(letters, fault + 1, F.lit(1)))


def signatures(numbered: DataFrame) -> DataFrame:
    """(conv_id, signature, pieces): each conversation's letters, and the first `at` and number of turns of each range it lies in."""
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "letter"))), lambda x: x["letter"]), "")
    part = F.shiftright("at", 33)  # the range that a turn was sorted in
    pieces = numbered.groupBy("conv_id", part).agg(F.min("at").alias("first"), letters.alias("letters"))
    grouped = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "letters"))).alias("pieces"))
    return grouped.select("conv_id", F.array_join("pieces.letters", "").alias("signature"),
                          F.transform("pieces", lambda p: F.struct(p["first"], F.length(p["letters"]).alias("n"))).alias("pieces"))


def find_edits(signed: DataFrame) -> DataFrame:
    """(conv_id, first, cost, edits): the cheapest repair, a row for each piece of a conversation, the cost on its first.

    `edits` has those of each turn, apart by spaces.
    """
    backwards = F.reverse(F.translate("signature", ALL, MUST_GO))
    schema = StructType([signed.schema["conv_id"], *StructType.fromDDL("first long, cost long, edits string")])
    kind = to_arrow_schema(schema)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, before, found = [END], "", [""]
        for batch in batches:
            rows = []
            for conv_id, signature, pieces in zip(*(c.to_pylist() for c in batch.columns)):
                if signature != before:
                    del path[1 + len(commonprefix([signature, before])) :]
                    for letter in signature[len(path) - 1 :]:
                        path.append(node_before(letter, path[-1]))
                    before, found = signature, edits(path)
                cost, at = path[-1][START][0], 0
                for piece in pieces:
                    rows.append((conv_id, piece["first"], cost, " ".join(found[at : at + piece["n"]])))
                    cost, at = 0, at + piece["n"]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], kind)

    ordered = signed.select("conv_id", backwards.alias("backwards"), "pieces").repartitionByRange(
        F.substring("backwards", 1, 64), "conv_id").sortWithinPartitions("backwards")
    return ordered.mapInArrow(solve, schema)


def repaired_turns(numbered: DataFrame, found: DataFrame) -> DataFrame:
    """(conv_id, at, place, role, text): the turns after their edits, in order of `at` and `place`."""
    each = found.select("conv_id", "first", F.posexplode(F.split("edits", " ")).alias("i", "edit"))
    rows = each.select((F.col("first") + F.col("i")).alias("at"), "edit").join(numbered.select("at", "conv_id", "role", "text"), "at")
    one = rows.select("conv_id", "at", "role", "text", F.posexplode(F.split("edit", "(?<=.)(?=.)")).alias("place", "edit"))
    edit, role = F.col("edit"), F.col("role")
    for name in ("user", "assistant"):
        role = F.when(edit.isin(GIVEN[name], INSERTED[name]), name).otherwise(role)
    return one.where(edit != "D").select("conv_id", "at", "place", role.alias("role"), F.when(edit.isin(*INSERTED.values()), "").otherwise(F.col("text")).alias("text"))


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's turns, written role:text and joined by line breaks.

    A digest is made in order, so a conversation's turns pass through one task, though one at a time.
    """
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL("sha256 string")])
    kind = to_arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv_id != current:
                    if state is not None:
                        rows.append({"conv_id": current, "sha256": state.hexdigest()})
                    current, state = conv_id, sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_pylist(rows, kind)
        if state is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, "sha256": state.hexdigest()}], kind)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at", "place")
    return ordered.select("conv_id", "role", "text").mapInArrow(digest, schema)


def side_by_side(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Tables with at most one row for each conv_id, a null one included, joined to the first of them."""
    for other in others:
        other = other.withColumnRenamed("conv_id", "_id")
        first = first.join(other, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    return first


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a row for each conversation on what was wrong with it.

    The latter has conv_id, gaps (numbers missing between its first and last turn), the turns that are blank,
    duplicate and truncated, illegal (neighbours whose roles can't follow each other), and the repair's cost
    and audit, the initials of its edits.
    """
    numbered = written(number_turns(turns), "numbered-turns")
    signed = written(signatures(numbered), "signatures")
    found = written(find_edits(signed), "edits")

    roles = F.translate("signature", ALL, ROLES_ALONE)
    count = lambda fault: F.length(F.regexp_replace("signature", f"[^{''.join(x[FAULTS.index(fault)] for x in LETTERS.values())}]", "")).cast("long")
    faults = signed.select("conv_id", *[count(f).alias(f) for f in ("blank", "duplicate", "truncated")],
                           (F.length(roles) - 1 - F.regexp_count(roles, F.lit("(?=su|ua|au)"))).cast("long").alias("illegal"))
    gaps = numbered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    ordered = F.array_sort(F.collect_list(F.struct("first", "edits")))["edits"]
    audits = found.groupBy("conv_id").agg(F.sum("cost").alias("cost"), F.translate(F.array_join(ordered, ""), "UAua ", "RRII").alias("audit"))
    return repaired_turns(numbered, found), side_by_side(gaps, faults, audits)
