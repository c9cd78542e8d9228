"""Chat transcripts without clean roles, turned into canonical messages.

A hidden Markov model runs over the lines of a transcript. Its states are the roles; what it sees of a line
is the kind of speaker marker it begins with, its length, and whether it asks something. All probabilities
are counted from transcripts whose roles are known. Viterbi finds the likeliest roles, successive lines
of one role without a new marker form one message, and messages are rendered in one fixed format.

A name before a colon is a marker, and left out of the message, only if it is a common name of a role or if
speakers of that name take turns in the transcript. Any other such word, as in "Result: 5" or a link, is text.
Messages keep their blank lines and indentation inside.

A null or blank transcript has no messages. With nothing to learn from, markers alone decide. Transcripts
are independent of each other, so repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: What transcripts commonly call each role.
NAMES = {
    "system": {"system", "instructions", "context", "setup"},
    "user": {"user", "human", "q", "question", "customer", "client", "me", "prompt"},
    "assistant": {"assistant", "ai", "a", "answer", "bot", "agent", "model", "response"},
}
KINDS = ("none", *ROLES, "first other name", "second other name", "further other name")
LENGTHS = (40, 120, 400)
#: Size of each table of what is seen of a line: marker, length, question.
TABLES = (len(KINDS), len(LENGTHS) + 1, 2)
MESSAGES = "array<struct<role:string,text:string>>"
#: One to three words, perhaps in brackets or after a heading's or list's mark, a colon, and what follows.
MARKER = re.compile(r" {0,3}[#>*<\[|-]{0,4} ?([^\W\d_][\w'.-]{0,19}(?: [\w'.-]{1,20}){0,2})[>*\]| ]{0,4}:(?!//)[>*]{0,2} ?(.*)", re.DOTALL)


def read_lines(text: str) -> tuple[list[str], np.ndarray]:
    """The lines, markers left out, and of each that holds anything: (line, whether its marker is certain), and what the model sees (marker, length, question)."""
    lines = text.split("\n")
    marks = [MARKER.fullmatch(line) for line in lines]
    names = [m[1].lower() if m else "" for m in marks]
    role_of = {n: r for r, known in NAMES.items() for n in known}
    times = Counter(names)
    order = [n for n in names if n in role_of or n and times[n] > 1]
    # Speakers take turns: a word that repeats without another marker in between is a label.
    turns = Counter(n for n, before in zip(order, ["", *order]) if n != before)
    speakers = {n for n in order if n not in role_of and turns[n] > 1}
    # Where no role is called by its name, words before a colon that occur once may be names; they stay in the text.
    known = any(n in role_of for n in order)
    others = [n for n in dict.fromkeys(names) if n and n not in role_of and (n in speakers or not known)]
    seen = []
    for i, (line, mark, name) in enumerate(zip(lines, marks, names)):
        if not line.strip():
            continue
        kind, certain = 0, name in role_of or name in speakers
        if name in role_of:
            kind = KINDS.index(role_of[name])
        elif name in others:
            kind = min(4 + others.index(name), len(KINDS) - 1)
        if certain:
            lines[i] = line = mark[2]
        seen.append((i, certain, kind, sum(len(line) > n for n in LENGTHS), int(line.rstrip().endswith("?"))))
    return lines, np.array(seen, np.int64).reshape(-1, 5)


class RoleModel:
    """Log-probabilities of the first role, of the next role after each (apart for lines with and without a
    marker), and of what is seen of a line by role."""

    def __init__(self, counts: dict[tuple[str, int, int], int]):
        """`counts` by (table, role, value): 'first', 'stay' and 'turn' (next role without and with a marker), and
        '0' to '2' for what is seen; each starts at 1."""
        def table(name: str, rows: int, columns: int, start: float = 1.0) -> np.ndarray:
            out = np.full((rows, columns), start)
            for (kind, a, b), n in counts.items():
                if kind == name:
                    out[a, b] += n
            return out

        markers = table("0", len(ROLES), TABLES[0])
        markers[range(len(ROLES)), range(1, 1 + len(ROLES))] += 10  # a role's own names speak for it
        tables = [table("first", 1, len(ROLES)), table("stay", len(ROLES), len(ROLES)),
                  table("turn", len(ROLES), len(ROLES)), markers,
                  table("1", len(ROLES), TABLES[1]), table("2", len(ROLES), TABLES[2])]
        self.first, *self.next, _, _, _ = tables = [np.log(t / t.sum(axis=1, keepdims=True)) for t in tables]
        self.seen = tables[3:]

    def roles(self, seen: np.ndarray) -> list[int]:
        """The likeliest role of each line, by Viterbi."""
        if not len(seen):
            return []
        evidence = sum(t[:, seen[:, k]] for k, t in enumerate(self.seen)).T
        score, back = self.first[0] + evidence[0], []
        for e, kind in zip(evidence[1:], seen[1:, 0]):
            paths = score[:, None] + self.next[int(kind > 0)]
            back.append(paths.argmax(axis=0))
            score = paths.max(axis=0) + e
        path = [int(score.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]

    def messages(self, text: str) -> list[dict[str, str]]:
        lines, seen = read_lines(text)
        found: list[tuple[str, int]] = []  # each message's role and first line
        for (at, certain, *_), role in zip(seen.tolist(), self.roles(seen[:, 2:])):
            if not found or certain or found[-1][0] != ROLES[role]:
                found.append((ROLES[role], at))
        ends = [at for _, at in found[1:]] + [len(lines)]
        return [{"role": role, "text": "\n".join(lines[at:end]).rstrip()} for (role, at), end in zip(found, ends)]


def learn_roles(transcripts: DataFrame, folds: int = 1) -> list[RoleModel]:
    """Models counted over rows (transcript, roles), `roles` naming the speaker of each line that holds anything.

    With several folds, rows also have a number `fold`, and each fold gets a model of all the others. Each task
    sums its own counts; all tables together have about a hundred cells.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[tuple[int, str, int, int]] = Counter()
        for batch in batches:
            for text, roles, fold in zip(*(c.to_pylist() for c in batch)):
                path = [ROLES.index(r) if r in ROLES else None for r in roles or []]
                cells = [("first", 0, path[0])] if path and path[0] is not None else []
                seen = read_lines(text or "")[1][:, 2:]
                cells += [("turn" if kind else "stay", a, b) for a, b, kind in zip(path, path[1:], seen[1:, 0])
                          if a is not None and b is not None]
                cells += [(str(k), r, int(v)) for r, row in zip(path, seen) if r is not None for k, v in enumerate(row)]
                total.update((fold, *cell) for cell in cells)
        yield pa.RecordBatch.from_pylist([{"fold": f, "kind": k, "a": a, "b": b, "n": n} for (f, k, a, b), n in total.items()],
                                         pa.schema([("fold", pa.int32()), ("kind", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))

    fold = F.col("fold").cast("int") if folds > 1 else F.lit(0)
    counted = transcripts.select("transcript", "roles", fold.alias("fold")).mapInArrow(count, "fold int, kind string, a int, b int, n long")
    rows = counted.groupBy("fold", "kind", "a", "b").agg(F.sum("n").alias("n")).collect()
    models = []
    for own in range(folds):
        cells: Counter[tuple[str, int, int]] = Counter()
        for r in rows:
            if folds == 1 or r["fold"] != own:
                cells[r["kind"], r["a"], r["b"]] += r["n"]
        models.append(RoleModel(cells))
    return models


def render(messages: Sequence[dict[str, str]]) -> str:
    """Each message under a line with its role, closed by a line of its own."""
    return "".join(f"<|{m['role']}|>\n{m['text']}\n<|end|>\n" for m in messages)


def format_chats(transcripts: DataFrame, models: Sequence[RoleModel]) -> DataFrame:
    """(conv_id, messages, chat) for every row (conv_id, transcript), each by the model of its `fold` if there are several."""
    shared = transcripts.sparkSession.sparkContext.broadcast(list(models))

    @F.arrow_udf(f"messages {MESSAGES}, chat string")
    def parse(texts: pa.Array, folds: pa.Array) -> pa.Array:
        found = [shared.value[fold].messages(t or "") for t, fold in zip(texts.to_pylist(), folds.to_pylist())]
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.StructArray.from_arrays([pa.array(found, kind), pa.array(map(render, found), pa.string())], ["messages", "chat"])

    fold = F.col("fold").cast("int") if len(models) > 1 else F.lit(0)
    return transcripts.select("conv_id", parse("transcript", fold).alias("parsed")).select("conv_id", "parsed.*")
