"""Licences in texts, located by winnowed fingerprints and banded alignment.

Templates are the full texts in `license_texts` and the sentences by which works name their licence. Templates
and texts are sequences of words without case or punctuation. Of each `WINDOW` successive word triples the one
with the smallest hash is a fingerprint, so any `WINDOW + 2` words in common share one. The templates'
fingerprints form an inverted index; a shared one proposes a passage of a template at a diagonal of the text,
and an alignment in a band around it decides how much of the passage is there and where. Passages of one
template that follow each other make up one match, so added lines between them do no harm.

A sentence matches only if the words that tell licences, versions and variants apart are the same: "version 2"
is never version 3, and an unknown licence is no licence.

A null text is empty. Of overlapping matches the one that covers most words and misses fewest is kept, then the
first by name. Documents without a licence have no rows.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from civiclake.llm.words import as_bytes

GRAM, WINDOW, BAND = 3, 2, 4
#: Words of a template that are aligned together, and the most words of a text between two such passages.
PASSAGE, GAP = 32, 400
#: Least part of a template's words that a match covers.
LEAST_COVERAGE = 0.7
#: What works call their licence, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0 Universal License"],
    "Unlicense": ["Unlicense"],
}
#: The GNU licences by identifier and name, with their versions; each applies alone or with all later versions.
GNU = {"GPL": ("GNU General Public License", ["2.0", "3.0"]), "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
       "AGPL": ("GNU Affero General Public License", ["3.0"])}
#: The Creative Commons licences by their conditions.
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
           "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
PHRASES = ["Licensed under the {}", "Released under the {}", "This work is licensed under the {}", "Distributed under the terms of the {}"]
#: Words of names that do not tell licences apart.
COMMON_WORDS = set(b"a any as at by free foundation general gnu identifier international it license licensed of option or program public published"
                   b" released software spdx terms the this under v version work your creative commons".split()) - {b"by"}
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
TO_SPACES = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))
WORD = re.compile(rb"[^\x20\x09-\x0D" + re.escape(PUNCTUATION) + rb"]+")


def plain_words(data: bytes) -> list[bytes]:
    return data.lower().translate(TO_SPACES).split()


def notices() -> dict[str, list[str]]:
    """The sentences that name a licence, by SPDX identifier."""
    names = {k: list(v) for k, v in NAMES.items()}
    out: dict[str, list[str]] = defaultdict(list)
    for kind, (name, versions) in GNU.items():
        for version in versions:
            short = version.removesuffix(".0")
            only, later = f"{kind}-{version}-only", f"{kind}-{version}-or-later"
            names[only] = [f"{name}, version {short}", f"{name} v{short}", f"{kind}v{short}"]
            names[later] = [f"{n} or {rest}" for n in names[only] for rest in ("later", "any later version")]
            out[later].append(f"under the terms of the {name} as published by the Free Software Foundation, either version {short} of the"
                              " License, or (at your option) any later version")
    for kind, name in COMMONS.items():
        for version in ("3.0", "4.0"):
            names[f"CC-{kind}-{version}"] = [f"Creative Commons {name} {version} International License", f"CC {kind} {version}"]
    for license, called in names.items():
        out[license] += [phrase.format(name) for name in called for phrase in PHRASES]
        out[license] += [f"Licensed under {name}" for name in called] + [f"SPDX-License-Identifier: {license}"]
    return out


def full_texts() -> dict[str, str]:
    """The licences' own texts, by SPDX identifier."""
    return {f.name.removesuffix(".txt"): f.read_text() for f in files("civiclake.llm").joinpath("license_texts").iterdir()}


class Templates:
    """The templates' passages as numbers, and the inverted index from fingerprint to (passage, place)."""

    def __init__(self, notices: dict[str, list[str]], texts: dict[str, str]):
        self.number: dict[bytes, int] = defaultdict(int)
        #: Of each template: its name, number of words, and the words that tell it apart (None for a full text).
        self.templates: list[tuple[str, int, list[int] | None]] = []
        #: Of each passage: its template, its place among that one's passages, and its words.
        self.passages: list[tuple[int, int, np.ndarray]] = []
        for name, text, whole in sorted([(k, t, False) for k, ts in notices.items() for t in ts] + [(k, t, True) for k, t in texts.items()]):
            words = plain_words(text.encode())
            numbers = [self.number.setdefault(w, len(self.number) + 1) for w in words]
            self.templates.append((name, len(words), None if whole else [n for n, w in zip(numbers, words) if w not in COMMON_WORDS]))
            for at in range(0, len(words), PASSAGE):
                self.passages.append((len(self.templates) - 1, at // PASSAGE, np.array(numbers[at : at + PASSAGE])))
        self.telling = {n for _, _, telling in self.templates for n in telling or ()}
        self.index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for i, (_, _, words) in enumerate(self.passages):
            for gram, at in zip(*winnow(words)):
                self.index[int(gram)].append((i, int(at)))
        self.grams = np.array(sorted(self.index), np.int64)

    def find(self, data: bytes) -> list[tuple[str, float, int, int]]:
        """(name, coverage, first word, last word) of the licences in a text."""
        get = self.number.get
        words = np.array([get(w, 0) for w in plain_words(data)], np.int64)
        if np.count_nonzero(words) < GRAM:
            return []
        grams, places = winnow(words)
        known = np.isin(grams, self.grams)
        if not known.any():
            return []
        hits = Counter((i, int(at) - there) for gram, at in zip(grams[known], places[known]) for i, there in self.index[int(gram)])
        present = set(words.tolist())
        aligned: dict[int, set[tuple[int, int, int, int]]] = defaultdict(set)
        for i, start in hits:
            template, place, passage = self.passages[i]
            telling = self.templates[template][2]
            if not (present.issuperset(telling) if telling is not None else self._is_likely(hits, i, start)):
                continue
            matched, first, last = align(passage, words, start)
            if 2 * matched > len(passage):
                aligned[template].add((first, last, place, matched))
        found = []
        for template, parts in aligned.items():
            name, total, telling = self.templates[template]
            for matched, first, last in chains(parts):
                if matched >= LEAST_COVERAGE * total and (telling is None or self._tells(data, words, first, last) == telling):
                    found.append((total - 2 * matched, name, matched / total, first, last))
        kept: list[tuple[str, float, int, int]] = []
        for _, name, coverage, first, last in sorted(found):
            if all(last < a or b < first for _, _, a, b in kept):
                kept.append((name, coverage, first, last))
        return sorted(kept, key=lambda x: x[2])

    def _is_likely(self, hits: Counter[tuple[int, int]], i: int, start: int) -> bool:
        """Whether a passage of a full text has enough fingerprints in the band of a diagonal, and none has more there.

        Half of its words cannot match in order without a triple of them in every sixth place or so.
        """
        near = [(hits.get((i, start + k), 0), -k) for k in range(-BAND, BAND + 1)]
        return sum(n for n, _ in near) >= max(1, len(self.passages[i][2]) // 16) and max(near)[1] == 0

    def _tells(self, data: bytes, words: np.ndarray, first: int, last: int) -> list[int]:
        """The words of a match that tell licences apart, with a minor version that follows its last word."""
        spans = [m.span() for m in WORD.finditer(data)]
        if last + 1 < len(spans) and spans[last + 1][0] == spans[last][1] + 1 and data[spans[last][1] : spans[last + 1][1]].strip(b".").isdigit():
            last += 1
        return [w for w in words[first : last + 1].tolist() if w in self.telling or w == 0]


def chains(parts: set[tuple[int, int, int, int]]) -> list[tuple[int, int, int]]:
    """(matched words, first, last) of passages (first, last, place, matched words) that follow each other, the fullest chain first."""
    out, rest = [], sorted(parts)
    while rest:
        best: list[tuple[int, int]] = []  # matched words up to each passage, and the one before it
        for j, (first, _, place, matched) in enumerate(rest):
            before = max(((best[i][0], i) for i, (_, last, earlier, _) in enumerate(rest[:j])
                          if earlier < place and last < first <= last + GAP), default=(0, -1))
            best.append((before[0] + matched, before[1]))
        at = max(range(len(rest)), key=lambda j: best[j][0])
        total, last, used = best[at][0], rest[at][1], set()
        while at >= 0:
            used.add(at)
            first, at = rest[at][0], best[at][1]
        out.append((total, first, last))
        rest = [p for i, p in enumerate(rest) if i not in used and (p[1] < first or last < p[0])]
    return out


def winnow(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and their places: of each WINDOW word triples the one with the smallest hash, the last if equal."""
    if len(words) < GRAM:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = (words[:-2] << 40) + (words[1:-1] << 20) + words[2:]
    hashes = (grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)
    if len(grams) < WINDOW:
        return grams, np.arange(len(grams))
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)[:, ::-1]
    places = np.unique(np.arange(len(windows)) + WINDOW - 1 - windows.argmin(axis=1))
    return grams[places], places


def align(template: np.ndarray, words: np.ndarray, start: int) -> tuple[int, int, int]:
    """How many of the template's words match in order near the diagonal that begins at `start`, and the words it spans there.

    Each cell of the band holds (matched words, minus the span's length, first, last) of the best alignment so far.
    """
    none = (0, 0, -1, -1)
    width = 2 * BAND + 1
    row = [none] * (width + 1)
    for i, word in enumerate(template.tolist()):
        new = [none] * (width + 1)
        for k in range(width):
            at = start + i + k - BAND
            best = max(row[k + 1], new[k - 1] if k else none)  # skip a word of the template, or of the text
            if 0 <= at < len(words) and words[at] == word:
                matched, _, first, _ = row[k]
                first = at if first < 0 else first
                best = max(best, (matched + 1, first - at, first, at))
            new[k] = best
        row = new
    matched, _, first, last = max(row)
    return matched, first, last


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, license, coverage, start, end) for each licence found; positions are code points, ends exclusive."""
    shared = docs.sparkSession.sparkContext.broadcast(Templates(notices(), full_texts()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = [], []
            for i, data in enumerate(as_bytes(batch.column(1))):
                if found := shared.value.find(data):
                    spans = [m.span() for m in WORD.finditer(data)]
                    place = lambda byte: len(data[:byte].decode("utf-8", "replace"))
                    for name, coverage, first, last in found:
                        rows.append((name, coverage, place(spans[first][0]), place(spans[last][1])))
                        at.append(i)
            columns = list(zip(*rows)) or [[]] * 4
            kinds = (pa.string(), pa.float64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             ["doc_id", "license", "coverage", "start", "end"])

    schema = StructType([docs.schema["doc_id"], StructField("license", StringType()), StructField("coverage", DoubleType()),
                         StructField("start", IntegerType()), StructField("end", IntegerType())])
    return docs.select("doc_id", "text").mapInArrow(scan, schema)
