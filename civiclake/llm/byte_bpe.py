"""Token ids of texts under a byte-level BPE vocabulary given as ranks, and texts from token ids.

The ranks are written out as a sentencepiece BPE model: each token's bytes become printing characters, one
for each byte, and a token scores higher the lower its rank, so sentencepiece joins the same pairs in the
same order. No text is normalised. A text is first cut by the vocabulary's split pattern; each part is
encoded on its own, and a part that is a token as a whole is that token. Decoding puts each id's bytes in
its place, so it gives back every text exactly.

Token ids are held as little-endian unsigned 32-bit integers in a binary column, as training files have
them. A null or empty text has no ids, and no ids are an empty text.
"""

from __future__ import annotations

import struct
from base64 import b64decode
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from civiclake.llm.words import values

#: How texts are cut before they are encoded: contractions, letters, digits, other marks, white space. White space
#: is Unicode's, which leaves out the separators U+001C to U+001F.
SPLIT = (r" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\p{White_Space}\p{L}\p{N}]++"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
PARTS = regex.compile(SPLIT)
#: Parts of texts whose ids a worker remembers, and how many it holds at a time.
REMEMBERED_PARTS, CHUNK = 400_000, 200_000
#: The character that stands for each byte: itself if it prints, else the next one from 256 on.
PRINTING = {*range(33, 127), *range(161, 173), *range(174, 256)}
OTHERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTING)}
#: Kinds of pieces, the kind of model and the fields that sentencepiece's model format gives them.
NORMAL, UNKNOWN, BPE = 1, 2, 2


def printing(data: bytes) -> str:
    """One printing character for each byte."""
    return data.decode("latin-1").translate(OTHERS)


def parts_of(text: str) -> Iterable[Sequence[str]]:
    """The parts that a text is cut into, at most CHUNK or so at a time."""
    return [PARTS.findall(text)] if len(text) <= CHUNK else batched((m[0] for m in PARTS.finditer(text)), CHUNK)


def _field(number: int, value: bytes | str | float | int) -> bytes:
    """A field of a protocol buffer: text or a message by its length, a float in four bytes, an integer in groups of seven bits."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    value = value.encode() if isinstance(value, str) else value
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece i is `tokens[i]`; these stand by ascending rank. One more piece, a space, stands for what is unknown."""
    piece = lambda text, score, kind: _field(1, _field(1, text) + _field(2, score) + _field(3, kind))
    pieces = [piece(printing(t), -float(i), NORMAL) for i, t in enumerate(tokens)] + [piece(" ", 0.0, UNKNOWN)]
    trainer = _field(3, BPE) + _field(4, len(pieces)) + _field(40, len(tokens)) + b"".join(_field(k, 2**64 - 1) for k in (41, 42, 43))
    plain = _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)  # no space before, none removed, none replaced
    return b"".join(pieces) + _field(2, trainer) + _field(3, plain)


class ByteBpe:
    """A vocabulary of (token, id) rows; each worker builds the model once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    @classmethod
    def from_text(cls, lines: bytes) -> ByteBpe:
        """From lines that hold a token in base 64 and its rank."""
        return cls({b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token})

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    @cached_property
    def _tokens(self) -> list[bytes]:
        return sorted(self.ranks, key=self.ranks.__getitem__)

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=sentencepiece_model(self._tokens))

    @cached_property
    def _ids(self) -> np.ndarray:
        return np.array([self.ranks[t] for t in self._tokens], "<u4")

    @cached_property
    def _parts(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def _bytes_of(self) -> dict[int, bytes]:
        return {i: token for token, i in self.ranks.items()}

    def _learn(self, parts: set[str]) -> None:
        """Adds the ids of parts that have not been met."""
        rest = []
        for part in parts:
            whole = self.ranks.get(part.encode())
            if whole is None:
                rest.append(part)
            else:
                self._parts[part] = struct.pack("<I", whole)
        pieces = self._model.encode([printing(p.encode()) for p in rest], num_threads=1)
        numbers = self._ids[np.fromiter(chain.from_iterable(pieces), np.int64)].tobytes()
        at = 0
        for part, found in zip(rest, pieces):
            self._parts[part] = numbers[at : at + 4 * len(found)]
            at += 4 * len(found)

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, four bytes each."""
        out: list[list[bytes]] = []
        held: list[tuple[int, Sequence[str]]] = []
        size = 0

        def settle() -> None:
            if len(self._parts) > REMEMBERED_PARTS:
                self._parts.clear()
            self._learn(set().union(*(parts for _, parts in held)).difference(self._parts))
            for i, parts in held:
                out[i].append(b"".join(map(self._parts.__getitem__, parts)))
            held.clear()

        for i, text in enumerate(texts):
            out.append([])
            for parts in parts_of(text):
                held.append((i, parts))
                size += len(parts)
                if size >= CHUNK:
                    settle()
                    size = 0
        settle()
        return [b"".join(x) for x in out]

    def decode(self, ids: bytes) -> bytes:
        """The text's bytes; an id that the vocabulary lacks is an error."""
        return b"".join(map(self._bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load_vocabulary(file: str) -> ByteBpe:
    """The vocabulary in a file of one token and rank a line."""
    with open(file, "rb") as f:
        return ByteBpe.from_text(f.read())


def encode_documents(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """(doc_id, ids) for every row of `docs`."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.encode(t or "" for t in values(texts)), pa.binary())

    once = encode.asNondeterministic()  # else Spark encodes again for every use of `ids`
    return docs.select("doc_id", once("text").alias("ids"))


def decode_documents(encoded: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """`encoded` with a binary column `data`: the UTF-8 bytes of the text that has these `ids`."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(x or b"") for x in values(ids)], pa.binary())

    return encoded.withColumn("data", decode("ids"))
