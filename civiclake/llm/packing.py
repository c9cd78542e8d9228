"""Packing tokenized documents into training sequences of fixed capacity.

A document is cut only where it fills a whole sequence; what remains is packed uncut. Remainders are
dealt at random into blocks of about `BLOCK_SEQUENCES` sequences, and each block is balanced by
Karmarkar-Karp differencing (`differencing`), with one more window whenever the fullest would overflow.

A null text is empty and still carries the id that ends a document. Repeated rows are packed each on
its own. An empty table packs into nothing.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import cached_property
from unicodedata import is_normalized
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from civiclake.llm.differencing import fill
from civiclake.llm.tables import written
from civiclake.llm.words import as_bytes

CAPACITY = 4096
END_ID = 2
BLOCK_SEQUENCES = 256
#: Words whose ids a task remembers.
REMEMBERED_WORDS = 300_000


#: The character that stands for each byte in a byte-level vocabulary: itself if it prints, else the next one from 256 on.
PRINTING = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(x for x in range(256) if x not in PRINTING)}


#: Marks that may end a word, without those that open contractions or close special tokens.
MARKS = b'!"#$%&()*+,-./:;<=>?@[]^_`{}~'


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit integers, found when first asked for.

    For byte-level BPE tokenizers that lower-case, keep runs of letters together and never join
    characters across white space. Most words repeat, so few reach the tokenizer.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(MARKS)
        if word.isalpha():  # ASCII letters stand for themselves
            ids = packed([x.id for x in self.model.tokenize(word.lower().decode())])
        elif len(stem) < len(word) and stem[-1:].isalnum():  # a run of marks is apart from letters and digits
            ids = self[stem] + self[word[len(stem) :]]
        else:
            text = word.decode("utf-8", "replace")
            if text.isalpha() and text.lower() == text and is_normalized("NFC", text):
                characters = word.decode("latin-1").translate(BYTE_CHARACTERS)
                found = [x.id for x in self.model.tokenize(characters)]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = packed(found)
        self[word] = ids
        return ids

    def encode(self, data: bytes) -> bytes:
        """The ids of a text."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        # names of special tokens keep their case, and capitals may not compose with a mark that lower case does
        if not (b"<|" in data or b"\xcc" in data or b"\xcd" in data):
            data = data.lower()
        return b"".join(map(self.__getitem__, data.split()))


class Encoder:
    """A tokenizer's definition as sent to the tasks; each worker builds its `WordIds` once."""

    def __init__(self, definition: str):
        self.definition = definition

    @cached_property
    def words(self) -> WordIds:
        return WordIds(self.definition)


def cut_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pieces of at most CAPACITY ids: doc_id, start, length, ids_crc32, doc_tokens, the ids, and a random number to deal them by.

    Ids are little-endian 32-bit integers, one after the other.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(Encoder(f.read()))
    end = np.array([END_ID], "<u4").tobytes()
    names = ["start", "length", "ids_crc32", "doc_tokens", "deal"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deal = np.random.default_rng(TaskContext.get().partitionId())
        for batch in (whole.slice(at, 256) for whole in batches for at in range(0, len(whole), 256)):
            rows, at, pieces = [], [], []
            for i, data in enumerate(as_bytes(batch.column(1))):
                ids = shared.value.words.encode(data) + end
                for start in range(0, len(ids), 4 * CAPACITY):
                    piece = ids[start : start + 4 * CAPACITY]
                    rows.append((start // 4, len(piece) // 4, crc32(piece), len(ids) // 4))
                    at.append(i)
                    pieces.append(piece)
            numbers = np.array(rows, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), *(pa.array(numbers[:, k]) for k in range(4)),
                 pa.array(deal.integers(0, 1 << 62, len(rows))), pa.array(pieces, pa.binary())], ["doc_id", *names, "ids"])

    schema = StructType([docs.schema["doc_id"], *(StructField(n, LongType()) for n in names), StructField("ids", BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, its ids, and its sequence_id and offset there.

    The ids of a sequence's pieces, joined by offset, are the sequence.
    """
    pieces = written(cut_documents(docs, tokenizer_file), "pieces")
    whole, rest = pieces.where(F.col("length") == CAPACITY), pieces.where(F.col("length") < CAPACITY)
    tokens = rest.agg(F.sum("length")).first()[0] or 0
    blocks = -(-tokens // (CAPACITY * BLOCK_SEQUENCES)) or 1
    schema = StructType([*pieces.drop("deal").schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def balance_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows["window"] = fill(rows["length"].to_numpy(), CAPACITY)
        rows = rows.sort_values("window", kind="stable")
        rows["offset"] = rows.groupby("window")["length"].cumsum() - rows["length"]
        rows["sequence_id"] = 2 * ((key[0] << 24) + rows["window"])  # whole sequences have the odd numbers
        return rows[schema.names]

    packed = rest.withColumn("block", F.pmod("deal", F.lit(blocks))).groupBy("block").applyInPandas(balance_block, schema)
    alone = whole.drop("deal").withColumn("sequence_id", 2 * F.monotonically_increasing_id() + 1).withColumn("offset", F.lit(0).cast("long"))
    return packed.unionByName(alone)
