"""Best-fit packing of documents into training sequences of fixed length.

Every task packs what it reads, in one pass, with a fixed number of open sequences. A piece
goes where it leaves the least space. When too many sequences are open, the fullest closes.
Pieces are placed as they are read and leave the task at once, so memory is bounded and no
text is shuffled.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.common import read_table

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 512
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "word_bpe_49k.json"


class OpenBins:
    """Best fit over a bounded number of open bins.

    Bit s of ``spaces`` is set while some open bin has s free places; ``by_space[s]`` holds
    those bins. The best bin for a piece is the lowest set bit from its length on.
    """

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.spaces, self.count, self.made = 0, 0, 0
        self.by_space: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """(bin, offset in it) for a piece of 1 to ``capacity`` tokens."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            at = self._take(space)
        else:
            if length < self.capacity and self.count >= self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)  # the fullest closes
            space, at = self.capacity, self.made
            self.made += 1
        if space > length:
            self.by_space.setdefault(space - length, []).append(at)
            self.spaces |= 1 << (space - length)
            self.count += 1
        return at, self.capacity - space

    def _take(self, space: int) -> int:
        own = self.by_space[space]
        at = own.pop()
        self.count -= 1
        if not own:
            self.spaces ^= 1 << space
        return at


class Cache(dict):
    """Results of ``make`` by key. When ``most`` are held they become the old half, from which
    keys still in use come back."""

    def __init__(self, make: Callable[[str], bytes], most: int):
        super().__init__()
        self.make, self.most = make, most
        self.old: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.old.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.most:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


class WordTokenizer:
    """Token ids of whole texts, by caches of words (each with its ids, little-endian 32-bit).

    The vocabulary's tokenizer lower-cases, drops white space and never joins words, so what
    stands between white space is looked up whole, and each distinct word in it is split
    once. Texts beyond the Latin script go through the tokenizer itself, whose rules for case
    and white space differ from Python's there.
    """

    WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    PLAIN = regex.compile(r"[\x00-\x1b\x20-įĲ-ɏ‐-›€]*")
    CACHED = 300_000

    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        self.whole.encode_special_tokens = True
        self.words, self.chunks = Cache(self._word, self.CACHED), Cache(self._chunk, self.CACHED)
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        # Byte-level vocabularies write each byte as a visible character.
        self.letters = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}

    def _word(self, word: str) -> bytes:
        letters = "".join(map(self.letters.__getitem__, word.encode()))
        return np.array([t.id for t in self.whole.model.tokenize(letters)], dtype="<u4").tobytes()

    def _chunk(self, chunk: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.WORDS.findall(chunk)))

    def encode(self, text: str) -> np.ndarray:
        if not self.PLAIN.fullmatch(text):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype="<u4")
        chunks = unicodedata.normalize("NFC", text).lower().split()
        return np.frombuffer(b"".join(map(self.chunks.__getitem__, chunks)), dtype="<u4")


@lru_cache(maxsize=1)
def tokenizer_of(definition: str) -> WordTokenizer:
    """One tokenizer, with the words that it knows, for all tasks of a Python worker."""
    return WordTokenizer(definition)


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer's definition, read on the driver; ``folder`` defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def pack(rows: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS, open_bins: int = OPEN_SEQUENCES) -> DataFrame:
    """Pieces of the texts of ``rows`` (doc_id, text) and their places in sequences.

    A document is its token ids and one end mark. Only documents longer than ``capacity`` are
    cut. One row per piece: doc_id, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian 32-bit), ``sequence_id``, ``offset``. A null text counts
    as empty and gives the end mark alone.
    """
    shared = rows.sparkSession.sparkContext.broadcast(definition)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = tokenizer_of(shared.value)
        bins = OpenBins(capacity, open_bins)
        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(tokenizer.encode(text or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start : start + capacity]
                    at, offset = bins.place(len(own))
                    out.append((doc, piece, start, len(own), own.tobytes(), first + at, offset))
                if len(out) >= 2000:
                    yield pd.DataFrame(out, columns=names)
                    out = []
            if out:
                yield pd.DataFrame(out, columns=names)

    schema = "doc_id string, piece int, start long, length long, ids binary, sequence_id long, offset long"
    names = [f.split()[0] for f in schema.split(", ")]
    kind = rows.schema["doc_id"].dataType.simpleString()
    placed = rows.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(place, schema)
    return placed.withColumn("doc_id", F.col("doc_id").cast(kind))


def pack_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens, with a checksum of each piece."""
    documents = read_table(spark, source_dir, "documents")
    return pack(documents, read_tokenizer(tokenizer_dir)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
