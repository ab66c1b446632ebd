"""Byte-level BPE encoding that encodes text shared by many documents once.

Texts are cut into chunks where a rolling hash of the last bytes says so, so that equal
passages give equal chunks wherever they stand. A chunk that occurs more than once is encoded
once, and its token ids are sent to the texts that hold it. Everything between such chunks is
encoded where the text is read.

Token ids of neighbouring stretches can't just be put together: a word may be cut in two, or
spaces may belong to the next word. So each join is encoded again, from the last word that
is certainly right, until its words meet those already encoded. From there on both agree.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.common import read_table
from tidemark.llm.packing import Cache, read_tokenizer
from tidemark.llm.repeats import SLOTS, TEXT, texts_of, with_text_id
from tidemark.workspace import stored

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Chunks end after about one in so many bytes, and are no shorter than the least.
CHUNK_BYTES, LEAST_BYTES = 1024, 128
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Copies of a chunk's ids that one task sends out.
BLOCK_ROWS = 4096

#: This bit marks the first token of a word (what the tokenizer never joins to its neighbours).
MARK = 1 << 31
FIRST = np.uint32(MARK)
#: Tokens of the right-hand side that a join encodes again at first.
JOIN_TOKENS = 16


def chunk_edges(data: bytes) -> np.ndarray:
    """Where the chunks of a UTF-8 text start, and its end."""
    cuts = np.zeros(0, np.int64)
    if len(data) > 8:
        grams = np.ndarray((len(data) - 8,), "<u8", data, strides=(1,)) * MIX
        cuts = np.flatnonzero(grams < np.uint64((1 << 64) // CHUNK_BYTES)) + 8
        cuts = cuts[np.diff(cuts, prepend=0) >= LEAST_BYTES]
        following = np.frombuffer(data, np.uint8)[cuts]
        cuts = cuts[following & 0xC0 != 0x80]  # never inside a character
    return np.concatenate(([0], cuts, [len(data)]))


class ChunkTokenizer:
    """Encodes stretches of text into ids whose first token of each word is marked."""

    CACHED, LONGEST = 300_000, 64
    #: White space that only some regular expressions take for such.
    ODD_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]")
    #: The tokenizer never joins what stands before white space to what follows.
    PARTS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        self.whole.no_truncation()
        self.whole.no_padding()
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        # Byte-level vocabularies write each byte as a visible character.
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        size = self.whole.get_vocab_size()
        self.bytes = [bytes(map(byte_of.__getitem__, self.whole.id_to_token(i))) for i in range(size)]
        self.lengths = np.array([len(b) for b in self.bytes])
        self.digits = [str(i) for i in range(size)]
        # A word's end is certain once a control token or the rest of "'re" would have shown.
        added = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.margin = 4 * (2 + max(map(len, [*added, "'re"])))
        self.parts = Cache(self._part, self.CACHED)

    def _part(self, text: str) -> bytes:
        found = self.whole.encode(text, add_special_tokens=False)
        ids, words = found.ids, found.word_ids
        return struct.pack(f"<{len(ids)}I", *[i if w == before else i | MARK for i, w, before in zip(ids, words, chain((None,), words))])

    def encode(self, text: str) -> np.ndarray:
        """Marked ids of a text that stands alone."""
        if self.ODD_SPACE.search(text):
            return np.frombuffer(self._part(text), "<u4")
        known, longest = self.parts, self.LONGEST
        return np.frombuffer(b"".join([known[p] if len(p) <= longest else self._part(p) for p in self.PARTS.findall(text)]), "<u4")

    def decode(self, ids: Sequence[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))

    def _text(self, marked: np.ndarray) -> str:
        return self.decode((marked & ~FIRST).tolist()).decode()

    def _words(self, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Index and first byte of each word, and the number of bytes."""
        ends = np.cumsum(self.lengths[marked & ~FIRST])
        first = np.flatnonzero(marked & FIRST)
        return first, np.append(0, ends)[first], int(ends[-1]) if len(ends) else 0

    def join(self, stretches: Iterator[np.ndarray]) -> np.ndarray:
        """Marked ids of a text, from those of its stretches in order."""
        done, last = [], np.zeros(0, "<u4")
        for right in stretches:
            first, at, size = self._words(last)
            certain = first[at <= size - self.margin]
            keep = certain[-1] if len(certain) else 0
            done.append(last[:keep])
            joint, last = self._joint(last[keep:], right)
            done.append(joint)
        return np.concatenate([*done, last])

    def _joint(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids up to the first word on which both sides agree, and those from there on."""
        before = self._text(left)
        offset = len(before.encode())
        first, at, _ = self._words(right)
        take = JOIN_TOKENS
        while True:
            later = first[first >= take]
            upto = int(later[0]) if len(later) else len(right)
            again = self.encode(before + self._text(right[:upto]))
            if upto == len(right):
                return again[:0], again
            new_first, new_at, size = self._words(again)
            both, i, j = np.intersect1d(new_at, at + offset, return_indices=True)
            agreed = np.flatnonzero(both <= size - self.margin)
            if len(agreed):
                return again[: new_first[i[agreed[0]]]], right[first[j[agreed[0]]] :]
            take *= 2

    def encode_around(self, text: str, known: list[tuple[int, int, bytes]]) -> list[int]:
        """Ids of a text of which some stretches (start and end in bytes) are encoded already.

        Known ids that don't spell their stretch are not used.
        """
        data = text.encode()

        def stretches() -> Iterator[np.ndarray]:
            at = 0
            for start, end, marked in sorted(known):
                own = np.frombuffer(marked, "<u4")
                if self.decode((own & ~FIRST).tolist()) == data[start:end]:
                    if at < start:
                        yield self.encode(data[at:start].decode())
                    yield own
                    at = end
            if at < len(data):
                yield self.encode(data[at:].decode())

        return ((self.join(stretches()) if known else self.encode(text)) & ~FIRST).tolist()


@lru_cache(maxsize=1)
def tokenizer_of(definition: str) -> ChunkTokenizer:
    """One tokenizer, with the words that it knows, for all tasks of a Python worker."""
    return ChunkTokenizer(definition)


def chunks_of(texts: DataFrame) -> DataFrame:
    """The chunks of every text: its hash, and where it starts and ends in bytes."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, starts, ends, rows = [], [], [], []
            for row, text in enumerate(batch["text"]):
                data = text.encode()
                edges = chunk_edges(data).tolist()
                starts += edges[:-1]
                ends += edges[1:]
                hashes += [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(edges, edges[1:])]
                rows.append(len(edges) - 1)
            own = batch[TEXT].loc[batch.index.repeat(rows)]
            yield own.assign(chunk=np.array(hashes, np.uint64).view(np.int64), start=starts, end=ends)

    return texts.select("text", *TEXT).mapInPandas(cut, "text_id long, n_bytes long, chunk long, start long, end long")


def known_stretches(texts: DataFrame, definition) -> DataFrame:
    """Per text that has chunks in common with others: ``known``, their places and marked ids."""
    chunks = stored(chunks_of(texts), "chunks")
    shared = chunks.groupBy("chunk").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*TEXT, "start", "end")).alias("place"))
    shared = stored(shared.filter("n > 1"), "shared-chunks")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = tokenizer_of(definition.value)
        for batch in batches:
            for text, own in zip(batch["text"], batch["own"]):
                data = text.encode()
                yield pd.DataFrame([(c["chunk"], c["n"], tokenizer.encode(data[c["start"] : c["end"]].decode()).tobytes()) for c in own], columns=["chunk", "n", "ids"])

    places = shared.select("chunk", "n", "place.*").groupBy(*TEXT).agg(F.collect_list(F.struct("chunk", "n", "start", "end")).alias("own"))
    encoded = texts_of(texts, places).join(places, TEXT).mapInPandas(encode, "chunk long, n long, ids binary")
    # The ids of a very common chunk are copied, so that many tasks send them out.
    copies = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    encoded = encoded.select("chunk", "ids", F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"))
    wanted = chunks.join(shared.select("chunk", "n"), "chunk").withColumn("copy", F.pmod(F.xxhash64(*TEXT), copies).cast("int"))
    stretch = F.struct("start", "end", "ids")
    return wanted.drop("n").distinct().join(encoded, ["chunk", "copy"]).groupBy(*TEXT).agg(F.collect_list(stretch).alias("known"))


def encode_documents(
    documents: DataFrame, definition: str, schema: str = "ids array<int>", result: Callable[[ChunkTokenizer, list[int]], tuple] = lambda _, ids: (ids,)
) -> DataFrame:
    """doc_id of every row of ``documents`` (doc_id, text) and what ``result`` makes of its ids.

    ``definition`` is a byte-level BPE tokenizer as JSON. Control tokens in a text get their
    own ids, none are added. A null text counts as empty and has no ids; null doc_ids and
    repeated rows are kept.
    """
    texts = with_text_id(documents)
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    columns = [c.split()[0] for c in schema.split(", ")]

    def encode(keys: list[str]):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            tokenizer = tokenizer_of(shared.value)
            for batch in batches:
                stretches = batch["known"] if "known" in batch else [None] * len(batch)
                known = [[(k["start"], k["end"], k["ids"]) for k in own] if own is not None else [] for own in stretches]
                out = [result(tokenizer, tokenizer.encode_around(t, k)) for t, k in zip(batch["text"], known)]
                yield pd.concat([batch[keys].reset_index(drop=True), pd.DataFrame(out, columns=columns)], axis=1)

        return run

    known = stored(known_stretches(texts, shared), "known-stretches")
    slot = F.pmod("text_id", F.lit(SLOTS)).cast("int").alias("slot")
    slots = F.broadcast(known.select(slot).distinct())  # SLOTS numbers at most
    kind = documents.schema["doc_id"].dataType
    named = texts.select(F.col("doc_id").cast("string").alias("doc_id"), "text", *TEXT, slot)

    alone = named.join(slots, "slot", "left_anti").select("doc_id", "text").mapInPandas(encode(["doc_id"]), f"doc_id string, {schema}")
    joined = texts_of(texts, known).join(known, TEXT, "left").mapInPandas(encode(TEXT), f"text_id long, n_bytes long, {schema}")
    others = named.join(slots, "slot", "left_semi").select("doc_id", *TEXT).join(joined, TEXT).select("doc_id", *columns)
    return alone.unionByName(others).withColumn("doc_id", F.col("doc_id").cast(kind))


def token_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return the digests of both."""

    def digests(tokenizer: ChunkTokenizer, ids: list[int]) -> tuple[int, str, str]:
        listed = ",".join(map(tokenizer.digits.__getitem__, ids))
        return len(ids), sha256(listed.encode()).hexdigest(), sha256(tokenizer.decode(ids)).hexdigest()

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encode_documents(read_table(spark, source_dir, "documents"), read_tokenizer(tokenizer_dir, TOKENIZER_FILE), schema, digests)
