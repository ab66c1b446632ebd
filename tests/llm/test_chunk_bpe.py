"""BPE encoding in chunks against the tokenizer itself. All texts are made up."""

import random
from hashlib import sha256

import pytest

from tidemark.llm import chunk_bpe
from tidemark.llm.packing import read_tokenizer

PIECES = [
    " ", "  ", "\n\n ", "\t", "word", " Word", "'re", "'", "'l", "l", "don't", "12", " 3456", "...", " !?", "é", "日本語", " 𠮷", "\u3000", "\x85", "\x1c", "\xa0",
    "<|endoftext|>", "<|endof", "text|>", "a" * 90, " " * 200, "=" * 70,
]


def made_up(seed, n):
    return "".join(random.Random(seed).choices(PIECES, k=n))


@pytest.fixture(scope="module")
def tokenizer():
    return chunk_bpe.ChunkTokenizer(read_tokenizer(None, chunk_bpe.TOKENIZER_FILE))


def test_stretches_join_exactly(tokenizer):
    for seed in range(1500):
        text = made_up(seed, 1 + seed % 60)
        ids = tokenizer.whole.encode(text, add_special_tokens=False).ids
        assert tokenizer.encode_around(text, []) == ids
        assert tokenizer.decode(ids).decode() == tokenizer.whole.decode(ids, skip_special_tokens=False)
        cuts = sorted({0, len(text), *random.Random(-seed).choices(range(len(text) + 1), k=1 + seed % 7)})
        known, at = [], 0
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            size = len(text[a:b].encode())
            if i % 3:
                known.append((at, at + size, tokenizer.encode(text[a:b]).tobytes()))
            at += size
        known.append((0, len(text.encode()), tokenizer.encode("other")))  # ids of another text
        assert tokenizer.encode_around(text, known) == ids


def test_documents(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(chunk_bpe, "BLOCK_ROWS", 3)
    passage = "".join(made_up(s, 30) for s in range(60))
    texts = [None, "", "x", passage, *[made_up(100 + i, 200) + passage + made_up(200 + i, 90) for i in range(12)], *[made_up(i, 300) for i in range(300, 306)]]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, passage, None), (None, texts[5], "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, known string")
    assert chunk_bpe.known_stretches(chunk_bpe.with_text_id(documents), spark.sparkContext.broadcast(tokenizer.whole.to_str())).count() > 10
    documents.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for k, t, _ in rows:
        ids = tokenizer.whole.encode(t or "", add_special_tokens=False).ids
        expected.append((k, len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256((t or "").encode()).hexdigest()))
    got = [tuple(r) for r in chunk_bpe.token_digests(spark, str(tmp_path)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    ids = chunk_bpe.encode_documents(documents.filter("doc_id = 2"), tokenizer.whole.to_str()).first()["ids"]
    assert ids == tokenizer.whole.encode("x").ids
    assert chunk_bpe.encode_documents(documents.limit(0), tokenizer.whole.to_str()).count() == 0
