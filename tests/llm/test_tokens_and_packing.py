"""Token counts and packed ids against the tokenizer libraries."""

import base64
import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from placeweave.llm.packing import Example, Limits, Packer, pack_texts
from placeweave.llm.queries import document_tokens, packed_documents
from placeweave.llm.token_counts import TokenCounter, token_count


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def invented(seed, n=1500):
    """Made-up texts of letters, marks, spaces and strings that look like special tokens."""
    draw = random.Random(seed)
    parts = list("aabbcdehlort    \n\t'<>/s▁éßΣİ,.,.") + ["\0", "的", "𝒳", "́", "  ", " ", "\x1c", "12", "'re", "<|endoftext|>", "</s>", "The "]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 60))) for _ in range(n)]
    return texts + [None, "", " ", " " * 300, "a" * 3000, "ab" * 2000, "x\n  ", "=" * 999]


def test_counts_equal_the_library(spark):
    texts = invented(1)
    model = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n for r in rows.select("doc_id", token_count("text", path("piece_bpe_32k.model")).alias("n")).collect()}
    assert got == {i: len(model.encode(t or "")) for i, t in enumerate(texts)}


def test_long_strings_without_spaces():
    """Made-up data addresses and glued words: exact, and quick although nothing cuts them into words."""
    draw = random.Random(3)
    words = ["the", "house", "report", "ing", "es", "casa", "barri", "0", "Xy", "==", "ttt"]
    texts = [base64.b64encode(draw.randbytes(60_000)).decode(), "".join(draw.choice(words) for _ in range(20_000))]
    texts += ["".join(draw.choice(words[:n]) for _ in range(400)) for n in range(1, 12) for _ in range(20)]
    model = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    counter = TokenCounter(path("piece_bpe_32k.model"))
    began = time.process_time()
    got = counter.count(pa.array(texts))
    assert time.process_time() - began < 20
    assert got.tolist() == [len(model.encode(t)) for t in texts]


def check_sequences(pieces, limits):
    ordered = pieces.sort_values(["sequence_id", "offset"])
    groups = ordered.groupby("sequence_id")["length"]
    assert (ordered["offset"] == groups.cumsum() - ordered["length"]).all()
    assert groups.sum().max() <= limits.tokens and groups.size().max() <= limits.segments
    return groups.sum()


def test_ids_equal_the_library(spark):
    texts = invented(2)
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = pack_texts(rows, path("word_bpe_49k.json")).toPandas()
    check_sequences(pieces, Limits())
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(bytes(x) for x in own["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        assert (own["start"] == own["length"].cumsum() - own["length"]).all() and (own["doc_tokens"] == len(ids)).all()


@pytest.mark.parametrize("limits", [Limits(), Limits(256, 3, 256), Limits(256, 64, 90), Limits(1, 1, 1)])
def test_limits_hold_together(limits):
    draw = random.Random(4)
    packer, prompts = Packer(limits, pool=40), {}
    for key in range(300 if limits.tokens > 1 else 20):
        n = int(draw.choice([3, 40, 700]) * draw.uniform(0.5, 2)) if limits.tokens > 1 else 5
        prompts[key] = draw.randint(0, n)
        packer.add(Example(key, np.arange(n, dtype="<u4"), 0, n, prompts[key]))
    packer.finish()
    pieces = packer.taken().to_pandas()
    check_sequences(pieces, limits)
    prompt = pieces["doc_id"].map(prompts)
    loss = (pieces["start"] + pieces["length"] - np.maximum(pieces["start"], prompt)).clip(lower=0)
    assert loss.groupby(pieces["sequence_id"]).sum().max() <= limits.loss_tokens
    for _, own in pieces.sort_values("start").groupby("doc_id"):
        assert b"".join(own["ids"]) == np.arange(own["doc_tokens"].iloc[0], dtype="<u4").tobytes()


def test_tables(spark, data_root, sf_small):
    model = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    for folder in (sf_small, os.path.join(data_root, "odd")):
        docs = {d.doc_id: d.text or "" for d in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        got = document_tokens(spark, folder).collect()
        assert {(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in got} == {
            (i, len(t.encode()), n := len(model.encode(t)), n > 4096) for i, t in docs.items()
        }
        pieces = packed_documents(spark, folder).toPandas()
        sizes = check_sequences(pieces, Limits())
        assert ((2048 - sizes)[(sizes & (sizes - 1)) != 0]).sum() < 0.01 * sizes.sum()
    assert pack_texts(spark.createDataFrame([], "doc_id long, text string"), path("word_bpe_49k.json")).count() == 0


def test_null_and_repeated_rows(spark):
    rows = spark.createDataFrame([(None, None, 1), (5, "", 2), (5, "", 2)], "doc_id long, text string, start int")
    got = pack_texts(rows, path("word_bpe_49k.json")).select("doc_id", "start", "length", F.crc32("ids").alias("crc")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(d, 0, 1, zlib.crc32(b"\1\0\0\0")) for d in (None, 5, 5)], key=str)
