"""Packing: an exact round trip, the limits, and no padding.

Token ids are compared with another library's for the same vocabulary.
"""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from carteira.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return t


TEXTS = [
    None, "", " ", "  a  b\n\n c \t\td  ", "it's 12,5 km off now\x1c\x1dx", "<|endoftext|> is text",
    "ein Wort " * 3000, "x" * 5000, "Straße, naïve 東京 🙂🙂 done", "a \n \nb\r\n  c", "tab\tend\t",
]


def pieces(df):
    by_doc = {}
    for r in df.collect():
        by_doc.setdefault(r["doc_id"], []).append(r)
    return {k: sorted(v, key=lambda r: r["start"]) for k, v in by_doc.items()}


def test_pieces_join_to_the_tokens_of_each_text(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, length string")
    found = pieces(packing.pack_texts(docs))
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(r["ids"] for r in found[i]) == ids
        assert {r["doc_tokens"] for r in found[i]} == {len(ids) // 4}
        assert [r["start"] for r in found[i]] == [sum(x["length"] for x in found[i][:k]) for k in range(len(found[i]))]


def test_special_tokens_have_their_own_ids():
    default = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.encoder(packing.read_ranks(), packing.SPECIAL_TOKENS)
    for text in [*filter(None, TEXTS), "a <|endoftext|><|endoftext|> b"]:
        assert np.frombuffer(encode(text), "<u4").tolist() == default.encode(text, add_special_tokens=False).ids


def test_sequences_have_no_gaps_and_need_no_padding(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sequences = {}
    for r in packing.pack_texts(docs).select("sequence_id", "offset", "length").collect():
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048 and at & (at - 1) == 0
    full = sum(sum(n for _, n in parts) == 2048 for parts in sequences.values())
    assert full >= len(sequences) - 11 * docs.rdd.getNumPartitions()


def test_every_limit_holds_and_prompts_bear_no_loss(spark):
    rows = [(i, "question " * (i % 7), "answer " * (1 + i % 50)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, prompt string, text string")
    packed = packing.pack_texts(docs, prompt_col="prompt", max_tokens=256, max_texts=5, max_loss_tokens=100).collect()
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for parts in by_sequence.values():
        assert sum(r["length"] for r in parts) <= 256
        assert len(parts) <= 5
        assert sum(r["loss_tokens"] for r in parts) <= 100
    loss = {i: 0 for i in range(400)}
    for r in packed:
        loss[r["doc_id"]] += r["loss_tokens"]
    assert sum(r["length"] for r in packed) > sum(loss.values())
    assert all(0 < loss[i] for i in loss)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "same"), (1, "same")], "doc_id long, text string")
    assert packing.pack_texts(docs.limit(0)).count() == 0
    assert packing.pack_texts(docs).count() == 2


def test_checksum_of_ids_is_that_of_little_endian_numbers(spark, sf001):
    from carteira.llm.queries import packed_sequences

    first = packed_sequences(spark, sf001).filter("doc_id = 1 and start = 0").first()
    assert 0 <= first["ids_crc32"] < 2**32
    assert zlib.crc32(np.array([1], "<u4").tobytes()) == packing_crc_of_empty(spark)


def packing_crc_of_empty(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    return packing.pack_texts(docs).select(F.crc32("ids")).first()[0]


def test_pieces_of_every_document_have_the_tokens_of_the_library(spark, sf001):
    from carteira.llm.queries import packed_sequences

    default = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    encoded = default.encode_batch([r["text"] or "" for r in docs], add_special_tokens=False)
    ids = {r["doc_id"]: np.array([*e.ids, 1], "<u4") for r, e in zip(docs, encoded, strict=True)}
    found = pieces(packed_sequences(spark, sf001))
    assert found.keys() == ids.keys()
    for doc, own in found.items():
        at = 0
        for r in own:
            assert (r["start"], r["doc_tokens"]) == (at, len(ids[doc]))
            assert r["ids_crc32"] == zlib.crc32(ids[doc][at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids[doc])
