"""Token counts, compared with those of the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from carteira.llm import token_counts
from carteira.llm.queries import document_token_counts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
TEXTS = [
    "", "'", " '", "''s", "it's we're they'll 'tis x'VE're", "a <|endoftext|> b<|endoftext|>", "  a\n\n b \t", "\n", "!!!'re",
    "x" * 300, "-" * 500 + "a" * 200, " " * 300 + "b", "日本語 テスト１２３ 🙂🙂", "a\x1cb\x85c d\x00e　 f", "12'3's", "é'é", "'t\n",
]
#: Fragments at which words are cut in special ways.
FRAGMENTS = ["a", "s", "t", "'", " ", "  ", "\n", "re", "ll", "1", "-", "é", "　", "th", "ing", "'s", "!", "<|endoftext|>", "ß", "\t"]


def expected(texts):
    return [len(e.ids) for e in Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)]


@pytest.fixture(scope="module")
def counter():
    return token_counts.compile_tokenizer(TOKENIZER)


def test_counts_are_those_of_the_library(counter):
    draw = random.Random(3)
    texts = TEXTS + ["".join(draw.choice(FRAGMENTS) for _ in range(draw.randrange(1, 60))) for _ in range(2000)]
    texts += ["".join(chr(draw.choice([draw.randrange(32, 127), draw.randrange(0xA0, 0x3000), draw.randrange(0x10000, 0x1F700)]))
                      for _ in range(draw.randrange(1, 80))) for _ in range(1000)]
    assert counter.count(texts).tolist() == expected(texts)


def test_dropping_compiled_states_changes_nothing(counter, monkeypatch):
    draw = random.Random(4)
    texts = ["".join(draw.choice("abcdefghij ") for _ in range(300)) + "x" + "ab" * draw.randrange(200) for _ in range(50)]
    monkeypatch.setattr(token_counts, "MOST_STATES", 50)
    assert [int(counter.count([t])[0]) for t in texts] == expected(texts)


def test_long_texts_are_counted_in_parts(counter, monkeypatch):
    texts = ["One two, three 4\n\n five's  six " * 300, "ab cd " * 500, "x" * 3000]
    monkeypatch.setattr(token_counts, "AT_A_TIME", 500)
    assert counter.count(texts).tolist() == expected(texts)


def test_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = [(r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        n_tokens = expected([text for _, text in docs])
        rows = [(i, len(text.encode()), n, n > 1024) for (i, text), n in zip(docs, n_tokens, strict=True)]
        found = [tuple(r) for r in document_token_counts(spark, folder).collect()]
        assert sorted(found, key=str) == sorted(rows, key=str)


def test_nulls_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "two words", "z"), (3, "two words", "z")],
                                 "doc_id long, text string, n_tokens string")
    counted = token_counts.with_token_counts(docs, tokenizer=TOKENIZER)
    assert [(r["doc_id"], r["n_tokens"]) for r in counted.collect()] == [(1, 0), (2, 0), (3, 2), (3, 2)]
    assert token_counts.with_token_counts(docs.limit(0), tokenizer=TOKENIZER).count() == 0


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.compile_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
