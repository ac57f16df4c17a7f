import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfscope.llm.token_counts import WordCounter, load_merges, token_counts

# Texts made up for the test: runs, other scripts, special strings, odd white space.
ODD = ["", " \t\n ", "aaaaaaa aaaa aa a", "Hello, WORLD's don't 12345!!!", "ΑΣ ΣΑΣ ὈΔΥΣΣΕΎΣ", "İstanbul ß ǅ",
       "a<|endoftext|>b <|startoftext|><|endoftext", "é vs é ẛ̣", "日本語のテキスト 한국어",
       "🙂🙂👩‍👩‍👧 #$%&***", "x" * 3000, "thethethethe" * 200, " a b​c\x1cd\x85e", None]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(tokenizer_file, texts):
    library = Tokenizer.from_file(tokenizer_file)
    return [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_counts_equal_the_library(tokenizer_file):
    assert WordCounter(load_merges(tokenizer_file)).count(pa.array(ODD)).tolist() == expected(tokenizer_file, ODD)


def test_every_character_alone_and_in_words(tokenizer_file):
    texts = [f"{chr(c)} a{chr(c)}b" for c in range(1, 0x3000) if not 0xD800 <= c < 0xE000]
    got = WordCounter(load_merges(tokenizer_file)).count(pa.array(texts)).tolist()
    differing = [t for t, a, b in zip(texts, got, expected(tokenizer_file, texts)) if a != b]
    assert differing == []


def test_documents(spark, sf001, tokenizer_file):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    rows = docs.limit(300).collect()
    got = {r.doc_id: r for r in token_counts(
        spark.createDataFrame(rows, docs.schema), tokenizer_file).collect()}
    assert [got[r.doc_id].n_tokens for r in rows] == expected(tokenizer_file, [r.text for r in rows])
    assert all(got[r.doc_id].n_bytes == len(r.text.encode()) for r in rows)


def test_empty_table_nulls_and_extra_columns(spark, tokenizer_file):
    schema = "doc_id long, text string, n_tokens string, over_limit int"
    assert token_counts(spark.createDataFrame([], schema), tokenizer_file).collect() == []
    rows = token_counts(spark.createDataFrame([(1, None, "x", 1), (1, None, "x", 1), (None, "a b", None, None)],
                                              schema), tokenizer_file, limit=1).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 0, 0, False), (1, 0, 0, False), (None, 3, 2, True)]
