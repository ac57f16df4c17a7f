import itertools
import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from shelfscope.llm.pieces import BLANK, Encoder, PieceModel, checked_pieces, encode_documents, load_pieces, piece_ids, piece_text

# Texts made up for the test: runs of blanks, unknown letters, repeated letters.
ODD = ["", " ", "  a  b ", "aaaaaaaaaaaaa", "Hello\nworld\t!", "▁x", "🙂🙂 ᚠᚢ mixed🙂up", "the thethe thanthethan",
       "12345 3.14", "x" * 2000, "日本語と English", "a\u0000b", "Ünïcödé çà", None]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library(model_file, sf001):
    import pyarrow.parquet as pq
    texts = ODD + pq.read_table(f"{sf001}/documents.parquet")["text"].to_pylist()[:150]
    letters = random.Random(5)
    texts += ["".join(letters.choices("aabceehinorst T.,", k=60)) for _ in range(1500)]
    encoder = Encoder(load_pieces(model_file))
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    got = encoder.encode_texts(pa.array(texts)).to_pylist()
    expected = library.encode([t or "" for t in texts])
    assert [t for t, a, b in zip(texts, got, expected) if a != b] == []
    assert [encoder.decode(ids) for ids in got] == [t and t.replace(BLANK, " ") or "" for t in texts]


def test_unigram_scores_match_brute_force():
    scores = {"a": -3.0, "b": -3.5, "ab": -4.0, "ba": -4.2, "aba": -9.0, "bab": -5.0, "aa": -5.9}
    model = PieceModel(list(scores), scores, {p: i for i, p in enumerate(scores)}, 1000, merges=False)
    encoder = Encoder(model)

    def best(text):
        if not text:
            return 0.0
        return max(scores[p] + best(text[len(p):]) for p in scores if text.startswith(p))

    for text in map("".join, itertools.product("ab", repeat=7)):
        pieces = encoder.segment(text)
        assert "".join(pieces) == text
        assert sum(map(scores.get, pieces)) == pytest.approx(best(text))


def test_columns_round_trip(spark, model_file):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] + [(0, "", "x")],
                                 "doc_id long, text string, piece_ids string")
    rows = encode_documents(docs, model_file).collect()
    assert len(rows) == len(ODD) + 1 and all(r.n_pieces == len(r.piece_ids) for r in rows)
    text = piece_text(piece_ids(F.col("text"), spark, model_file), spark, model_file)
    for row in docs.select("text", text.alias("back")).collect():
        assert row.back == (row.text or "").replace(BLANK, " ")
    assert encode_documents(docs.limit(0), model_file).collect() == []


def test_documents_tell_whether_they_decode_to_the_same_text(spark, model_file):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    rows = {r.doc_id: r for r in checked_pieces(docs, model_file).collect()}
    assert {i: r.unchanged for i, r in rows.items()} == {i: BLANK not in (t or "") for i, t in enumerate(ODD)}
    assert {i: r.piece_ids for i, r in rows.items()} == {r.doc_id: r.piece_ids for r in encode_documents(docs, model_file).collect()}
