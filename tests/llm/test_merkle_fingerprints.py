import hashlib
import re

from pyspark.sql import functions as F

from shelfscope.llm.merkle_fingerprints import document_fingerprints, fingerprint, likeness, merkle_tree, with_edit_place
from tests.llm.documents import ODD, table

TEXT = "One two three. Four five\nsix seven\n\nEight nine ten. Eleven?  Twelve"


def compared(spark, pairs):
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "*", merkle_tree(F.col("a")).alias("x"), merkle_tree(F.col("b")).alias("y"))
    return with_edit_place(rows, "x", "y").select(
        "*", likeness(F.col("x"), F.col("y")).alias("like"), fingerprint(F.col("x")).alias("fx"),
        fingerprint(F.col("y")).alias("fy")).collect()


def test_pieces_make_up_the_text(spark):
    pieces = ["One two three. ", "Four five\n", "six seven\n\n", "Eight nine ten. ", "Eleven?  ", "Twelve"]
    assert "".join(pieces) == TEXT
    found = table(spark, [TEXT]).select(fingerprint(merkle_tree(F.col("text")))).first()[0]
    expected = [hashlib.md5(p.encode()).hexdigest()[:8] for p in pieces]
    assert re.split("[,;/]", found.split(":")[1]) == expected
    assert re.sub("[^,;/]", "", found.split(":")[1]) == ",;/,,"


def test_likeness_and_place_of_edits(spark):
    pairs = [(TEXT, TEXT), (TEXT, TEXT.replace("nine", "9")), (TEXT, TEXT + " "), (TEXT, "Other words."),
             (TEXT, TEXT.replace("six seven\n", "")), (None, ""), ("", "a")]
    rows = compared(spark, pairs)
    assert [r.fx == r.fy for r in rows] == [True, False, False, False, False, True, False]
    assert [round(r.like, 3) for r in rows] == [1.0, round(10 / 12, 3), round(10 / 12, 3), 0.0, round(8 / 11, 3), 1.0, 0.0]
    places = [(r.edit_section, r.edit_paragraph, r.edit_piece) for r in rows]
    assert places == [(None,) * 3, (1, 0, 0), (1, 0, 2), (0, 0, 0), (0, 0, 1), (None,) * 3, (0, 0, 0)]


def test_odd_documents(spark):
    rows = document_fingerprints(table(spark, ODD + ["A b.", "A  b."])).orderBy("doc_id").collect()
    assert [r.n_chars for r in rows] == [len(t or "") for t in ODD + ["A b.", "A  b."]]
    prints = [r.fingerprint for r in rows]
    assert prints[0] == prints[1] and prints[5] == prints[6]
    assert len(set(prints)) == len(prints) - 2
    assert document_fingerprints(table(spark, []).limit(0)).count() == 0
