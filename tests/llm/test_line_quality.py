import re

from shelfscope.llm.line_quality import quality, text_measures, without_boilerplate
from tests.llm.documents import ODD, WORD, sentences, table


def brute_force(text):
    text = text or ""
    words, windows = WORD.findall(text), {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {j for places in windows.values() if len(places) > 1 for i in places for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_measures_equal_brute_force(spark):
    loop = " ".join("abcdefghij")
    texts = [*ODD[:6], "a\nb\na\n \n \nb", f"{loop} x {loop} y {loop}", "a b c d e f g h", "é# |x|\x0b\x0cÜ < > $5"]
    rows = text_measures(table(spark, texts).select("doc_id", "text")).collect()
    assert {r.doc_id: tuple(r)[2:] for r in rows} == {i: brute_force(t) for i, t in enumerate(texts)}


def test_documents_of_shared_lines_are_rejected(spark):
    notice = "\n".join(sentences(1, 4))
    own = ["\n".join(sentences(k, 8)) for k in range(10, 25)]
    docs = table(spark, [*[f"{text}\n{notice}" for text in own], notice + "\nBye.", None])
    rows = {r.doc_id: r for r in quality(docs).collect()}
    assert all(rows[i].kept and rows[i].n_boilerplate_words == 36 for i in range(len(own)))
    assert not rows[15].base_failed and not rows[15].kept
    assert rows[16].base_failed and not rows[16].kept
    assert {r.doc_id: r.text for r in without_boilerplate(docs).collect()}[0] == own[0]
    assert quality(docs.limit(0)).collect() == []


def test_notices_count_in_large_sources(spark):
    notice = "\n".join(sentences(1, 4))
    texts = ["\n".join(sentences(k, 3)) for k in range(10, 1510)]
    docs = table(spark, [f"{text}\n{notice}" for text in texts[:12]] + texts[12:] + [notice])
    rows = {r.doc_id: r for r in quality(docs).collect()}
    assert not rows[1500].kept and rows[0].n_boilerplate_words == 36 and rows[12].n_boilerplate_words == 0
    assert {r.doc_id: r.text for r in without_boilerplate(docs).collect()} == {**dict(enumerate(texts)), 1500: ""}


def test_copies_are_one_document(spark):
    text = "\n".join(sentences(1, 8))
    assert all(r.kept for r in quality(table(spark, [text] * 40)).collect())
