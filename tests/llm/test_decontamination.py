import random

import pyarrow as pa

from shelfscope.llm.decontamination import drop_leaking, find_leaks, index_items, leaks_in_block
from shelfscope.llm.text_arrays import text_blocks
from tests.llm.documents import ODD, sentences, table

ITEMS = [(k, " ".join(sentences(k, 3))) for k in range(20)] + [(20, "short"), (21, None), (None, "x" * 90)]


def test_edited_items_are_found_and_others_are_not(spark):
    pick, texts, expected = random.Random(4), list(ODD), set()
    for k in range(20):
        item = list(ITEMS[k][1])
        edits = int(len(item) * (0.07 if k % 4 else 0.3))
        for at in pick.sample(range(len(item)), edits):
            item[at] = pick.choice(["", "q", item[at] + "q"])
        texts.append(" ".join(sentences(k + 100, 4)) + "\n" + "".join(item).upper() + " more words")
        if k % 4:
            expected.add((len(texts) - 1, k))
    docs = table(spark, texts)
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == expected
    clean = drop_leaking(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in expected}
    assert find_leaks(docs.limit(0), benchmark).collect() == []
    assert find_leaks(docs, benchmark.limit(0)).collect() == []


def test_white_space_and_benchmark_blocks_do_not_matter(spark):
    texts = [ITEMS[0][1].replace(" ", "  "), ITEMS[1][1].replace(". ", ".\n    "), "\t \n" + ITEMS[2][1], "no item", None]
    docs, benchmark = table(spark, texts), spark.createDataFrame(ITEMS, "item_id long, text string")
    for size in (8 << 20, 700):
        assert sorted(map(tuple, find_leaks(docs, benchmark, size).collect())) == [(0, 0, 0), (1, 1, 0), (2, 2, 0)]
        assert {r.doc_id for r in drop_leaking(docs, benchmark, size).collect()} == {3, 4}


def found_in(texts, items):
    block, = text_blocks(pa.array(texts))
    return leaks_in_block(block, index_items(items))


def test_edits_near_the_ends_of_an_item_are_found_at_any_place():
    item = " ".join(sentences(3, 2))[:100]
    edited = [item[:at] + item[at + 8:] for at in (4, 88)] + [item[:at] + "#" * 8 + item[at:] for at in (4, 96)]
    texts = ["=" * before + text + "=" * 50 for text in edited for before in range(40)]
    assert {row for row, _ in found_in(texts, [(0, item)])} == set(range(len(texts)))


def test_short_items_are_found():
    # Questions made up for the test.
    items = [(0, "Who ran first?"), (1, "why me"), (2, "Name the three rivers of Oz"), (3, "é?"), (4, " "), (5, "why me")]
    texts = ["so who ran first? he", "“Why \n me”", "why men", "name the three rivers off Oz", "", "anywhy me", "é?", "why", "me",
             "who ran last?", "x why me"]
    # Items shorter than a q-gram are numbered after the others: 2 and 4 are "why me".
    assert found_in(texts, items).keys() == {(0, 0), (3, 1), (1, 2), (1, 4), (10, 2), (10, 4), (6, 3)}
    assert found_in(texts, items[1:2]).keys() == {(1, 0), (10, 0)}
