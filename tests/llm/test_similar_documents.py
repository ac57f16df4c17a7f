import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfscope.llm.similar_documents import Similarity, exploded, keep_first_of_groups, similar_groups
from tests.llm.documents import ODD, WORD, sentences, table


def brute_force(texts, similarity):
    sets, root = [], list(range(len(texts)))
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + similarity.words]) for i in range(max(1, len(words) - similarity.words + 1))}
                    if words else set())
    changed = True
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity.percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(5, 80)])
def test_groups_equal_brute_force(spark, similarity):
    pick, texts = random.Random(2), list(ODD)
    for seed in range(6):
        words = " ".join(sentences(seed, 12)).split()
        for _ in range(9):  # near copies that lie around the threshold, from one another and from the first
            copy = list(words)
            for _ in range(pick.randint(0, 5)):
                copy[pick.randrange(len(copy))] = "other"
            del copy[:pick.randint(0, 3)]
            texts.append(" ".join(copy))
    rows = similar_groups(table(spark, texts), similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts, similarity)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(sentences(1, 10))
    docs = table(spark, [text, text, text + " end", None, None, " ".join(sentences(2, 10))])
    kept = keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5]
    assert keep_first_of_groups(docs.limit(0)).collect() == []


def test_texts_pass_through_python_once(spark, capsys):
    @F.arrow_udf("array<string>")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([text.split() for text in texts.to_pylist()], pa.list_(pa.string()))

    rows = exploded(table(spark, ["a b", "", "c"]).select(words("text").alias("token")), "token")
    rows.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(r.token for r in rows.collect()) == ["a", "b", "c"]
