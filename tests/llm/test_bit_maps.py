"""A full map only costs speed: results stay the same."""

import pytest

from shelfscope.llm import bit_maps
from shelfscope.llm.repeated_bytes import remove_repeated_bytes
from shelfscope.llm.repeated_sentences import remove_repeats
from shelfscope.llm.similar_documents import Similarity, similar_groups
from tests.llm.documents import sentences, table


@pytest.mark.parametrize("job", [remove_repeats, remove_repeated_bytes, lambda docs: similar_groups(docs, Similarity())])
def test_full_maps_change_no_result(spark, monkeypatch, job):
    parts = [" ".join(sentences(k, 12)) for k in range(12)]
    texts = [parts[k % 12] + " " + parts[(k * 5 + 1) % 12] + "!" * (k % 3) for k in range(60)]
    docs = table(spark, texts)
    expected = sorted(map(tuple, job(docs).collect()))
    monkeypatch.setattr(bit_maps, "LEAST_BITS", 8)
    monkeypatch.setattr(bit_maps, "MOST_BITS", 8)
    assert sorted(map(tuple, job(docs).collect())) == expected
