import random
import re

import numpy as np
import pyarrow as pa

from shelfscope.llm.secret_scan import (KEY_ALPHABETS, MIN_RATIO, fit_randomness, labelled_random, random_runs,
                                        redact_secrets, scan_secrets, transitions)
from shelfscope.llm.text_arrays import text_blocks
from tests.llm.documents import ODD, table

# Credentials made up for the test.
HEX = "0123456789abcdef01"
TEXTS = [f"é token: {HEX} end", "Password = 'short' and secret=longenough12", "AKIA" + "Q7" * 8, "nothing here", *ODD]


def test_rules_give_code_points(spark):
    rows = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in scan_secrets(table(spark, TEXTS)).collect()}
    assert rows[0] == [("assign", 2, 27), ("hex", 9, 27)]
    assert rows[1] == [("assign", 23, 42)]
    assert rows[2] == [("access", 0, 20)]
    assert not any(rows[i] for i in range(3, len(TEXTS)))
    assert scan_secrets(table(spark, TEXTS).limit(0)).collect() == []


def test_redaction_leaves_the_rest(spark):
    docs = redact_secrets(table(spark, TEXTS))
    rows = {r.doc_id: r for r in docs.collect()}
    assert rows[0].text == "é [secret] end" and rows[0].n_chars == 14
    assert rows[3].text == TEXTS[3] and rows[4].text is None
    assert docs.columns == table(spark, TEXTS).columns


def test_models_tell_keys_from_identifiers(sf001):
    import pyarrow.parquet as pq
    words = re.findall("[A-Za-z]{4,}", " ".join(pq.read_table(f"{sf001}/documents.parquet")["text"].to_pylist()))
    model = fit_randomness(transitions(words[::2]), labelled_random())
    pick = random.Random(8)
    keys = ["".join(pick.choices(KEY_ALPHABETS[k % 3], k=40)) for k in range(300)]
    names = ["_".join(pick.choices(words[1::2], k=5)) for _ in range(300)]
    found = [[len(random_runs(block, model, 20, MIN_RATIO)) for block in text_blocks(pa.array([t]))] for t in keys + names]
    assert np.sum(found[:300]) >= 285 and np.sum(found[300:]) <= 3
