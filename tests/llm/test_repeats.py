from hashlib import sha256

from shelfscope.llm import repeated_bytes
from shelfscope.llm.repeated_bytes import remove_repeated_bytes, repeated_spans
from shelfscope.llm.repeated_sentences import remove_repeats
from tests.llm.documents import ODD, sentences, table


def brute_force(texts, length=100):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for s in range(len(data) - length + 1):
            if data[s:s + length] in seen:
                covered[s:s + length] = b"\1" * length
            seen.add(data[s:s + length])
        kept = bytes(b for b, c in zip(data, covered) if not c)
        spans = sum(c and (not i or not covered[i - 1]) for i, c in enumerate(covered))
        out[i] = (len(data), sum(covered), spans, sha256(kept).hexdigest())
    return out


def test_repeated_bytes_equal_brute_force(spark):
    passage = " ".join(sentences(1, 4))
    texts = [*ODD[:5], "a" * 400, "ab" * 300, "x" * 99, "x" * 100, "x" * 101, "é" * 120, "q" + "é" * 120,
             "abc" * 60 + "zz" + "abc" * 60]
    texts += [" ".join(sentences(k, 3)) + passage[k:] + " ".join(sentences(k + 50, 3)) for k in range(2, 9)]
    rows = remove_repeated_bytes(table(spark, texts)).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, sha256(r.kept).hexdigest()) for r in rows}
    assert got == brute_force(texts)
    assert remove_repeated_bytes(table(spark, texts).limit(0)).collect() == []


def test_widely_shared_phrases_are_split_over_tasks(spark, monkeypatch):
    phrase = "a phrase that all texts share, longer than a part of forty bytes but shorter than a whole string"
    texts = [sentences(k, 1, 20)[0] + phrase + sentences(k % 25 + 100, 1, 20)[0] for k in range(60)]
    ranked = []
    monkeypatch.setattr(repeated_bytes, "later_strings", lambda s, f=repeated_bytes.later_strings: ranked.append(1) or f(s))
    covered = {(r.doc_id, b) for r in repeated_spans(table(spark, texts), 1000).collect() for b in range(r.begin, r.end)}
    seen, expected = set(), set()
    for i, text in enumerate(texts):
        for b in range(len(text) - 99):
            if text[b:b + 100] in seen:
                expected |= {(i, at) for at in range(b, b + 100)}
            seen.add(text[b:b + 100])
    assert ranked and covered == expected


def test_passages_go_from_all_but_the_first_document(spark):
    passage = " ".join(sentences(1, 7))
    own = [" ".join(sentences(k, 5)) for k in range(10, 16)]
    texts = [own[0] + " " + passage, "in the middle of " + passage + " and on", own[1], None, *own[2:4], passage]
    rows = {r.doc_id: r for r in remove_repeats(table(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[2].text == texts[2] and rows[3].text is None
    assert rows[1].text.split() == "in the middle of and on".split()
    assert rows[6].text == "" and rows[6].n_removed == len(passage)


def test_passages_without_sentence_borders_go(spark):
    plain = lambda seed, count: " ".join(sentences(seed, 1, count)).lower().rstrip(".")
    passages = [plain(k, 50 + k % 11) for k in range(200)]
    texts = [f"{plain(1000 + 7 * k + n, 5 + (3 * k + 11 * n) % 40)} {p} {plain(5000 + 7 * k + n, 30)}"
             for n in range(2) for k, p in enumerate(passages)]
    rows = {r.doc_id: r for r in remove_repeats(table(spark, texts)).collect()}
    assert all(rows[k].text == texts[k] for k in range(200))
    lost = [len(texts[k].split()) - len(rows[k].text.split()) for k in range(200, 400)]
    assert min(lost) >= 20 and sum(lost) > 0.7 * sum(len(p.split()) for p in passages)
    assert all(rows[200 + k].n_removed <= len(p) + 1 for k, p in enumerate(passages))


def test_sentence_job_bears_odd_rows(spark):
    docs = table(spark, ODD)
    assert len(remove_repeats(docs.union(docs)).collect()) == 2 * len(ODD)
    assert remove_repeats(docs.limit(0)).collect() == []
