"""Small document tables, made up for the tests."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, token string, class int"

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentences(seed, count, words=9):
    """Made-up sentences of random words."""
    pick = random.Random(seed)
    make = lambda: "".join(pick.choices("abcdefghiklmnoprstuvwz", k=pick.randint(2, 9)))
    return [" ".join(make() for _ in range(words)).capitalize() + "." for _ in range(count)]


def table(spark, texts):
    """Documents with ids from 0, and more columns whose names the jobs use themselves."""
    rows = [(i, t, "en", "site", len(t or ""), "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


#: Texts that every job has to bear: nothing, blanks only, one word, symbols, a very long text.
ODD = [None, "", " \n\t ", "word", "###", "ab " * 30_000, "ab " * 30_000]
