"""Finding credentials in texts.

Three rules match credentials by their form. A fourth finding compares two
character Markov models, one of random strings and one of the corpus' ordinary
identifiers and words: a long run of key characters whose log-likelihood ratio
clearly favours the random model is reported as well.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.text_arrays import TextBlock, text_blocks, word_spans

#: Rule, its pattern, and how long the match or its last group must be.
RULES = (
    ("assign", re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                          r"""([A-Za-z0-9+/_.=-]+)"""), 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 18),
    ("hex", re.compile(r"[0-9a-f]+"), 16),
)

#: Texts that match none of these cannot match a rule.
_HINT = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}"""
         r"""|AKIA[A-Z0-9]{14}|[0-9a-f]{16}""")

#: The kind of findings that the Markov models add.
RANDOM = "random"

#: Shortest run that the models judge, and the log-likelihood ratio (in nats) it must reach.
MIN_RUN, MIN_RATIO = 20, 25.0

#: Texts from which the ordinary model learns.
SAMPLE_TEXTS = 2000

KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_=-"

#: Character sets that keys are drawn from, for the labelled random strings.
KEY_ALPHABETS = (string.digits + "abcdef", string.ascii_letters + string.digits,
                 string.ascii_letters + string.digits + "+/", string.ascii_uppercase + string.digits)

_CODES = np.full(256, len(KEY_CHARACTERS), dtype=np.int64)
_CODES[list(KEY_CHARACTERS.encode())] = np.arange(len(KEY_CHARACTERS))
_OUTSIDE = _CODES == len(KEY_CHARACTERS)


@dataclass(frozen=True)
class RandomnessModel:
    """`ratios[a, b]`: by how much character b after a favours random strings over ordinary ones."""

    ratios: np.ndarray


def transitions(strings: list[str]) -> np.ndarray:
    """How often each key character follows each other one."""
    codes = _CODES[np.frombuffer("\0".join(strings).encode(), dtype=np.uint8)]
    size = len(KEY_CHARACTERS) + 1
    return np.bincount(codes[:-1] * size + codes[1:], minlength=size * size).reshape(size, size)[:-1, :-1]


def fit_randomness(ordinary: np.ndarray, random: np.ndarray) -> RandomnessModel:
    """Two first-order Markov models from transition counts, as their log-likelihood ratios.

    A pair that was never met has the mean share of its second character.
    """
    def logs(counts: np.ndarray) -> np.ndarray:
        after = (counts.sum(axis=0) + 1) / (counts.sum() + counts.shape[0])
        return np.log((counts + 20 * after) / (counts.sum(axis=1, keepdims=True) + 20))

    return RandomnessModel(logs(random) - logs(ordinary))


def labelled_random(per_alphabet: int = 2000, length: int = 40) -> np.ndarray:
    """Transition counts of random keys, drawn evenly from each alphabet."""
    draw = np.random.default_rng(3)
    return transitions(["".join(draw.choice(list(letters), length))
                        for letters in KEY_ALPHABETS for _ in range(per_alphabet)])


def train(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> RandomnessModel:
    """Learn ordinary identifiers from about `sample_texts` whole texts, chosen by a hash of doc_id.

    Runs that a rule reports are left out. An empty table leaves the ordinary
    model even over all characters.
    """
    share = min(1.0, sample_texts / max(1, docs.count()))
    size = len(KEY_CHARACTERS)

    @F.arrow_udf("array<long>")
    def counted(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.fill_null("").to_pylist():
            for _, pattern, _ in RULES:
                text = pattern.sub(lambda m: m[0] if len(m[0]) < 12 else " ", text)
            rows.append(transitions(re.findall(r"[A-Za-z0-9+/_=-]{4,}", text) or [""]).ravel()
                        if len(text) > 1 else np.zeros(size * size, dtype=np.int64))
        return pa.array(rows, pa.list_(pa.int64()))

    counts = (docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
              .select(F.posexplode(counted(F.col("text"))).alias("pair", "n")).where("n > 0")
              .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    ordinary = np.zeros(size * size)
    ordinary[counts["pair"]] = counts["n"]
    return fit_randomness(ordinary.reshape(size, size), labelled_random())


def random_runs(block: TextBlock, model: RandomnessModel, min_run: int, min_ratio: float) -> list[tuple[int, int]]:
    """Begin and end, within the block, of the runs of key characters that look random."""
    begins, ends = word_spans(block, _OUTSIDE)
    long = ends - begins >= min_run
    begins, ends = begins[long], ends[long]
    if not len(begins):
        return []
    lengths = ends - begins
    starts = np.cumsum(lengths) - lengths
    codes = _CODES[block.data[np.repeat(begins - starts, lengths) + np.arange(lengths.sum())]]
    ratios = np.zeros(len(codes))
    ratios[1:] = model.ratios[codes[:-1], codes[1:]]
    ratios[starts] = 0
    found = np.add.reduceat(ratios, starts) >= min_ratio
    return list(zip(begins[found].tolist(), ends[found].tolist()))


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, rule number) of the rules' matches, in code points, by start."""
    return sorted((m.start(), m.end(), kind) for kind, (_, pattern, least) in enumerate(RULES)
                  for m in pattern.finditer(text) if len(m[m.lastindex or 0]) >= least)


def _points(data: np.ndarray) -> int:
    """Code points in UTF-8 bytes."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def secret_spans(text: Column, spark: SparkSession, model: RandomnessModel, min_run: int = MIN_RUN,
                 min_ratio: float = MIN_RATIO) -> Column:
    """Every finding in a text as an array of (kind, start, end), by start, then by kind.

    Ends are exclusive and count code points. Findings of the models that
    touch a rule's match are left to the rule. Null and empty texts have none.
    """
    shared = spark.sparkContext.broadcast(model)
    names = [name for name, _, _ in RULES] + [RANDOM]
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("array<struct<kind string, start long, end long>>")
    def found(texts: pa.Array) -> pa.Array:
        hints = np.flatnonzero(pc.match_substring_regex(texts, _HINT).fill_null(False)).tolist()
        spans = {row: rule_spans(texts[row].as_py()) for row in hints}
        for block in text_blocks(texts):
            runs = random_runs(block, shared.value, min_run, min_ratio)
            for (begin, end), row in zip(runs, block.row_of(np.array([b for b, _ in runs], dtype=np.int64)).tolist()):
                first = _points(block.data[block.starts[row]:begin])
                last = first + end - begin
                known = spans.setdefault(block.first + row, [])
                if all(e <= first or s >= last for s, e, kind in known if kind < len(RULES)):
                    known.append((first, last, len(RULES)))
        return pa.array([[{"kind": names[k], "start": s, "end": e} for s, e, k in
                          sorted(spans.get(row, ()), key=lambda x: (x[0], x[2]))] for row in range(len(texts))],
                        pa.list_(item))

    return found(text)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) of every document; repeated rows get a row each, other columns are ignored."""
    return docs.select("doc_id", secret_spans(F.col("text"), docs.sparkSession, train(docs)).alias("secrets"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the credentials in every row of the documents table.

    `spans` joins all findings as kind:start:end; `base_sha256` hashes the same
    string of the rules' findings alone.
    """
    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return scan_secrets(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", *[count(name) for name, _, _ in RULES],
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != RANDOM)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"), count(RANDOM))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with `mark` in place of every finding; n_chars, if there, follows the new text."""
    docs = docs.withColumn("text", redacted(F.col("text"), secret_spans(
        F.col("text"), docs.sparkSession, train(docs)), mark))
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else docs


def redacted(text: Column, secrets: Column, mark: str) -> Column:
    """`text` with `mark` for every span; what overlapping spans cover becomes one mark."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(state: Column, span: Column) -> Column:
        kept = F.when(span["start"] >= state["at"],
                      F.concat(text.substr((state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int")),
                               F.lit(mark))).otherwise(F.lit(""))
        return F.struct(F.concat(state["done"], kept).alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, lambda s: F.concat(
        s["done"], text.substr((s["at"] + 1).cast("int"), F.length(text))))).otherwise(text)
