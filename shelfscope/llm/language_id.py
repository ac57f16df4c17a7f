"""Which language a text is written in.

A text becomes the average of the embeddings of its subwords (runs of three and
four letters, hashed into buckets), and a linear softmax turns that average
into a probability for each language. Training runs in numpy on a bounded,
balanced sample of labelled texts. Since both layers are linear, each bucket's
contribution to each language is worked out once after training, and a
prediction only averages table rows over the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.text_arrays import LOWER, TextBlock, small_batches, text_blocks

#: Labelled texts per language that training expects to read.
TEXTS_PER_LANGUAGE = 800

#: Scores below this are rejections: the text is more likely not in the predicted language.
MIN_SCORE = 0.5

BUCKETS, DIMENSIONS, EPOCHS, RATE = 1 << 16, 16, 6, 2.0

#: Prediction for texts that hold no letter.
UNDETERMINED = "und"

#: Letters keep their lower-case byte; all other ASCII bytes part subwords like a blank.
_LETTER = LOWER.copy()
_LETTER[:128][[not chr(b).isalpha() for b in range(128)]] = 0x20

_SHARES = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """`weights[b]` is what bucket b adds to each language's logit; the last row, for no subword, is zero."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def scores(self, logits: np.ndarray) -> np.ndarray:
        """Calibrated probabilities, one row for each row of logits."""
        logits = logits / self.temperature
        powers = np.exp(logits - logits.max(axis=1, keepdims=True))
        return powers / powers.sum(axis=1, keepdims=True)


def subword_buckets(block: TextBlock) -> list[np.ndarray]:
    """For 3-letter and 4-letter subwords, the bucket at each byte; BUCKETS where none begins."""
    data = np.zeros(len(block.data) + 3, dtype=np.uint32)
    data[:-3] = _LETTER[block.data]
    size = len(block.data)
    found = []
    hashes = data[:size] * np.uint32(0x9E3779B1) + data[1:size + 1] * np.uint32(0x85EBCA77)
    blank = (data[:size] == 0x20) & (data[1:size + 1] == 0x20)
    for length, factor in ((3, 0xC2B2AE3D), (4, 0x27D4EB2F)):
        hashes = hashes + data[length - 1:size + length - 1] * np.uint32(factor)
        buckets = ((hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
        buckets = buckets.astype(np.int32)
        buckets[blank] = BUCKETS
        ends = block.starts[1:]
        for back in range(1, length):
            buckets[ends[ends >= back] - back] = BUCKETS
        found.append(buckets)
    return found


def text_logits(block: TextBlock, model: LanguageModel) -> np.ndarray:
    """One row of logits for each text of a block."""
    sums = np.zeros((len(block), len(model.languages)))
    counts = np.zeros(len(block))
    filled = np.flatnonzero(np.diff(block.starts))
    if len(filled):
        for buckets in subword_buckets(block):
            sums[filled] += np.add.reduceat(model.weights[buckets], block.starts[filled], axis=0)
            counts[filled] += np.add.reduceat((buckets < BUCKETS).astype(np.float64), block.starts[filled])
    return sums / np.maximum(counts, 1)[:, None] + model.bias


def _subword_counts(text: Column) -> Column:
    """The distinct buckets of each text and how often each occurs."""

    @F.arrow_udf("struct<buckets array<int>, counts array<int>>")
    def counted(texts: pa.Array) -> pa.Array:
        rows = []
        for block in text_blocks(texts):
            found = subword_buckets(block)
            for first, last in zip(block.starts[:-1], block.starts[1:]):
                buckets, counts = np.unique(np.concatenate([f[first:last] for f in found]), return_counts=True)
                known = buckets < BUCKETS
                rows.append({"buckets": buckets[known].astype(np.int32), "counts": counts[known].astype(np.int32)})
        return pa.array(rows, pa.struct([("buckets", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]))

    return counted(text)


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on (doc_id, text, lang); rows with a null are skipped.

    Reads about `texts_per_language` whole texts of each language, chosen by a
    hash of doc_id.
    Every sixth of them sets the temperature instead of the embeddings.
    Without labelled rows the model knows no language.
    """
    small_batches(labelled.sparkSession)
    labelled = labelled.select("doc_id", "text", "lang").dropna()
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0)), np.zeros(0), 1.0)
    share = F.create_map(*[F.lit(x) for lang in languages for x in
                           (lang, min(_SHARES, texts_per_language * _SHARES // sizes[lang] + 1))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(_SHARES)) < share[F.col("lang")])
    rows = (chosen.select("doc_id", "lang", _subword_counts(F.col("text")).alias("subwords"))
            .select("doc_id", "lang", "subwords.*").orderBy("doc_id", "lang").toArrow())
    order = np.random.default_rng(7).permutation(len(rows))
    kinds = np.searchsorted(languages, rows["lang"].to_numpy())
    texts = [(kinds[i], rows["buckets"][i].values.to_numpy(), rows["counts"][i].values.to_numpy().astype(float))
             for i in order.tolist()]
    return _fit([t for t in texts if len(t[1])], languages)


def _fit(texts: list[tuple[int, np.ndarray, np.ndarray]], languages: list[str]) -> LanguageModel:
    """Stochastic gradient descent, one text a step, then the temperature that suits unseen texts best."""
    embeddings = np.random.default_rng(11).normal(0, 0.1, (BUCKETS + 1, DIMENSIONS))
    softmax, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    held, learned = texts[::6], [t for i, t in enumerate(texts) if i % 6] or texts
    steps, total = 0, max(1, EPOCHS * len(learned))
    for _ in range(EPOCHS):
        for kind, buckets, counts in learned:
            rate = RATE * (1 - steps / total)
            steps += 1
            shares = counts / counts.sum()
            mean = shares @ embeddings[buckets]
            logits = mean @ softmax + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[kind] -= 1
            back = softmax @ error
            softmax -= rate * np.outer(mean, error)
            bias -= 0.01 * rate * error
            # Frequent subwords take smaller steps than their share, or rare ones would never move.
            embeddings[buckets] -= rate * np.outer(np.sqrt(shares), back)
    weights = embeddings @ softmax
    weights[BUCKETS] = 0
    model = LanguageModel(languages, weights, bias, 1.0)
    if not held:
        return model
    logits = np.array([counts @ weights[buckets] / counts.sum() + bias for _, buckets, counts in held])
    kinds = np.array([kind for kind, _, _ in held])

    def loss(temperature: float) -> float:
        scores = LanguageModel(languages, weights, bias, temperature).scores(logits)
        return -np.log(np.maximum(scores[np.arange(len(kinds)), kinds], 1e-12)).mean()

    return LanguageModel(languages, weights, bias, min(2.0 ** np.arange(-3, 5), key=loss))


def language(text: Column, spark: SparkSession, model: LanguageModel) -> Column:
    """(lang, score) of each text: the likeliest language and its calibrated probability.

    A null text or one without a letter is `und` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang string, score double>")
    def predicted(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        if shared.value.languages:
            for block in text_blocks(texts):
                found = shared.value.scores(text_logits(block, shared.value))
                best = found.argmax(axis=1)
                names += [shared.value.languages[i] for i in best.tolist()]
                scores.append(found[np.arange(len(best)), best])
        names, scores = names or [UNDETERMINED] * len(texts), np.concatenate([*scores, np.zeros(0)])
        if len(scores) < len(texts):
            scores = np.zeros(len(texts))
        known = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        return pa.StructArray.from_arrays([pc.if_else(known, pa.array(names, pa.string()), UNDETERMINED),
                                           pc.if_else(known, pa.array(scores), 0.0)], fields=list(kind))

    return predicted(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the model on: a third of all, by a hash of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def predict_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document.

    Learns from the text and `lang` of documents that aren't held out and
    predicts from the text alone. Other columns are ignored; repeated rows get
    a row each; an empty table gives an empty one.
    """
    model = train(docs.where(~held_out(F.col("doc_id"))))
    found = language(F.col("text"), docs.sparkSession, model)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every row of the documents table."""
    return predict_languages(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_known_languages(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents whose language is recognised; all columns stay as they are.

    Rejected are null texts, texts without letters and those whose score is
    below `min_score`. If no document has a `lang` to learn from, only null
    texts and those without letters go.
    """
    model = train(docs.where(~held_out(F.col("doc_id"))))
    found = language(F.col("text"), docs.sparkSession, model)
    if not model.languages:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= min_score))
