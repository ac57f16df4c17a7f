"""How many tokens a word-level BPE tokenizer makes of each text.

Only the counts are needed, so no text is encoded one by one. Texts are cut
into words, the distinct new words of a block are laid out as ragged numpy
arrays of symbols, and every round merges, in all words at once, each word's
pair of lowest rank. A word's count is the number of symbols that survive.
"""

from __future__ import annotations

import json
import os
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The tokenizer's own split pattern; white space between matches is dropped.
#: A line feed is kept, to tell where one string ends and the next begins.
WORDS_AND_BREAKS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")

#: Word counts a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000

#: Texts split at once, and new words merged at once: few enough to stay in cache.
TEXTS_AT_ONCE, WORDS_AT_ONCE = 1000, 10_000

#: Tokens that fit the context window of the models being trained.
TOKEN_LIMIT = 2048

_NO_PAIR = np.int64(1 << 40)


@dataclass(frozen=True)
class MergeTable:
    """A BPE vocabulary as arrays, small enough to send to every task.

    `inner` and `final` give the symbol of each byte inside a word and at its
    end. `pairs` holds left * size + right in ascending order, with the rank
    and the merged symbol of each.
    """

    inner: np.ndarray
    final: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    size: int
    special: tuple[str, ...]


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


def load_merges(path: str) -> MergeTable:
    """Read a tokenizer file whose model is BPE with a suffix at word ends."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model = content["model"]
    vocab, suffix = model["vocab"], model["end_of_word_suffix"]
    size = max(vocab.values()) + 1
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    keys = np.array([vocab[a] * size + vocab[b] for a, b in merges], dtype=np.int64)
    order = np.argsort(keys)
    letters = byte_letters()
    return MergeTable(
        inner=np.array([vocab[x] for x in letters], dtype=np.int64),
        final=np.array([vocab[x + suffix] for x in letters], dtype=np.int64),
        pairs=keys[order], ranks=order.astype(np.int64),
        merged=np.array([vocab[a + b] for a, b in merges], dtype=np.int64)[order],
        size=size,
        special=tuple(t["content"] for t in content["added_tokens"]))


def merge_words(words: list[str], table: MergeTable) -> np.ndarray:
    """The number of symbols left of each word once no pair can be merged."""
    counts = np.zeros(len(words), dtype=np.int64)
    if not words:
        return counts
    _, offsets, values = pa.array(words, pa.large_string()).buffers()
    lengths = np.diff(np.frombuffer(offsets, dtype=np.int64, count=len(words) + 1))
    data = np.frombuffer(values, dtype=np.uint8, count=int(lengths.sum()))
    word = np.repeat(np.arange(len(words)), lengths)
    last = np.cumsum(lengths) - 1
    symbols = table.inner[data]
    symbols[last] = table.final[data[last]]

    def places(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left * table.size + right
        at = np.minimum(np.searchsorted(table.pairs, keys), len(table.pairs) - 1)
        return at, table.pairs[at] == keys

    def rank(at: np.ndarray) -> np.ndarray:
        """Ranks of the pairs that begin at `at`, all of which have a right neighbour."""
        place, known = places(symbols[at], symbols[at + 1])
        return np.where(known, table.ranks[place], _NO_PAIR)

    ranks = np.full(len(symbols), _NO_PAIR)
    inside = np.flatnonzero(word[1:] == word[:-1])
    ranks[inside] = rank(inside)
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        sizes = np.diff(np.r_[starts, len(word)])
        lowest = np.minimum.reduceat(ranks, starts)
        done = lowest == _NO_PAIR
        counts[word[starts[done]]] = sizes[done]
        going = np.repeat(~done, sizes)
        symbols, ranks, word = symbols[going], ranks[going], word[going]
        chosen = ranks == np.repeat(lowest[~done], sizes[~done])
        if not chosen.any():
            break
        # In a run such as "aaaa" the chosen pairs overlap: take every other one.
        at = np.flatnonzero(chosen)
        breaks = np.r_[True, np.diff(at) > 1]
        run_start = at[breaks][np.cumsum(breaks) - 1]
        at = at[(at - run_start) % 2 == 0]
        place, _ = places(symbols[at], symbols[at + 1])
        symbols[at] = table.merged[place]
        stays = np.ones(len(symbols), dtype=bool)
        stays[at + 1] = False
        moved = at - np.arange(len(at))
        symbols, ranks, word = symbols[stays], ranks[stays], word[stays]
        changed = np.zeros(len(word), dtype=bool)
        changed[moved] = True
        changed[moved[moved > 0] - 1] = True
        touched = np.flatnonzero(changed)
        ranks[touched] = _NO_PAIR
        touched = touched[touched < len(word) - 1]
        touched = touched[word[touched] == word[touched + 1]]
        ranks[touched] = rank(touched)
    return counts


class WordCounter:
    """Counts tokens of texts; remembers the strings between blanks it has met."""

    def __init__(self, table: MergeTable):
        self.table = table
        self.known: dict[str, int] = {}
        self.special = regex.compile("|".join(map(regex.escape, table.special)) or r"(?!)")

    def learn(self, chunks: list[str]) -> None:
        """Count the tokens of strings that hold no blank."""
        # Lower-casing takes each letter by itself, without the Greek rule for final sigma.
        text = unicodedata.normalize("NFC", "\n".join(chunks)).replace("Σ", "σ").lower()
        words = WORDS_AND_BREAKS.findall(text + "\n")
        breaks = np.flatnonzero(np.fromiter(map("\n".__eq__, words), dtype=bool, count=len(words)))
        counts = merge_words(words, self.table)
        counts[breaks] = 0
        self.known.update(zip(chunks, np.diff(np.r_[0, np.cumsum(counts)[breaks]]).tolist()))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; no token reaches across a blank or a line feed."""
        special = np.zeros(len(texts), dtype=np.int64)
        texts = texts.fill_null("")
        if pc.any(pc.match_substring(texts, "<|")).as_py():
            plain = [self.special.subn("\n", t) for t in texts.to_pylist()]
            special += [n for _, n in plain]
            texts = pa.array([t for t, _ in plain], pa.large_string())
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = lists.flatten().dictionary_encode()
        chunks = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = [c for c in chunks if c not in self.known]
        for first in range(0, len(new), WORDS_AT_ONCE):
            self.learn(new[first:first + WORDS_AT_ONCE])
        counts = np.fromiter(map(self.known.__getitem__, chunks), dtype=np.int64, count=len(chunks))
        sums = np.r_[0, np.cumsum(counts[coded.indices.to_numpy()])]
        ends = np.cumsum(pc.list_value_length(lists).to_numpy())
        return special + sums[ends] - sums[np.r_[0, ends[:-1]]] if len(texts) else special


#: One counter for each tokenizer file, kept while the Python worker lives.
_counters: dict[str, WordCounter] = {}


def token_count(text: Column, spark: SparkSession, tokenizer_file: str) -> Column:
    """The number of tokens of `text`, without begin, end or padding tokens.

    Equals what the tokenizer's library returns. A null or blank text has none.
    """
    shared = spark.sparkContext.broadcast(load_merges(tokenizer_file))

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        if tokenizer_file not in _counters:
            _counters[tokenizer_file] = WordCounter(shared.value)
        parts = [_counters[tokenizer_file].count(texts.slice(first, TEXTS_AT_ONCE))
                 for first in range(0, len(texts), TEXTS_AT_ONCE)]
        return pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *parts]))

    return counted(text)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds `limit` tokens.

    Takes (doc_id, text) and ignores other columns. A null text counts as
    empty; repeated rows are counted each.
    """
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), docs.sparkSession, tokenizer_file).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the documents table, by the tokenizer in $TOKENIZER_DIR."""
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
