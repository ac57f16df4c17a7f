"""Encoding texts to SentencePiece ids, and decoding them, inside Spark tasks.

An Aho-Corasick automaton over all pieces reads a string once. At each position
it reports every piece that ends there, and a Viterbi step extends the best
segmentation that reaches the piece's start. In a unigram model any piece may
follow any other and the highest sum of scores wins. In a BPE model a piece may
follow another only if merging would have kept the two apart; that leaves one
path, the one the model's own library returns.

No piece holds a blank except in front, so a string and the blanks before it are
encoded apart from the rest of the text, once, and remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from dataclasses import dataclass
from functools import cached_property
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

BLANK = "▁"

#: Memory for strings between blanks and their ids, after which a Python worker starts afresh, and what each entry costs
#: besides its content.
REMEMBERED_BYTES, ENTRY_BYTES = 128 << 20, 200

#: Texts encoded at once.
TEXTS_AT_ONCE = 500

#: The score of an unknown letter, below the lowest piece, in a unigram model.
UNKNOWN_PENALTY = 10.0

_NORMAL, _BYTE, _BPE = 1, 6, 2

#: A string with the blanks before it.
_STRINGS = re.compile(f"{BLANK}+[^{BLANK}]*")


@dataclass(frozen=True)
class PieceModel:
    """The pieces of a model file: `scores` of those that text can use, `bytes_from` the id of byte 0."""

    pieces: list[str]
    scores: dict[str, float]
    ids: dict[str, int]
    bytes_from: int
    merges: bool


def load_pieces(path: str) -> PieceModel:
    """Read a model with byte fallback whose normaliser leaves text as it is."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
        raise ValueError(f"{path}: models that rewrite their input are not supported")
    byte_ids = [i for i, p in enumerate(proto.pieces) if p.type == _BYTE]
    if len(byte_ids) != 256:
        raise ValueError(f"{path}: the model has no byte fallback")
    normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
    if any(BLANK in piece.lstrip(BLANK) for piece in normal):
        raise ValueError(f"{path}: pieces that reach across blanks are not supported")
    return PieceModel(
        pieces=[p.piece for p in proto.pieces],
        scores={piece: proto.pieces[i].score for piece, i in normal.items()},
        ids=normal, bytes_from=byte_ids[0], merges=proto.trainer_spec.model_type == _BPE)


class Encoder:
    def __init__(self, model: PieceModel):
        self.model = model
        self.letters = {piece for piece in model.ids if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece in model.ids:
            self.automaton.add_word(piece, (len(piece) - 1, model.scores[piece], piece))
        self.automaton.make_automaton()
        self.unknown = min(model.scores.values()) - UNKNOWN_PENALTY
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        self._edges: dict[str, tuple[list, list]] = {}
        self._apart: dict[tuple[str, str], bool] = {}

    def edges(self, piece: str) -> tuple[list, list]:
        """The symbols that stand at the left and right edge of `piece` while it is merged.

        Each comes with the times it exists: from its own merge to the one that
        takes it in. Higher scores merge first, so minus the score is the time.
        """
        if piece not in self._edges:
            scores, symbols = self.model.scores, list(piece)
            born = [-inf] * len(symbols)
            left, right = [], []
            while len(symbols) > 1:
                time, at = min((-scores.get(a + b, -inf), i)
                               for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
                if time == inf:
                    break
                if at == 0:
                    left.append((symbols[0], born[0], time))
                if at == len(symbols) - 2:
                    right.append((symbols[-1], born[-1], time))
                symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
                born[at:at + 2] = [time]
            left.append((symbols[0], born[0], inf))
            right.append((symbols[-1], born[-1], inf))
            # A piece that merging never builds cannot stand in any segmentation.
            self._edges[piece] = (left, right) if len(symbols) == 1 else ([], [])
        return self._edges[piece]

    def apart(self, before: str, after: str) -> bool:
        """Whether merging keeps two neighbouring pieces apart; with nothing before, whether it builds the second.

        It does not if, at some time, the symbols on both sides of their border
        form a piece that comes before what takes in either. Of equal merges
        the leftmost goes first.
        """
        pair = (before, after)
        if pair not in self._apart:
            ends, starts = self.edges(before)[1] if before else [], self.edges(after)[0]
            joined = not starts or bool(before) and not ends
            for a, a_from, a_to in ends:
                for b, b_from, b_to in starts:
                    time = -self.model.scores.get(a + b, -inf)
                    if time < a_to and time <= b_to and time < inf and max(a_from, b_from) < min(a_to, b_to):
                        joined = True
            self._apart[pair] = not joined
        return self._apart[pair]

    def segment(self, text: str) -> list[str]:
        """The best pieces of a string of known letters, in one pass over it."""
        merges, known = self.model.merges, self._apart
        # What is known of the text before each letter; the last place stands for the empty start.
        best, ending = [-inf] * len(text) + [0.0], [""] * (len(text) + 1)
        for last, (others, score, piece) in self.automaton.iter(text):
            before = last - others - 1
            score += best[before]
            if score > best[last]:
                if merges:
                    pair = (ending[before], piece)
                    if not (known[pair] if pair in known else self.apart(*pair)):
                        continue
                best[last], ending[last] = score, piece
        out, last = [], len(text) - 1
        while last >= 0:
            out.append(ending[last])
            last -= len(ending[last])
        return out[::-1]

    def encode(self, string: str) -> list[int]:
        """Ids of one string; letters without a piece become the ids of their bytes."""
        if self.letters.issuperset(string):
            return [self.model.ids[piece] for piece in self.segment(string)]
        ids, start = [], 0
        for at, letter in enumerate(string + "\0"):
            if letter not in self.letters:
                if at > start:
                    ids += map(self.model.ids.__getitem__, self.segment(string[start:at]))
                if at < len(string):
                    ids += [self.model.bytes_from + b for b in letter.encode()]
                start = at + 1
        return ids

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text; the library puts a blank before each text that isn't empty."""
        odd = np.flatnonzero(pc.match_substring_regex(texts, "  |^ | $").fill_null(False)).tolist()
        parts, at = [], 0
        for row in odd:
            ids = [i for string in _STRINGS.findall(BLANK + texts[row].as_py().replace(" ", BLANK))
                   for i in self.encode(string)]
            parts += [self._encode_single_blanks(texts[at:row]), pa.array([ids], pa.list_(pa.int32()))]
            at = row + 1
        return pa.concat_arrays([*parts, self._encode_single_blanks(texts[at:])])

    def _encode_single_blanks(self, texts: pa.Array) -> pa.Array:
        """Ids of texts in which every blank stands between two strings."""
        lists = pc.split_pattern(texts.fill_null(""), " ")
        coded = lists.flatten().dictionary_encode()
        strings = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.known_bytes > REMEMBERED_BYTES:
            self.known.clear()
            self._apart.clear()
            self.known_bytes = 0
        parts = []
        for string in strings:
            ids = self.known.get(string)
            if ids is None:
                ids = self.known[string] = array("i", self.encode(BLANK + string)).tobytes()
                self.known_bytes += ENTRY_BYTES + len(string) + len(ids)
            parts.append(ids)
        sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) // 4
        flat = np.frombuffer(b"".join(parts), dtype=np.int32)
        string_of = coded.indices.to_numpy()
        length = sizes[string_of]
        counts = np.r_[0, np.cumsum(length)]
        ends = counts[np.cumsum(np.r_[0, pc.list_value_length(lists).to_numpy()])]
        from_ = (np.cumsum(sizes) - sizes)[string_of] - counts[:-1]
        ids = flat[np.repeat(from_, length) + np.arange(counts[-1])]
        empty = np.flatnonzero(pc.equal(pc.binary_length(texts.fill_null("")), 0))
        if len(empty):
            ids = np.delete(ids, ends[empty])
            ends = ends - np.searchsorted(empty, np.arange(len(ends)))
        return pa.ListArray.from_arrays(ends.astype(np.int32), ids)

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; bytes that are not UTF-8 become U+FFFD."""
        first, out = self.model.bytes_from, bytearray()
        for i in ids:
            out += bytes([i - first]) if first <= i < first + 256 else self.model.pieces[i].encode()
        return out.decode("utf-8", "replace").replace(BLANK, " ").removeprefix(" ")

    @cached_property
    def piece_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that all pieces stand for, end to end, and where each one starts."""
        first = self.model.bytes_from
        parts = [bytes([i - first]) if first <= i < first + 256 else piece.replace(BLANK, " ").encode()
                 for i, piece in enumerate(self.model.pieces)]
        return np.frombuffer(b"".join(parts), dtype=np.uint8), np.cumsum([0, *map(len, parts)])

    def decodes_to(self, ids: pa.ListArray, texts: pa.Array) -> np.ndarray:
        """Whether each list of ids stands for its text, with a blank in front unless it is empty.

        Puts the bytes of all ids of the batch together and compares them at once.
        """
        data, starts = self.piece_bytes
        flat = ids.flatten().to_numpy()
        size = np.diff(starts)[flat]
        ends = np.append(0, np.cumsum(size))
        decoded = data[np.repeat(starts[flat] - ends[:-1], size) + np.arange(ends[-1])]
        bounds = ends[np.append(0, np.cumsum(ids.value_lengths().to_numpy()))]

        blank = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ")
        expected = pc.binary_join_element_wise(blank, texts, "")
        lengths = pc.binary_length(expected).to_numpy()
        same = np.diff(bounds) == lengths
        given = np.frombuffer(pc.binary_join(pa.array([expected.filter(pa.array(same)).to_pylist()]), "")[0].as_buffer(),
                              dtype=np.uint8)
        differs = np.append(0, np.cumsum(decoded[np.repeat(same, np.diff(bounds))] != given))
        checked = np.append(0, np.cumsum(lengths[same]))
        same[same] = differs[checked[1:]] == differs[checked[:-1]]
        return same


#: One encoder for each model file, kept while the Python worker lives.
_encoders: dict[str, Encoder] = {}


def _encoder(path: str, shared) -> Encoder:
    if path not in _encoders:
        _encoders[path] = Encoder(shared.value)
    return _encoders[path]


def piece_ids(text: Column, spark: SparkSession, model_file: str) -> Column:
    """The ids of `text` without begin or end tokens; none for a null or empty text."""
    shared = spark.sparkContext.broadcast(load_pieces(model_file))

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model_file, shared)
        parts = [encoder.encode_texts(texts.slice(first, TEXTS_AT_ONCE))
                 for first in range(0, len(texts), TEXTS_AT_ONCE)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encoded(text)


def piece_text(ids: Column, spark: SparkSession, model_file: str) -> Column:
    """The text that a column of ids stands for; null for null."""
    shared = spark.sparkContext.broadcast(load_pieces(model_file))

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        encoder = _encoder(model_file, shared)
        return pa.array([None if x is None else encoder.decode(x) for x in lists.to_pylist()],
                        pa.string())

    return decoded(ids)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_pieces, piece_ids) of every document.

    Ignores other columns. A null or empty text has no pieces; repeated rows
    are encoded each.
    """
    ids = piece_ids(F.col("text"), docs.sparkSession, model_file)
    return (docs.select("doc_id", ids.alias("piece_ids"))
            .select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids"))


def checked_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_pieces, piece_ids, unchanged) of every document; a null text counts as empty.

    `unchanged` tells whether decoding the ids gives the text back. One function
    does both, since Spark would encode a second time for a separate decoder.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))

    @F.arrow_udf("struct<piece_ids array<int>, unchanged boolean>")
    def checked(texts: pa.Array) -> pa.Array:
        encoder, parts = _encoder(model_file, shared), [pa.array([], pa.list_(pa.int32()))]
        unchanged: list[bool] = []
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            some = texts.slice(first, TEXTS_AT_ONCE).fill_null("")
            parts.append(encoder.encode_texts(some))
            unchanged += encoder.decodes_to(parts[-1], some).tolist()
        return pa.StructArray.from_arrays([pa.concat_arrays(parts), pa.array(unchanged, pa.bool_())],
                                          ["piece_ids", "unchanged"])

    return (docs.select("doc_id", checked(F.col("text")).alias("coded"))
            .select("doc_id", F.size("coded.piece_ids").alias("n_pieces"), "coded.piece_ids", "coded.unchanged"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table as ids of the model in $TOKENIZER_DIR, and whether they decode to the same text."""
    return checked_pieces(spark.read.parquet(f"{folder}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
