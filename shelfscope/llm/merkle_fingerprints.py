"""Fingerprints of documents that tell how alike two texts are and where they part.

A text is a Merkle tree: sections end at blank lines, paragraphs at line ends,
and a paragraph holds pieces of at most eight words that also end where a
sentence does. Together the pieces are the whole text, white space included. A
piece is known by a hash of its text, a paragraph or section by a hash of what
it holds, and the root stands for everything. So equal roots mean equal texts,
and two trees need comparing only below the branches that differ.

Everything here is a column of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Border after an empty line, and after a line; what follows is not another line end.
_SECTION_BORDER = r"(?<=\n\n)(?=[^\n])"
_PARAGRAPH_BORDER = r"(?<=\n)(?=[^\n])"
#: Up to eight words with the white space around them, none after one that ends a sentence.
_PIECE = r"\s*\S+(?:(?<![.!?])\s+\S+){0,7}\s*|\s+"


def _short_hash(text: Column) -> Column:
    """Eight hexadecimal digits."""
    return F.left(F.md5(text), F.lit(8))


def _node_hash(hashes: Column) -> Column:
    return F.left(F.md5(F.array_join(hashes, "")), F.lit(16))


def merkle_tree(text: Column) -> Column:
    """The sections of a text, with their paragraphs and pieces. A null text is an empty one.

    An empty text has one section with one paragraph without pieces.
    """
    def paragraph(value: Column) -> Column:
        pieces = F.transform(F.regexp_extract_all(value, F.lit(_PIECE), F.lit(0)), _short_hash)
        return F.struct(pieces.alias("pieces"))

    def hashed_paragraph(value: Column) -> Column:
        return F.struct(_node_hash(value["pieces"]).alias("hash"), value["pieces"].alias("pieces"))

    def section(value: Column) -> Column:
        paragraphs = F.transform(F.split(value, _PARAGRAPH_BORDER), paragraph)
        return F.struct(F.transform(paragraphs, hashed_paragraph).alias("paragraphs"))

    def hashed_section(value: Column) -> Column:
        return F.struct(_node_hash(value["paragraphs"]["hash"]).alias("hash"), value["paragraphs"].alias("paragraphs"))

    return F.transform(F.transform(F.split(F.coalesce(text, F.lit("")), _SECTION_BORDER), section), hashed_section)


def root_hash(tree: Column) -> Column:
    """64 hexadecimal digits that are equal for equal texts only."""
    return F.sha2(F.array_join(tree["hash"], ""), 256)


def fingerprint(tree: Column) -> Column:
    """The tree as a string: the root, then sections parted by "/", paragraphs by ";" and pieces by ","."""
    section = lambda s: F.array_join(F.transform(s["paragraphs"], lambda p: F.array_join(p["pieces"], ",")), ";")
    return F.concat(root_hash(tree), F.lit(":"), F.array_join(F.transform(tree, section), "/"))


def _pieces(tree: Column) -> Column:
    return F.array_distinct(F.flatten(F.flatten(tree["paragraphs"])["pieces"]))


def likeness(tree: Column, other: Column) -> Column:
    """How many of their different pieces two trees share, from 0 for none to 1 for all."""
    pieces, others = _pieces(tree), _pieces(other)
    return (F.when(root_hash(tree) == root_hash(other), 1.0)
            .otherwise(2.0 * F.size(F.array_intersect(pieces, others)) / (F.size(pieces) + F.size(others))))


def _parting(branches: Column, others: Column) -> Column:
    """The number of the first branch that differs; null if none does."""
    same = F.zip_with(branches, others, lambda a, b: a.eqNullSafe(b))
    return F.nullif(F.array_position(same, F.lit(False)), F.lit(0)) - 1


def with_edit_place(pairs: DataFrame, tree: str, other: str) -> DataFrame:
    """Adds edit_section, edit_paragraph and edit_piece: where two columns of trees first differ.

    Numbers start at 0, paragraphs in their section and pieces in their
    paragraph. Only the branch that differs is followed. All are null for equal
    texts; a lower one is null where one text lacks the branch above it.
    """
    at = pairs.withColumn("edit_section", _parting(F.col(tree)["hash"], F.col(other)["hash"]).cast("int"))
    for above, name, parts in (("section", "paragraph", "paragraphs"), ("paragraph", "piece", "pieces")):
        sides = [F.get(F.col(tree if above == "section" else "_a"), F.col(f"edit_{above}"))[parts],
                 F.get(F.col(other if above == "section" else "_b"), F.col(f"edit_{above}"))[parts]]
        at = at.withColumns({"_a": sides[0], "_b": sides[1]})
        hashes = [F.col(c)["hash"] if parts == "paragraphs" else F.col(c) for c in ("_a", "_b")]
        at = at.withColumn(f"edit_{name}", _parting(*hashes).cast("int"))
    return at.drop("_a", "_b")


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, fingerprint) of every document; other columns are ignored, repeated rows kept."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.char_length(text).cast("long").alias("n_chars"),
                       fingerprint(merkle_tree(F.col("text"))).alias("fingerprint"))
