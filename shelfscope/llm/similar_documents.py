"""Groups of documents whose word shingles are nearly the same sets.

The join is exact. Texts with equal sets form one class, and classes are
compared by prefix filtering under two global orders:

* A class' shingles are dealt by hash into cells, about as many as two similar
  sets may differ by, and each cell's content is hashed to one token. Sets that
  differ in d shingles differ in at most d cells. A cell holds several shingles,
  so texts that merely quote the same passage rarely share a token, and no
  count of frequent shingles is needed.
* Two sets with at most d differing tokens share one among the first d + 1
  under any order of all tokens. Only pairs that share one in both ascending and
  descending cell order are compared.

To spare groups of thousands of near copies the comparison of all pairs, each
class is first compared with a few leaders of its token groups. What these
links leave apart is then compared in full. Parity bits bound from below by how
much two sets differ: a few words of them in the join itself, then as many as
suit the sets' size, so that few pairs need their sets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.bit_maps import bit_map, in_map, maybe_in_map
from shelfscope.llm.text_arrays import (LOWER, TextBlock, mixed, prefix_hashes, small_batches, span_hashes,
                                        text_blocks, word_runs, word_spans)
from shelfscope.plans.workspace import save

#: Leaders per token group that every member is compared with.
LEADERS = 3

#: 64-bit words of parity: each shingle flips one of their bits.
PARITY_WORDS = 8
PARITY = [f"parity{n}" for n in range(PARITY_WORDS)]


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if 100 * shared shingles >= percent * all their shingles."""

    words: int = 5
    percent: int = 80

    def differing(self, size: np.ndarray | int) -> np.ndarray | int:
        """The most shingles by which a set of `size` can differ from a similar one that isn't smaller."""
        return size * (100 - self.percent) // self.percent


def shingle_sets(block: TextBlock, words: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending; a short text's words make one shingle."""
    data = LOWER[block.data]
    begins, ends = word_spans(block)
    hashes = span_hashes(prefix_hashes(data), begins, ends)
    rows = block.row_of(begins)
    runs, at = word_runs(hashes, rows, words)
    first = np.searchsorted(rows[at], np.arange(len(block) + 1))
    of_row = np.searchsorted(rows, np.arange(len(block) + 1))
    sets = []
    for row in range(len(block)):
        if first[row] < first[row + 1]:
            sets.append(np.unique(runs[first[row]:first[row + 1]]))
        else:
            count = of_row[row + 1] - of_row[row]
            own = hashes[of_row[row]:of_row[row + 1]]
            sets.append(word_runs(own, np.zeros(count, dtype=np.int64), count)[0] if count else own)
    return sets


def cell_tokens(shingles: np.ndarray, scale: int, similarity: Similarity, backwards: bool = False) -> np.ndarray:
    """The tokens by which a set finds similar ones whose larger member has 2**scale shingles or more.

    Cells are ranges of hashes. Filled cells come before empty ones in either order.
    """
    cells = similarity.differing(2 << scale) * 6 // 5 + 2
    needed = int(similarity.differing(len(shingles))) + 1
    cell = ((shingles >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    filled = cell[starts]
    tokens = mixed(np.add.reduceat(mixed(shingles), starts) + filled * np.uint64(64) + np.uint64(scale))
    tokens = tokens[::-1][:needed] if backwards else tokens[:needed]
    if len(tokens) < needed:
        empty = np.setdiff1d(np.arange(cells, dtype=np.uint64), filled)
        empty = empty[::-1] if backwards else empty
        empty = mixed(mixed(empty[:needed - len(tokens)] + np.uint64(1)) + np.uint64(scale))
        tokens = np.r_[tokens, empty]
    return tokens


def scales(size: int, similarity: Similarity) -> range:
    """Powers of two that the larger of two similar sets can reach, if the smaller has `size` shingles."""
    return range(size.bit_length() - 1, int(size * 100 // similarity.percent).bit_length())


def class_tokens(text: Column, spark: SparkSession, similarity: Similarity, bits: np.ndarray | None = None) -> Column:
    """(class, size, tokens) of each text: a hash of its set, the set's size, the tokens in ascending order.

    With a map, only the tokens whose bit is set.
    """
    shared = spark.sparkContext.broadcast(bits)
    kind = pa.struct([("class", pa.int64()), ("size", pa.int64()), ("tokens", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<class long, size long, tokens array<long>>")
    def found(texts: pa.Array) -> pa.Array:
        classes, sizes, tokens = [], [], []
        for block in text_blocks(texts):
            for shingles in shingle_sets(block, similarity.words):
                classes.append(mixed(mixed(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0])
                sizes.append(len(shingles))
                own = np.concatenate([shingles[:0], *[cell_tokens(shingles, scale, similarity) for scale in
                                                      scales(len(shingles), similarity) if len(shingles)]])
                tokens.append(own if shared.value is None else own[in_map(own.view(np.int64), shared.value)])
        ends = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
        flat = np.concatenate([*tokens, np.zeros(0, dtype=np.uint64)]).view(np.int64)
        return pa.StructArray.from_arrays([
            pa.array(np.array(classes, dtype=np.uint64).view(np.int64)), pa.array(sizes, pa.int64()),
            pa.ListArray.from_arrays(ends, flat)], fields=list(kind))

    return found(text)


def exploded(rows: DataFrame, column: str) -> DataFrame:
    """A row for each element, none of them null, of an array column that a Python function makes.

    For a plain `explode` Spark adds a filter on the array's size, for which
    the function would run a second time on every text.
    """
    return rows.withColumn(column, F.explode_outer(column)).where(F.col(column).isNotNull())


def partnered(tokens: DataFrame) -> DataFrame:
    """The tokens that at least two classes have."""
    return (tokens.groupBy("token").agg(F.min("class").alias("least"), F.max("class").alias("most"))
            .where("least < most").select("token"))


def parity(shingles: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of shingles falls on them.

    The bits in which two sets differ are at most the shingles in which they do.
    """
    odd = np.bincount((shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def chosen_classes(docs: DataFrame, similarity: Similarity, bits: np.ndarray,
                   values: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(class, values) of each class in the map, with what `values` makes of its shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)
    kind = pa.struct([("class", pa.int64()), ("values", pa.list_(pa.int64()))])

    @F.arrow_udf("array<struct<class long, values array<long>>>")
    def found(texts: pa.Array) -> pa.Array:
        rows: list[list[dict]] = []
        for block in text_blocks(texts):
            for shingles in shingle_sets(block, similarity.words):
                own = mixed(mixed(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)
                chosen = len(shingles) and in_map(own, shared.value)[0]
                rows.append([{"class": int(own[0]), "values": values(shingles).view(np.int64)}] if chosen else [])
        return pa.array(rows, pa.list_(kind))

    return (exploded(docs.select(found(F.col("text")).alias("found")), "found").select("found.*")
            .dropDuplicates(["class"]))


def backward_tokens(docs: DataFrame, similarity: Similarity, bits: np.ndarray) -> DataFrame:
    """(class, tokens, parity words) of the classes in the map, with tokens in descending order."""
    def both(shingles: np.ndarray) -> np.ndarray:
        return np.concatenate([parity(shingles).view(np.uint64), *[
            cell_tokens(shingles, scale, similarity, backwards=True) for scale in scales(len(shingles), similarity)]])

    return chosen_classes(docs, similarity, bits, both).select(
        "class", F.slice("values", PARITY_WORDS + 1, F.size("values")).alias("tokens"),
        *[F.col("values")[n].alias(name) for n, name in enumerate(PARITY)])


def sized_parity(shingles: np.ndarray) -> np.ndarray:
    """The set's size, then parity bits as in `parity`: two to four for each shingle, so that large sets differ too."""
    bits = 64 << (len(shingles) // 32).bit_length()
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.append(np.uint64(len(shingles)), np.packbits(odd.astype(np.uint8)).view(np.uint64))


def _words(values: Column, other: Column) -> Column:
    """Parity words of one class, folded to the number that the other has, if that is half as many."""
    words, half = F.slice(values, 2, F.size(values)), ((F.size(values) - 1) / 2).cast("int")
    folded = F.zip_with(F.slice(words, 1, half), F.slice(words, half + 1, half), lambda a, b: a.bitwiseXOR(b))
    return F.when(F.size(values) > F.size(other), folded).otherwise(words)


def with_both(pairs: DataFrame, classes: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) with the column of either class as a_<column> and b_<column>."""
    for side in ("b", "a"):
        pairs = pairs.join(classes.select(F.col("class").alias(side), F.col(column).alias(f"{side}_{column}")), side)
    return pairs


def verified(pairs: DataFrame, backwards: DataFrame, docs: DataFrame, similarity: Similarity) -> DataFrame:
    """The (a, b) pairs of classes whose sets are similar.

    The pairs share a token in ascending order. They must also share one in
    descending order, then pass the bound that parity bits set for their size;
    only the sets of what is left are read from the texts.
    """
    spark = docs.sparkSession

    def of_pairs(pairs: DataFrame, values: Callable[[np.ndarray], np.ndarray], name: str) -> DataFrame:
        paired = bit_map(pairs.select(F.explode(F.array("a", "b")).alias("class")), "class")
        return with_both(pairs, save(spark, chosen_classes(docs, similarity, paired, values), name), "values")

    both = with_both(pairs, backwards, "tokens").where(F.arrays_overlap("a_tokens", "b_tokens")).select("a", "b")
    bounded = of_pairs(save(spark, both, "shingle-pairs"), sized_parity, "shingle-parities")
    a, b = F.col("a_values"), F.col("b_values")
    bits = F.zip_with(_words(a, b), _words(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    close = bounded.where((100 + similarity.percent) * differing <= (100 - similarity.percent) * (a[0] + b[0]))
    sets = of_pairs(save(spark, close.select("a", "b"), "shingle-pairs"), lambda shingles: shingles, "shingle-sets")
    common = F.size(F.array_intersect(a, b))
    return sets.where(100 * common >= similarity.percent * (F.size(a) + F.size(b) - common)).select("a", "b")


def components(links: DataFrame, name: str) -> DataFrame:
    """(class, root) for every class with a link: the least class that links lead to.

    Links are rewired to ever lower neighbours until nothing changes, which
    takes about as many rounds as the logarithm of the longest chain.
    """
    spark, state = links.sparkSession, None
    links = save(spark, links, name)
    while True:
        ways = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        higher = ways.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        tops = least.where("root < a").select("a", F.col("root").alias("b"))
        down = higher.union(tops).where("a != b").distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("root"))
        links = save(spark, down.join(lowest, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("root").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("way"))
            .select("way.*").where("a != b").distinct(), name)
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("class"), F.col("b").alias("root"))


def with_root(classes: DataFrame, roots: DataFrame) -> DataFrame:
    return classes.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))


def similar_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    component_id is the smallest doc_id that similar documents lead to, or the
    document's own. Texts that are null or have no word have no shingles and
    no partner. Repeated rows get a row each.
    """
    spark = docs.sparkSession
    small_batches(spark)
    tokens = exploded(docs.select(class_tokens(F.col("text"), spark, similarity).alias("found"))
                      .select("found.class", F.col("found.tokens").alias("token")), "token")
    found = docs.select("doc_id", class_tokens(F.col("text"), spark, similarity,
                                               bit_map(partnered(tokens), "token")).alias("found"))
    classes = save(spark, found.select("doc_id", "found.*"), "shingle-classes")
    groups = classes.select("class", "size", F.explode("tokens").alias("token")).distinct()
    groups = save(spark, groups.join(partnered(groups), "token", "left_semi"), "shingle-tokens")
    found = save(spark, backward_tokens(docs, similarity, bit_map(groups, "class")), "shingle-backwards")
    backwards = found.select("class", F.explode("tokens").alias("token"))
    shared = maybe_in_map(F.col("token"), spark, bit_map(partnered(backwards), "token"))
    backwards = save(spark, backwards.where(shared).groupBy("class").agg(F.collect_set("token").alias("tokens")),
                     "shingle-backwards")
    groups = save(spark, groups.join(found.join(backwards, "class", "left_semi").select("class", *PARITY), "class"),
                  "shingle-groups")

    leaders = groups.groupBy("token").agg(*[
        F.min(F.struct(F.xxhash64("class", F.lit(n)), *_other("class", "size", *PARITY))).alias(f"leader{n}")
        for n in range(LEADERS)])
    led = (groups.join(leaders, "token").withColumn("leader", F.explode(F.array(*[
        f"leader{n}" for n in range(LEADERS)]))).select("class", "size", *PARITY, "leader.*"))
    roots = components(verified(_pairs(led, _may_be_similar(similarity)), backwards, docs, similarity), "shingle-links")

    placed = save(spark, with_root(groups, roots), "shingle-roots")
    main = (placed.groupBy("token", "root").agg(F.count("*").alias("n"))
            .groupBy("token").agg(F.max(F.struct("n", "root")).alias("main"), F.count("*").alias("roots"))
            .where("roots > 1").select("token", F.col("main.root").alias("main")))
    apart = placed.join(main, "token").where("root != main").select("token", *_other("class", "size", "root", *PARITY))
    left = placed.join(apart, (placed["token"] == apart["token"]) & (F.col("root") != F.col("other_root"))
                       & _may_be_similar(similarity)).drop("token")
    more = verified(_pairs(left, F.lit(True)), backwards, docs, similarity)
    roots = components(more.union(roots.select(F.col("class").alias("a"), F.col("root").alias("b"))), "shingle-links")

    rooted = with_root(classes.groupBy("class").agg(F.min("doc_id").alias("first")), roots)
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.join(first, "root").select("class", "component_id")
    return classes.join(members, "class").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _other(*names: str) -> list[Column]:
    return [F.col(name).alias(f"other_{name}") for name in names]


def _may_be_similar(similarity: Similarity) -> Column:
    """Whether sizes and parity bits allow a class and the other one to be similar."""
    size, other = F.col("size"), F.col("other_size")
    differing = sum((F.bit_count(F.col(p).bitwiseXOR(F.col(f"other_{p}"))) for p in PARITY), F.lit(0))
    return ((F.col("class") != F.col("other_class"))
            & (100 * F.least(size, other) >= similarity.percent * F.greatest(size, other))
            & ((100 + similarity.percent) * differing <= (100 - similarity.percent) * (size + other)))


def _pairs(rows: DataFrame, condition: Column) -> DataFrame:
    """Distinct (a, b) with a < b."""
    return rows.where(condition).select(F.least("class", "other_class").alias("a"),
                                        F.greatest("class", "other_class").alias("b")).distinct()


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"), Similarity(words=3, percent=90))


def keep_first_of_groups(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """The documents without those that have a similar one with a smaller doc_id in their group.

    Rows with a null doc_id stay; a document without words stays; all columns stay as they are.
    """
    spark = docs.sparkSession
    groups = similar_groups(docs.where("doc_id IS NOT NULL"), similarity)
    later = save(spark, groups.where("component_id < doc_id").select("doc_id").distinct(), "shingle-later")
    # Only rows that the map can't clear are shuffled with their texts.
    unsure = maybe_in_map(F.col("doc_id"), spark, bit_map(later, "doc_id"))
    return docs.where(~unsure).union(docs.where(unsure).join(later, "doc_id", "left_anti").select(*docs.columns))
