"""Quality rules for documents, and removal of lines that a source repeats everywhere.

Navigation, notices and signatures are lines that many documents of one source
share. Every line is reduced to a hash of its lower-case words, the distinct
documents with that hash are counted per source, and lines that reach the limit no
longer count as content. A document that keeps too little content is rejected,
as is one that is very short or repeats itself.

Everything here is made of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Words in the windows whose repetition is measured.
WINDOW = 8

#: A document fails with fewer words, or with a larger percentage of them in repeated windows.
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30

#: A line is boilerplate if at least so many documents of its source have it, however large the source is.
LINE_DOCUMENTS = 10

#: A document is rejected if less than this percentage of its words remains without boilerplate.
MIN_CONTENT_PERCENT = 30


def words(text: Column) -> Column:
    return F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")


def word_lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def bound(value: Column, use) -> Column:
    """`use(value)`, with `value` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs at least twice."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def repeated(all_: Column) -> Column:
        same = lambda a, b: F.get(all_, a)["hash"] == F.get(all_, b)["hash"]
        return F.array_sort(F.transform(F.filter(all_, lambda w, i: F.coalesce(same(i, i - 1), F.lit(False))
                                                 | F.coalesce(same(i, i + 1), F.lit(False))), lambda w: w["at"]))

    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(bound(placed, repeated), start, lambda s, at: F.struct(
        (s["n"] + F.least(at - s["last"], F.lit(WINDOW))).alias("n"), at.alias("last")), lambda s: s["n"])


def text_measures(docs: DataFrame) -> DataFrame:
    """`docs` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of `text`, all 0 if it is null."""
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    lines = docs.withColumns({"words": words(F.col("text")), "lines": word_lines(F.col("text"))})
    measured = lines.select(
        *docs.columns, count(F.size("words") * F.col("words").isNotNull().cast("int")).alias("n_words"),
        count(F.length(F.array_join("words", ""))).alias("word_chars"),
        count(F.regexp_count("text", F.lit(r"[#*$%&|<>]"))).alias("n_symbols"),
        count(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = measured.withColumn("windows", F.when(F.col("n_words") >= WINDOW, F.transform(
        F.slice("hashes", 1, F.size("hashes") - (WINDOW - 1)),
        lambda h, i: F.xxhash64(F.slice("hashes", i + 1, WINDOW)))))
    repeats = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), repeated_words(F.col("windows")))
    return windows.withColumn("n_repeat_words", count(repeats)).drop("hashes", "windows")


def source_lines(docs: DataFrame) -> DataFrame:
    """A row for each line with a word: its document, source, number, hash and words."""
    line = F.lower(F.array_join(words(F.col("line")), " "))
    return (docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                        F.posexplode(word_lines(F.col("text"))).alias("number", "line"))
            .select("doc_id", "source", "text_hash", "number", F.xxhash64(line).alias("hash"),
                    F.size(words(F.col("line"))).alias("n_words")))


def boilerplate(docs: DataFrame) -> DataFrame:
    """(source, hash) of the lines that reach the limit; documents with equal texts count once."""
    return (source_lines(docs).select("source", "hash", "text_hash").distinct()
            .groupBy("source", "hash").agg(F.count("*").alias("n")).where(F.col("n") >= LINE_DOCUMENTS)
            .select("source", "hash"))


def boilerplate_lines(docs: DataFrame) -> DataFrame:
    """The rows of `source_lines` whose line reaches the limit."""
    common = boilerplate(docs).withColumnRenamed("source", "of").withColumnRenamed("hash", "common")
    return source_lines(docs).join(common, (F.col("hash") == F.col("common")) & F.col("source").eqNullSafe(F.col("of")))


def quality(docs: DataFrame) -> DataFrame:
    """(doc_id, measures, base_failed, n_boilerplate_words, kept) of every document.

    A null or empty text has no words and fails. Documents without a source
    count as one source. Repeated rows get a row each.
    """
    removed = (boilerplate_lines(docs)
               .groupBy("doc_id", "text_hash", "number").agg(F.max("n_words").alias("n_words"))
               .groupBy("doc_id", "text_hash").agg(F.sum("n_words").alias("n_boilerplate_words"))
               .withColumnsRenamed({"doc_id": "in_doc", "text_hash": "in_text"}))
    measured = text_measures(docs.select("doc_id", "text")).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (measured.join(removed, F.col("doc_id").eqNullSafe(F.col("in_doc"))
                          & (F.col("text_hash") == F.col("in_text")), "left")
            .withColumn("n_boilerplate_words", F.coalesce("n_boilerplate_words", F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (100 * (F.col("n_words") - F.col("n_boilerplate_words"))
                                                         >= MIN_CONTENT_PERCENT * F.col("n_words")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "n_boilerplate_words"))


def without_boilerplate(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with the lines that reach the limit taken out; lines without a word go as well."""
    removed = (boilerplate_lines(docs).groupBy("doc_id", "of", "text_hash").agg(F.collect_set("number").alias("numbers"))
               .withColumnRenamed("doc_id", "in_doc"))
    kept = F.filter(word_lines(F.col("text")), lambda line, number: ~F.coalesce(
        F.array_contains("numbers", number), F.lit(False)))
    return (docs.join(removed, F.col("doc_id").eqNullSafe(F.col("in_doc")) & F.col("source").eqNullSafe(F.col("of"))
                      & (F.xxhash64("text") == F.col("text_hash")), "left")
            .select("doc_id", F.array_join(kept, "\n").alias("text")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every row of the documents table."""
    return quality(spark.read.parquet(f"{folder}/documents.parquet"))
