"""Maps that tell tasks which of many hashes are worth a shuffle.

Most hashes of a corpus occur once and can match nothing. Spark counts them,
sets one bit for each hash that occurs again, and the next job's tasks drop all
others at the source. Different hashes may share a bit, so what passes still
has to be joined. A map has 16 to 32 bits for each hash, up to MOST_BITS. A
corpus that fills even that map loses the saving, never a match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.plans.workspace import save

#: Bits of the smallest and the largest map: 128 KB and 128 MB.
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 30


def bit_map(values: DataFrame, column: str) -> np.ndarray:
    """A map with the bit of every value set; many values may share a bit."""
    values = save(values.sparkSession, values.select(F.col(column).cast("long").alias("value")), "mapped-values")
    size = min(max(LEAST_BITS, 16 << values.count().bit_length()), MOST_BITS)
    bit = F.pmod("value", F.lit(size)) + 1
    parts = (values.groupBy(F.bitmap_bucket_number(bit).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toArrow())
    found = np.zeros(max(size // 8, 4096), dtype=np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        if part is not None:
            found[(part - 1) * 4096:part * 4096] = np.frombuffer(bits, dtype=np.uint8)
    return found[:size // 8]


def in_map(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    bit = values & (8 * len(bits) - 1)
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0


def maybe_in_map(values: Column, spark: SparkSession, bits: np.ndarray) -> Column:
    """Whether a whole number's bit is set; false for nulls."""
    shared = spark.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def found(numbers: pa.Array) -> pa.Array:
        held = in_map(numbers.fill_null(0).to_numpy(zero_copy_only=False), shared.value)
        return pa.array(held & numbers.is_valid().to_numpy(zero_copy_only=False))

    return found(values.cast("long"))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """(doc_id, text, spans) of every document; `spans` is null for those without (doc_id, spans) row.

    Only texts that may have spans are shuffled. Equal doc_ids, also nulls, have the same spans.
    """
    spark = docs.sparkSession
    spans = save(spark, spans.withColumnRenamed("doc_id", "in_doc"), "document-spans")
    unsure = F.col("doc_id").isNull() | maybe_in_map(F.col("doc_id"), spark, bit_map(spans, "in_doc"))
    docs = docs.select("doc_id", "text", unsure.alias("unsure"))
    found = docs.where("unsure").join(spans, F.col("doc_id").eqNullSafe(F.col("in_doc")), "left")
    none = F.lit(None).cast(spans.schema["spans"].dataType)
    return found.select("doc_id", "text", "spans").union(docs.where("NOT unsure").select("doc_id", "text", none))
