"""The whole pipeline on a small table with planted copies, a benchmark passage and a made-up credential."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from shelfscope.llm.pieces import piece_text


def test_run_keeps_clean_documents_once(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    item = spark.read.parquet(f"{source}/benchmark.parquet").where(F.length("text") > 100).orderBy("item_id").first()
    clean = docs.where("lang = 'en' AND length(text) BETWEEN 800 AND 2000").orderBy("doc_id").first()
    changed = clean.text + " One more sentence of this text."
    password = "password = hx93kfmQ02ldPq7Z"
    planted = [(10_001, clean.text), (10_002, changed), (10_003, f"{clean.text[:200]} {item.text}"), (10_004, None), (10_005, " "),
               (10_006, f"{clean.text[150:380][::-1]} {password}")]
    rows = spark.createDataFrame(planted, "doc_id long, text string")
    docs.unionByName(rows, allowMissingColumns=True).coalesce(2).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{source}/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")

    ids = corpus_pipeline.run(spark, scratch)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = {r.doc_id: r.text for r in ids.select("doc_id", piece_text(F.col("piece_ids"), spark, model).alias("text")).collect()}
    assert len(texts) == ids.count() > 100
    assert not {10_001, 10_002, 10_003, 10_004, 10_005} & set(texts)
    assert not any("hx93kfmQ02ldPq7Z" in text for text in texts.values())
