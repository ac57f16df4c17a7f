from shelfscope.llm.language_id import keep_known_languages, predict_languages


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    lang = {r.doc_id: r.lang for r in docs.collect()}
    rows = [r for r in predict_languages(docs).collect() if r.held_out]
    assert len(rows) > 30 and sum(r.lang_pred == lang[r.doc_id] for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_and_tables_without_labels(spark):
    schema = "doc_id long, text string, lang string, score int, found string"
    docs = spark.createDataFrame([(i, t, None, 1, "x") for i, t in enumerate([None, "", "12 ###", "some words"])], schema)
    assert {(r.lang_pred, r.score) for r in predict_languages(docs).collect()} == {("und", 0.0)}
    assert [r.doc_id for r in keep_known_languages(docs).collect()] == [3]
    assert predict_languages(docs.limit(0)).collect() == []
    one = docs.union(spark.createDataFrame([(i, "many other words", "en", 1, "x") for i in range(10, 40)], schema))
    found = {r.doc_id: r.lang_pred for r in predict_languages(one).collect()}
    assert found[3] == "en" and found[2] == "und"
