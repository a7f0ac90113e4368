"""Language identification: held-out accuracy, odd texts and rejection."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelflife.llm.language import identify

SCHEMA = "doc_id long, text string, lang string"


def test_held_out_accuracy(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify(docs.where(held_out).drop("lang"), docs.where(~held_out))
    rows = found.join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    # Invented training lines.
    training = spark.createDataFrame(
        [(i, f"the cat and the dog number {i} are in the house", "en") for i in range(20)]
        + [(i, f"der hund und die katze nummer {i} sind im haus", "de") for i in range(20, 40)]
        + [(50, None, "en"), (51, "lost", None), (52, "", "en")], SCHEMA)
    texts = [None, "", " 12 !?", "THE DOG AND THE CAT", "und die katze " * 20_000, "漢字漢字", "the cat and the dog number 3 are in the house"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in identify(docs, training).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 3, 4, 6)] == ["und", "und", "und", "en", "de", "en"]
    assert found[5].rejected and not found[6].rejected
    assert {r.lang_pred for r in identify(docs, training.limit(0)).collect()} == {"und"}
