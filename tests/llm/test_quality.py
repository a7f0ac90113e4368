"""Quality classification: held-out accuracy, the pull of the site, and odd rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflife.llm.quality import classify

def bad() -> Column:
    return (F.col("quality") == 0) | (F.col("toxic") == 1)


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    found = classify(docs, labels.where("doc_id % 4 != 0"), bad(), F.col("source"), F.col("lang"))
    rows = found.join(labels.where("doc_id % 4 = 0").select("doc_id", bad().alias("bad")), "doc_id").collect()
    poor, good = [r for r in rows if r.bad], [r for r in rows if not r.bad]
    assert sum(r.rejected for r in poor) > 0.9 * len(poor)
    assert sum(r.rejected for r in good) < 0.02 * len(good)


def test_site_decides_where_the_text_does_not(spark):
    # Invented texts; "junk" marks the bad ones, and unlabelled texts without known words follow their site.
    rows = [(i, f"fine words number {i}", "good.org", "a") for i in range(200)]
    rows += [(i, f"junk words number {i}", "bad.org", "a") for i in range(200, 400)]
    rows += [(500, "qqq", "good.org", "a"), (501, "qqq", "bad.org", "a"), (502, None, None, None), (503, "", "new.org", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string, evidence string")
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") < 200).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    found = {r.doc_id: r for r in classify(docs, labels, bad(), F.col("site"), F.col("evidence")).collect()}
    assert len(found) == len(rows)
    assert found[500].site_rate < 0.1 < 0.9 < found[501].site_rate
    assert 0.1 < found[503].site_rate < 0.9
    assert not found[3].rejected and found[203].rejected
    assert not any(r.rejected for r in classify(docs, labels.limit(0), bad(), F.col("site"), F.col("evidence")).collect())
    assert classify(docs.limit(0), labels, bad(), F.col("site"), F.col("evidence")).count() == 0
