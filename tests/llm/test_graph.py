"""Connected components of chains, stars and separate pairs."""

from __future__ import annotations

from shelflife.llm import graph


def test_chain_of_rising_ids_takes_few_rounds(spark, monkeypatch):
    written = []
    store = graph.store_table
    monkeypatch.setattr(graph, "store_table", lambda df, purpose: written.append(purpose) or store(df, purpose))
    links = [(i, i + 1) for i in range(999)] + [(5000, i) for i in range(2000, 2300)] + [(7001, 7000), (7000, 7001), (9, 9)]
    found = {r.id: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == ({i: 0 for i in range(1000)} | {i: 2000 for i in [*range(2000, 2300), 5000]} | {7000: 7000, 7001: 7000})
    assert written.count("parents") <= 15


def test_no_links(spark):
    assert graph.components(spark.createDataFrame([], "a long, b long")).count() == 0
