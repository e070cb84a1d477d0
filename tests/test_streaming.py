"""Streams stop and restart without losing or repeating input.

Records and requests here are made up for the tests.
"""

from __future__ import annotations

import datetime
import tempfile

from papertrail.streaming import harvest_stream, medline_ingest


def _rec(rid, file_name, pos, pmid, title):
    xml = (
        f"<PubmedArticle><MedlineCitation><PMID>{pmid}</PMID><Article><ArticleTitle>{title}</ArticleTitle>"
        "</Article></MedlineCitation><PubmedData/></PubmedArticle>"
    )
    return (rid, file_name, pos, xml)


def test_ingest_restart_keeps_latest_version(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    first = [_rec(1, "u1.xml", 0, "100", "a"), _rec(2, "u1.xml", 1, "200", "b")]
    second = [
        _rec(3, "u2.xml", 0, "100", "a2"),
        (4, "u2.xml", 1, "<PubmedArticle><MedlineCitation><PMID>300"),
        (5, "u2.xml", 2, "<DeleteCitation><PMID>200</PMID></DeleteCitation>"),
        _rec(6, "u2.xml", 3, "", "no id"),
    ]
    schema = medline_ingest.RECORD_SCHEMA
    spark.createDataFrame(first, schema).write.mode("append").parquet(f"{base}/source")
    query = medline_ingest.start_ingest(spark, f"{base}/source", f"{base}/out", f"{base}/ck")
    query.awaitTermination()
    after_first = {r.pmid: r.title for r in medline_ingest.current_articles(spark, f"{base}/out").collect()}
    assert after_first == {"100": "a", "200": "b"}
    medline_ingest.compact(spark, f"{base}/out", query.lastProgress["batchId"])
    after_compaction = {r.pmid: r.title for r in medline_ingest.current_articles(spark, f"{base}/out").collect()}
    assert after_compaction == after_first
    spark.createDataFrame(second, schema).write.mode("append").parquet(f"{base}/source")
    for _ in range(2):
        medline_ingest.start_ingest(spark, f"{base}/source", f"{base}/out", f"{base}/ck").awaitTermination()
    current = medline_ingest.current_articles(spark, f"{base}/out").collect()
    assert sorted((r.pmid, r.title, r.record_id) for r in current) == [("100", "a2", 3), ("200", "b", 2)]
    assert [r.record_id for r in medline_ingest.quarantined(spark, f"{base}/out").collect()] == [4]


def test_records_of_one_file_are_parsed_by_all_cores(spark, monkeypatch):
    tasks, parse = [], medline_ingest.md.parsed_with_status
    monkeypatch.setattr(
        medline_ingest.md, "parsed_with_status", lambda df: tasks.append(df.rdd.getNumPartitions()) or parse(df)
    )
    base = tempfile.mkdtemp(prefix="ingest-")
    records = spark.createDataFrame([_rec(i, "u.xml", i, str(i + 1), "t") for i in range(40)], medline_ingest.RECORD_SCHEMA)
    records.coalesce(1).write.parquet(f"{base}/source")
    medline_ingest.start_ingest(spark, f"{base}/source", f"{base}/out", f"{base}/ck").awaitTermination()
    assert tasks == [spark.sparkContext.defaultParallelism]
    assert medline_ingest.current_articles(spark, f"{base}/out").count() == 40


def test_harvest_stream_serves_each_request_once(spark):
    base = tempfile.mkdtemp(prefix="harvest-")
    t = datetime.datetime(2026, 5, 1, 12, 0)
    links = spark.createDataFrame(
        [("1", "pubmed_pmc_refs", p, str(10 + p)) for p in range(1, 8)]
        + [("1", "pubmed_pmc_refs", 1, "11"), ("2", "pubmed_pubmed_citedin", 1, "5")],
        "seed_pmid string, link_name string, link_pos int, target_pmid string",
    )
    schema = harvest_stream.REQUEST_SCHEMA
    first = [(1, " 1", 5, t), (2, "2", None, t)]
    second = [(1, " 1", 5, t), (3, "1", None, t - datetime.timedelta(days=30)), (4, "9", 3, t)]
    spark.createDataFrame(first, schema).write.mode("append").parquet(f"{base}/source")
    harvest_stream.start_harvest_stream(spark, f"{base}/source", links, f"{base}/out", f"{base}/ck").awaitTermination()
    spark.createDataFrame(second, schema).write.mode("append").parquet(f"{base}/source")
    harvest_stream.start_harvest_stream(spark, f"{base}/source", links, f"{base}/out", f"{base}/ck").awaitTermination()
    got = sorted(
        (r.request_id, r.seed_pmid, r.links, r.found)
        for r in harvest_stream.served_requests(spark, f"{base}/out").collect()
    )
    assert got == [(1, "1", 5, True), (2, "2", 0, False), (3, "1", 7, True), (4, "9", 0, False)]
    links_served = sorted(
        (r.request_id, r.rank, r.target_pmid) for r in harvest_stream.served_link_rows(spark, f"{base}/out").collect()
    )
    assert links_served == [(1, p, str(10 + p)) for p in range(1, 6)] + [(3, p, str(10 + p)) for p in range(1, 8)]
