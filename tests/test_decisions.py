"""Semantic choices that are easy to get subtly wrong. Rows are made up for the tests."""

from __future__ import annotations

import csv
import datetime
import glob
import os

import pytest

from papertrail.operators import annotations as ann
from papertrail.operators import bibliometrics as bib
from papertrail.operators import graph as gr
from papertrail.operators import linkage as lnk
from papertrail.operators.reports import literature_answers
from papertrail.plans.literature_jobs import write_literature_report
from papertrail.schemas import ANNOTATION_SCHEMA, STORED_ARTICLE_SCHEMA


def _hit(protein, length, start, stop, acc):
    return (protein, "m", length, "Pfam", "PF", "d", start, stop, "-", "T", "01-01-2020", acc, "w", "GO:1", "-")


def test_both_feature_means_and_r_squared(spark):
    rows = [_hit("P1", 100, 1, 11, "I1"), _hit("P1", 100, 1, 31, "I2"), _hit("P2", 300, 1, 51, "I2"),
            _hit("P3", 200, 1, 2, "I1"), _hit("P3", 200, 1, 2, "I1"), _hit("P3", 200, 1, 2, "I1")]
    hits = ann.clean_annotations(spark.createDataFrame(rows, ANNOTATION_SCHEMA))
    sizes = ann.mean_feature_size(hits).first()
    # I1: 10, 1, 1, 1 -> mean 3.25; I2: 30, 50 -> mean 40; rows: 93 / 6.
    assert sizes.mean_of_means == pytest.approx((3.25 + 40) / 2)
    assert sizes.row_mean == pytest.approx(93 / 6)
    corr = ann.length_count_correlation(hits).first()
    assert corr.r_squared == pytest.approx(corr.r * corr.r)
    constant = ann.clean_annotations(spark.createDataFrame([_hit("P1", 100, 1, 5, "I1"), _hit("P2", 100, 1, 5, "I1")], ANNOTATION_SCHEMA))
    assert ann.length_count_correlation(constant).first().r is None


def _article(pmid, author, title, source, row, kind="no-ref", refs=(), ref_authors=(("",),), ref_titles=(), co=()):
    return (pmid, "eng", author, title, list(co), "J", [], "", "", datetime.date(2000, 1, 1), list(refs),
            [list(a) for a in ref_authors], list(ref_titles), kind, source, row)


def test_earliest_stored_match_wins(spark):
    rows = [
        _article("30", "Lee, K.", "Gene maps.", "b.json", 0),
        _article("20", "Lee, K.", "Gene maps", "a.json", 9),
        _article("10", "Lee, K.", ",Gene maps. ", "a.json", 3),
        _article("40", "", "Gene maps", "a.json", 1),
        _article("50", "Q", "T", "c.json", 0, "author", ref_authors=[["Lee, K."], []], ref_titles=["Gene maps", "Gene maps"]),
    ]
    resolved = {r.ref_pos: r.resolved_pmid for r in lnk.resolve_references(spark.createDataFrame(rows, STORED_ARTICLE_SCHEMA)).collect()}
    assert resolved == {1: "10", 2: ""}


def test_no_top_collaborator_when_every_rate_is_zero(spark):
    rows = [
        _article("1", "A", "t", "f", 1, "pmid", refs=["2"], co=["B"]),
        _article("2", "C", "t", "f", 2, co=["D"]),
    ]
    g = gr.build_graph(spark.createDataFrame(rows, STORED_ARTICLE_SCHEMA))
    rates = bib.collaborator_citation_rate(g)
    assert [(r.author, r.pct) for r in rates.collect()] == [("A", 0.0)]
    assert bib.top_collaborator_author(rates).count() == 0


def test_report_rounds_only_in_the_csv(spark, scratch_dir):
    rows = [
        _article("1", "A", "t", "f", 1, co=["B", "C"]),
        _article("2", "B", "t", "f", 2, co=[]),
        _article("3", "C", "t", "f", 3, "pmid", refs=["1", "2"]),
    ]
    articles = spark.createDataFrame(rows, STORED_ARTICLE_SCHEMA)
    out = os.path.join(scratch_dir, "report")
    typed = write_literature_report(literature_answers(articles, gr.build_graph(articles)), out)
    mean = [r.value for r in typed.collect() if r.metric == "mean_co_authors"][0]
    assert mean == pytest.approx(2 / 3) and mean != round(mean, 6)
    (path,) = glob.glob(os.path.join(out, "csv", "*.csv"))
    with open(path) as fh:
        written = {r["metric"]: r["value"] for r in csv.DictReader(fh)}
    assert written["mean_co_authors"] == "0.666667"
