"""Heavily skewed keys: one first author holds a third of all papers, one paper
receives a third of all citations, one seed holds a third of all links. Results
must stay whole and exact.

The table is made up by the test.
"""

from __future__ import annotations

import datetime
import itertools
import random

from papertrail.operators import annotations
from papertrail.operators import bibliometrics as bib
from papertrail.operators import graph as gr
from papertrail.schemas import STORED_ARTICLE_SCHEMA

N = 3000
POOL = [f"Co{i}" for i in range(12)]


def _rows():
    rnd = random.Random(7)
    rows = []
    for i in range(1, N + 1):
        author = "Hot" if i % 3 == 0 else f"Au{i % 97}"
        co = sorted(set(rnd.sample(POOL, rnd.randint(0, 3)) + (["Pal"] if i % 6 == 0 else [])))
        refs = ["1"] if i % 3 == 1 and i > 1 else []
        refs += [str(rnd.randint(1, N)) for _ in range(rnd.randint(0, 2))]
        rows.append((
            str(i), "eng", author, f"T{i}", co, "J", [], "", "", datetime.date(2000 + i % 20, 1, 1),
            refs, [[""]], [], "pmid" if refs else "no-ref", "f.json", i,
        ))
    return rows


def test_hot_author_and_hot_paper_stay_exact(spark):
    rows = _rows()
    g = gr.build_graph(spark.createDataFrame(rows, STORED_ARTICLE_SCHEMA).repartition(8))
    edges = {(r[0], d) for r in rows for d in r[10]}
    top = gr.most_cited_papers(g, 1).first()
    assert (top.vertex, top.in_degree) == ("1", sum(1 for _, d in edges if d == "1"))
    assert top.in_degree >= N // 3 - 1

    hot = [set(r[4]) for r in rows if r[2] == "Hot"]
    sharing = sum(1 for a, b in itertools.combinations(hot, 2) if a & b)
    for few_papers in (40, 20_000):
        got = {r.author: r for r in bib.repeat_collaboration(g, few_papers=few_papers).collect()}
        assert (got["Hot"].papers, got["Hot"].sharing_pairs) == (len(hot), sharing)

    circle = {"Hot"} | set().union(*hot)
    by_id = {r[0]: r for r in rows}
    hot_edges = [(s, d) for s, d in edges if by_id[s][2] == "Hot" and d in by_id]
    flagged = sum(1 for _, d in hot_edges if ({by_id[d][2]} | set(by_id[d][4])) & circle)
    rate = {r.author: r for r in bib.collaborator_citation_rate(g).collect()}["Hot"]
    assert (rate.edges, rate.flagged) == (len(hot_edges), flagged)


def test_bitmaps_of_an_author_with_very_many_papers(spark, monkeypatch):
    """Papers fill few bitmaps, and the tasks that look them up follow their number."""
    rows = _rows()
    g = gr.build_graph(spark.createDataFrame(rows, STORED_ARTICLE_SCHEMA))
    hot = [set(r[4]) for r in rows if r[2] == "Hot"]
    sharing = sum(1 for a, b in itertools.combinations(hot, 2) if a & b)
    assert bib._numbered_papers(g, 40).filter("author = 'Hot' and at >= 4294967296").isEmpty()
    monkeypatch.setattr(bib, "BITMAPS_A_TASK", 500)
    for papers_a_bitmap in (30_000, 100):
        monkeypatch.setattr(bib, "PAPERS_A_BITMAP", papers_a_bitmap)
        got = {r.author: r.sharing_pairs for r in bib.repeat_collaboration(g, few_papers=40).collect()}
        assert got["Hot"] == sharing


def test_protein_lines_meet_before_they_are_grouped(spark):
    lines = [(f"P{i % 7}", 100 + i % 3, ["IPR1", "IPR2", "-", None][i % 4], f"db{i % 5}") for i in range(200)]
    raw = spark.createDataFrame(
        lines, "protein_accession string, sequence_length int, interpro_annot_accession string, analysis string"
    )
    summary = annotations.protein_annotation_summary(raw, lines_a_task=10)
    assert summary.rdd.getNumPartitions() == 20
    expected = []
    for p in {r[0] for r in lines}:
        own = [r for r in lines if r[0] == p]
        named = [r[2] for r in own if r[2] not in ("-", None)]
        expected.append((p, max(r[1] for r in own), len(own), len(named), len(set(named)), len({r[3] for r in own})))
    assert sorted(map(tuple, summary.collect())) == sorted(expected)
