"""Small hand-worked inputs with known answers, one per operator family.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from papertrail.operators import annotations as ann
from papertrail.operators import assembly as asm
from papertrail.operators import bibliometrics as bib
from papertrail.operators import graph as gr
from papertrail.operators.articles import latest_articles, mean_co_authors
from papertrail.schemas import ANNOTATION_SCHEMA, STORED_ARTICLE_SCHEMA
from papertrail.sources import graph_files

# ---- F1: protein annotations ----


def _hit(protein, length, start, stop, acc, desc, go):
    return (protein, "m", length, "Pfam", "PF1", "d", start, stop, "1E-5", "T", "01-01-2020", acc, desc, go, "-")


@pytest.fixture(scope="module")
def hits(spark):
    rows = [
        _hit("X1", 100, 1, 95, "IPR1", "ABC transporter-like, ATP", "GO:1|GO:2"),
        _hit("X1", 100, 10, 40, "IPR2", "DNA/RNA helicase", "GO:3"),
        _hit("X1", 100, 5, 20, "-", "-", "-"),
        _hit("X2", 200, 1, 181, "IPR1", "ABC transporter-like, ATP", "GO:1|GO:2"),
        _hit("X3", 70, 1, 64, "IPR3", "ABC domain", "GO:3"),
        _hit("X3", 70, 1, 11, "IPR1", "ABC transporter-like, ATP", "GO:1|GO:2"),
        _hit("X3", 70, 20, 40, "IPR4", "domain", "-"),
    ]
    return ann.clean_annotations(spark.createDataFrame(rows, ANNOTATION_SCHEMA))


def test_annotation_fixture(hits):
    assert hits.count() == 6
    large = {(r.protein_accession, r.interpro_annot_accession) for r in ann.large_features(hits).collect()}
    assert large == {("X1", "IPR1"), ("X3", "IPR3")}
    assert ann.distinct_annotations(hits).first().n == 4
    assert ann.annotations_per_protein(hits).first().mean_annotations == 2.0
    assert ann.mean_feature_size(hits).first().mean_of_means == pytest.approx(51.916667, abs=1e-6)
    assert ann.length_count_correlation(hits).first().r == pytest.approx(-0.954919, abs=1e-6)
    assert ann.top_go_terms(hits, 1).first().term == "GO:3"
    assert ann.top_go_terms(hits, 1, by="count").first().term == "GO:1"
    words = {r.word: r["count"] for r in ann.top_words(hits, 8).collect()}
    assert words == {"ABC": 4, "ATP": 3, "like": 3, "transporter": 3, "domain": 2, "DNA": 1, "RNA": 1, "helicase": 1}


# ---- F2: articles and the citation graph ----


def _article(pmid, author, co, kw, lang, year, refs, kind, source="f0.json", row=None, title=None):
    return (
        pmid, lang, author, title or f"Study {pmid}", co, "J", kw, "", "",
        None if year is None else datetime.date(year, 6, 1), refs, [[""]], [], kind, source,
        int(pmid) if row is None else row,
    )


F2_ROWS = [
    _article("1", "A", ["B", "C"], ["x", "y"], "eng", 2000, [], "no-ref"),
    _article("2", "A", ["B"], ["x"], "eng", 2002, ["1"], "pmid"),
    _article("3", "A", ["D"], [], "ger", 2005, ["1", "2", "2"], "pmid"),
    _article("4", "B", ["A"], ["y", "z"], "eng", 2010, ["1", "3"], "pmid"),
    _article("5", "E", [], ["z"], "eng", 2010, ["1", "4"], "pmid"),
    _article("6", "E", ["F"], ["w"], "ger", 2012, ["3", "5"], "pmid"),
    _article("7", "", [], ["x"], "eng", 2015, [], "no-ref"),
]


@pytest.fixture(scope="module")
def f2(spark):
    articles = spark.createDataFrame(F2_ROWS, STORED_ARTICLE_SCHEMA)
    return articles, gr.build_graph(articles)


def _by(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_graph_fixture_counts(f2):
    articles, g = f2
    assert g.vertices.count() == 7
    assert g.edges.count() == 9
    assert mean_co_authors(articles).first()[0] == pytest.approx(6 / 7)
    top = gr.most_cited_papers(g, 1).first()
    assert (top.vertex, top.in_degree) == ("1", 4)
    assert sum(_by(g.vertices, "vertex", "in_degree").values()) == 9


def test_graph_fixture_tiers_and_spans(f2):
    _, g = f2
    tiers = gr.citation_tiers(g).collect()
    assert tiers[0].threshold == pytest.approx(3.94)
    assert {r.vertex for r in tiers if r.tier == "high"} == {"1"}
    spans = _by(gr.citation_time_span(g), "tier", "mean_span")
    assert spans == {"high": 8.0, "low": 0.5}


def test_graph_fixture_author_measures(f2):
    _, g = f2
    repeat = _by(bib.repeat_collaboration(g), "author", "pct")
    assert sum(repeat.values()) / len(repeat) == pytest.approx(16.666667, abs=1e-6)
    rates = _by(bib.collaborator_citation_rate(g), "author", "pct")
    assert rates == {"A": 100.0, "B": 100.0, "E": 25.0}
    assert _by(bib.author_citations(g), "author", "citations") == {"A": 7, "B": 1, "E": 1}
    h = {r.author: (r.h_reference, r.h_index) for r in bib.author_h_index(g).collect()}
    assert h == {"A": (1, 2), "B": (1, 1), "E": (0, 1)}
    assert {r.author for r in bib.top_h_index_authors(g, "h_reference").collect()} == {"A", "B"}
    assert {r.author for r in bib.top_h_index_authors(g, "h_index").collect()} == {"A"}


def test_graph_fixture_neighbour_measures(f2):
    _, g = f2
    ratios = _by(bib.keyword_overlap(g), "vertex", "ratio")
    assert sum(ratios.values()) / len(ratios) == pytest.approx(0.6)
    assert bib.keyword_overlap_top_cited(g).first().mean_ratio == pytest.approx(2 / 3)
    same = _by(bib.same_language_rate(g), "vertex", "pct")
    assert sum(same.values()) / len(same) == pytest.approx(60.0)


def test_h_index_example(spark):
    rows = [_article(str(i), "Z", [], [], "eng", 2000, [], "no-ref") for i in range(1, 6)]
    citers = []
    for paper, cites in zip(range(1, 6), [10, 8, 5, 4, 3]):
        for j in range(cites):
            pmid = str(100 + paper * 20 + j)
            citers.append(_article(pmid, "Y", [], [], "eng", 2001, [str(paper)], "pmid", row=int(pmid)))
    g = gr.build_graph(spark.createDataFrame(rows + citers, STORED_ARTICLE_SCHEMA))
    z = [r for r in bib.author_h_index(g).collect() if r.author == "Z"][0]
    assert (z.h_reference, z.h_index) == (3, 4)


def test_latest_version_and_unknown_target(spark):
    rows = [
        _article("1", "A", [], [], "eng", 2000, ["9"], "pmid", source="f0.json", row=0, title="old"),
        _article("1", "A", [], [], "eng", 2000, ["9"], "pmid", source="f1.json", row=0, title="new"),
        _article("1", "A", [], [], "eng", 2000, ["9"], "pmid", source="f1.json", row=0, title="new"),
        _article("2", "B", [], [], "eng", None, ["2"], "pmid", source="f0.json", row=5),
    ]
    articles = spark.createDataFrame(rows, STORED_ARTICLE_SCHEMA)
    assert _by(latest_articles(articles), "pmid", "title") == {"1": "new", "2": "Study 2"}
    g = gr.build_graph(articles)
    v = {r.vertex: r for r in g.vertices.collect()}
    assert set(v) == {"1", "2", "9"}
    assert v["9"].has_attributes is False and v["9"].author is None
    assert v["2"].in_degree == 1 and v["2"].out_degree == 1
    # A null date is ignored by the span and a self-citation stays an edge.
    assert gr.citation_spans(g).filter(F.col("vertex") == "2").count() == 0


def test_repeat_collaboration_split_matches_unsplit(spark):
    rows = []
    for i in range(40):
        co = ["P", f"Q{i % 3}"] if i % 2 else [f"R{i % 5}", "Q1"]
        rows.append(_article(str(i + 1), "W", co, [], "eng", 2000, [], "no-ref"))
    g = gr.build_graph(spark.createDataFrame(rows, STORED_ARTICLE_SCHEMA))
    plain = bib.repeat_collaboration(g).collect()
    split = bib.repeat_collaboration(g, few_papers=3).collect()
    assert plain == split
    papers = [set(r[4]) for r in rows]
    sharing = sum(1 for a in range(40) for b in range(a + 1, 40) if papers[a] & papers[b])
    assert plain[0].sharing_pairs == sharing


def test_empty_article_table(spark):
    g = gr.build_graph(spark.createDataFrame([], STORED_ARTICLE_SCHEMA))
    assert g.vertices.count() == 0
    assert gr.most_cited_papers(g, 1).count() == 0
    assert bib.top_collaborator_author(bib.collaborator_citation_rate(g)).count() == 0


# ---- F3: XML records ----


def _record(body_mc, body_pd="", root="PubmedArticle"):
    return f"<{root}><MedlineCitation>{body_mc}</MedlineCitation><PubmedData>{body_pd}</PubmedData></{root}>"


# ---- F4: free-text references and their resolution ----


# ---- F5: contigs ----


def _fasta(spark, files):
    rows = []
    for k, name, lines in files:
        rows += [(len(rows), k, name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, assembly_k int, file_name string, line_no int, line string")


def test_contig_fixture(spark):
    lines = _fasta(spark, [
        (19, "a.fa", [">c1", "AAAA", "AAAA", ">c2", "CCCCC", ">c3", "GGGG", ">c4", "TTT"]),
        (21, "b.fa", [">d1\r", "AAAAAAAAAA\r", ">empty\r", ">d2\r", "cccccc\r", "", ">d3\r", "NNNN\r"]),
        (23, "c.fa", ["ACGTACGTAC", ">e2", "ACGTACGTAC"]),
    ])
    contigs = {(r.file_name, r.contig_pos): (r.header, r.length) for r in asm.fasta_contigs(lines).collect()}
    assert contigs[("a.fa", 1)] == ("c1", 8)
    assert contigs[("b.fa", 1)] == ("d1", 10)
    assert ("b.fa", 2) not in contigs
    assert contigs[("b.fa", 3)] == ("d2", 6)
    assert contigs[("c.fa", 1)] == ("", 10) and contigs[("c.fa", 2)] == ("e2", 10)
    n50 = _by(asm.n50(asm.fasta_contigs(lines)), "assembly_k", "n50")
    assert n50 == {19: 5, 21: 10, 23: 10}
    best = asm.best_assembly(asm.n50(asm.fasta_contigs(lines))).collect()
    assert [(r.assembly_k, r.n50) for r in best] == [(21, 10)]
    empty = _fasta(spark, [])
    assert asm.assembly_scores(asm.fasta_contigs(empty)).count() == 0


# ---- F6: links and graph text files ----


def test_adjacency_and_node_list_round_trip(spark, scratch_dir):
    lines = spark.createDataFrame([("3 1 2 2  ",), ("8",), ("1",)], "line string")
    graph_files.write_adjacency(lines, f"{scratch_dir}/adj")
    got = sorted((r.src, r.dst) for r in graph_files.read_adjacency(spark, f"{scratch_dir}/adj").collect())
    assert got == [("3", "1"), ("3", "2"), ("8", None)]
    ids = spark.createDataFrame([("0012",), ("7",), ("7",)], "pmid string")
    graph_files.write_node_list(ids, f"{scratch_dir}/nodes")
    text = "".join(r.value for r in spark.read.option("lineSep", "\u0000").text(f"{scratch_dir}/nodes").collect())
    assert sorted(text.split(" ")) == ["", "0012", "7", "7"]
    got = sorted(r.vertex for r in graph_files.read_node_list(spark, f"{scratch_dir}/nodes").collect())
    assert got == ["0012", "7"]
