"""Standing, co-citation, author identity, domains, update replay and seeded subgraphs on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from papertrail.operators import bibliometrics as bib
from papertrail.operators import graph as gr
from papertrail.operators import influence, linkage, updates
from papertrail.operators.domains import domain_architecture
from papertrail.plans import literature_jobs
from papertrail.plans.explain import plan_text
from papertrail.schemas import STORED_ARTICLE_SCHEMA


def _articles(spark, rows):
    """Article rows from ``(pmid, changed fields)``; the rest is empty."""
    empty = dict.fromkeys(("language", "author", "title", "journal", "doi", "pmc"), "")
    lists = {"co_authors": [], "key_words": [], "ref_ids": [], "ref_authors": [[""]], "ref_titles": [], "publish_date": None}
    full = [
        {"pmid": pmid, **empty, **lists, "ref_type": "pmid", "source_file": "f", "file_row": i, **fields}
        for i, (pmid, fields) in enumerate(rows)
    ]
    return spark.createDataFrame(full, STORED_ARTICLE_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _scores(papers, cites, rounds=400):
    """PageRank by its definition, each round over all papers."""
    out = {p: sum(s == p for s, _ in cites) for p in papers}
    score = dict.fromkeys(papers, 1 / len(papers))
    for _ in range(rounds):
        idle = sum(score[p] for p in papers if not out[p])
        base = (0.15 + 0.85 * idle) / len(papers)
        score = {p: base + sum(0.85 * score[s] / out[s] for s, t in cites if t == p) for p in papers}
    return score


def test_rounds_of_citation_scores_do_not_grow_with_the_papers(spark, monkeypatch):
    stored, store = [], influence.Rounds.store
    monkeypatch.setattr(influence.Rounds, "store", lambda self, df: stored.append(1) or store(self, df))
    # Papers that cite each other in pairs, so that units never run out.
    edges = spark.range(20_000).selectExpr("cast(id as string) as src", "cast(id ^ 1 as string) as dst")
    scores = influence.citation_scores(gr.Graph(edges.selectExpr("src as vertex"), edges))
    low, high, papers = scores.selectExpr("min(score)", "max(score)", "count(*)").first()
    assert papers == 20_000 and low == pytest.approx(1 / 20_000) == high
    assert 30 < len(stored) < 60


@pytest.mark.parametrize(
    "refs",
    [
        {"1": ["2", "3"], "2": ["3"], "3": ["1", "3"], "4": ["3", "9"], "5": []},  # a cycle, a self-citation, an unknown paper
        {"1": ["2"], "2": ["1"]},  # nothing leaves the cycle
        {"1": [], "2": []},
    ],
)
def test_citation_scores(spark, refs):
    g = gr.build_graph(_articles(spark, [(p, {"ref_ids": r}) for p, r in refs.items()]))
    got = {r.vertex: r.score for r in influence.citation_scores(g).collect()}
    cites = {(p, x) for p, r in refs.items() for x in r}
    assert got == pytest.approx(_scores({*refs, *(x for _, x in cites)}, cites), rel=1e-3)
    assert sum(got.values()) == pytest.approx(1)


def test_co_cited_papers_keep_the_best_partners(spark):
    edges = spark.createDataFrame([("p", "a"), ("p", "b"), ("p", "c"), ("q", "a"), ("q", "c"), ("r", "z")], "src string, dst string")
    assert _rows(influence.co_cited_papers(edges, k=1)) == [("a", 1, "c", 2), ("b", 1, "a", 1), ("c", 1, "a", 2)]


def test_author_identities_follow_chains_and_ignore_the_own_name(spark):
    def by(names):
        return {"author": "Li, X.", "co_authors": names}

    rows = [("1", by(["A"])), ("2", by(["A", "B"])), ("3", by(["B"])), ("4", by(["Li, X.", ""])), ("5", by(["Li, X.", ""]))]
    other = [("6", {"author": "Wu, Y.", "co_authors": ["A"]}), ("7", {"co_authors": ["A"]})]
    got = _rows(influence.author_identities(_articles(spark, rows + other)).select("pmid", "person", "papers"))
    assert got == [("1", "1", 3), ("2", "1", 3), ("3", "1", 3), ("4", "4", 1), ("5", "5", 1), ("6", "6", 1)]


def test_domains_merge_when_they_share_a_residue(spark):
    rows = [
        ("P", 100, 1, 10, "IPR1"), ("P", 100, 10, 20, "IPR1"), ("P", 100, 10, 12, "IPR1"),  # one domain
        ("P", 100, 21, 30, "IPR1"),  # only touches it
        ("P", 100, 5, 25, "IPR0"), ("P", 100, 90, 80, "IPR0"), ("Q", 0, 3, 3, "IPR2"),
    ]
    ann = spark.createDataFrame(
        rows + rows, "protein_accession string, sequence_length int, start_location int, stop_location int, interpro_annot_accession string"
    )
    assert _rows(domain_architecture(ann)) == [("P", 3, ["IPR1", "IPR0", "IPR1"], 30, 0.3), ("Q", 1, ["IPR2"], 1, None)]


def test_replay_applies_deletions_in_order(spark):
    def article(pmid):
        return f"<PubmedArticle><MedlineCitation><PMID>{pmid}</PMID></MedlineCitation></PubmedArticle>"

    def deletion(*pmids):
        return "<DeleteCitation>" + "".join(f'<PMID Version="1"> {p} </PMID>' for p in pmids) + "</DeleteCitation>"

    xml = [article(1), article(2), article(3), deletion(1, 2, 8), article(2), "<DeleteCitation><PMID>3</PMID>", article("")]
    records = spark.createDataFrame(
        [(i, "u.xml", i, x) for i, x in enumerate(xml)], "record_id long, file_name string, record_pos int, xml string"
    )
    got = _rows(updates.replay_updates(updates.parsed_updates(records)).select("pmid", "record_id", "versions", "deleted"))
    assert got == [("1", 0, 1, True), ("2", 4, 2, False), ("3", 2, 1, False)]


def test_seed_subgraph_keeps_seeds_without_rows(spark):
    articles = _articles(spark, [("1", {"ref_ids": ["2", "1"], "title": "one"}), ("2", {"ref_ids": ["3"]})])
    requests = spark.createDataFrame([(" 1",), ("1",), ("7",), (" ",)], "seed_pmid string")
    seeds = linkage.requested_seeds(requests)
    vertices = linkage.subgraph_vertices(linkage.seed_subgraph(articles, seeds), seeds)
    got = _rows(vertices.select("vertex", "is_seed", "out_degree", "in_degree", F.coalesce("title", F.lit("-"))))
    assert got == [("1", True, 2, 1, "one"), ("2", False, 0, 1, ""), ("7", True, 0, 0, "-")]


def test_resolved_references_only_add_edges(spark):
    text = {"ref_type": "author", "ref_authors": [["Li, X."], ["No, N."]], "ref_titles": ["Far away.", "Gone"]}
    articles = _articles(spark, [("1", {"author": "Li, X.", "title": "Far away"}), ("2", {"ref_ids": ["1"]}), ("3", text), ("2", text)])
    edges = linkage.resolved_edges(articles, linkage.resolve_references(articles))
    assert _rows(edges) == [("2", "1", True, True), ("3", "1", False, True)]


def test_collaborator_marks_and_blank_authors(spark):
    flags = spark.createDataFrame([("1", "1", False), ("1", "2", True), ("3", "2", False)], "src string, dst string, flagged boolean")
    assert _rows(bib.collaborator_papers(flags)) == [("1", 2, 1, True), ("2", 2, 1, True), ("3", 1, 0, False)]
    rates = spark.createDataFrame([("", 90.0), ("A", 10.0), ("B", 20.0)], "author string, pct double")
    assert _rows(bib.blank_author_effect({"x": rates, "y": rates.filter("author = ''")})) == [
        ("x", 3, 40.0, 2, 15.0),
        ("y", 1, 90.0, 0, None),
    ]


@pytest.mark.parametrize("target_rows", [1, 20_000])
def test_collaborator_flags_move_each_citation_once(spark, target_rows):
    people = {
        "1": ("A", ["B", None]), "2": ("A", ["C", ""]), "3": ("B", []), "4": ("D", ["C", "C"]), "5": ("D", []), "6": ("", ["E"]), "7": ("", []),
    }
    rows = [(p, {"author": a, "co_authors": c, "ref_ids": [*people, "old"]}) for p, (a, c) in people.items()]
    flags = bib._collaborator_flags(gr.build_graph(_articles(spark, rows)), target_rows)
    circles = {}
    for author, co_authors in people.values():
        circles.setdefault(author, {author}).update(co_authors)
    expected = {
        (s, d, a, bool(circles[a] & ({people[d][0], *people[d][1]} - {"", None}))) for s, (a, _) in people.items() for d in people
    }
    assert sorted(map(tuple, flags.collect())) == sorted(expected)
    after_names = flags._jdf.queryExecution().executedPlan().toString().split("Generate explode(names")
    assert len(after_names) > 1
    assert "Exchange" not in after_names[0]


def test_co_cited_papers_with_long_lists_and_popular_papers(spark):
    rnd = random.Random(5)
    refs = {s: rnd.sample(range(30), rnd.randint(0, 12)) for s in range(60)}
    edges = spark.createDataFrame([(f"s{s}", f"p{d}") for s, r in refs.items() for d in r], "src string, dst string")
    together = Counter((f"p{a}", f"p{b}") for r in refs.values() for a in r for b in r if a != b)
    expected = []
    for v in {a for a, _ in together}:
        best = sorted((-n, b) for (a, b), n in together.items() if a == v)[:3]
        expected += [(v, rank, b, -n) for rank, (n, b) in enumerate(best, 1)]
    got = influence.co_cited_papers(edges, k=3, target_rows=5, pairs_a_task=100)
    assert _rows(got) == sorted(expected)
    # Lists are sent whole: nothing is paired before the last exchange but the one of the few best partners.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.index("explode(partners") < plan.index("REPARTITION_BY_NUM")


def test_tasks_that_send_reference_lists_follow_the_pairs(spark):
    edges = spark.createDataFrame([("s", f"p{i:02}") for i in range(40)] + [(None, "p00"), (None, "x")], "src string, dst string")
    got = influence.co_cited_papers(edges, k=1, pairs_a_task=10)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\((\w+)#\w+, \w+#\w+, (\d+)\), REPARTITION_BY_NUM", plan) == [("vertex", "161"), ("src", "41")]
    # Citations without a citing paper pair nothing.
    assert _rows(got) == [("p00", 1, "p01", 1)] + [(f"p{i:02}", 1, "p00", 1) for i in range(1, 40)]


def test_tasks_that_look_up_names_follow_the_citations(spark):
    ids = [str(i) for i in range(10)]
    g = gr.build_graph(_articles(spark, [(i, {"author": f"A{i}", "ref_ids": ids}) for i in ids]))
    flags = bib._collaborator_flags(g, citations_a_task=2)
    assert "REPARTITION_BY_NUM" in flags._jdf.queryExecution().executedPlan().toString()
    assert flags.rdd.getNumPartitions() == 50
    assert flags.filter("flagged").count() == 10  # everyone cites only their own paper's author


@pytest.mark.parametrize("target_rows", [2, 100])
def test_author_rates_do_not_move_the_ids_of_papers(spark, target_rows):
    refs = ["1", "2", "3", "4", "5", "6", "2", "x"]
    g = gr.build_graph(_articles(spark, [
        ("1", {"author": "A", "co_authors": ["B", None, ""], "ref_ids": refs}),
        ("2", {"author": "A", "co_authors": ["C"], "ref_ids": refs}),
        ("3", {"author": "A", "co_authors": None, "ref_ids": refs}),
        ("4", {"author": "", "co_authors": ["B"], "ref_ids": refs}),
        ("5", {"author": None, "co_authors": ["D"], "ref_ids": refs}),
        ("6", {"author": "D", "ref_ids": refs}),
        ("6", {"author": "D", "ref_ids": refs}),
    ]))
    by_paper = bib._collaborator_flags(g, target_rows).select("s_author", "flagged")
    by_author = bib._collaborator_flags(g, target_rows, ids=())
    assert by_author.columns == ["s_author", "flagged"]
    assert Counter(map(tuple, by_author.collect())) == Counter(map(tuple, by_paper.collect()))
    plan = plan_text(bib.collaborator_citation_rate(g))
    moved = re.findall(r"Input \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(.*REPARTITION_BY_NUM", plan)
    assert [re.sub(r"#\w+", "", m) for m in moved] == ["s_author, part, names, in_circle"]


def test_edge_flags_are_made_before_they_meet_the_collaborator_flags(spark):
    g = gr.build_graph(_articles(spark, [
        ("1", {"author": "A", "key_words": ["x", "y"], "ref_ids": ["2", "3"]}),
        ("2", {"author": "B", "co_authors": ["A"], "key_words": ["y"]}),
        ("3", {"author": "C"}),
    ]))
    table = bib.edge_flag_table(g)
    got = {(r.src, r.dst): (r.shared_keyword, r.collaborator, r.src_keyword, r.dst_keyword) for r in table.collect()}
    assert got == {("1", "2"): (True, True, "x", "y"), ("1", "3"): (False, False, "x", "None")}
    # Below the join in the plan: the keyword lists do not move to it.
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftOuter") < plan.index("arrays_overlap")


def test_stored_citations_hold_co_authors_of_the_cited_paper_only(spark):
    g = gr.build_graph(_articles(spark, [
        ("1", {"author": "A", "co_authors": ["B"], "ref_ids": ["2"]}),
        ("2", {"author": "C", "co_authors": ["B"]}),
    ]))
    stored = literature_jobs._with_paper_edges(g)
    assert "d_co_authors" in stored.paper_edges.columns and "s_co_authors" not in stored.paper_edges.columns
    # The measures read the stored table, not the graph's own edges.
    assert bib.paper_edges(stored, ["author"], ["co_authors"]).inputFiles() == stored.paper_edges.inputFiles()
    assert [tuple(r) for r in bib.collaborator_edge_flags(stored).collect()] == [("1", "2", True)]


def test_the_report_collects_the_distinct_citations_once(spark, scratch_dir, monkeypatch):
    articles = _articles(spark, [
        ("1", {"author": "A", "ref_ids": ["2", "2", None, "x"]}),
        ("1", {"author": "B", "ref_ids": ["2"]}),
        ("2", {"author": "", "ref_ids": None}),
    ])
    graphs, build = [], gr.build_graph
    monkeypatch.setattr(gr, "build_graph", lambda *args: graphs.append(build(*args)) or graphs[-1])
    report = literature_jobs.export_literature_report(articles, f"{scratch_dir}/report-once")
    assert _rows(report) == _rows(literature_jobs.literature_answers(articles, build(articles)))
    # The vertices read their degrees off the stored citations.
    assert graphs[0].edges.inputFiles()
    assert set(graphs[0].edges.inputFiles()) <= set(graphs[0].vertices.inputFiles())
