"""Random small inputs: Spark measures against a brute-force Python computation.

The article tables and FASTA files are made up by the test. Article tables
have a few authors (the empty name among them), repeated versions of a pmid,
self-citations, repeated and unknown reference ids, null dates and empty
lists; FASTA files have carriage returns, blank lines, empty records and
sequence lines before the first header.
"""

from __future__ import annotations

import datetime
import itertools
import random

import pytest

from papertrail.operators import assembly as asm
from papertrail.operators import bibliometrics as bib
from papertrail.operators import graph as gr
from papertrail.schemas import STORED_ARTICLE_SCHEMA

NAMES = ["A", "B", "C", "", "Ö, K."]
WORDS = ["x", "y", "z"]
LANGS = ["eng", "ger", ""]


def _table(seed: int):
    rnd = random.Random(seed)
    n = rnd.randint(3, 14)
    rows = []
    for i in range(1, n + 1):
        for version in range(rnd.choice([1, 1, 1, 2])):
            refs = [str(rnd.randint(1, n + 3)) for _ in range(rnd.randint(0, 5))]
            kind = "pmid" if refs and rnd.random() < 0.9 else rnd.choice(["no-ref", "author"])
            if kind != "pmid":
                refs = []
            year = rnd.choice([None, 1990, 1995, 2000, 2010])
            rows.append((
                str(i), rnd.choice(LANGS), rnd.choice(NAMES), f"T{i}",
                rnd.sample(NAMES, rnd.randint(0, 3)), "J", rnd.sample(WORDS, rnd.randint(0, 2)), "", "",
                None if year is None else datetime.date(year, 1, 1), refs, [[""]], [], kind,
                f"f{version}.json", i,
            ))
    rnd.shuffle(rows)
    return rows


def _brute(rows):
    latest = {}
    for r in rows:
        if r[0] not in latest or (r[14], r[15]) > (latest[r[0]][14], latest[r[0]][15]):
            latest[r[0]] = r
    edges = {(r[0], d) for r in rows if r[13] == "pmid" for d in r[10]}
    vertices = {s for s, _ in edges} | {d for _, d in edges} | {r[0] for r in rows if not r[10]}
    indeg = {v: sum(1 for _, d in edges if d == v) for v in vertices}
    papers = {v: latest[v] for v in vertices if v in latest}
    pe = [(s, d) for s, d in edges if s in papers and d in papers]
    by_author = {}
    for v, r in papers.items():
        by_author.setdefault(r[2], []).append(v)
    repeat = {}
    for a, ps in by_author.items():
        if len(ps) >= 2:
            pairs = list(itertools.combinations(ps, 2))
            share = sum(1 for p, q in pairs if set(papers[p][4]) & set(papers[q][4]))
            repeat[a] = (len(ps), share, 100.0 * share / len(pairs))
    circle = {a: {a} | {c for v in ps for c in papers[v][4]} for a, ps in by_author.items()}
    rate = {}
    for s, d in pe:
        a = papers[s][2]
        names = {x for x in [papers[d][2], *papers[d][4]] if x}
        e, f = rate.get(a, (0, 0))
        rate[a] = (e + 1, f + (1 if names & circle[a] else 0))
    h = {}
    for a, ps in by_author.items():
        if a:
            cites = sorted((indeg[v] for v in ps), reverse=True)
            h[a] = (len(ps), sum(1 for c in cites if c >= len(ps)), sum(1 for i, c in enumerate(cites, 1) if c >= i))
    overlap = {}
    for s, d in pe:
        if papers[s][6] and papers[d][6]:
            shared = bool(set(papers[s][6]) & set(papers[d][6]))
            for v in (s, d):
                n, k = overlap.get(v, (0, 0))
                overlap[v] = (n + 1, k + shared)
    return {
        "vertices": {v: (v in latest, indeg[v], sum(1 for s, _ in edges if s == v)) for v in vertices},
        "repeat": repeat,
        "rate": {a: (e, f) for a, (e, f) in rate.items()},
        "h": h,
        "overlap": overlap,
    }


@pytest.mark.parametrize("seed", range(6))
def test_graph_measures_match_brute_force(spark, seed):
    rows = _table(seed)
    expected = _brute(rows)
    g = gr.build_graph(spark.createDataFrame(rows, STORED_ARTICLE_SCHEMA))
    got_vertices = {r.vertex: (r.has_attributes, r.in_degree, r.out_degree) for r in g.vertices.collect()}
    assert got_vertices == expected["vertices"]
    assert sum(v[1] for v in got_vertices.values()) == g.edges.count()
    got_repeat = {r.author: (r.papers, r.sharing_pairs, round(r.pct, 9)) for r in bib.repeat_collaboration(g).collect()}
    assert got_repeat == {a: (n, k, round(p, 9)) for a, (n, k, p) in expected["repeat"].items()}
    got_rate = {r.author: (r.edges, r.flagged) for r in bib.collaborator_citation_rate(g).collect()}
    assert got_rate == expected["rate"]
    got_h = {r.author: (r.papers, r.h_reference, r.h_index) for r in bib.author_h_index(g).collect()}
    assert got_h == expected["h"]
    assert all(ref <= idx for _, ref, idx in got_h.values())
    got_overlap = {r.vertex: (r.neighbours, r.sharing) for r in bib.keyword_overlap(g).collect()}
    assert got_overlap == expected["overlap"]


def test_results_do_not_depend_on_partitioning(spark):
    rows = _table(42)
    df = spark.createDataFrame(rows, STORED_ARTICLE_SCHEMA)
    one = bib.author_bibliometrics(gr.build_graph(df.coalesce(1))).collect()
    many = bib.author_bibliometrics(gr.build_graph(df.repartition(7))).collect()
    assert sorted(one) == sorted(many)


def _fasta_files(seed):
    rnd = random.Random(seed)
    files = []
    for f in range(rnd.randint(1, 4)):
        k = rnd.choice([19, 21, 23])
        lines = []
        if rnd.random() < 0.3:
            lines.append("acgtN" * rnd.randint(1, 3))
        for c in range(rnd.randint(0, 8)):
            lines.append(f">c{f}_{c} cov {rnd.random():.2f}")
            for _ in range(rnd.choice([0, 1, 2, 3])):
                lines.append(rnd.choice(["", "  ", "ACGT" * rnd.randint(1, 15), "nnACGT"]))
        end = "\r" if rnd.random() < 0.3 else ""
        files.append((k, f"f{f}.fa", [line + end for line in lines]))
    return files


def _python_contigs(files):
    out = []
    for k, name, lines in files:
        records, header, length, started = [], "", 0, False
        for line in lines:
            text = line.rstrip("\r").strip()
            if line.startswith(">"):
                if started or length or header:
                    records.append((header, length))
                header, length, started = text[1:], 0, True
            else:
                length += len(text)
                started = True
        if started:
            records.append((header, length))
        out += [(k, name, pos, h, n) for pos, (h, n) in enumerate(records, 1) if n > 0]
    return out


def _python_n50(contigs):
    by_k = {}
    for k, *_, n in contigs:
        by_k.setdefault(k, []).append(n)
    result = {}
    for k, lengths in by_k.items():
        total, run = sum(lengths), 0
        for n in sorted(lengths, reverse=True):
            run += n
            if 2 * run >= total:
                result[k] = n
                break
    return result


@pytest.mark.parametrize("seed", range(5))
def test_contigs_and_n50_match_brute_force(spark, seed):
    files = _fasta_files(seed)
    rows = [(i, k, name, n + 1, line) for i, (k, name, lines) in enumerate(files) for n, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, assembly_k int, file_name string, line_no int, line string")
    contigs = asm.fasta_contigs(df)
    expected = _python_contigs(files)
    assert sorted(tuple(r) for r in contigs.collect()) == sorted(expected)
    n50 = {r.assembly_k: r.n50 for r in asm.n50(contigs).collect()}
    assert n50 == _python_n50(expected)
    lengths = {n for *_, n in expected}
    assert all(v in lengths for v in n50.values())
