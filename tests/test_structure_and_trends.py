"""Citation core, main paths, keyword bursts, impact factors, fuzzy references, domain sets and deleted citations.

Each is compared with its definition, worked out in plain Python on small made-up rows.
"""

from __future__ import annotations

import datetime
import itertools
import math
import random

import pytest
from papertrail.operators import trends, updates
from papertrail.operators.domains import common_combinations
from papertrail.operators.fuzzy_references import resolve_similar_references, similar_titles

from .test_influence import _articles, _rows


def _corpus(spark, seed, papers=60):
    """Random papers, some stored twice, and their last versions by pmid."""
    rng = random.Random(seed)
    ids = [str(i) for i in range(papers)]
    rows = []
    for pmid in [*ids, *rng.sample(ids, 5)]:
        year = rng.choice([None, *range(2000, 2009)])
        rows.append((pmid, {
            "ref_ids": rng.choices([*ids, "old"], k=rng.randint(0, 5)),
            "publish_date": year and datetime.date(year, 2, 3),
            "journal": rng.choice(["", "A", "a", "B"]),
            "key_words": rng.choices(["x", "y", "", None, "z"], weights=[9, 3, 1, 1, 1], k=rng.randint(0, 3)),
        }))
    edges = {(p, r) for p, fields in rows for r in fields["ref_ids"]}
    return _articles(spark, rows), dict(rows), edges


def test_keyword_bursts(spark):
    articles, latest, _ = _corpus(spark, 5, 150)
    papers = [(f["publish_date"].year, set(f["key_words"]) - {"", None}) for f in latest.values() if f["publish_date"]]
    years = range(min(y for y, _ in papers), max(y for y, _ in papers) + 1)
    found = {}
    for r in trends.keyword_bursts(articles).collect():
        found.setdefault(r.keyword, {})[r.year] = r.papers, r.all_papers, r.burst
    for word in ("x", "y", "z"):
        held = {y: (sum(word in k for p, k in papers if p == y), sum(p == y for p, _ in papers)) for y in years}
        assert {y: v[:2] for y, v in found[word].items()} == {y: v for y, v in held.items() if v[0]}
        share = sum(r for r, _ in held.values()) / len(papers)
        if share >= 0.5:
            assert not any(v[2] for v in found[word].values())
            continue

        def cost(states, held=held, share=share):
            q = [share * (1 + s) for s in states]
            spent = -sum(r * math.log(p) + (d - r) * math.log(1 - p) for p, (r, d) in zip(q, held.values(), strict=True))
            return spent + math.log(len(years)) * sum(b > a for a, b in zip((0, *states), states))

        best = min(itertools.product((0, 1), repeat=len(years)), key=cost)
        given = [found[word].get(y, (0, 0, best[i]))[2] for i, y in enumerate(years)]
        assert cost(given) == pytest.approx(cost(best))
    assert set(found) == {"x", "y", "z"}
    assert trends.keyword_bursts(articles.limit(0)).count() == 0


def test_a_sudden_fashion_is_a_burst(spark):
    date = lambda year: {"publish_date": datetime.date(year, 1, 1)}
    rows = [(f"{y}-{i}", {**date(y), "key_words": ["new"] if i < (8 if y == 2005 else y % 2) else []}) for y in range(2000, 2010) for i in range(20)]
    assert {r.year for r in trends.keyword_bursts(_articles(spark, rows)).filter("burst").collect()} == {2005}


def test_journal_impact_factors(spark):
    articles, latest, edges = _corpus(spark, 6)
    at = {p: (f["journal"], f["publish_date"].year) for p, f in latest.items() if f["publish_date"]}
    expected = []
    for journal, year in itertools.product(["A", "a", "B"], range(2000, max(y for _, y in at.values()) + 1)):
        papers = {p for p, (j, y) in at.items() if j == journal and y in (year - 1, year - 2)}
        cites = sum(b in papers and a in at and at[a][1] == year for a, b in edges)
        expected += [(journal, year, len(papers), cites, cites / len(papers))] if papers else []
    assert _rows(trends.journal_impact_factors(articles)) == sorted(expected)


def test_misspelt_references(spark):
    papers = [("1", "Ito, M.", "Membrane folding in yeast"), ("2", "Ito, M.", "Membrane folding in yeasts"), ("3", "Ito, M.", "ab")]
    refs = ["Membrane folding in yeast", "MEMBRANE folding in yeast.", "Membrane foldng in yeasts", "Membrane", "ab", "aB", None, ""]
    rows = [(p, {"author": a, "title": t, "ref_type": "no-ref"}) for p, a, t in papers]
    rows.append(("9", {"author": "B", "title": "C", "ref_type": "author", "ref_titles": refs, "ref_authors": [["Ito, M."]] * len(refs)}))
    rows.append(("8", {"author": "B", "title": "D", "ref_type": "author", "ref_titles": refs[:1] * 2, "ref_authors": [["Ito"], []]}))
    found = {(r.pmid, r.ref_pos): (r.resolved_pmid, r.exact, r.similarity and round(r.similarity, 2)) for r in resolve_similar_references(_articles(spark, rows)).collect()}
    none = "", False, None
    expected = [("1", True, 1.0), ("1", False, 1.0), ("2", False, 0.81), none, ("3", True, 1.0), none, none, none]
    assert found == {**{("9", i): e for i, e in enumerate(expected, 1)}, ("8", 1): none, ("8", 2): none}


def test_similar_titles_of_an_author_with_very_many(spark):
    rng = random.Random(11)
    # Made-up titles: a few words and, for some, characters that only they have, so that rare runs share columns.
    odd = ["".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(12)) for _ in range(60)]
    titles = [" ".join(rng.choices(["cell", "gene", "and", "novel", "mouse"], k=rng.randint(1, 5))) for _ in range(150)] + odd
    sides = [{(a, t[: rng.randint(2, 30)]) for a in "AB" for t in rng.sample(titles, 120)} for _ in range(2)]
    runs = lambda title: {title[i : i + 3] for i in range(len(title) - 2)}
    share = lambda s, t: len(runs(s) & runs(t)) / (len(runs(s) | runs(t)) or 1)
    expected = {(a, s, t): share(s, t) for a, s in sides[0] for b, t in sides[1] if a == b and share(s, t) >= 0.7}
    wanted, known = (spark.createDataFrame(sorted(side), "author string, title string") for side in sides)
    found = [((r.author, r.wanted, r.known), r.similarity) for r in similar_titles(wanted, known, block_titles=25).collect()]
    assert len(found) == len(expected) > 50 and dict(found) == expected


def test_common_domain_combinations(spark):
    rng = random.Random(7)
    proteins = {f"p{i}": {d for d in "abcdef" if rng.random() < 0.4} | ({"g", "h"} if i % 5 == 0 else set()) for i in range(80)}
    rows = [(p, d) for p, domains in proteins.items() for d in domains for _ in range(rng.randint(1, 2))]
    held = [d for d in proteins.values() if d]
    count = lambda s: sum(set(s) <= d for d in held)
    expected = {}
    for size in range(2, 9):
        for s in itertools.combinations("abcdefgh", size):
            if (n := count(s)) >= 6 and all(count((*s, x)) < n for x in set("abcdefgh") - set(s)):
                expected[s] = n, n / len(held), n / len(held) / math.prod(count(x) / len(held) for x in s)
    table = spark.createDataFrame(rows, "protein_accession string, interpro_annot_accession string")
    found = {tuple(r.accessions): tuple(r)[1:] for r in common_combinations(table, min_share=0.07).collect()}
    assert found.keys() == expected.keys()
    assert all(found[s] == pytest.approx(expected[s]) for s in expected)


def test_citations_of_deleted_articles(spark):
    article = lambda pmid, *refs: (pmid, list(refs), None)
    history = [
        article("1", "2", "3", "3", "7"), article("2"), article("3"), (None, None, ["3", "7"]), (None, None, ["3", "2"]),
        article("2"), article("4", "3", "2"), article("5", "3"), article("5", "2"), article("6", "3"), (None, None, ["6"]),
    ]
    rows = [(i, "f", i, p is not None, p or "", r, d) for i, (p, r, d) in enumerate(history)]
    schema = "record_id long, file_name string, record_pos int, is_article boolean, pmid string, ref_ids array<string>, deleted_pmids array<string>"
    found = _rows(updates.citations_of_deleted(spark.createDataFrame(rows, schema)))
    assert found == [("1", "3", 0, 3), ("1", "7", 0, 3), ("4", "3", 6, 3)]
