"""Mixing: targets against a plain resharing loop, budgets hit to the word, odd rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from papertrail.llm.mixing import SLICE_BITS, _plan, _sized, _spend, mix_sources, mixed_documents

SCHEMA = "doc_id long, source string, text string, size string, taken int"


def _targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set(order)
    while left > 1e-9 and open_:
        share = left / sum(weight[s] for s in open_)
        left = 0.0
        for s in list(open_):
            target[s] += share * weight[s]
            if target[s] >= 3 * sizes[s]:
                left += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                open_.discard(s)
    return target


def test_targets_and_budgets(spark):
    shape = {"a": (200, 9), "b": (3, 5), "é": (40, 1), "z": (1, 700), None: (10, 4), "blank": (4, 0), "B": (1, 1)}
    rows = []
    for source, (count, words) in shape.items():
        rows += [(len(rows) + i, source, "word\t" * words or None, "x", 1) for i in range(count)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    again = mix_sources(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, again), key=repr)
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert 0 <= r.taken <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert target == pytest.approx(_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    assert all(r.source_size == sizes[r.source] for r in got)


def test_documents_of_one_source_meet_its_plan_in_many_tasks(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "if(id % 3 = 0, 'hot', concat('s', id % 50)) source", "'a b' text")
    sized = _sized(docs, 17)
    plan = _plan(sized, (1, 2, 3), 3)
    assert _spend(sized, plan).count() == 4000
    keys = plan.filter("planned = 'hot'").select("planned", "planned_slice").distinct()
    assert keys.count() == 1 << SLICE_BITS


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)], [(1, "a", "x y", "", 0)] * 4])
def test_small_tables(spark, rows):
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.taken for r in got] == [r["size"] for r in got]
    assert len(got) == len(rows)


def test_the_mix_holds_the_texts(spark):
    shape = {"a": (60, 9), "b": (3, 50), "c": (1, 40), None: (7, 11)}
    rows = []
    for source, (count, words) in shape.items():
        rows += [(i, source, " ".join(f" {i}w{k}\n" for k in range(words)), "x", i) for i in range(len(rows), len(rows) + count)]
    rows += [(900, "a", None, None, 1), (901, "a", " ", None, 1), *[(902, "b", "same text " * 9, "x", 1)] * 3]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("size", "lang")
    taken, given = defaultdict(int), {r[0]: r for r in rows}
    mixed = mixed_documents(docs)
    assert mixed.columns == ["doc_id", "source", "text", "lang", "epochs", "size", "source_size", "target", "taken"]
    cut = 0
    for r in mixed.collect():
        _, source, text, lang, _ = given[r.doc_id]
        assert (r.source, r.lang, r["size"]) == (source, lang, len(text.split()))
        assert text.startswith(r.text) and r.taken == r.epochs * len(r.text.split()) > 0
        cut += r.text != text
        taken[r.doc_id] += r.taken
    expected = defaultdict(int)
    for r in mix_sources(docs).filter("taken > 0").collect():
        expected[r.doc_id] += r.taken
    assert taken == expected
    assert cut
