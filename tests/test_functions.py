"""Column helpers and numbering helpers against plain-Python versions. Rows are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from papertrail.functions.ranking import running_count, top_k
from papertrail.functions.skew import hot_key_splits, self_pairs
from papertrail.functions.text import normalise_title, person_name, strip_white_space, words


@pytest.mark.parametrize("block", [1, 3, 7, 4096])
def test_running_count_matches_cumulative_sum(spark, block):
    rnd = random.Random(block)
    rows = [(g, i, rnd.random() < 0.3) for g in ("a", "b", "c") for i in rnd.sample(range(1, 200), 60)]
    df = spark.createDataFrame(rows, "g string, pos int, flag boolean").repartition(5)
    got = {(r.g, r.pos): r.n for r in running_count(df, ["g"], "pos", F.col("flag"), "n", block=block).collect()}
    expected = {}
    for g in ("a", "b", "c"):
        total = 0
        for _, pos, flag in sorted(r for r in rows if r[0] == g):
            total += flag
            expected[(g, pos)] = total
    assert got == expected


def test_self_pairs_meet_each_pair_once_when_split(spark):
    rows = [("k", i) for i in range(30)] + [("j", i) for i in range(4)]
    df = spark.createDataFrame(rows, "key string, id int")
    assert {r["key"]: r["__splits"] for r in hot_key_splits(df, ["key"], target_rows=7).collect()} == {"k": 5}
    pairs = sorted((r.key, r.a_id, r.b_id) for r in self_pairs(df, ["key"], "id", [], target_rows=7).collect())
    expected = sorted(
        (k, a, b) for k in ("k", "j") for a in range(30 if k == "k" else 4) for b in range(30 if k == "k" else 4) if a < b
    )
    assert pairs == expected


def test_top_k_ranks_with_a_total_order(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "w string, n int")
    got = [(r["rank"], r.w) for r in top_k(df, 3, [F.col("n").desc(), F.col("w").asc()]).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_text_helpers(spark):
    # Made-up names and titles with unusual white space.
    df = spark.createDataFrame(
        [("  ,Title. with dots.,\t", "AB", "Smith", "A/B-C,D  E F")], "t string, ini string, last string, d string"
    )
    row = df.select(
        normalise_title(F.col("t")).alias("nt"),
        person_name(F.col("last"), F.col("ini")).alias("name"),
        strip_white_space(F.col("t")).alias("stripped"),
        words(F.col("d")).alias("w"),
    ).first()
    # Commas are stripped before white space, so the leading blanks protect the comma.
    assert row.nt == ",Title with dots,"
    assert row.name == "Smith, A.B."
    assert row.stripped == ",Title. with dots.,"
    assert row.w == ["A", "B", "C", "D", "E", "F"]


def test_white_space_class_is_exactly_python_white_space(spark):
    spaces = [chr(i) for i in range(0x110000) if chr(i).isspace()]
    others = ["a", ",", ".", "​", "﻿", "᠎", "-"]
    df = spark.createDataFrame([(c, f"{c}x{c}") for c in spaces + others], "c string, s string")
    got = {r.c: r.t for r in df.select("c", strip_white_space(F.col("s")).alias("t")).collect()}
    for c in spaces:
        assert got[c] == "x", hex(ord(c))
    for c in others:
        assert got[c] == f"{c}x{c}", hex(ord(c))


def test_title_normalising_matches_python_on_random_text(spark):
    # Random made-up titles built from dots, commas, letters and every kind of white space.
    rnd = random.Random(11)
    alphabet = [".", ",", "a", "B", "ß", " ", "\t", " ", " ", "\n", "　"]
    titles = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(300)]

    def python_norm(t):
        return t.replace(".", "").lstrip(",").lstrip().rstrip(",").rstrip()

    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r.n for r in df.select(normalise_title(F.col("t")).alias("n")).collect()]
    assert got == [python_norm(t) for t in titles]
