"""Text statistics against plain Python, and rules that separate made-up junk."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from papertrail.llm.quality import COUNTS, judge_quality, learn_rules, repeated_window_words, text_statistics, verdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _slow(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", "\n\n", "a", "a b c", "a b c a b c", "x x x x", "ß é   𝄞\x0bq", " lead\n lead\nlead\n", "a|b\r\n#<>"]
    texts += ["".join(rng.choice("ab \n&") for _ in range(rng.randrange(400))) for _ in range(60)]
    texts.append("one two three four " * 20_000)
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = text_statistics(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == {i: _slow(t) for i, t, _ in rows}


def test_windows_whose_short_hashes_agree_by_chance_do_not_repeat(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(20_000)), lambda i: i.cast("string"))
    again = F.concat(words, F.array(*[F.lit(str(i)) for i in (7, 8, 9, 10)]))
    found = spark.range(1).select(repeated_window_words(words, 24), repeated_window_words(again, 24)).first()
    assert tuple(found) == (0, 8)


def _documents(rng, count):
    """Made-up prose; every fifth document is junk with symbols after its words."""
    for i in range(count):
        junk = i % 5 == 0
        words = [f"w{rng.randrange(5000)}" + "***" * junk for _ in range(rng.randrange(60, 90))]
        yield i, " ".join(words), int(not junk)


def test_rules_hold_on_unlabelled_documents(spark):
    docs = list(_documents(random.Random(1), 600)) + [(1000, None, 1), (1001, "too short", 1)]
    labels = spark.createDataFrame([(i, q) for i, _, q in docs if i % 2] + [(0, None), (5, 0), (5, 0)], "doc_id long, quality int")
    got = judge_quality(spark.createDataFrame([d[:2] for d in docs], "doc_id long, text string"), labels).collect()
    good = {i: q for i, _, q in docs}
    assert all(r.kept == bool(good[r.doc_id]) for r in got if r.doc_id < 1000)
    assert all(r.base_failed and not r.kept for r in got if r.doc_id >= 1000)


def test_rare_junk_is_told_from_varied_good_documents(spark):
    # Made-up counts: one document in a hundred has more symbols than any good one.
    rng = random.Random(5)
    rows = []
    for i in range(6000):
        bad = int(i % 100 == 0)
        rows.append((i, bad, 100, 1000, rng.randrange(400, 600) if bad else rng.randrange(300), 0, 0, 1, 0, rng.randrange(50)))
    labelled = spark.createDataFrame(rows, ", ".join(f"{name} long" for name in ("doc_id", "bad", *COUNTS)))
    judged = labelled.withColumn("rule", verdict(learn_rules(labelled)))
    assert judged.filter("(bad = 1) != (rule is not null)").count() == 0


def test_without_labels_only_the_base_rules_decide(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(60)))), (2, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.doc_id: r.kept for r in judge_quality(docs, none).collect()} == {1: True, 2: False}
    assert judge_quality(docs.limit(0), none).count() == 0
