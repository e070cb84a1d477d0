"""Quality rules: an ordered list of threshold rules learned from labelled documents.

Text statistics are plain Spark expressions. Rules are learned by sequential
covering: a rule grows one threshold at a time on two thirds of the labelled
documents, loses the thresholds that the last third does not support, and is
kept while that third confirms its precision; the documents it covers are then
set aside and the next rule starts. Every step is one small aggregate over
binned statistics, so learning uses all labelled rows and only histograms
reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.llm.words import SPACE, WORD, bind
from papertrail.runtime import reliable_checkpoint
from papertrail.tables import load_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals")

#: Statistics that rules may test, each a share or mean, so that a text's length alone decides nothing.
FEATURES = {
    "symbol_share": "n_symbols / word_chars",
    "mark_share": "n_marks / n_words",
    "capital_share": "n_capitals / word_chars",
    "word_length": "word_chars / n_words",
    "dup_line_share": "n_dup_lines / n_lines",
    "repeat_share": "n_repeat_words / n_words",
}


def repeated_window_words(words: Column, hash_bits: int = 64) -> Column:
    """Words inside 3-word windows that a text holds twice or more, the first one included.

    Each window's hash and position share one long, so one sort of primitive
    values brings equal windows together. In texts of millions of words the
    position leaves the hash too few bits, so windows found equal must be equal
    under a second hash too; ``hash_bits`` limits what is left of each. The
    positions found are sorted again and each adds the up to three words that
    the one before it has not.
    """

    def covered(words: Column) -> Column:
        last = F.size(words) - 3
        bits = F.greatest(F.length(F.bin(F.size(words))), F.lit(64 - hash_bits))

        def packed(at: Column, seed: int) -> Column:
            def one(i: Column) -> Column:
                window = F.xxhash64(F.lit(seed), *[F.get(words, i.cast("int") + k) for k in range(3)])
                return F.call_function("shiftleft", window, bits).bitwiseOR(i.cast("long"))

            return F.sort_array(F.transform(at, one))

        def repeats(ordered: Column) -> Column:
            def hashed(x: Column) -> Column:
                return F.call_function("shiftright", x, bits)

            def same(x: Column, i: Column) -> Column:
                before, after = hashed(F.get(ordered, i - 1)), hashed(F.get(ordered, i + 1))
                return before.eqNullSafe(hashed(x)) | after.eqNullSafe(hashed(x))

            low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
            return F.sort_array(F.transform(F.filter(ordered, same), lambda x: x.bitwiseAND(low)))

        def total(at: Column) -> Column:
            gaps = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
            return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, b: a + b)

        likely = bind(packed(F.sequence(F.lit(0), last), 1), repeats)
        equal = bind(bind(likely, lambda at: packed(at, 2)), repeats)
        return F.when(last < 1, F.lit(0).cast("long")).otherwise(bind(equal, total))

    return bind(words, covered)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts in ``COUNTS``, as longs, for each row's whole ``text`` (null: empty)."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        F.col("doc_id"), text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words")
    )
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))
    counted = {
        "n_words": F.size("words"),
        "word_chars": F.length("text") - F.regexp_count("text", F.lit(SPACE)),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_window_words(F.col("words")),
        "n_lines": F.regexp_count("text", F.lit(r"\n")) + 1,
        "n_marks": F.regexp_count("text", F.lit(r"[!?]")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    return split.select("doc_id", *[c.cast("long").alias(name) for name, c in counted.items()])


def base_failed() -> Column:
    """True for texts that are too short or mostly repeat themselves."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Threshold:
    """One test of a rule: ``feature`` above the threshold, or at most it."""

    feature: str
    above: bool
    value: float

    def holds(self) -> Column:
        column = F.expr(f"coalesce({FEATURES[self.feature]}, 0D)")
        return column > self.value if self.above else column <= self.value


Rule = tuple[Threshold, ...]


def _covers(rule: Rule) -> Column:
    out = F.lit(True)
    for threshold in rule:
        out = out & (F.col(threshold.feature) > threshold.value) if threshold.above else out & (
            F.col(threshold.feature) <= threshold.value
        )
    return out


def _bin(feature: str, cuts: list[float]) -> Column:
    """How many of the cuts a feature lies above."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: F.col(feature) > cut))


def _counts(rows: DataFrame, by: list[str]) -> list:
    return rows.groupBy(*by).agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("rows")).collect()


def _best_threshold(rows: DataFrame, bins: dict[str, list[float]]) -> tuple[Threshold | None, float]:
    """The threshold whose side holds the most bad rows for its precision (Laplace-corrected).

    It is set halfway between the values seen on its two sides, so that texts
    just past the values of good documents are not rejected.
    """
    pairs = [F.struct(F.lit(name).alias("name"), _bin(name, cuts).alias("bin")) for name, cuts in bins.items()]
    binned = rows.select("bad", F.explode(F.array(*pairs)).alias("f"))
    found = _counts(binned.select("bad", "f.name", "f.bin"), ["name", "bin"])
    best, best_score = None, 0.0
    for name, cuts in bins.items():
        here = [(r["bin"], r["bad"], r["rows"]) for r in found if r["name"] == name]
        for i, cut in enumerate(cuts):
            for above in (True, False):
                side = [(bad, n) for b, bad, n in here if (b > i) == above]
                bad, n = sum(x[0] for x in side), sum(x[1] for x in side)
                score = ((bad + 1) / (n + 2)) ** 4 * bad
                if score > best_score:
                    best, best_score = Threshold(name, above, cut), score
    if best is not None:
        value, over = F.col(best.feature), F.col(best.feature) > best.value
        below, following = rows.agg(F.max(F.when(~over, value)), F.min(F.when(over, value))).first()
        if below is not None and following is not None:
            best = Threshold(best.feature, best.above, (below + following) / 2)
    return best, best_score


def _precision(rows: DataFrame, rule: Rule) -> tuple[float, int]:
    row = rows.filter(_covers(rule)).agg(F.coalesce(F.sum("bad"), F.lit(0)), F.count(F.lit(1))).first()
    return row[0] / max(row[1], 1), row[0]


def _cuts(rows: DataFrame, cuts: int) -> dict[str, list[float]]:
    """Values of each feature to try as thresholds: quantiles of all rows, and those of the bad rows with a place just below each.

    A rare kind of bad document lies between two quantiles of all rows, but not of the bad ones.
    """
    steps = [i / cuts for i in range(cuts + 1)]
    bad = {f"{name} bad": F.when(F.col("bad") == 1, F.col(name)) for name in FEATURES}
    columns = {name: F.col(name) for name in FEATURES} | bad
    marks = rows.agg(*[F.percentile_approx(c, steps, 10_000).alias(name) for name, c in columns.items()]).first()
    out = {}
    for name in FEATURES:
        of_bad = marks[f"{name} bad"] or []
        out[name] = sorted({*(marks[name] or []), *of_bad, *(x - abs(x) * 1e-9 for x in of_bad)})
    return out


def learn_rules(
    labelled: DataFrame, max_thresholds: int = 3, min_precision: float = 0.9, cuts: int = 40
) -> list[Rule]:
    """Rules that pick out bad documents, in the order they are to be tried.

    ``labelled`` has the counts of ``text_statistics`` and ``bad`` (1 or 0).
    Thresholds are taken from ``cuts`` quantiles of each feature, computed anew
    on the rows that no rule covers yet, and rules are added until one is not
    confirmed. Without labelled rows, or without bad ones, the list is empty.
    """
    features = [F.expr(f"coalesce({how}, 0D)").alias(name) for name, how in FEATURES.items()]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    rows = reliable_checkpoint(labelled.select("bad", part.alias("prune"), *features))
    rules: list[Rule] = []
    while all((bins := _cuts(rows, cuts)).values()):
        grow, prune = rows.filter(~F.col("prune")), rows.filter("prune")
        rule: Rule = ()
        score = 0.0
        while len(rule) < max_thresholds:
            threshold, reached = _best_threshold(grow.filter(_covers(rule)), bins)
            if threshold is None or reached <= score * 1.01:
                break
            rule, score = (*rule, threshold), reached
        shorter = [(_precision(prune, rule[:n]), n) for n in range(1, len(rule) + 1)]
        confirmed = [(bad, -n) for (precision, bad), n in shorter if precision >= min_precision and bad > 1]
        if not confirmed:
            break
        rule = rule[: -max(confirmed)[1]]
        rules.append(rule)
        rows = rows.filter(~_covers(rule))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Number of the first rule that covers a document, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for threshold in rule:
            holds = holds & threshold.holds()
        out = F.when(holds, F.lit(number)).otherwise(out)
    return out


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's statistics, whether the base rules reject it, and whether it is kept.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and
    ``quality`` (0: bad, 1: good; null: not labelled). Rules are learned from
    all labelled documents that pass the base rules. One row comes back per
    row of ``docs``: ``doc_id``, the ``COUNTS``, ``base_failed``, ``rule`` (the
    rule that rejects it, or null) and ``kept``. Null and empty texts fail the
    base rules; without labels the base rules alone decide.
    """
    stats = reliable_checkpoint(text_statistics(docs).withColumn("base_failed", base_failed()))
    marked = labels.filter("quality is not null").groupBy("doc_id").agg((1 - F.min("quality")).alias("bad"))
    rules = learn_rules(stats.filter(~F.col("base_failed")).join(marked, "doc_id"))
    judged = stats.withColumn("rule", F.when(~F.col("base_failed"), verdict(rules)))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with rules learned from the labelled ones."""
    judged = judge_quality(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])
