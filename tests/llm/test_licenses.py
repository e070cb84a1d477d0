"""The license scan, and its automaton against a search of every run of words."""

from __future__ import annotations

import random

from papertrail.llm.automaton import SuffixAutomaton
from papertrail.llm.license_texts import NOTICES
from papertrail.llm.licenses import scan_licenses


def test_longest_runs_match_a_plain_search():
    rng = random.Random(5)
    for _ in range(100):
        sequences = [rng.choices("abc", k=rng.randint(0, 12)) for _ in range(rng.randint(0, 4))]
        automaton = SuffixAutomaton(sequences)
        all_words = [w for i, s in enumerate(sequences) for w in (*s, i)]
        text = rng.choices("abcd", k=30)
        expected = {}
        for at in range(len(text)):
            for length in range(1, at + 2):
                run = text[at + 1 - length : at + 1]
                if ends := [e for e in range(length - 1, len(all_words)) if all_words[e + 1 - length : e + 1] == run]:
                    expected[at] = length, ends
        assert {at: (n, sorted(automaton.places(state))) for at, n, state in automaton.matches(text)} == expected


def scan(spark, texts):
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).collect()
    assert [r.doc_id for r in sorted(found)] == list(range(len(texts)))
    return sorted(found)


def test_phrases_at_every_place(spark):
    texts = ["See the MIT License. mit-license! MIT, license", "CC BY CC BY-NC", "cc bye", "GNU General Public", None, "", "größe mit license"]
    found = [[(p.label, p.first_word) for p in r.phrases] for r in scan(spark, texts)]
    assert found == [[("mit", 2), ("mit", 4), ("mit", 6)], [("cc-by", 0), ("cc-by", 2)], [], [], [], [], [("mit", 1)]]
    assert [r.n_words for r in scan(spark, texts)] == [8, 5, 2, 3, 0, 0, 3]


def test_notices_are_found_with_small_changes(spark):
    isc = next(text for label, text in NOTICES if label == "isc")
    mit = next(text for label, text in NOTICES if label == "mit")
    changed = "Some code. " * 500 + isc.replace("software", "program", 1) + " The end."
    wrapped = "/* " + mit.replace(" ", "\n * ") + " */"
    half = " ".join(mit.split()[:70])
    other = "Licensed under the GNU General Public License, version 2"
    rows = scan(spark, [changed, wrapped, half, other, isc + " " + mit, "word " * 300_000 + isc])
    assert [[n.label for n in r.notices] for r in rows] == [["isc"], ["mit"], [], ["gpl-2.0"], ["isc", "mit"], ["isc"]]
    assert rows[0].notices[0].first_word == 1000 and 0.9 < rows[0].notices[0].covered < 1
    assert rows[1].notices[0].covered == 1


def test_every_notice_is_found_as_itself(spark):
    rows = scan(spark, [text for _, text in NOTICES])
    assert [[n.label for n in r.notices] for r in rows] == [[label] for label, _ in NOTICES]


def test_empty_table(spark):
    assert scan(spark, []) == []
