"""Token counts, surrogates and benchmark leaks against their libraries, round rules and edited copies."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from papertrail.llm.decontamination import edit_distance_within, find_leaks
from papertrail.llm.surrogates import Surrogates, entities, passes_checksum, replace_personal_data
from papertrail.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, source string, n_tokens string, item_id int"


def test_token_counts_match_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(4)
    pieces = [" ", "  ", "\n", "'s", "'", "word", "Ünï", "12", "!?", "<|endoftext|>", "<|", " ", "漢字", "🙂", "\t", "'LL"]
    texts = [None, "", "a" * 5000, *("".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(200))]
    rows = [(i, t, None, "clash", 0) for i, t in enumerate(texts)]
    library = Tokenizer.from_file(path)
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    got = count_tokens(spark.createDataFrame(rows, SCHEMA), path, limit=30).collect()
    assert {r.doc_id: r.n_tokens for r in got} == expected
    assert all(r.n_bytes == len((texts[r.doc_id] or "").encode()) and r.over_limit == (r.n_tokens > 30) for r in got)
    assert count_tokens(spark.createDataFrame([], SCHEMA), path).count() == 0


#: Made-up personal data, one of each kind.
PERSONAL = {
    "email": "mia.k+7@mail.example.com",
    "address": "203.0.113.9",
    "card": "4000 1234 5678 9017",
    "phone": "+1 (555) 555-0142",
    "national": "123-45-6789",
    "secret": "0123456789abcdef0123456789abcdef01234567",
    "person": "Maria Lindholm",
}


def test_surrogates_keep_kind_format_and_identity(spark):
    text = "Mail {email}, host {address}, card {card}, call {phone}, id {national}, key={secret}, Mrs {person}. ".format(**PERSONAL)
    assert {text[a:b]: kind for a, b, kind in entities(text)} == {v: k for k, v in PERSONAL.items()}
    rows = [(1, text * 2, "s", None, 1), (2, text, None, None, 1), (3, None, None, None, 1), (4, "", "", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in replace_personal_data(docs, "key", "replaced").collect()}
    assert got[1].text == got[2].text * 2
    assert got[2].replaced == len(PERSONAL)
    assert not any(value in got[2].text for value in PERSONAL.values())
    assert [k for *_, k in entities(got[2].text)] == [k for *_, k in entities(text)]
    assert (got[3].text, got[4].text, got[1].source) == (None, "", "s")
    assert replace_personal_data(docs, "other").filter("doc_id = 2").first().text != got[2].text


def test_people_are_followed_through_a_text():
    # Made-up people.
    text = (
        "Lindholm wrote. Mrs Maria Lindholm said so; Maria Lindholm left, LINDHOLM's car and Lindholms Haus stayed. "
        "Mr Smith said no, Dr. Jones was late. Herr Dr. Jean-Luc von Falkenau met Falkenau and Smith. A smith and the Joneses."
    )
    people = Surrogates("key")
    lindholm, maria, smith, falkenau = (people.of("person", n) for n in ("Lindholm", "Maria", "Smith", "Falkenau"))
    found = [(text[a:b], kind) for a, b, kind in entities(text)]
    assert [name for name, _ in found] == [
        *("Lindholm", "Maria Lindholm", "Maria Lindholm", "LINDHOLM", "Lindholm", "Smith", "Jones"),
        *("Jean-Luc von Falkenau", "Falkenau", "Smith"),
    ]
    assert people.of("person", "Maria Lindholm") == f"{maria} {lindholm}"
    assert people.of("person", "LINDHOLM") == lindholm.upper()
    assert people.of("person", "Jean-Luc von Falkenau").endswith(f" von {falkenau}")
    assert len({lindholm, maria, smith, falkenau, "Lindholm", "Maria", "Smith", "Falkenau"}) == 8


@pytest.mark.parametrize("name", ["Maria Lindholm", "Jones", "Smith", "Vega", "Hans von Falkenau"])
def test_people_without_a_usual_title(name):
    # Made-up people.
    text = {"Jones": "Then Professor Jones", "Smith": "Ask Prof. Smith", "Vega": "La Señora Vega"}.get(name, name) + " wrote this."
    assert [(text[a:b], kind) for a, b, kind in entities(text)] == [(name, "person")]


# Made-up numbers.
@pytest.mark.parametrize(
    "country, rest",
    [
        *(("+49", " 30 1234567"), ("+33", " 1 23 45 67 89"), ("+34", " 612 345 678"), ("+49", "30123456")),
        *(("0049", " 30/123456"), ("+44", " (0)20 7946 0958"), ("+1", "5555550142")),
        *(("0", "30 1234567"), ("(0", "89) 123456")),
    ],
)
def test_phone_numbers_of_other_countries(country, rest):
    number = country + rest
    text = f"Call {number}, or write."
    assert [(text[a:b], kind) for a, b, kind in entities(text)] == [(number, "phone")]
    other = Surrogates("key").of("phone", number)
    assert other != number and other.startswith(country)
    assert [kind for *_, kind in entities(f"Call {other}, or write.")] == ["phone"]


def test_surrogates_never_meet():
    people = Surrogates("key")
    for kind, values in {
        "national": [f"000-00-{i:04}" for i in range(3000)],
        "person": ["Anna Bo", "Maria Bo", "Peter Bo", *(f"Xe{a}{b} Li" for a in "bcdf" for b in "aeiou")],
        "card": [f"40001234{i:08}" for i in range(800)],
    }.items():
        found = [people.of(kind, v) for v in values]
        assert len(set(found)) == len(values)
        if kind == "card":
            assert [passes_checksum(a) for a in found] == [passes_checksum(a) for a in values]


def _edited(rng, text, count):
    """``text`` with ``count`` letters changed, taken out or added to."""
    letters = list(text)
    for i in rng.sample([i for i, c in enumerate(letters) if c != " "], count):
        letters[i] = rng.choice(["", letters[i] + "z", "z"])
    return "".join(letters)


@pytest.mark.parametrize("words", [1, 2, 4, 7, 8, 11, 12, 25, 40])
def test_edited_copies_are_found_at_the_limit(spark, words):
    rng = random.Random(words)
    vocabulary = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 9))) for _ in range(3000)]
    items = [" ".join(rng.choices(vocabulary, k=words)) for _ in range(60)]
    docs = []
    for number, item in enumerate(items):
        before, after = (" ".join(rng.choices(vocabulary, k=30)) for _ in range(2))
        docs.append((number, f"{before} {_edited(rng, item, len(item) // 5).title()}! {after}", None, None, 0))
        docs.append((100 + number, f"{before}, ({item.upper()}) {after}", None, None, 0))
    found = find_leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    found = {(r.doc_id, r.item_id): r.edits for r in found.collect()}
    assert all(found[100 + i, i] == 0 for i in range(60))
    assert sum((i, i) in found for i in range(60)) >= 54


def test_leaks_are_never_false(spark):
    rng = random.Random(6)
    words = [f"{a}{b}{c}" for a in "bdf" for b in "aei" for c in "mn"]
    items = [(i, " ".join(rng.choices(words, k=n))) for i, n in enumerate((3, 8, 9, 14, 30, 60) * 3)]
    items += [(3, items[3][1]), (None, items[5][1]), (90, None), (91, ""), (92, "?!"), (93, "日本語の文章がここにあります。")]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(40)] + [items[5][1], None, "", "前の文。日本語の文章がここにあります。後の文。"]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA)
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert {(40, 5), (40, None), (43, 93)} <= found
    known = {i: t for i, t in items if i not in (None, 93)}
    assert all(edit_distance_within(known[i], texts[d]) <= 0.2 * len(known[i]) for d, i in found if i in known)
    none = docs.limit(0)
    assert find_leaks(none, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


@pytest.mark.parametrize("item, text, edits", [("abc", "xxabcxx", 0), ("abcd", "xabdx", 1), ("abc", "", 3), ("kitten", "a sitting cat", 2)])
def test_edit_distance(item, text, edits):
    assert edit_distance_within(item, text) == edits


def test_pipeline_stages_take_odd_rows(spark, tmp_path):
    words = [" ".join(f"v{i}x{j}" for j in range(80)) for i in range(6)]
    rows = [(i, w, "en", None if i % 2 else "s", 1) for i, w in enumerate(words)]
    rows += [(7, words[0], None, "s", None), (None, words[1], None, None, None), (8, None, None, None, None), (2, words[2], "en", "s", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, 1, 0) for i in range(6)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, words[4])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for given in (rows, []):
        spark.createDataFrame(given, schema).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
        mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
        assert all(r.text and r.n_chars == len(r.text) and r.epochs > 0 for r in mix)
        kept = {r.doc_id for r in mix}
        assert kept <= {0, 1, 2, 3, 5, None}
        assert bool(kept) == bool(given)
