"""Personal data replaced by keyed surrogates of the same type, script and format.

Surrogates come from keyed permutations, not from a lookup: within a format
(the pattern of letter cases, digits and signs) each value is permuted to
another value of that format. One value therefore has one surrogate in every
document, so references stay aligned, and two values never share one, so
people stay distinct; nothing about the corpus has to be collected. Where a
permuted value would leave its kind (a card number with a valid check digit, a
first name of a known gender), it is permuted again until it is back, which
keeps the mapping one-to-one.

A person is found by a title and then followed through the whole text: each
word of a name has its own surrogate, so a full name, a surname alone and a
first name alone still point to the same person.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from papertrail.tables import load_table

#: Characters that may stand for each other: digits, vowels and consonants of Latin, Greek and Cyrillic.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
)
HEX = ("0123456789abcdef",)

FEMALE = ("Alice", "Anna", "Clara", "Emma", "Julia", "Laura", "Maria", "Sarah")
MALE = ("Daniel", "David", "James", "John", "Michael", "Paul", "Peter", "Thomas")

#: Names begin with a capital (Latin, Greek or Cyrillic); particles before a surname do not.
CAPITALS = "".join(c for c in map(chr, range(0x2000)) if c.isupper())
NAME_WORD = re.compile(rf"[{CAPITALS}][^\W\d_]*")
_PARTICLE = "(?:(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|ten|ter|zu|zum|zur)[ \u00a0])"
_NAME = rf"{_PARTICLE}*[{CAPITALS}][^\W\d_]*(?:['’-][{CAPITALS}][^\W\d_]*)*"
#: Only after a single letter does a full stop not end the name.
_INITIAL = r"(?:(?<![^\W\d_]{2})\.)?"
#: English, German, French and Spanish titles.
TITLES = (
    *("Mr", "Mrs", "Ms", "Miss", "Mister", "Sir", "Lady", "Lord", "Dame", "Dr", "Doctor", "Prof", "Professor", "Rev", "Reverend"),
    *("Herr", "Herrn", "Frau", "Doktor", "Professorin", "Mme", "Mlle", "Madame", "Mademoiselle", "Monsieur", "Docteur", "Professeur"),
    *("Sr", "Sra", "Srta", "Señor", "Señora", "Señorita", "Doctora", "Profesor", "Profesora"),
)
_TITLE = rf"(?:{'|'.join(TITLES)})\b\.?\s"
#: Common given names in the same languages. One with another name after it is a person without a title.
GIVEN_NAMES = (
    *("Alexander", "Alice", "Amelia", "Andrea", "Andrew", "Anna", "Anne", "Antonio", "Barbara", "Carlos", "Carmen", "Caroline"),
    *("Catherine", "Charles", "Charlotte", "Christian", "Christina", "Clara", "Claire", "Daniel", "David", "Diego", "Elena", "Elizabeth"),
    *("Emily", "Emma", "Eric", "Eva", "Felix", "Fernando", "Francisco", "Frank", "François", "Friedrich", "Gabriel", "George"),
    *("Hannah", "Hans", "Heinrich", "Helen", "Henry", "Isabel", "Jack", "Jacques", "James", "Javier", "Jean", "Jennifer"),
    *("Johann", "Johannes", "John", "Jonas", "José", "Joseph", "Juan", "Julia", "Karl", "Katharina", "Klaus", "Laura"),
    *("Linda", "Louis", "Lucía", "Luis", "Lukas", "Manuel", "Margaret", "Maria", "María", "Marie", "Mark", "Martin"),
    *("Mary", "Michael", "Miguel", "Monika", "Nicolas", "Olivia", "Pablo", "Patricia", "Paul", "Pedro", "Peter", "Philippe"),
    *("Pierre", "Rachel", "Rafael", "Richard", "Robert", "Sabine", "Sarah", "Sofia", "Sophie", "Stefan", "Susan", "Thomas"),
    *("Ursula", "Victoria", "William", "Wolfgang"),
)

#: An e-mail address is found from its @ sign, a person from a title.
DOMAIN = re.compile(r"@[\w-]+(?:\.[\w-]+)+")
LOCAL = re.compile(r"[\w.+-]+\Z")
PERSON = re.compile(rf"{_TITLE}(?:{_TITLE})*({_NAME}(?:{_INITIAL}[ \u00a0]{_NAME}){{0,3}})")

NAMED = re.compile(rf"\b(?=[{CAPITALS}])((?:{'|'.join(GIVEN_NAMES)})(?:{_INITIAL}[ \u00a0]{_NAME}){{1,3}})")

#: Everything else holds digits, and is looked for only near them.
#: A phone number abroad has its country code and 8 to 15 digits in groups of any size.
DIGIT = re.compile("[0-9]+")
_ABROAD = r"(?:\+|(?<![\w.,+-])00)(?:[17](?:[ .()/-]{0,3}\d){10}|[2-689]\d(?:[ .()/-]{0,3}\d){6,13})(?!\d)"
#: At home it has an area code that begins with a zero.
_AT_HOME = r"(?<![\w.,/+-])\(?0[1-9]\d{1,3}\)?[ /-]{1,2}\d{5,8}(?![\d.,/-]?\d)"
COUNTRY = re.compile(r"(?:\+|00)(?:\d{1,3}(?=[ .(/-])|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?: ?\(0\))?|\(?0(?=[1-9])|")
NEAR = 130
NUMBERS = {
    "secret": re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])"),
    "address": re.compile(r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)", re.ASCII),
    "card": re.compile(r"(?<![\d.])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?!\.?\d)", re.ASCII),
    "phone": re.compile(rf"{_ABROAD}|{_AT_HOME}" + r"|(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|(?<!\d)\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)", re.ASCII),
    "national": re.compile(r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", re.ASCII),
}


def _steps(cells: list[int], sizes: list[int], secret: bytes) -> list[int]:
    """Permute the cells, each by a keyed step that depends on all the others; the first always changes."""
    cells = list(cells)
    for turn in (*range(len(cells) - 1, 0, -1), *range(len(cells) - 1, -1, -1)):
        rest = ",".join(map(str, (len(cells), turn, *cells[:turn], "-", *cells[turn + 1 :]))).encode()
        step = int.from_bytes(hashlib.blake2b(rest, key=secret, digest_size=8).digest(), "big")
        size = sizes[turn]
        cells[turn] = (cells[turn] + (step % size if turn else 1 + step % (size - 1))) % size
    return cells


def permute(value: str, secret: bytes, alphabets: tuple[str, ...] = ALPHABETS) -> str:
    """Another value of the same format. Letter case and characters of no alphabet stay as they are."""
    found = [(i, a, a.index(c.lower())) for i, c in enumerate(value) for a in alphabets if len(c.lower()) == 1 and c.lower() in a]
    if not found:
        return value
    out = list(value)
    cells = _steps([x for _, _, x in found], [len(a) for _, a, _ in found], secret)
    for (i, alphabet, _), cell in zip(found, cells, strict=True):
        out[i] = alphabet[cell].upper() if value[i].isupper() else alphabet[cell]
    return "".join(out)


def _until(same: Callable[[str], bool], change: Callable[[str], str], value: str) -> str:
    """Apply ``change`` until the value is on the side of ``same`` that it began on."""
    side, now = same(value), change(value)
    while same(now) != side:
        now = change(now)
    return now


def passes_checksum(number: str) -> bool:
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


class Surrogates:
    """Surrogates under one secret key, remembered within a task."""

    def __init__(self, key: str) -> None:
        self.secret = {k: hashlib.blake2b(k.encode(), key=key.encode()[:64]).digest() for k in ("text", "host", "number", "name")}
        self.known: dict[tuple[str, str], str] = {}

    def of(self, kind: str, value: str) -> str:
        if (kind, value) not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[kind, value] = getattr(self, f"_{kind}")(value)
        return self.known[kind, value]

    def _email(self, value: str) -> str:
        local, host = value.split("@")
        names, top = host.rsplit(".", 1)
        return f"{permute(local, self.secret['text'])}@{permute(names, self.secret['host'])}.{top}"

    def _secret(self, value: str) -> str:
        return permute(value, self.secret["text"], HEX)

    def _address(self, value: str) -> str:
        return ".".join(map(str, _steps([int(x) for x in value.split(".")], [256] * 4, self.secret["number"])))

    def _card(self, value: str) -> str:
        return _until(passes_checksum, lambda x: permute(x, self.secret["number"]), value)

    def _phone(self, value: str) -> str:
        country = COUNTRY.match(value)[0]
        return country + permute(value[len(country) :], self.secret["number"])

    def _national(self, value: str) -> str:
        return permute(value, self.secret["number"])

    def _person(self, value: str) -> str:
        return NAME_WORD.sub(lambda m: self.of("name", m[0]), value)

    def _name(self, word: str) -> str:
        for pool in (FEMALE, MALE):
            if word.capitalize() in pool:
                name = pool[_steps([pool.index(word.capitalize())], [len(pool)], self.secret["name"])[0]]
                return name.upper() if word.isupper() else name
        # The last letter stays: in many languages it carries the gender.
        stem = len(word) - (len(word) > 1)
        pooled = {*FEMALE, *MALE}
        return _until(lambda x: x.capitalize() in pooled, lambda x: permute(x[:stem], self.secret["name"]) + x[stem:], word)


def _near_digits(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of the text that hold all its digits, each with room for an entity around them."""
    first = last = None
    for m in DIGIT.finditer(text):
        if last is not None and m.start() > last + 2 * NEAR:
            yield max(0, first - NEAR), last + NEAR
            first = None
        first, last = m.start() if first is None else first, m.end()
    if last is not None:
        yield max(0, first - NEAR), last + NEAR


def people(text: str) -> Iterator[tuple[int, int]]:
    """Every mention of the people that the text names with a title or a common given name, however it mentions them.

    Words of a name that follow each other are one mention. A genitive s is
    not part of it.
    """
    found = (m for pattern in (PERSON, NAMED) for m in pattern.finditer(text))
    titled = [m.span(1) for m in found if not text[max(m.start() - 1, 0) : m.start()].isalnum()]
    if not titled:
        return
    names = {w.lower() for a, b in titled for w in NAME_WORD.findall(text, a, b) if len(w) > 1}
    yield from titled
    first = last = None
    for m in NAME_WORD.finditer(text):
        word, (start, end) = m[0].lower(), m.span()
        if word not in names:
            if word[-1] != "s" or word[:-1] not in names:
                continue
            end -= 1
        if text[max(start - 1, 0) : start].isalnum():
            continue
        if last is not None and text[last:start] not in (" ", "\u00a0", "-"):
            yield first, last
            first = None
        first, last = start if first is None else first, end
    if last is not None:
        yield first, last


def entities(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the personal data in a text, in order and without overlaps."""
    found = []
    if "@" in text:
        for m in DOMAIN.finditer(text):
            local = LOCAL.search(text, max(0, m.start() - 64), m.start())
            if local:
                found.append((local.start(), m.end(), "email"))
    for start, end in _near_digits(text):
        found += [(*m.span(), kind) for kind, pattern in NUMBERS.items() for m in pattern.finditer(text, start, end)]
    found += [(start, end, "person") for start, end in people(text)]
    out: list[tuple[int, int, str]] = []
    for start, end, kind in sorted(found, key=lambda x: (x[0], -x[1])):
        if (not out or start >= out[-1][1]) and (kind != "address" or max(map(int, text[start:end].split("."))) < 256):
            out.append((start, end, kind))
    return out


def replace_personal_data(docs: DataFrame, key: str, count: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; every other column passes unchanged.

    ``key`` is the secret that surrogates depend on: the same key gives the
    same surrogates in every run. ``count`` names an added column with the
    number of entities replaced. Null and empty texts stay as they are.
    """
    at = docs.columns.index("text")
    schema = StructType([*docs.schema.fields, *([StructField(count, LongType())] if count else [])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in batches:
            texts, counts = [], []
            for text in batch.column(at).to_pylist():
                found = entities(text) if text else []
                if found:
                    parts, done = [], 0
                    for start, end, kind in found:
                        parts += [text[done:start], surrogates.of(kind, text[start:end])]
                        done = end
                    text = "".join([*parts, text[done:]])
                texts.append(text)
                counts.append(len(found))
            columns = list(batch.columns)
            columns[at] = pa.array(texts, batch.column(at).type)
            names = [*batch.schema.names, *([count] if count else [])]
            yield pa.RecordBatch.from_arrays(columns + ([pa.array(counts, pa.int64())] if count else []), names)

    return docs.mapInArrow(run, schema)


def surrogate_key(spark: SparkSession) -> str:
    """The session's ``spark.papertrail.surrogateKey``; without one a new random key, so that nobody can undo the replacement."""
    return spark.conf.get("spark.papertrail.surrogateKey", None) or secrets.token_hex(32)


def surrogate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with personal data replaced: ``doc_id``, ``n_replaced`` and the new ``text``."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, surrogate_key(spark), "n_replaced").select(F.col("doc_id"), "n_replaced", "text")
