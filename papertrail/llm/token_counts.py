"""Token counts of whole texts, exactly as a byte-level BPE tokenizer gives them.

A text's token count is the sum over its pre-tokens, and few distinct
pre-tokens make up most of any text. So counting is two-tier and map-side: a
broadcast table holds the lengths of the corpus's most frequent pre-tokens,
and each worker encodes any other pre-token once and remembers it. No text
and no pre-token is shuffled; to choose the table, each task only reports its
own few thousand most frequent pre-tokens.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from papertrail.tables import load_table

#: How a byte-level BPE tokenizer cuts a text before merging.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Entries of the broadcast table, candidates that a task reports for it, and characters of an entry at most.
TABLE_SIZE, REPORTED, LONGEST = 1 << 15, 1 << 13, 64
#: Pre-tokens that a worker remembers before it starts afresh, which bounds its memory.
REMEMBERED = 1 << 20


class Lengths(dict):
    """Token counts by pre-token; a missing one is encoded, and remembered unless it is very long."""

    def __init__(self, spec: str, frequent: dict[str, int]) -> None:
        super().__init__(frequent)
        self.frequent, self.tokenizer = frequent, Tokenizer.from_str(spec)
        self.special = [t["content"] for t in json.loads(spec).get("added_tokens", []) if t["special"]]
        self.cut = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None

    def __missing__(self, piece: str) -> int:
        count = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
                self.update(self.frequent)
            self[piece] = count
        return count

    def of(self, text: str) -> int:
        """Tokens of a whole text. Special strings inside it are one token each, as the tokenizer reads them."""
        parts = self.cut.split(text) if self.cut else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, PRE_TOKEN.findall(part))) for part in parts)


#: One table a worker process and tokenizer, kept between tasks.
_WORKER: dict[int, Lengths] = {}


def frequent_pieces(docs: DataFrame) -> list[str]:
    """The corpus's most frequent pre-tokens, at most ``TABLE_SIZE``, as far as any task finds them frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(PRE_TOKEN.findall(text.as_py() or ""))
                if len(counts) > REMEMBERED:
                    counts = Counter(dict(counts.most_common(REMEMBERED // 2)))
        top = [(piece, n) for piece, n in counts.most_common(REPORTED) if len(piece) <= LONGEST]
        yield pa.RecordBatch.from_pylist([{"piece": p, "n": n} for p, n in top], pa.schema({"piece": pa.string(), "n": pa.int64()}))

    found = docs.select("text").mapInArrow(run, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [row.piece for row in found.orderBy(F.desc("n"), "piece").limit(TABLE_SIZE).collect()]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the tokenizers
    library's JSON format; it is read once here and sent to the workers.
    Counts have no begin, end or other added tokens, no truncation and no
    padding. Null texts are empty and have no tokens. Reads ``doc_id`` and
    ``text`` only; an empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        spec = source.read()
    if json.loads(spec)["pre_tokenizer"].get("type") != "ByteLevel":
        raise ValueError(f"{tokenizer_file} is not a byte-level BPE tokenizer")
    lengths = Lengths(spec, {})
    table = {piece: lengths[piece] for piece in frequent_pieces(docs)}
    shared = docs.sparkSession.sparkContext.broadcast((hash(spec), spec, table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, spec, table = shared.value
        if key not in _WORKER:
            _WORKER.clear()
            _WORKER[key] = Lengths(spec, table)
        known = _WORKER[key]
        for batch in batches:
            counts = pa.array([known.of(text.as_py() or "") for text in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = docs.select(F.col("doc_id").cast("long"), size, "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, by ``byte_bpe_50k.json`` in ``tokenizer_dir`` (default: ``TOKENIZER_DIR``)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(load_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
