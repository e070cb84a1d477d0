"""Assembler FASTA output files on disk, as numbered text lines.

Each line keeps its 1-based number within its file (``with_file_positions``),
so files of any size are split across tasks and ``fasta_contigs`` can rebuild
records from the lines. Only a line feed ends a line; a carriage return stays.

The assembly's k-mer size comes from a parameter, from ``assembly_k=<k>``
folders, or from the last ``k<digits>`` in the file path (``asm_k21/contigs.fa``).
Files may also sit in ``file_name=<name>`` folders, which then name the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.functions.positions import with_file_positions

K_IN_PATH = r"\A.*k([0-9]+)"


def read_fasta_lines(spark: SparkSession, path: str, assembly_k: int | None = None) -> DataFrame:
    """``(assembly_k, file_name, line_no, line)`` for every line of the FASTA files under ``path``."""
    reader = spark.read.option("lineSep", "\n")
    raw = reader.text(path)
    if "assembly_k" not in raw.columns:
        raw = reader.option("recursiveFileLookup", True).text(path)
    if assembly_k is not None:
        k = F.lit(assembly_k)
    elif "assembly_k" in raw.columns:
        k = F.col("assembly_k")
    else:
        k = F.regexp_extract(F.col("_metadata.file_path"), K_IN_PATH, 1)
    name = F.col("file_name") if "file_name" in raw.columns else F.col("_metadata.file_name")
    named = raw.select("value", k.cast("int").alias("assembly_k"), name.alias("file_name"), "_metadata")
    return with_file_positions(named, out="pos").select(
        "assembly_k",
        "file_name",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )
