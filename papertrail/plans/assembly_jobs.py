"""Assembly jobs over the ``fasta_lines`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.operators import assembly as asm
from papertrail.runtime import fresh_dir, reliable_checkpoint
from papertrail.tables import load_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "fasta_lines")


def fasta_contigs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per non-empty FASTA record of the assembly line table, with its length."""
    return asm.fasta_contigs(_lines(spark, folder))


def assembly_n50(spark: SparkSession, folder: str) -> DataFrame:
    """N50 contig length per assembly."""
    return asm.n50(asm.fasta_contigs(_lines(spark, folder)))


def best_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """The k-mer size whose assembly has the highest N50 (ties to the smallest k)."""
    return asm.best_assembly(asm.n50(asm.fasta_contigs(_lines(spark, folder))))


def export_assembly_selection(lines: DataFrame, out: str) -> DataFrame:
    """Score every assembly, write the ``k,n50`` table and the best assembly's contigs as FASTA.

    The score table is written headerless to ``<out>/scores`` (replacing any
    earlier one); the winning contigs go to ``<out>/best_contigs`` as FASTA
    text in file and line order. Returns the scores, read back from the
    checkpointed copy so the export and the result agree.
    """
    scores = reliable_checkpoint(asm.assembly_scores(asm.fasta_contigs(lines)))
    (
        scores.select("assembly_k", "n50")
        .orderBy("assembly_k")
        .write.mode("overwrite")
        .csv(f"{out}/scores")
    )
    best = scores.filter(F.col("is_best")).select("assembly_k")
    (
        asm.contig_fasta_lines(lines, best)
        .orderBy("file_name", "line_no")
        .select("text")
        .write.mode("overwrite")
        .text(f"{out}/best_contigs")
    )
    return scores


def assembly_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every assembly; also writes the score table and the winning contigs."""
    return export_assembly_selection(_lines(spark, folder), fresh_dir(spark, "assembly-selection"))
