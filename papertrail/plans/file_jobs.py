"""Jobs that start from raw files: a folder as a scanner, an assembler or a literature service
delivers it, and an output folder. Each runs from the command line with ``from-files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from papertrail.operators.annotations import clean_annotations
from papertrail.plans.annotation_jobs import write_annotation_report
from papertrail.plans.assembly_jobs import export_assembly_selection
from papertrail.plans.literature_jobs import export_literature_report
from papertrail.sources.annotations_tsv import read_annotations
from papertrail.sources.article_files import read_articles, write_articles
from papertrail.sources.fasta_files import read_fasta_lines
from papertrail.sources.medline_files import stored_articles_from_files


def annotation_report_from_tsv(spark: SparkSession, source: str, out: str) -> DataFrame:
    """The ten annotation answers from a folder of scanner output, also as CSV with each plan."""
    return spark.read.parquet(write_annotation_report(clean_annotations(read_annotations(spark, source)), out))


def assembly_selection_from_fasta(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Scores of the assemblies in ``k<size>`` folders; writes the score table and the best contigs."""
    return export_assembly_selection(read_fasta_lines(spark, source), out)


def literature_report_from_xml(spark: SparkSession, source: str, out: str) -> DataFrame:
    """The ten literature answers from a folder of XML update files; also writes the article table."""
    articles = stored_articles_from_files(spark, source).filter("pmid <> ''")
    write_articles(articles, f"{out}/articles")
    return export_literature_report(read_articles(spark, f"{out}/articles"), f"{out}/report")
