"""What the jobs write: read the files back and compare with what the jobs return."""

from __future__ import annotations

import csv
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from papertrail.operators import annotations as ann
from papertrail.operators import articles as art
from papertrail.operators import assembly as asm
from papertrail.plans import annotation_jobs, assembly_jobs, literature_jobs
from papertrail.sources import fasta_files, graph_files
from papertrail.tables import load_table

from .conftest import data_dir


def _csv_rows(folder):
    (path,) = glob.glob(os.path.join(folder, "*.csv"))
    with open(path, newline="") as fh:
        return list(csv.DictReader(fh))


def test_annotation_report_csv_has_every_answer_and_its_plan(spark, scratch_dir):
    out = os.path.join(scratch_dir, "annotation-report")
    hits = ann.clean_annotations(load_table(spark, data_dir("sf0.01"), "interpro_hits"))
    table = spark.read.parquet(annotation_jobs.write_annotation_report(hits, out))
    rows = _csv_rows(os.path.join(out, "csv"))
    assert len(rows) == table.count()
    assert {int(r["question"]) for r in rows} == set(range(1, 11))
    assert all("Physical Plan" in r["plan"] for r in rows)


def test_best_assembly_export_round_trips(spark, scratch_dir):
    out = os.path.join(scratch_dir, "assembly")
    lines = load_table(spark, data_dir("sf0.01"), "fasta_lines")
    scores = assembly_jobs.export_assembly_selection(lines, out)
    best = scores.filter("is_best").first().assembly_k
    written = sorted(tuple(r) for r in spark.read.csv(f"{out}/scores").collect())
    assert written == sorted((str(r.assembly_k), str(r.n50)) for r in scores.collect())
    exported = asm.fasta_contigs(fasta_files.read_fasta_lines(spark, f"{out}/best_contigs", assembly_k=best))
    expected = asm.fasta_contigs(lines.filter(F.col("assembly_k") == best))
    assert sorted((r.header, r.length) for r in exported.collect()) == sorted(
        (r.header, r.length) for r in expected.collect()
    )
    assembly_jobs.export_assembly_selection(lines, out)
    assert spark.read.csv(f"{out}/scores").count() == scores.count()


def test_graph_build_files_are_consistent(spark, scratch_dir):
    articles = load_table(spark, data_dir("sf0.01"), "article_rows")
    out = os.path.join(scratch_dir, "graph-build")
    g = literature_jobs.export_citation_graph(articles, out)
    stored = graph_files.load_graph(spark, f"{out}/graph")
    assert stored.vertices.count() == g.vertices.count()
    adjacency = graph_files.read_adjacency(spark, f"{out}/adjacency").filter(F.col("dst").isNotNull())
    assert sorted(adjacency.collect()) == sorted(g.edges.collect())
    nodes = {r.vertex for r in graph_files.read_node_list(spark, f"{out}/nodes").collect()}
    assert nodes == {r.pmid for r in art.no_reference_ids(articles).collect()}
