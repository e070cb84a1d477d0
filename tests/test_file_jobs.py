"""Jobs that start from raw files, run from the command line on made-up files."""

from __future__ import annotations

import os

from papertrail.__main__ import main
from papertrail.sources.annotations_tsv import read_annotations
from papertrail.streaming import citation_alerts

from .conftest import data_dir


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


def _run(spark, job, folder):
    out = f"{folder}/out"
    assert main(["from-files", job, "--input", f"{folder}/in", "--out", out]) == 0
    return spark.read.parquet(f"{out}/result").collect()


def test_annotation_report_from_tsv(spark, scratch_dir):
    folder = f"{scratch_dir}/tsv-job"
    fields = ["P1", "m", "100", "Pfam", "s", "", "1", "50", "-", "T", "d", "IPR1", '"Zinc finger', "GO:1"]
    _write(f"{folder}/in/a.tsv", "\t".join(fields) + "\r\n" + "P1\tm\t100\r\r\n\n")
    rows = read_annotations(spark, f"{folder}/in").collect()
    assert len(rows) == 2
    assert rows[0].signature_description == "" and rows[0].go_terms == "GO:1" and rows[0].pathway_annotations is None
    answers = {(r.question, r["rank"]): (r["item"], r.value) for r in _run(spark, "annotation_report_from_tsv", folder)}
    assert answers[1, 1] == ("", 1.0) and answers[5, 1] == ("IPR1", 1.0) and answers[7, 1] == ('"Zinc', 1.0)


def test_assembly_selection_from_folders_with_equal_file_names(spark, scratch_dir):
    folder = f"{scratch_dir}/fasta-job"
    _write(f"{folder}/in/asm_k21/contigs.fa", "ACGT\r\n>a\r\nAC\r\n")
    _write(f"{folder}/in/asm_k25/contigs.fa", ">a\nACGTACGT\n >no header\n")
    rows = sorted(tuple(r) for r in _run(spark, "assembly_selection_from_fasta", folder))
    assert rows == [(21, 2, 6, 4, False), (25, 1, 18, 18, True)]


def test_citation_alerts_survive_a_restart(spark, scratch_dir):
    base = f"{scratch_dir}/alerts"
    articles = spark.read.parquet(f"{data_dir('sf0.001')}/article_rows.parquet").filter("ref_type = 'pmid'")
    cited = articles.selectExpr("explode(ref_ids) AS watched_pmid").distinct().orderBy("watched_pmid").limit(20)
    for _ in range(2):  # the second round brings every article again
        articles.write.mode("append").parquet(f"{base}/in")
        citation_alerts.start_citation_alerts(spark, f"{base}/in", cited, f"{base}/out", f"{base}/state").awaitTermination()
    watched = {r[0] for r in cited.collect()}
    expected = {(x, r.pmid) for r in articles.collect() for x in r.ref_ids if x in watched}
    got = [tuple(r) for r in citation_alerts.raised_alerts(spark, f"{base}/out").collect()]
    assert expected and sorted(got) == sorted(expected)
