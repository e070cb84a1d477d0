"""Sources and sinks: write, read back, compare. Made-up rows unless read from the tables."""

from __future__ import annotations

import glob
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from papertrail.operators import assembly as asm
from papertrail.operators import graph as gr
from papertrail.plans import literature_jobs
from papertrail.schemas import STORED_ARTICLE_SCHEMA
from papertrail.sources import article_files, fasta_files, graph_files
from papertrail.sources.annotations_tsv import read_annotations
from papertrail.sources.partitioned import write_partitioned
from papertrail.tables import load_table

from .conftest import data_dir


def _multiset(df):
    return sorted((tuple(json.dumps(x, default=str) for x in r) for r in df.collect()))


def test_json_arrays_keep_positions_across_splits(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "arrays")
    os.makedirs(folder)
    for name, n in (("a.json", 700), ("b.json", 3)):
        elems = [
            json.dumps({"pmid": i if i % 2 else str(i), "title": f"t{i}", "ref_ids": [str(i)],
                        "ref_authors": [[""]], "publish_date": "2001-02-03"})
            for i in range(n)
        ]
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("[\n" + ",\n".join(elems) + "\n]\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = article_files.read_article_arrays(spark, folder)
        assert df.rdd.getNumPartitions() > 5
        rows = df.select("source_file", "file_row", "pmid", "title").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted((r.source_file, r.file_row) for r in rows) == sorted(
        [("a.json", i) for i in range(700)] + [("b.json", i) for i in range(3)]
    )
    assert all(r.pmid == str(r.file_row) and r.title == f"t{r.file_row}" for r in rows)


@pytest.mark.parametrize("fmt", article_files.FORMATS)
def test_article_table_round_trip(spark, scratch_dir, fmt):
    articles = load_table(spark, data_dir("odd"), "article_rows")
    path = os.path.join(scratch_dir, f"articles-{fmt}")
    article_files.write_articles(articles.limit(3), path, fmt)
    with pytest.raises(Exception):
        article_files.write_articles(articles, path, fmt)
    article_files.write_articles(articles, path, fmt, mode="overwrite")
    back = article_files.read_articles(spark, path, fmt)
    assert back.schema == STORED_ARTICLE_SCHEMA or fmt == "parquet"
    assert _multiset(back.select(*articles.columns)) == _multiset(articles)


def test_unknown_format_is_refused(spark, scratch_dir):
    articles = load_table(spark, data_dir("sf0.001"), "article_rows")
    with pytest.raises(ValueError):
        article_files.write_articles(articles, os.path.join(scratch_dir, "x"), "csv")


def test_annotation_tsv_quotes_and_short_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "hits.tsv")
    lines = [
        "P1\tm\t100\tPfam\tPF1\t\"quoted desc\t1\t50\t1E-5\tT\t01-01-2020\tIPR1\t\"Odd, name\tGO:1\t-",
        "P2\tm\t80\tPfam\tPF2\td\t3\t9\t-\tT\t01-01-2020\t-",
    ]
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = read_annotations(spark, path).collect()
    assert rows[0].signature_description == '"quoted desc'
    assert rows[0].interpro_annot_description == '"Odd, name'
    assert rows[0].sequence_length == 100 and rows[0].stop_location == 50
    assert rows[1].interpro_annot_accession == "-"
    assert rows[1].interpro_annot_description is None and rows[1].pathway_annotations is None


def test_attribute_export_partitions(spark, scratch_dir):
    articles = load_table(spark, data_dir("odd"), "article_rows")
    with pytest.raises(ValueError):
        literature_jobs.export_attributes(articles, os.path.join(scratch_dir, "never"), "no_such_column")
    assert not os.path.exists(os.path.join(scratch_dir, "never"))
    out = os.path.join(scratch_dir, "attrs")
    rows = literature_jobs.export_attributes(articles, out, "language")
    languages = {r.language for r in rows.select("language").distinct().collect()}
    folders = {os.path.basename(p) for p in glob.glob(os.path.join(out, "language=*"))}
    assert len(folders) == len(languages)
    back = spark.read.json(out)
    assert back.count() == rows.count() == articles.select("pmid").distinct().count()
    assert back.select("row_id").distinct().count() == back.count()


def test_graph_store_without_attributes(spark, scratch_dir):
    g = gr.build_graph(load_table(spark, data_dir("sf0.001"), "article_rows"))
    path = os.path.join(scratch_dir, "graph")
    graph_files.save_graph(g, path)
    full = graph_files.load_graph(spark, path, attributes=True)
    bare = graph_files.load_graph(spark, path, attributes=False)
    assert _multiset(full.vertices) == _multiset(g.vertices)
    assert bare.vertices.count() == g.vertices.count()
    assert bare.vertices.filter(F.col("author").isNotNull() | F.col("title").isNotNull()).count() == 0
    assert _multiset(full.edges) == _multiset(g.edges)


def test_fasta_files_give_the_same_contigs_as_the_line_table(spark, scratch_dir):
    table = load_table(spark, data_dir("sf0.01"), "fasta_lines")
    folder = os.path.join(scratch_dir, "fasta")
    os.makedirs(folder)
    by_file = {}
    for r in table.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r.file_name, []).append(r.line)
    for name, lines in by_file.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        read = fasta_files.read_fasta_lines(spark, folder)
        assert read.rdd.getNumPartitions() > len(by_file)
        from_files = _multiset(asm.fasta_contigs(read))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert from_files == _multiset(asm.fasta_contigs(table))


def test_free_form_json_arrays(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "free-arrays")
    os.makedirs(folder)
    # Made-up article elements, pretty-printed across several lines each.
    elems = [{"pmid": i, "title": f"t{i}", "ref_ids": [], "ref_authors": [[""]], "co_authors": ["A, B."]} for i in range(5)]
    with open(os.path.join(folder, "pretty.json"), "w") as fh:
        json.dump(elems, fh, indent=2)
    rows = article_files.read_article_arrays(spark, folder, one_per_line=False).collect()
    assert sorted((r.source_file, r.file_row, r.pmid, r.title) for r in rows) == [
        ("pretty.json", i, str(i), f"t{i}") for i in range(5)
    ]


def test_bucketed_export_of_a_unique_key(spark, scratch_dir):
    articles = load_table(spark, data_dir("sf0.01"), "article_rows").dropDuplicates(["pmid"])
    out = os.path.join(scratch_dir, "by-pmid")
    rows = write_partitioned(articles.select("pmid", "title"), "pmid", out, buckets=4)
    folders = glob.glob(os.path.join(out, "pmid_bucket=*"))
    assert 1 <= len(folders) <= 4
    back = spark.read.json(out)
    assert back.count() == rows.count() == articles.count()
    assert sorted(r.pmid for r in back.select(F.col("pmid").cast("string")).collect()) == sorted(
        r.pmid for r in articles.collect()
    )
    with pytest.raises(ValueError):
        write_partitioned(articles, "nope", os.path.join(scratch_dir, "never2"))
