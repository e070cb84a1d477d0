"""Domains of proteins: overlapping matches merged and read along the sequence, and domains that occur together."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papertrail.operators.annotations import ACC
from papertrail.runtime import reliable_checkpoint


def protein_domains(ann: DataFrame) -> DataFrame:
    """``(protein_accession, accession, start, stop, sequence_length)``: one row per merged domain.

    ``ann`` is a cleaned annotation table. Features of one accession that
    share a residue, directly or through others, are one domain; features that
    only touch are two. Lines whose start exceeds their stop are left out.
    Features with the same start are reduced to the longest before the
    shuffle, so no group has more rows than its protein has residues.
    """
    place = [F.col("protein_accession"), F.col(ACC).alias("accession"), F.col("start_location").alias("start")]
    spans = (
        ann.filter(F.col("start_location") <= F.col("stop_location"))
        .groupBy(*place)
        .agg(F.max("stop_location").alias("stop"), F.max("sequence_length").alias("sequence_length"))
    )
    along = Window.partitionBy("protein_accession", "accession").orderBy("start")
    reached = F.max("stop").over(along.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", (reached.isNull() | (F.col("start") > reached)).cast("int"))
    numbered = opened.withColumn("domain", F.sum("opens").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        numbered.groupBy("protein_accession", "accession", "domain")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.max("sequence_length").alias("sequence_length"))
        .drop("domain")
    )


def domain_architecture(ann: DataFrame) -> DataFrame:
    """Per annotated protein: its domains in order, and how much of the sequence they cover.

    ``architecture`` lists accessions by start, stop and accession. ``covered``
    counts every residue inside a domain once; ``coverage`` is its share of the
    longest sequence length given, null if that is 0.
    """
    along = Window.partitionBy("protein_accession").orderBy("start", "stop", "accession")
    reached = F.max("stop").over(along.rowsBetween(Window.unboundedPreceding, -1))
    before = F.greatest(F.col("start") - 1, reached)
    placed = protein_domains(ann).withColumn("new", F.greatest(F.lit(0), F.col("stop") - before).cast("long"))
    in_order = F.array_sort(F.collect_list(F.struct("start", "stop", "accession")))
    return (
        placed.groupBy("protein_accession")
        .agg(
            F.count(F.lit(1)).alias("domains"),
            F.transform(in_order, lambda d: d["accession"]).alias("architecture"),
            F.sum("new").alias("covered"),
            F.max("sequence_length").alias("length"),
        )
        .withColumn("coverage", F.when(F.col("length") != 0, F.col("covered") / F.col("length")))
        .drop("length")
    )


def common_combinations(ann: DataFrame, min_share: float = 0.001, min_proteins: int = 3) -> DataFrame:
    """``(accessions, proteins, share, lift)``: sets of two or more accessions that many proteins contain.

    ``ann`` is a cleaned annotation table. A set is common if at least
    ``min_share`` of all proteins, and at least ``min_proteins``, contain it.
    Sets to which an accession can be added without losing a protein are left
    out. ``lift`` is how much more often the set occurs than by chance.
    """
    proteins = reliable_checkpoint(ann.groupBy("protein_accession").agg(F.collect_set(ACC).alias("accessions")))
    total = proteins.count()
    least = max(min_proteins, math.ceil(min_share * total - 1e-9))
    # Half a protein less, so that rounding in the share cannot raise the limit.
    mined = FPGrowth(itemsCol="accessions", minSupport=min((least - 0.5) / max(total, 1), 1.0)).fit(proteins)
    sets = reliable_checkpoint(mined.freqItemsets.select(F.array_sort("items").alias("accessions"), F.col("freq").alias("proteins")))
    smaller = F.transform("accessions", lambda a: F.array_remove("accessions", a))
    covered = sets.select(F.explode(smaller).alias("accessions"), "proteins").distinct()
    whole = sets.filter(F.size("accessions") > 1).join(covered, ["accessions", "proteins"], "left_anti")
    single = sets.filter(F.size("accessions") == 1).select(F.col("accessions")[0].alias("accession"), F.col("proteins").alias("own"))
    chance = (
        whole.select("accessions", "proteins", F.explode("accessions").alias("accession"))
        .join(single, "accession")
        .groupBy("accessions", "proteins")
        .agg(F.product(F.col("own") / F.lit(total)).alias("chance"))
    )
    share = F.col("proteins") / F.lit(total)
    return chance.select("accessions", "proteins", share.alias("share"), (share / F.col("chance")).alias("lift"))
