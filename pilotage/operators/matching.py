"""Reconciliation of legacy customers with the CRM master: SIRET first, then fuzzy names.

The name pass is a similarity join. Instead of scoring every legacy name against every master
name, names are deduplicated and joined on segments that similar names must share. No pair that
reaches the acceptance threshold is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pilotage.functions.names import normalize_name
from pilotage.functions.similarity import name_similarity, token_sort

THRESHOLD = 85.0
SIRET_SCORE = 100.0


def normalized_names(legacy: DataFrame, master: DataFrame) -> DataFrame:
    """One row per legacy code and per CRM customer with its normalised name."""
    legacy_rows = legacy.select(F.lit("legacy").alias("source"), F.col("cdcli").alias("id"),
                                F.col("rscli").alias("name"))
    crm_rows = master.select(F.lit("crm").alias("source"), F.col("client_id").cast("string").alias("id"),
                             F.col("libelle").alias("name"))
    return legacy_rows.unionByName(crm_rows).withColumn("nom_normalise", normalize_name(F.col("name")))


def siret_master(master: DataFrame) -> DataFrame:
    """One master row per non-empty SIRET; a SIRET held by several customers points to the highest id."""
    return (master.filter(F.col("siret").isNotNull() & (F.col("siret") != ""))
                  .groupBy("siret").agg(F.max("client_id").alias("client_crm_id_propose")))


def match_by_siret(legacy: DataFrame, master: DataFrame) -> DataFrame:
    """Exact SIRET pass: one row per legacy row, with id, score 100 and method ``siret`` or all null."""
    keyed = legacy.select("cdcli", F.when(F.col("siret") != "", F.col("siret")).alias("_siret"))
    hits = siret_master(master).withColumnRenamed("siret", "_siret")
    joined = keyed.join(hits, "_siret", "left")
    found = F.col("client_crm_id_propose").isNotNull()
    return joined.select(
        "cdcli", "client_crm_id_propose",
        F.when(found, F.lit(SIRET_SCORE)).cast("double").alias("score"),
        F.when(found, F.lit("siret")).alias("methode"))


def _master_names(master: DataFrame) -> DataFrame:
    """Distinct normalised master names; the proposed id is the highest holder, ties go to the lowest first id."""
    return (master.select("client_id", normalize_name(F.col("libelle")).alias("nom"))
                  .filter(F.col("nom").isNotNull())
                  .groupBy("nom").agg(F.max("client_id").alias("client_id"), F.min("client_id").alias("first_id")))


def _forms(names: DataFrame) -> DataFrame:
    """Both texts that names are compared by: as written, and with their words sorted."""
    texts = F.array(F.struct(F.lit("plain").alias("form"), F.col("nom").alias("text")),
                    F.struct(F.lit("sorted").alias("form"), token_sort(F.col("nom")).alias("text")))
    forms = names.select("nom", F.explode(texts).alias("f"))
    return forms.select("nom", "f.form", "f.text", F.char_length("f.text").alias("own"))


def name_candidates(legacy_names: DataFrame, master_names: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(legacy name, master name) pairs, among them every pair that reaches ``threshold``; a pair may come repeatedly.

    A master name that may differ in k edits is cut into k + 1 segments, so a similar name holds one
    of them unchanged. The edits before and after that segment bound how far it can have moved, which
    leaves a legacy name few places to look at. Lengths are part of the key. Pairs that share a segment
    but differ in more than k edits are dropped where they meet, so that no later step has to hold them.
    """
    share = (threshold - 0.05) / 100.0  # scores are rounded to one decimal before the comparison
    edits = F.floor((1.0 - share) / share * F.col("length") + 1e-9).cast("int")

    def cut(i: Column) -> Column:
        return F.floor(i * F.col("length") / (F.col("edits") + 1)).cast("int")

    segment = F.explode(F.sequence(F.lit(0), F.col("edits"))).alias("segment")
    bounds = [cut(F.col("segment")).alias("begin"), (cut(F.col("segment") + 1) - cut(F.col("segment"))).alias("width")]
    key = ["form", "length", "segment", "piece"]
    # A few names make many pairs: an explicit number of partitions keeps their small rows from being merged into one task.
    partitions = int(legacy_names.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    master = (_forms(master_names).withColumnRenamed("own", "length").withColumn("edits", edits)
              .select("*", segment).select("*", *bounds)
              .select(F.col("nom").alias("nom_master"), F.col("text").alias("text_master"), "edits", "form", "length",
                      "segment", F.substring("text", F.col("begin") + 1, F.col("width")).alias("piece")))
    lengths = F.sequence(F.ceil(share * F.col("own") - 1e-9).cast("int"), F.floor(F.col("own") / share + 1e-9).cast("int"))
    before, after = F.col("segment"), F.col("edits") - F.col("segment")
    moved = F.col("begin") + F.col("own") - F.col("length")
    first = F.greatest(F.col("begin") - before, moved - after, F.lit(0))
    last = F.least(F.col("begin") + before, moved + after, F.col("own") - F.col("width"))
    pieces = F.transform(F.sequence(first, last), lambda start: F.substring(F.col("text"), start + 1, F.col("width")))
    legacy = (_forms(legacy_names).select("*", F.explode(lengths).alias("length")).withColumn("edits", edits)
              .select("*", segment).select("*", *bounds).where(first <= last)
              .select(F.col("nom").alias("nom_legacy"), F.col("text").alias("text_legacy"), "form", "length", "segment",
                      F.explode(F.when(first <= last, F.array_distinct(pieces))).alias("piece")))
    met = legacy.repartition(partitions, *key).join(master.repartition(partitions, *key), key)
    near = F.call_function("levenshtein", F.col("text_legacy"), F.col("text_master"), F.col("edits")) >= 0
    return met.where(near).select("nom_legacy", "nom_master")


def best_candidates(pairs: DataFrame, master_names: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Highest-scoring master name per legacy name, of those at ``threshold`` or more; equal scores go to the lowest first id."""
    scored = (pairs.join(master_names.withColumnRenamed("nom", "nom_master"), "nom_master")
                   .withColumn("score", name_similarity(F.col("nom_legacy"), F.col("nom_master")))
                   .where(F.col("score") >= threshold))
    best = F.max_by(F.struct("client_id", "nom_master", "score"),
                    F.struct(F.col("score"), -F.col("first_id")))
    return (scored.groupBy("nom_legacy").agg(best.alias("b"))
                  .select("nom_legacy", "b.client_id", "b.nom_master", "b.score"))


def match_by_name(legacy: DataFrame, master: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Best normalised CRM name per legacy code, accepted at ``threshold`` or more (method ``nom``).

    A code without such a name has a null id, candidate and score.
    """
    legacy_keyed = legacy.select("cdcli", "rscli", normalize_name(F.col("rscli")).alias("nom"))
    legacy_names = legacy_keyed.select("nom").filter(F.col("nom").isNotNull()).distinct()
    masters = _master_names(master)
    best = best_candidates(name_candidates(legacy_names, masters, threshold), masters, threshold)
    joined = legacy_keyed.join(best, legacy_keyed["nom"] == best["nom_legacy"], "left")
    accepted = F.col("score") >= threshold
    return joined.select(
        "cdcli", "rscli", F.col("nom").alias("nom_normalise"),
        F.when(accepted, F.col("client_id")).alias("client_crm_id_propose"),
        F.col("nom_master").alias("nom_candidat"),
        F.col("score").cast("double").alias("score"),
        F.when(accepted, F.lit("nom")).alias("methode"))


def reconcile(legacy: DataFrame, master: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Crosswalk: SIRET pass, then the name pass on codes it left unmatched; one row per legacy code."""
    by_siret = match_by_siret(legacy, master)
    matched = by_siret.filter(F.col("client_crm_id_propose").isNotNull())
    remaining = legacy.join(matched.select("cdcli"), "cdcli", "left_anti")
    by_name = match_by_name(remaining, master, threshold).select(
        "cdcli", "client_crm_id_propose", "score", "methode")
    names = legacy.select("cdcli", "rscli", F.col("client_crm_id").alias("client_crm_id_verite"))
    return names.join(matched.unionByName(by_name), "cdcli", "left").select(
        "cdcli", "rscli", "client_crm_id_verite", "client_crm_id_propose", "score", "methode")


def match_quality(proposals: DataFrame, truth_col: str = "client_crm_id_verite",
                  proposal_col: str = "client_crm_id_propose") -> DataFrame:
    """TP, FP, FN, precision, recall and F1 of proposals against verified labels (0 on empty denominators)."""
    truth, prop = F.col(truth_col), F.col(proposal_col)
    counts = proposals.agg(
        F.count_if(truth.isNotNull() & prop.isNotNull() & (truth == prop)).alias("tp"),
        F.count_if(prop.isNotNull() & ~truth.eqNullSafe(prop)).alias("fp"),
        F.count_if(truth.isNotNull() & prop.isNull()).alias("fn"))
    p = F.when((F.col("tp") + F.col("fp")) > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
    r = F.when((F.col("tp") + F.col("fn")) > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(0.0)
    return (counts.withColumn("precision", p.cast("double")).withColumn("recall", r.cast("double"))
                  .withColumn("f1", F.when((F.col("precision") + F.col("recall")) > 0,
                                           2 * F.col("precision") * F.col("recall")
                                           / (F.col("precision") + F.col("recall"))).otherwise(0.0)))


def homonyms(master: DataFrame, col: str = "libelle", key: str = "client_id") -> DataFrame:
    """Names held by two or more distinct customers, compared exactly as stored."""
    return (master.filter(F.col(col).isNotNull())
                  .groupBy(col).agg(F.count_distinct(key).alias("nb_clients"),
                                    F.min(key).alias("min_client_id"), F.max(key).alias("max_client_id"))
                  .filter(F.col("nb_clients") >= 2))

