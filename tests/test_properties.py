"""Properties: lossless name blocking, distributed ordering, name folding, split laws."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from pilotage.functions.names import LEGAL_FORMS, normalize_name
from pilotage.functions.similarity import name_similarity
from pilotage.operators import controlling, matching
from pilotage.operators.ordering import global_row_number, running_totals

SYLLABLES = ["LOR", "MA", "TIN", "GAR", "VEN", "BER", "DU", "PONT", "RO", "SA", "EL", "A", "LE", " ", " ", "&"]


def normalize_by_rule(name):
    """Plain-Python statement of the normalisation rule, used to check the Spark expression."""
    text = "".join(c for c in unicodedata.normalize("NFKD", name) if ord(c) < 128).upper().replace(".", "")
    for form in LEGAL_FORMS:
        text = text.replace(form, "")
    return " ".join(text.split())


latin = st.text(alphabet=st.characters(min_codepoint=0x20, max_codepoint=0x24F, exclude_categories=("Cs", "Cc")),
                max_size=30)


@settings(max_examples=30, deadline=None)
@given(st.lists(latin, min_size=1, max_size=20))
def test_normalisation_matches_the_rule(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.n for r in df.select(normalize_name(F.col("name")).alias("n")).collect()]
    assert got == [normalize_by_rule(n) for n in names]


def test_normalisation_laws(spark):
    names = ["  Société  Générale S.A. ", "Ça va et Fils", "ÉLÉGANCE  SARL", "Œuvre", ""]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    once = df.select(normalize_name(F.col("name")).alias("n"))
    twice = once.select(normalize_name(F.col("n")).alias("n"))
    assert [r.n for r in once.collect()] == [r.n for r in twice.collect()]
    for r in once.collect():
        assert r.n.isascii() and "." not in r.n and "  " not in r.n and r.n == r.n.strip()


names_strategy = st.lists(st.lists(st.sampled_from(SYLLABLES), min_size=1, max_size=6).map("".join),
                          min_size=2, max_size=25)


@settings(max_examples=12, deadline=None)
@given(names_strategy, names_strategy)
def test_blocked_candidates_cover_every_passing_pair(spark, legacy, master):
    legacy_df = spark.createDataFrame([(n,) for n in legacy], "raw string").select(normalize_name(F.col("raw")).alias("nom")).distinct()
    master_df = (spark.createDataFrame([(i, n) for i, n in enumerate(master)], "client_id long, raw string")
                 .select("client_id", normalize_name(F.col("raw")).alias("nom"))
                 .groupBy("nom").agg(F.max("client_id").alias("client_id"), F.min("client_id").alias("first_id")))
    candidates = {(r.nom_legacy, r.nom_master) for r in matching.name_candidates(legacy_df, master_df).collect()}
    exhaustive = (legacy_df.withColumnRenamed("nom", "a").crossJoin(master_df.select(F.col("nom").alias("b")))
                  .withColumn("s", name_similarity(F.col("a"), F.col("b"))).filter(F.col("s") >= 85))
    passing = {(r.a, r.b) for r in exhaustive.collect()}
    assert passing <= candidates


def test_global_row_number_matches_a_single_window(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"), (F.col("id") % 13).alias("g"))
    numbered = global_row_number(df.repartition(7), ["k"], buckets=6)
    expected = df.withColumn("row_number", F.row_number().over(Window.orderBy("k")))
    assert sorted(numbered.select("k", "row_number").collect()) == sorted(expected.select("k", "row_number").collect())


def test_running_totals_match_a_single_window(spark):
    df = spark.range(0, 3000).select((F.col("id") % 2).cast("string").alias("g"), ((F.col("id") * 31) % 3000).cast("double").alias("v"),
                                     F.lit(1).alias("n"))
    got = running_totals(df.repartition(5), ["g"], "v", ["n"], buckets=4)
    w = Window.partitionBy("g").orderBy("v")
    expected = df.select("g", "v", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_n"),
                         F.lead("v").over(w).alias("next_v"))
    assert sorted(got.select("g", "v", "cum_n", "next_v").collect()) == sorted(expected.collect())


def test_allocation_within_half_a_cent_per_centre(spark):
    from decimal import Decimal
    rows = [(i, Decimal(f"{(i * 37) % 1000 + 1}.{i % 100:02d}")) for i in range(1, 40)] + [(0, Decimal("12345.67"))]
    sales = spark.createDataFrame(rows, "centre_cout_id long, montant_reel decimal(18,2)")
    out = controlling.cost_allocation(sales).collect()
    total = sum(r.montant_alloue for r in out)
    assert abs(total - Decimal("12345.67")) <= Decimal("0.005") * len(out)


def test_results_do_not_depend_on_partitioning(spark):
    from decimal import Decimal
    rows = [(i % 7, Decimal(f"{i}.25")) for i in range(200)]
    a = controlling.cost_allocation(spark.createDataFrame(rows, "centre_cout_id long, montant_reel decimal(18,2)").repartition(1))
    b = controlling.cost_allocation(spark.createDataFrame(rows, "centre_cout_id long, montant_reel decimal(18,2)").repartition(9))
    assert sorted(a.collect()) == sorted(b.collect())


def test_legal_form_after_a_tab_survives_the_first_pass(spark):
    """Legal forms are removed before whitespace is collapsed, so one behind a tab stays."""
    df = spark.createDataFrame([("ÉLÉGANCE\tSARL",)], "name string")
    assert df.select(normalize_name(F.col("name")).alias("n")).first().n == "ELEGANCE SARL"


def test_global_row_number_is_gapless_when_columns_are_pruned(spark):
    df = spark.range(400_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 20).alias("extra"))
    numbered = global_row_number(df.repartition(9), ["k"], buckets=16).select("row_number")
    got = numbered.agg(F.countDistinct("row_number").alias("n"), F.min("row_number").alias("a"),
                       F.max("row_number").alias("b")).first()
    assert (got.n, got.a, got.b) == (400_000, 1, 400_000)
