"""Dashboard figures over the marts: KPIs, revenue breakdowns, variance profiles and top-k lists."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pilotage.functions.money import MONEY
from pilotage.functions.parsing import year_month


def executive_kpis(sales: DataFrame, centres: DataFrame, budget: DataFrame, forecast: DataFrame,
                   variance: DataFrame) -> DataFrame:
    """One row of headline figures; each is an aggregate of its own table, joined as one-row frames."""
    revenue = sales.agg(F.sum("montant_reel").cast(MONEY).alias("ca_total"),
                        F.count_distinct(F.when(F.col("source") == "CRM", F.col("client_id"))).alias("clients_actifs"))
    n_centres = centres.agg(F.count(F.lit(1)).alias("nb_centres"))
    budget_total = budget.agg(F.sum("montant_budget").cast(MONEY).alias("budget_total"))
    forecast_total = forecast.agg(F.sum("montant_forecast").cast(MONEY).alias("forecast_total"))
    ecart_total = variance.agg(F.sum("ecart").cast(MONEY).alias("ecart_total"))
    return (revenue.crossJoin(n_centres).crossJoin(budget_total).crossJoin(forecast_total).crossJoin(ecart_total)
                   .select("ca_total", "clients_actifs", "nb_centres", "budget_total", "forecast_total", "ecart_total"))


def revenue_by_centre(sales: DataFrame, centres: DataFrame, managed_only: bool = False) -> DataFrame:
    """Revenue per centre label and manager, largest first; sales on unknown centres are dropped."""
    dim = centres.select("centre_cout_id", F.col("libelle").alias("centre"), "responsable")
    if managed_only:
        dim = dim.filter(F.col("responsable").isNotNull())
    per_centre = sales.groupBy("centre_cout_id").agg(F.sum("montant_reel").alias("_ca"))
    joined = per_centre.join(dim, "centre_cout_id")
    return (joined.groupBy("centre", "responsable").agg(F.sum("_ca").cast(MONEY).alias("ca"))
                  .orderBy(F.col("ca").desc_nulls_last(), F.col("centre").asc(), F.col("responsable").asc_nulls_first()))


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Revenue per ``YYYY-MM`` month; a null date forms one null month, listed last."""
    return (sales.groupBy(year_month(F.col("date_vente")).alias("mois"))
                 .agg(F.sum("montant_reel").cast(MONEY).alias("ca"))
                 .orderBy(F.col("mois").asc_nulls_last()))


def variance_by_nature(variance: DataFrame, accounts: DataFrame) -> DataFrame:
    """Row count, actual and budget per account nature; a sum over only nulls stays null."""
    joined = variance.join(accounts.select("compte_id", "nature"), "compte_id")
    return joined.groupBy("nature").agg(
        F.count(F.lit(1)).alias("nb_lignes"), F.sum("montant_reel").cast(MONEY).alias("reel"),
        F.sum("montant_budget").cast(MONEY).alias("budget"))


def table_volumes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named table, repeats included."""
    frames = [df.agg(F.count(F.lit(1)).alias("nb_lignes")).select(F.lit(name).alias("table_name"), "nb_lignes")
              for name, df in tables.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def variance_profile(variance: DataFrame, centres: DataFrame) -> DataFrame:
    """Per centre (a null id is one group): rows, totals, first and last month, mean percent, accounts."""
    profile = variance.groupBy("centre_cout_id").agg(
        F.count(F.lit(1)).alias("nb_lignes"),
        F.sum("montant_reel").cast(MONEY).alias("total_reel"),
        F.sum("montant_budget").cast(MONEY).alias("total_budget"),
        F.min("periode").alias("premiere_periode"), F.max("periode").alias("derniere_periode"),
        F.avg("ecart_pct").alias("ecart_pct_moyen"),
        F.count_distinct("compte_id").alias("nb_comptes"))
    labels = centres.select("centre_cout_id", F.col("libelle").alias("centre"))
    return profile.join(labels, "centre_cout_id", "left").select(
        "centre_cout_id", "centre", "nb_lignes", "total_reel", "total_budget", "premiere_periode",
        "derniere_periode", "ecart_pct_moyen", "nb_comptes")


def top_variances(variance: DataFrame, centres: DataFrame, accounts: DataFrame, k: int = 10) -> DataFrame:
    """The k largest |ecart| with labels; ties broken by month, centre and account."""
    rows = (variance.filter(F.col("ecart").isNotNull())
                    .join(centres.select("centre_cout_id", F.col("libelle").alias("centre")), "centre_cout_id")
                    .join(accounts.select("compte_id", F.col("libelle").alias("compte")), "compte_id"))
    top = rows.orderBy(F.abs(F.col("ecart")).desc(), F.col("periode").asc_nulls_last(), "centre_cout_id",
                       "compte_id").limit(k)
    return top.select("centre", "compte", year_month(F.col("periode")).alias("periode"),
                      F.col("montant_reel").alias("reel"), F.col("montant_budget").alias("budget"), "ecart",
                      "ecart_pct")


def top_centre_by_variance(variance: DataFrame, centres: DataFrame) -> DataFrame:
    """Centre label with the greatest summed variance (nulls last, ties to the smaller label)."""
    per_id = variance.groupBy("centre_cout_id").agg(F.sum("ecart").alias("_e"))
    joined = per_id.join(centres.select("centre_cout_id", F.col("libelle").alias("centre")), "centre_cout_id")
    totals = joined.groupBy("centre").agg(F.sum("_e").cast(MONEY).alias("total_ecart"))
    return totals.orderBy(F.col("total_ecart").desc_nulls_last(), F.col("centre").asc()).limit(1)


def allocation_report(allocation: DataFrame, centres: DataFrame) -> DataFrame:
    """Allocation rows with centre labels, largest allocation first."""
    joined = allocation.join(centres.select("centre_cout_id", F.col("libelle").alias("centre")), "centre_cout_id")
    return (joined.select("centre", "ca_propre", "cle_repartition", "montant_alloue")
                  .orderBy(F.col("montant_alloue").desc_nulls_last(), F.col("centre").asc()))


def closing_extract(variance: DataFrame) -> DataFrame:
    """Variance rows having both actual and budget, ordered by month, centre and account
    (budget versions of one key by amount)."""
    return (variance.filter(F.col("montant_reel").isNotNull() & F.col("montant_budget").isNotNull())
                    .orderBy("periode", "centre_cout_id", "compte_id", "montant_budget"))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """At most n unchanged rows of a table."""
    return df.limit(n)
