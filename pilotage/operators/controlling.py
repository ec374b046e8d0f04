"""Management-control marts: monthly actuals, budget variance, pro-rata allocation, budget phasing,
rolling forecast and overrun alerts. Money stays decimal and every rounding is exact."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pilotage.functions.money import MONEY, ratio_to_decimal, ratio_to_double, unscaled
from pilotage.functions.parsing import iso_date, month_start
from pilotage.sources.publish import stage

KEYS = ("periode", "centre_cout_id", "compte_id")
VARIANCE_COLUMNS = ("periode", "centre_cout_id", "compte_id", "montant_reel", "montant_budget", "ecart", "ecart_pct")
REVISIONS = (dt.date(2025, 7, 1), dt.date(2025, 8, 1), dt.date(2025, 9, 1))


def monthly_actuals(sales: DataFrame) -> DataFrame:
    """Exact sum of sales per month start, centre and account (a null date forms one null month)."""
    return (sales.groupBy(month_start(F.col("date_vente")).alias("periode"), "centre_cout_id", "compte_id")
                 .agg(F.sum("montant_reel").cast(MONEY).alias("montant_reel")))


def variance_columns(df: DataFrame) -> DataFrame:
    """``ecart`` = actual - budget (null when a side is missing) and ``ecart_pct`` = round(100 ecart / budget, 1)."""
    ecart = (F.col("montant_reel") - F.col("montant_budget")).cast(MONEY)
    pct = ratio_to_double(unscaled(F.col("ecart")) * F.lit(100), unscaled(F.col("montant_budget")), 1)
    return (df.withColumn("ecart", ecart)
              .withColumn("ecart_pct", F.when(F.col("montant_budget") != 0, pct)))


def budget_variance(actuals: DataFrame, budget: DataFrame, version: int | None = None) -> DataFrame:
    """Full outer join of monthly actuals and budget lines on month, centre and account.

    Each budget row of a key repeats that key's actual; an unmatched side gives one row with the
    other side null. Null keys never match. ``version`` restricts the budget to one version.
    """
    if version is not None:
        budget = budget.filter(F.col("version_id") == version)
    a = actuals.select(*[F.col(k).alias(f"a_{k}") for k in KEYS], "montant_reel")
    b = budget.select(*[F.col(k).alias(f"b_{k}") for k in KEYS], "montant_budget")
    cond = [F.col(f"a_{k}") == F.col(f"b_{k}") for k in KEYS]
    joined = a.join(b, cond, "full")
    keyed = joined.select(*[F.coalesce(F.col(f"a_{k}"), F.col(f"b_{k}")).alias(k) for k in KEYS],
                          "montant_reel", "montant_budget")
    return variance_columns(keyed).select(*VARIANCE_COLUMNS)


def latest_budget(budget: DataFrame) -> DataFrame:
    """One budget row per (month, centre, account): the total of its highest version."""
    totals = budget.groupBy(*KEYS, "version_id").agg(F.sum("montant_budget").cast(MONEY).alias("montant_budget"))
    latest = F.max_by(F.struct("version_id", "montant_budget"), "version_id")
    return totals.groupBy(*KEYS).agg(latest.alias("b")).select(*KEYS, "b.version_id", "b.montant_budget")


def _month_keys(month: str) -> list[Column]:
    return [F.trunc(month, "month").alias("periode"), F.col("centre_cout_id"), F.col("compte_id")]


def _latest_total(lines: DataFrame, month: str, revision: list[str], amount: str) -> DataFrame:
    """Total of ``amount`` per month, centre and account over its latest revision; null revisions rank lowest."""
    totals = lines.groupBy(*_month_keys(month), *revision).agg(F.sum(amount).cast(MONEY).alias(amount))
    return totals.groupBy(*KEYS).agg(F.max_by(amount, F.struct(*revision)).alias(amount))


def actual_budget_forecast(actuals: DataFrame, budget: DataFrame, versions: DataFrame, forecast: DataFrame) -> DataFrame:
    """Actual, latest budget and latest forecast of each month, centre and account that any of them has.

    A side without rows is null, and so is a variance with a null part. Null keys equal each other.
    The latest budget version is the one validated last.
    """
    dated = budget.join(versions.select("version_id", "date_validation"), "version_id", "left")
    amounts = ["montant_reel", "montant_budget", "montant_forecast"]
    sides = [actuals.select(*KEYS, "montant_reel"),
             _latest_total(dated, "periode", ["date_validation", "version_id"], "montant_budget"),
             _latest_total(forecast, "periode_cible", ["date_revision"], "montant_forecast")]
    # Each side has one row a key, so a union and one grouping join them, null keys included.
    rows = sides[0].unionByName(sides[1], allowMissingColumns=True).unionByName(sides[2], allowMissingColumns=True)
    joined = rows.groupBy(*KEYS).agg(*[F.max(a).alias(a) for a in amounts])
    gaps = [(F.col("montant_reel") - F.col(f"montant_{side}")).cast(MONEY).alias(f"ecart_{side}")
            for side in ("budget", "forecast")]
    return joined.select(*KEYS, *amounts, *gaps)


def cost_allocation(sales: DataFrame, pool_centre: int = 0) -> DataFrame:
    """Spread the pool centre's sales over the other centres with sales, pro rata to their revenue.

    cle = round(ca / total, 4), montant = round(pool * ca / total, 2), both exact; null when the
    total is 0, and the amount null when the pool centre has no rows.
    """
    per_centre = (sales.filter(F.col("centre_cout_id").isNotNull())
                       .groupBy("centre_cout_id").agg(F.sum("montant_reel").cast(MONEY).alias("ca")))
    totals = per_centre.agg(
        F.sum(F.when(F.col("centre_cout_id") != pool_centre, F.col("ca"))).alias("_total"),
        F.sum(F.when(F.col("centre_cout_id") == pool_centre, F.col("ca"))).alias("_pool"))
    centres = per_centre.filter(F.col("centre_cout_id") != pool_centre)
    joined = centres.crossJoin(F.broadcast(totals))
    ca_c, total_c, pool_c = unscaled(F.col("ca")), unscaled(F.col("_total")), unscaled(F.col("_pool"))
    return joined.select(
        "centre_cout_id", F.col("ca").alias("ca_propre"),
        ratio_to_decimal(ca_c, total_c, 4, "decimal(10,4)").alias("cle_repartition"),
        ratio_to_decimal(pool_c * ca_c, total_c * F.lit(100), 2, MONEY).alias("montant_alloue"))


def _month_factor_units(month: F.Column) -> F.Column:
    """Seasonal factor 1 + 0.1 * ((m mod 4) - 1.5) / 1.5 = (27 + 2 (m mod 4)) / 30, as its numerator."""
    return F.lit(27) + 2 * (month % 4)


def phase_budget(budget: DataFrame) -> DataFrame:
    """Phase each (centre, account, version) base over the 12 months of its first year.

    base = mean budget of the key; montant = round(base * factor(m), 2), exact.
    """
    bases = budget.groupBy("centre_cout_id", "compte_id", "version_id").agg(
        F.sum("montant_budget").alias("_sum"), F.count("montant_budget").alias("_n"),
        F.year(F.min("periode")).alias("annee"))
    months = bases.withColumn("m", F.explode(F.sequence(F.lit(1), F.lit(12))))
    numerator = unscaled(F.col("_sum")) * _month_factor_units(F.col("m"))
    denominator = (F.col("_n") * 30 * 100).cast("decimal(38,0)")
    return months.select(
        "centre_cout_id", "compte_id", "version_id",
        F.make_date(F.col("annee"), F.col("m"), F.lit(1)).alias("periode"),
        F.when(F.col("_n") > 0, ratio_to_decimal(numerator, denominator, 2, MONEY)).alias("montant"))


def rolling_forecast(budget: DataFrame, revisions: Sequence[dt.date] = REVISIONS, horizon: int = 6) -> DataFrame:
    """Mean monthly budget per (centre, account) projected 1..horizon months after each revision."""
    means = budget.groupBy("centre_cout_id", "compte_id").agg(
        F.sum("montant_budget").alias("_sum"), F.count("montant_budget").alias("_n"))
    dates = F.array(*[F.lit(d) for d in revisions])
    grid = means.select("*", F.explode(dates).alias("date_revision")).withColumn(
        "h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    mean = ratio_to_decimal(unscaled(F.col("_sum")), (F.col("_n") * 100).cast("decimal(38,0)"), 2, MONEY)
    return grid.select(
        "centre_cout_id", "compte_id", "date_revision",
        F.add_months(month_start(F.col("date_revision")), F.col("h")).alias("periode_cible"),
        F.when(F.col("_n") > 0, mean).alias("montant_forecast"))


def shared_accounts(sales: DataFrame, budget: DataFrame) -> DataFrame:
    """Accounts present in both actuals and budget."""
    a = sales.select("compte_id").filter(F.col("compte_id").isNotNull())
    b = budget.select("compte_id").filter(F.col("compte_id").isNotNull())
    return a.intersect(b)


ALERT_TEMPLATE = "⚠️ Dépassement budgétaire — %s / %s (%s) : réel %s€ vs budget %s€, écart %s%%"


def budget_alerts(variance: DataFrame, centres: DataFrame, accounts: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Rows whose |ecart_pct| is strictly above ``threshold``, labelled, with a message, largest first."""
    flagged = variance.filter(F.col("ecart_pct").isNotNull() & (F.abs(F.col("ecart_pct")) > threshold))
    labelled = (flagged.join(centres.select("centre_cout_id", F.col("libelle").alias("centre")), "centre_cout_id")
                       .join(accounts.select("compte_id", F.col("libelle").alias("compte")), "compte_id"))
    message = F.format_string(
        ALERT_TEMPLATE, F.col("centre"), F.col("compte"), iso_date(F.col("periode")),
        F.col("montant_reel").cast("string"), F.col("montant_budget").cast("string"),
        F.format_string("%.1f", F.col("ecart_pct")))
    return (labelled.select("periode", "centre", "compte", "montant_reel", "montant_budget", "ecart", "ecart_pct",
                            message.alias("message"))
                    .orderBy(F.abs(F.col("ecart_pct")).desc(), F.col("periode").asc_nulls_last(), "centre", "compte"))


def _or_zero(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0).cast(MONEY))


def year_end_landing(figures: DataFrame, actuals: DataFrame, closed: dt.date) -> DataFrame:
    """Where each centre and account will end the year of ``closed``, the first day of its last closed month.

    Actuals count up to that month, forecasts after it. Accounts that never had actuals are left out: theirs
    are not recorded, and a landing without them would look like a saving.
    """
    recorded = actuals.select("compte_id").distinct()
    done, ahead = F.col("periode") <= closed, F.col("periode") > closed
    year = figures.where(F.year("periode") == closed.year).join(recorded, figures.compte_id.eqNullSafe(recorded.compte_id), "left_semi")
    sums = year.groupBy("centre_cout_id", "compte_id").agg(
        F.sum(F.when(done, F.col("montant_reel"))).cast(MONEY).alias("realise"),
        F.sum(F.when(ahead, F.col("montant_forecast"))).cast(MONEY).alias("reste_prevu"),
        F.sum("montant_budget").cast(MONEY).alias("budget"),
        (F.lit(12 - closed.month) - F.count(F.when(ahead, F.col("montant_forecast")))).cast("int").alias("mois_sans_prevision"))
    known = F.col("realise").isNotNull() | F.col("reste_prevu").isNotNull()
    landing = F.when(known, _or_zero(F.col("realise")) + _or_zero(F.col("reste_prevu"))).cast(MONEY)
    return sums.withColumn("atterrissage", landing).select(
        "centre_cout_id", "compte_id", "realise", "reste_prevu", "atterrissage", "budget",
        (F.col("atterrissage") - F.col("budget")).cast(MONEY).alias("ecart"), "mois_sans_prevision")


def forecast_accuracy(forecast: DataFrame, actuals: DataFrame, closed: dt.date) -> DataFrame:
    """How far each forecast revision was from the actuals of months up to ``closed``, per centre and account.

    A forecast month without sales had an actual of 0. Accounts that never had actuals are left out.
    """
    recorded = actuals.select("compte_id").distinct()
    month = month_start(F.col("periode_cible"))
    past = forecast.where(F.col("date_revision").isNotNull() & (month <= closed))
    past = past.join(recorded, past.compte_id.eqNullSafe(recorded.compte_id), "left_semi")
    planned = past.groupBy("date_revision", month.alias("periode"), "centre_cout_id", "compte_id").agg(
        F.sum("montant_forecast").cast(MONEY).alias("prevu"))
    real = actuals.select(*[F.col(k).alias(f"_{k}") for k in KEYS], F.col("montant_reel").alias("reel"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEYS]
    months = planned.join(real, same, "left").withColumn("reel", _or_zero(F.col("reel")))
    gap = F.abs(_or_zero(F.col("prevu")) - F.col("reel"))
    sums = months.groupBy("date_revision", "centre_cout_id", "compte_id").agg(
        F.count(F.lit(1)).cast("int").alias("nb_mois"), F.sum("prevu").cast(MONEY).alias("prevu"),
        F.sum("reel").cast(MONEY).alias("reel"), F.sum(gap).cast(MONEY).alias("ecart_absolu"))
    rate = ratio_to_decimal(unscaled(F.col("ecart_absolu")), unscaled(F.abs(F.col("reel"))), 4, "decimal(18,4)")
    return sums.withColumn("taux_erreur", rate)


def covered_centres(centres: DataFrame, path: str) -> DataFrame:
    """Pairs (centre, covered): each centre with itself and all centres below it, once each.

    Every round goes up one level from the pairs found last, so cycles end it. Rounds are written
    under ``path``. Parents that are no centre are ignored.
    """
    known = centres.select("centre_cout_id").distinct()
    parents = (centres.select(F.col("centre_cout_id").alias("centre"), F.col("centre_parent_id").alias("parent"))
                      .join(known, F.col("parent") == F.col("centre_cout_id"), "left_semi").distinct())
    found = covered = known.select(F.col("centre_cout_id").alias("centre"), F.col("centre_cout_id").alias("covered"))
    while not found.isEmpty():
        above = found.join(parents, "centre").select(F.col("parent").alias("centre"), "covered").distinct()
        found = stage(above.join(covered, ["centre", "covered"], "left_anti"), path)
        covered = covered.unionByName(found)
    return covered


def variance_by_hierarchy(figures: DataFrame, centres: DataFrame, covered: DataFrame, accounts: DataFrame) -> DataFrame:
    """Actual, budget and forecast of each centre with all below it, per month and account nature."""
    amounts = ["montant_reel", "montant_budget", "montant_forecast"]
    totals = [F.sum(a).cast(MONEY).alias(a) for a in amounts]
    # One row per centre, month and nature before the tree repeats them for every centre above.
    own = (figures.join(accounts.select("compte_id", "nature"), "compte_id", "left")
                  .groupBy(F.col("centre_cout_id").alias("covered"), "periode", "nature").agg(*totals))
    rolled = (own.join(covered, "covered").groupBy(F.col("centre").alias("centre_cout_id"), "periode", "nature")
                 .agg(F.count(F.lit(1)).alias("nb_centres"), *totals))
    gap = (F.col("montant_reel") - F.col("montant_budget")).cast(MONEY).alias("ecart")
    return rolled.join(centres.select("centre_cout_id", "libelle"), "centre_cout_id").select(
        "centre_cout_id", "libelle", "periode", "nature", "nb_centres", *amounts, gap)
