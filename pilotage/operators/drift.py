"""Distribution drift between an older baseline half and a recent current half of a table.

All statistics come from one count per (column, value, half): numeric columns through running
sums over the ordered distinct values (distributed by value ranges), categorical ones through
contingency counts. p-values are evaluated on the one aggregated row per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pilotage.functions.udf import ship_by_value

from pilotage.operators.ordering import global_row_number, running_totals

REFERENCE, CURRENT = "reference", "courant"
P_THRESHOLD = 0.05
DISTANCE_THRESHOLD = 0.1
SMALL_BASELINE = 1000


def chronological_split(df: DataFrame, order: Sequence[str], key: str) -> DataFrame:
    """(key, moitie): the first floor(n/2) rows in ``order`` are the reference half, the rest current."""
    numbered = global_row_number(df.select(*dict.fromkeys([*order, key])), list(order), name="_rn")
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    return numbered.crossJoin(F.broadcast(n)).select(
        key, F.when(F.col("_rn") <= F.floor(F.col("_n") / 2), F.lit(REFERENCE)).otherwise(F.lit(CURRENT)).alias("moitie"))


def _long_values(df: DataFrame, columns: Sequence[str], as_text: bool) -> DataFrame:
    cast = "string" if as_text else "double"
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias("value"))
                                  for c in columns]))
    return df.select("moitie", stacked.alias("s")).select("moitie", "s.column_name", "s.value")


def value_counts(halves: DataFrame, columns: Sequence[str], as_text: bool) -> DataFrame:
    """Counts per (column, value) in each half; one shuffle for all tracked columns."""
    long = _long_values(halves, columns, as_text)
    if not as_text:
        long = long.filter(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(
        F.count_if(F.col("moitie") == REFERENCE).alias("n_ref_v"),
        F.count_if(F.col("moitie") == CURRENT).alias("n_cur_v"))


def _ecdf_steps(halves: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts = value_counts(halves, columns, as_text=False)
    steps = running_totals(counts, ["column_name"], "value", ["n_ref_v", "n_cur_v"])
    totals = counts.groupBy("column_name").agg(F.sum("n_ref_v").alias("n_ref"), F.sum("n_cur_v").alias("n_cur"))
    return (steps.join(F.broadcast(totals), "column_name")
                 .withColumn("gap", F.abs(F.col("cum_n_ref_v") / F.col("n_ref") - F.col("cum_n_cur_v") / F.col("n_cur"))))


def ks_p_value(d: Column, n_ref: Column, n_cur: Column, terms: int = 100) -> Column:
    """Asymptotic two-sample Kolmogorov-Smirnov p-value, from the series best suited to the argument."""
    lam = d * F.sqrt(n_ref * n_cur / (n_ref + n_cur))
    alternating = F.aggregate(F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
                              lambda acc, j: acc + F.pow(F.lit(-1.0), j - 1) * F.exp(-2.0 * j * j * lam * lam)) * 2.0
    theta = F.aggregate(F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
                        lambda acc, j: acc + F.exp(-F.pow(2.0 * j - 1.0, 2) * math.pi ** 2 / (8.0 * lam * lam)))
    small = 1.0 - F.lit(math.sqrt(2.0 * math.pi)) / lam * theta
    p = F.when(lam <= 0, F.lit(1.0)).when(lam < 1.0, small).otherwise(alternating)
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), p))


def drift_ks(halves: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic and p-value per numeric column."""
    steps = _ecdf_steps(halves, columns)
    stats = steps.groupBy("column_name").agg(F.max("n_ref").alias("n_ref"), F.max("n_cur").alias("n_cur"),
                                             F.max("gap").alias("statistic"))
    p = ks_p_value(F.col("statistic"), F.col("n_ref"), F.col("n_cur"))
    return stats.select("column_name", "n_ref", "n_cur", F.col("statistic").cast("double"),
                        p.alias("p_value")).withColumn("drifted", F.col("p_value") < P_THRESHOLD)


def drift_wasserstein(halves: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Area between the two empirical CDFs over the baseline population standard deviation."""
    steps = _ecdf_steps(halves, columns)
    area = steps.groupBy("column_name").agg(
        F.sum(F.when(F.col("next_value").isNotNull(), F.col("gap") * (F.col("next_value") - F.col("value"))))
        .alias("area"))
    spread = (_long_values(halves.filter(F.col("moitie") == REFERENCE), columns, as_text=False)
              .groupBy("column_name").agg(F.stddev_pop("value").alias("sd")))
    joined = area.join(spread, "column_name", "left")
    area_or_zero = F.coalesce(F.col("area"), F.lit(0.0))
    distance = (F.when(F.col("sd") > 0, area_or_zero / F.col("sd"))
                 .when(area_or_zero == 0, F.lit(0.0)))
    return joined.select("column_name", distance.cast("double").alias("distance")).withColumn(
        "drifted", F.col("distance") >= DISTANCE_THRESHOLD)


@F.pandas_udf(DoubleType())
def chi2_survival(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    """Upper tail of the chi-square distribution (regularised upper incomplete gamma Q(k/2, x/2))."""
    return pd.Series([_chi2_sf(float(x), int(k)) for x, k in zip(statistic, dof)])


# Degrees of freedom from which the uniform expansion is exact to more than nine places.
LARGE_DOF = 20_000


def _chi2_sf(x: float, k: int) -> float:
    if k <= 0 or x <= 0:
        return 1.0
    a, z = k / 2.0, x / 2.0
    if k > LARGE_DOF:
        return _large_gamma_tail(a, z)
    weight = math.exp(a * math.log(z) - z - math.lgamma(a))
    if z < a + 1.0:
        # The lower tail as a power series.
        term = total = 1.0 / a
        while term > total * 1e-16:
            a += 1.0
            term *= z / a
            total += term
        return min(1.0, max(0.0, 1.0 - total * weight))
    # The upper tail as a continued fraction, through its numerators and denominators.
    before, now = (0.0, 1.0), (1.0, z + 1.0 - a)
    fraction, step = now[0] / now[1], 0
    while True:
        step += 1
        factor, shift = step * (a - step), z + 1.0 - a + 2.0 * step
        before, now = now, tuple(shift * y + factor * w for w, y in zip(before, now))
        scale = abs(now[1]) or 1.0
        before, now = tuple(w / scale for w in before), tuple(y / scale for y in now)
        if abs(now[0] / now[1] - fraction) <= 1e-15 * abs(fraction):
            return min(1.0, max(0.0, weight * now[0] / now[1]))
        fraction = now[0] / now[1]


def _large_gamma_tail(a: float, z: float) -> float:
    """Upper tail of the gamma distribution for a large shape: a normal tail and its first correction (Temme 1979)."""
    excess = z / a - 1.0
    eta = math.copysign(math.sqrt(2.0 * max(0.0, excess - math.log1p(excess))), excess)
    correction = 1.0 / excess - 1.0 / eta if abs(excess) > 1e-3 else -1.0 / 3.0 + eta / 12.0
    tail = math.erfc(eta * math.sqrt(a / 2.0)) / 2.0
    return min(1.0, max(0.0, tail + math.exp(-a * eta * eta / 2.0) / math.sqrt(2.0 * math.pi * a) * correction))


def _category_shares(halves: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts = value_counts(halves, columns, as_text=True)
    totals = counts.groupBy("column_name").agg(F.sum("n_ref_v").alias("n_ref"), F.sum("n_cur_v").alias("n_cur"),
                                               F.count(F.lit(1)).alias("k"))
    return counts.join(F.broadcast(totals), "column_name")


def drift_chi_square(halves: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson chi-square on the 2 x k contingency table; null is a category of its own."""
    cells = _category_shares(halves, columns)
    n = F.col("n_ref") + F.col("n_cur")
    col_total = F.col("n_ref_v") + F.col("n_cur_v")
    e_ref, e_cur = F.col("n_ref") * col_total / n, F.col("n_cur") * col_total / n
    term = (F.when(e_ref > 0, F.pow(F.col("n_ref_v") - e_ref, 2) / e_ref).otherwise(0.0)
            + F.when(e_cur > 0, F.pow(F.col("n_cur_v") - e_cur, 2) / e_cur).otherwise(0.0))
    stats = cells.groupBy("column_name").agg(F.max("k").alias("k"), F.sum(term).alias("statistic"))
    stats = stats.withColumn("df", (F.col("k") - 1).cast("long"))
    p = F.when(F.col("k") <= 1, F.lit(1.0)).otherwise(chi2_survival(F.col("statistic"), F.col("df")))
    return stats.select("column_name", F.col("k").cast("long"), F.col("statistic").cast("double"), "df",
                        p.alias("p_value")).withColumn("drifted", F.col("p_value") < P_THRESHOLD)


def drift_jensen_shannon(halves: DataFrame, columns: Sequence[str]) -> DataFrame:
    """sqrt((KL(p||m) + KL(q||m)) / 2) with natural logs, p and q the category shares."""
    cells = _category_shares(halves, columns)
    p = F.col("n_ref_v") / F.col("n_ref")
    q = F.col("n_cur_v") / F.col("n_cur")
    m = (p + q) / 2
    def kl(s: Column) -> Column:
        return F.when(s > 0, s * F.log(s / m)).otherwise(0.0)

    stats = cells.groupBy("column_name").agg(F.sum(kl(p)).alias("kl_p"), F.sum(kl(q)).alias("kl_q"))
    distance = F.sqrt(F.greatest(F.lit(0.0), (F.col("kl_p") + F.col("kl_q")) / 2))
    return stats.select("column_name", distance.alias("distance")).withColumn(
        "drifted", F.col("distance") >= DISTANCE_THRESHOLD)


def drift_report(halves: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                 small_baseline: int = SMALL_BASELINE, share_threshold: float = 0.5) -> DataFrame:
    """One result per column: tests for small baselines, distances above; plus the share and verdict.

    The baseline size is counted first (one aggregate), so only the chosen statistics are computed.
    """
    n_ref = halves.filter(F.col("moitie") == REFERENCE).count()
    if n_ref <= small_baseline:
        chosen = (drift_ks(halves, numeric).select("column_name", F.lit("ks").alias("method"), "statistic",
                                                    "p_value", "drifted")
                  .unionByName(drift_chi_square(halves, categorical).select(
                      "column_name", F.lit("chi_square").alias("method"), "statistic", "p_value", "drifted")))
    else:
        chosen = (drift_wasserstein(halves, numeric).select(
                      "column_name", F.lit("wasserstein").alias("method"), F.col("distance").alias("statistic"),
                      F.lit(None).cast("double").alias("p_value"), "drifted")
                  .unionByName(drift_jensen_shannon(halves, categorical).select(
                      "column_name", F.lit("jensen_shannon").alias("method"), F.col("distance").alias("statistic"),
                      F.lit(None).cast("double").alias("p_value"), "drifted")))
    n_cols = len(numeric) + len(categorical)
    verdict = chosen.agg((F.count_if(F.coalesce(F.col("drifted"), F.lit(False))) / n_cols).alias("share"))
    return (chosen.crossJoin(F.broadcast(verdict))
                  .withColumn("dataset_drift", F.col("share") >= share_threshold))


ship_by_value(__name__)
