"""Data tests returning their failing rows (none means a pass), the test report, and result-set
comparison for checking one query's answer against another's."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pilotage.functions.money import share_rounded

FAILURE_COLUMNS = ("table_name", "column_name", "test", "valeur", "nb")


def check_relationship(child: DataFrame, child_name: str, column: str, parent: DataFrame, parent_name: str,
                       field: str) -> DataFrame:
    """One row per distinct non-null child key without a parent, with its child row count."""
    keys = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("nb"))
    parents = parent.select(F.col(field).alias(column)).filter(F.col(column).isNotNull())
    dangling = keys.join(parents, column, "left_anti")
    return dangling.select(F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"),
                           F.col(column).cast("string").alias("valeur"), "nb")


def check_key(df: DataFrame, table: str, column: str) -> DataFrame:
    """Not-null and unique tests of a key column from one grouping pass (the null key is one group)."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("nb"))
    failing = counts.filter(F.col(column).isNull() | (F.col("nb") > 1))
    return failing.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.when(F.col(column).isNull(), F.lit("not_null")).otherwise(F.lit("unique")).alias("test"),
        F.col(column).cast("string").alias("valeur"), "nb")


def check_accepted_values(df: DataFrame, table: str, column: str, values: Sequence[str]) -> DataFrame:
    """One row per value outside the accepted list; nulls pass."""
    bad = (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
             .groupBy(column).agg(F.count(F.lit(1)).alias("nb")))
    return bad.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                      F.lit("accepted_values").alias("test"), F.col(column).cast("string").alias("valeur"), "nb")


def check_invariant(df: DataFrame, rule: str, predicate: Column, ref: Column) -> DataFrame:
    """Rows breaking a row rule; a rule that cannot be evaluated (null) does not fail."""
    return df.filter(~F.coalesce(predicate, F.lit(True))).select(F.lit(rule).alias("rule"), ref.cast("string").alias("ref"))


def quality_report(results: DataFrame) -> DataFrame:
    """Status per declared test from (test_name, target, failures, ran) rows.

    pass when it ran with no failure, fail when it ran with some, error when it could not run;
    ``passed_share`` = passing tests / all tests on every row.
    """
    status = (F.when(~F.col("ran"), F.lit("error")).when(F.col("failures") == 0, F.lit("pass"))
               .otherwise(F.lit("fail")))
    per_test = results.select("test_name", "target", F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
                              status.alias("status"))
    share = per_test.agg(share_rounded(F.count_if(F.col("status") == "pass"), F.count(F.lit(1)), 4)
                         .alias("passed_share"))
    return per_test.crossJoin(F.broadcast(share))


# Result-set comparison ------------------------------------------------------------------------

def canonical_rows(df: DataFrame, places: int = 2) -> DataFrame:
    """Each row as a sorted array of canonical cell texts: numbers rounded to ``places``, dates as ISO.

    Sorting the cells makes the comparison ignore column order and names.
    """
    cells = []
    for name, dtype in df.dtypes:
        c = F.col(f"`{name}`")
        if dtype.startswith(("decimal", "double", "float", "int", "bigint", "smallint", "tinyint")):
            text = F.format_number(F.round(c.cast("double"), places), places)
            text = F.replace(text, F.lit(","), F.lit(""))
            text = F.concat(F.lit("n:"), text)
        elif dtype == "date":
            text = F.concat(F.lit("d:"), F.date_format(c, "yyyy-MM-dd"))
        elif dtype.startswith("timestamp"):
            text = F.concat(F.lit("t:"), F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
        else:
            text = F.concat(F.lit("s:"), c.cast("string"))
        cells.append(F.coalesce(text, F.lit("null")))
    return df.select(F.array_sort(F.array(*cells)).alias("cells"))


def compare_results(got: DataFrame, expected: DataFrame, places: int = 2) -> DataFrame:
    """One row: whether the two results hold the same multiset of rows, with the unmatched counts.

    Canonical rows are counted on each side and the counts joined, so each side is shuffled once.
    """
    a = canonical_rows(got, places).groupBy("cells").agg(F.count(F.lit(1)).alias("n_left"))
    b = canonical_rows(expected, places).groupBy("cells").agg(F.count(F.lit(1)).alias("n_right"))
    joined = a.join(b, "cells", "full").select(F.coalesce("n_left", F.lit(0)).alias("l"),
                                               F.coalesce("n_right", F.lit(0)).alias("r"))
    stats = joined.agg(F.coalesce(F.sum("l"), F.lit(0)).cast("long").alias("rows_left"),
                       F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("rows_right"),
                       F.coalesce(F.sum(F.greatest(F.col("l") - F.col("r"), F.lit(0))), F.lit(0)).cast("long")
                       .alias("rows_only_left"),
                       F.coalesce(F.sum(F.greatest(F.col("r") - F.col("l"), F.lit(0))), F.lit(0)).cast("long")
                       .alias("rows_only_right"))
    same_width = len(got.columns) == len(expected.columns)
    return stats.select((F.lit(same_width) & (F.col("rows_only_left") == 0) & (F.col("rows_only_right") == 0))
                        .alias("equal"), "rows_left", "rows_right", "rows_only_left", "rows_only_right")


def execution_accuracy(cases: DataFrame, got: DataFrame, expected: DataFrame) -> DataFrame:
    """Whether each case's answer holds the expected rows, and the share of cases that do.

    ``got`` and ``expected`` hold the canonical rows of all cases (case_id, width, cells), compared at once
    through order-free sums of two hashes per case. ``cases`` says which answers ran: one that failed is
    wrong, even where no rows were expected.
    """
    def prints(rows: DataFrame, side: str) -> DataFrame:
        sums = [F.sum(F.xxhash64(F.lit(seed), "width", "cells").cast("decimal(38,0)")) for seed in (1, 2)]
        return rows.groupBy("case_id").agg(F.struct(F.count(F.lit(1)).alias("n"), *sums).alias(side))

    joined = cases.join(prints(got, "got"), "case_id", "left").join(prints(expected, "expected"), "case_id", "left")
    judged = joined.withColumn("correct", F.col("ran") & F.col("got").eqNullSafe(F.col("expected"))).drop("got", "expected")
    share = judged.agg(F.avg(F.col("correct").cast("double")).alias("execution_accuracy"))
    return judged.crossJoin(F.broadcast(share))
