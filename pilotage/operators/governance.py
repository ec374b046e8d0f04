"""Row and column access rules, retention and storage reporting for served tables.

Masking is a refusal: a profile without the column tag cannot read tagged columns at all, and a
profile without a row grant sees no rows (a row count alone still answers 0). These rules govern
the outputs served by this library; they are not a security boundary against direct file access.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotage.functions.money import MONEY
from pilotage.sources.publish import read_commit, read_table

GRANTED_PROFILES = ("finance-viewer", "direction-viewer", "pdg-viewer")
ALL_PROFILES = (*GRANTED_PROFILES, "rh-viewer")
CONFIDENTIAL_COLUMNS = ("montant_reel", "montant_budget", "ecart")
RETENTION_DAYS = 730


class AccessRefused(PermissionError):
    """Raised when a profile requests a column it may not read."""


@dataclass(frozen=True)
class AccessPolicy:
    """Row grants (profile to SQL predicate) and the tagged columns readable by granted profiles."""

    row_grants: dict[str, str] = field(default_factory=lambda: {p: "true" for p in GRANTED_PROFILES})
    tagged: tuple[str, ...] = CONFIDENTIAL_COLUMNS
    tag_readers: tuple[str, ...] = GRANTED_PROFILES

    def row_predicate(self, profile: str) -> Column:
        return F.expr(self.row_grants[profile]) if profile in self.row_grants else F.lit(False)

    def may_read(self, profile: str, column: str) -> bool:
        return column not in self.tagged or profile in self.tag_readers


DEFAULT_POLICY = AccessPolicy()


def row_policy(df: DataFrame, profile: str, policy: AccessPolicy = DEFAULT_POLICY) -> DataFrame:
    """Rows the profile is granted; a profile without a grant sees none."""
    return df.filter(policy.row_predicate(profile))


def column_policy(df: DataFrame, profile: str, columns: Sequence[str] | None = None,
                  policy: AccessPolicy = DEFAULT_POLICY) -> DataFrame:
    """Project the requested columns, refusing tagged ones; the alias leaves dropped columns unresolvable.

    An empty list asks for a row count alone, which every profile may have.
    """
    columns = list(df.columns if columns is None else columns)
    refused = [c for c in columns if not policy.may_read(profile, c)]
    if refused:
        raise AccessRefused(f"profile {profile!r} may not read {', '.join(refused)}")
    return df.select(*columns).alias("governed")


def policy_of(properties: dict) -> AccessPolicy:
    """The policy stored with a published table."""
    stored = properties["policy"]
    return AccessPolicy(stored["row_grants"], tuple(stored["tagged"]), tuple(stored["tag_readers"]))


def read_published(spark: SparkSession, path: str, profile: str, columns: Sequence[str] | None = None) -> DataFrame:
    """What a reader profile gets from a published table, under the policy stored with it."""
    return governed_read(read_table(spark, path), profile, columns, policy_of(read_commit(spark, path).properties))


def governed_read(df: DataFrame, profile: str, columns: Sequence[str] | None = None,
                  policy: AccessPolicy = DEFAULT_POLICY) -> DataFrame:
    """Row rules, then column rules, for one reader profile."""
    return column_policy(row_policy(df, profile, policy), profile, columns, policy)


def access_audit(df: DataFrame, profiles: Sequence[str] = ALL_PROFILES, amount: str = "montant_reel",
                 policy: AccessPolicy = DEFAULT_POLICY, total: str = "total_reel") -> DataFrame:
    """Visible rows and visible total per profile, from one scan with conditional aggregates."""
    aggs = []
    for i, p in enumerate(profiles):
        pred = policy.row_predicate(p)
        aggs.append(F.count_if(pred).alias(f"n{i}"))
        aggs.append(F.sum(F.when(pred, F.col(amount))).cast(MONEY).alias(f"s{i}"))
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(p).alias("profile"), F.col(f"n{i}").alias("nb_lignes"),
                     F.lit(policy.may_read(p, amount)).alias("montants_lisibles"),
                     (F.col(f"s{i}") if policy.may_read(p, amount) else F.lit(None).cast(MONEY)).alias(total))
            for i, p in enumerate(profiles)]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def retention(df: DataFrame, as_of: dt.date, days: int = RETENTION_DAYS, date_col: str = "periode") -> DataFrame:
    """Keep rows whose month ends after as_of - days (a month expires by its end); null months are kept."""
    cutoff = F.date_sub(F.lit(as_of), days)
    return df.filter(F.col(date_col).isNull() | (F.add_months(F.col(date_col), 1) > cutoff))


def storage_report(tables: dict[str, tuple[DataFrame, str | None, int | None]]) -> DataFrame:
    """Rows, megabytes, partition column and retention per table, read from file metadata.

    ``tables`` maps a name to (frame read from storage, partition column, retention days).
    """
    frames = []
    for name, (df, part_col, keep_days) in tables.items():
        files = df.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
        per_file = files.groupBy("f").agg(F.count(F.lit(1)).alias("rows"), F.max("s").alias("size"))
        frames.append(per_file.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("nb_lignes"),
                                   F.round(F.coalesce(F.sum("size"), F.lit(0)) / 1_000_000, 3).alias("taille_mo"))
                      .select(F.lit(name).alias("table_name"), "nb_lignes", "taille_mo",
                              F.lit(part_col).cast("string").alias("partition"),
                              F.lit(keep_days).cast("int").alias("retention_jours")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
