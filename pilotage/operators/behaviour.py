"""What customers do: how product views turn into purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pilotage.functions.money import share_rounded

STEPS = (("view_product", "nb_vues"), ("add_to_cart", "nb_paniers"), ("purchase_attempt", "nb_tentatives"),
         ("purchase_success", "nb_achats"))


def purchase_funnel(events: DataFrame, products: DataFrame) -> DataFrame:
    """Customer-product pairs that reach each step, per month of their first view and product family.

    A step counts when it comes strictly after the earliest time of the step before it. Repeated or
    late rows change nothing, since only earliest times matter. Pairs that were never viewed are left out.
    """
    pair = ["client_id", "produit_id"]
    steps = events.where(F.col("event_ts").isNotNull() & F.col("produit_id").isNotNull()
                         & F.col("event_type").isin([step for step, _ in STEPS]))
    # All steps share one partitioning, so the pairs are shuffled once.
    same_pair = Window.partitionBy(*pair)
    reached = F.lit(True)
    for step, name in STEPS:
        at = F.min(F.when((F.col("event_type") == step) & reached, F.col("event_ts"))).over(same_pair)
        steps = steps.withColumn(name, at)
        reached = F.col("event_ts") > F.col(name)
    names = [name for _, name in STEPS]
    pairs = steps.groupBy(*pair).agg(*[F.first(name).alias(name) for name in names]).where("nb_vues is not null")
    families = products.select("produit_id", "famille")
    counted = (pairs.join(families, "produit_id", "left")
                    .groupBy(F.trunc("nb_vues", "month").alias("mois"), "famille")
                    .agg(*[F.count(name).alias(name) for name in names]))
    return counted.withColumn("taux_achat", share_rounded(F.col("nb_achats"), F.col("nb_vues"), 4).cast("decimal(10,4)"))
