"""The dashboards' figures, filled from the stored marts and written as one JSON document."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotage.functions.money import MONEY
from pilotage.operators import governance, reports
from pilotage.plans.context import AS_OF, Warehouse
from pilotage.plans.warehouse import STORED_FRAMES, build_warehouse
from pilotage.sources.publish import stage, write_single_file
from pilotage.sources.schemas import RAW_TABLES


def from_storage(spark: SparkSession, data_dir: str) -> Warehouse:
    """A warehouse whose frames are the stored marts, as any session finds them."""
    wh = Warehouse(spark, data_dir)
    for name, frame in STORED_FRAMES.items():
        wh.use_table(frame, wh.mart(name))
    return wh


def blocks(wh: Warehouse) -> dict[tuple[str, str], tuple[DataFrame, str | None]]:
    """Each dashboard's blocks with their rows and the column that is totalled."""
    return {
        ("pdg", "kpis"): (reports.executive_kpis(wh.conformed_sales, wh.centres, wh.budget, wh.forecast, wh.variance), "ca_total"),
        ("pdg", "top_centres"): (reports.revenue_by_centre(wh.conformed_sales, wh.centres), "ca"),
        ("pdg", "evolution_mensuelle"): (reports.revenue_by_month(wh.conformed_sales), "ca"),
        ("cg", "top_ecarts"): (reports.top_variances(wh.variance, wh.centres, wh.accounts), "ecart"),
        ("cg", "nature"): (reports.variance_by_nature(wh.variance, wh.accounts), "reel"),
        ("cg", "allocation"): (reports.allocation_report(wh.allocation, wh.centres), "montant_alloue"),
        ("rh", "responsables"): (reports.revenue_by_centre(wh.conformed_sales, wh.centres, managed_only=True), "ca"),
        ("rh", "pipeline"): (reports.table_volumes({name: wh.raw(name) for name in RAW_TABLES}), None),
        ("qualite", "tests"): (wh.mart("data_tests"), None),
        ("finops", "rls_profils"): (governance.access_audit(wh.governed_variance(AS_OF)), "total_reel"),
    }


def export_dashboards(spark: SparkSession, data_dir: str, parallel_blocks: int = 4) -> DataFrame:
    """Build and store the marts, fill every dashboard block from them, and report each block's rows and total.

    The document is ``dashboards/dashboards.json``: one object per block, with its rows. It replaces the last one.
    """
    build_warehouse(Warehouse(spark, data_dir))
    wh = from_storage(spark, data_dir)

    def fill(block: tuple[tuple[str, str], tuple[DataFrame, str | None]]) -> tuple[DataFrame, tuple]:
        (board, name), (rows, total) = block
        rows = stage(rows, f"{wh.root}/dashboards/blocks")
        amount = F.sum(total).cast(MONEY) if total else F.lit(None).cast(MONEY)
        count, summed = rows.agg(F.count(F.lit(1)), amount).first()
        lines = rows.select(F.lit(board).alias("tableau"), F.lit(name).alias("bloc"),
                            F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("ligne"))
        return lines, (board, name, count, summed)

    with ThreadPoolExecutor(max_workers=parallel_blocks) as pool:
        filled = list(pool.map(fill, blocks(wh).items()))
    report = spark.createDataFrame([row for _, row in filled], "tableau string, bloc string, nb_lignes long, total decimal(18,2)")
    write_document(report, [lines for lines, _ in filled], f"{wh.root}/dashboards", "dashboards.json")
    return report


def write_document(report: DataFrame, lines: list[DataFrame], folder: str, file_name: str) -> str:
    """Write one JSON array with an object per block: its name, figures and rows (empty blocks have none)."""
    every = lines[0]
    for more in lines[1:]:
        every = every.unionByName(more)
    rows = every.groupBy("tableau", "bloc").agg(F.array_join(F.collect_list("ligne"), ",").alias("lignes"))
    head = F.to_json(F.struct("tableau", "bloc", "nb_lignes", "total"), {"ignoreNullFields": "false"})
    block = F.concat(F.substring(head, F.lit(1), F.length(head) - 1), F.lit(',"lignes":['), F.coalesce("lignes", F.lit("")), F.lit("]}"))
    blocks = report.join(rows, ["tableau", "bloc"], "left").select(block.alias("block"))
    document = blocks.agg(F.concat(F.lit("["), F.array_join(F.sort_array(F.collect_list("block")), ",\n"), F.lit("]")).alias("value"))
    return write_single_file(document.coalesce(1).write.text, report.sparkSession, folder, file_name)
