"""Streaming jobs over a log folder that grows between runs: a restart neither skips nor repeats."""

import tempfile

import pyarrow.parquet as pq
from support import sf_dir

from pilotage.plans.context import Warehouse
from pilotage.streaming import events


def write_part(folder, table, start, stop, index):
    pq.write_table(table.slice(start, stop - start), f"{folder}/app_log.parquet/part-{index:03d}.parquet")


def test_streams_resume_where_they_stopped(spark):
    import os
    source = pq.read_table(f"{sf_dir('sf0.001')}/app_log.parquet")
    folder = tempfile.mkdtemp(prefix="stream-feed-")
    os.makedirs(f"{folder}/app_log.parquet")
    n = source.num_rows
    write_part(folder, source, 0, n // 3, 0)
    write_part(folder, source, n // 3, 2 * n // 3, 1)
    first = events.stream_validate_events(spark, folder).count()
    staged_first = events.stream_stage_events(spark, folder).count()
    assert first == 2 * n // 3
    write_part(folder, source, 2 * n // 3, n, 2)
    validated = events.stream_validate_events(spark, folder)
    staged = events.stream_stage_events(spark, folder)
    batch = Warehouse(spark, folder)
    expected = batch.validated("event").select("log_id", "doc", "errors", "motif_rejet")
    assert validated.count() == n
    assert validated.exceptAll(expected).count() == 0 and expected.exceptAll(validated).count() == 0
    assert staged_first <= staged.count()
    assert staged.exceptAll(batch.events).count() == 0 and batch.events.exceptAll(staged).count() == 0
    again = events.stream_validate_events(spark, folder).count()
    assert again == n


def test_documents_of_one_large_split_are_judged_in_many_tasks(spark):
    import os
    folder = tempfile.mkdtemp(prefix="stream-split-")
    os.makedirs(f"{folder}/app_log.parquet")
    source = pq.read_table(f"{sf_dir('sf0.001')}/app_log.parquet")
    write_part(folder, source, 0, source.num_rows, 0)
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    before = {key: spark.conf.get(key, None) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        accepted, _ = events.validate_event_stream(spark, folder)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert len([name for name in os.listdir(f"{accepted}/batch=0") if name.startswith("part-")]) > 1
    assert events.stream_validate_events(spark, folder).count() == source.num_rows
