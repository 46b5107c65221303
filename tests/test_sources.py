"""Sources: per-line scans, lenient UTF-16 CSV, SQL tables fetched with pushdown, evolving stores."""

from __future__ import annotations

from pyspark.sql import functions as F

from wipflow.session import work_dir
from wipflow.sources import stores as ST
from wipflow.sources.tables import read_table, scan_extract, table_path, union_lines


def test_line_scans_stack_back_to_the_table(spark, small):
    path = table_path(small, "lots")
    frames = {line: scan_extract(spark, path, "lots", line=line) for line in ("A", "B", "C")}
    stacked = union_lines(frames)
    assert stacked.count() == spark.read.parquet(path).where(F.col("line").isin("A", "B", "C")).count()


def test_evolving_store_reads_old_rows_with_nulls(spark, small):
    folder = work_dir(spark, "t-evolve")
    rows = read_table(spark, small, "wip_history")
    cut = rows.agg(F.min("snapshot_at")).first()[0]
    rows.where(F.col("snapshot_at") == cut).drop("module1").write.parquet(f"{folder}/generation=1")
    rows.where(F.col("snapshot_at") > cut).write.parquet(f"{folder}/generation=2")
    back = ST.read_evolved(spark, folder)
    assert back.count() == rows.count()
    assert back.where((F.col("snapshot_at") == cut) & F.col("module1").isNotNull()).count() == 0
