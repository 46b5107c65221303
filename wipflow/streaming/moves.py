"""Shift totals of track-outs maintained incrementally with Structured Streaming.

Track-outs arrive in file order, most of them at most 30 hours late. Two queries read the
same source, each with its own checkpoint:

* **lot moves**: every micro-batch is summed per shift and lot and written to a folder of
  its own, which a replay overwrites. Nothing is ever too late for it, and it keeps no
  state. Totals come from here, so a date far in the future or the past harms no other row.
  Sixteen folders in a row are summed into one, and sixteen of those again, so that totals
  read at most fifteen folders of each size, however long the stream has run.
* **closed windows**: a window goes to the shift table, once, when the watermark passes its
  end, 36 hours behind the newest track-out. Rows later than that do not change the row
  written; ``corrected_windows`` gives the windows whose totals have changed since.

Both can be stopped and restarted without loss or double counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipflow.config import DEFAULT_CONFIG, FabConfig
from wipflow.functions.calendar import biz_date, shift_index, shift_index_of, shift_name_of, shift_start
from wipflow.operators import moves as M
from wipflow.sources import stores as ST
from wipflow.sources.schemas import TABLES

# Windows start at 22:00, 06:00 and 14:00: epoch-aligned 8-hour windows shifted by 6 hours.
SHIFT_WINDOW = ("8 hours", "8 hours", "6 hours")
LATENESS = "36 hours"

LOT_SCHEMA = "biz_date date, shift string, sys_line_id string, lot_id string, move_qty bigint, tkout_cnt bigint"
LOT_KEYS = ("biz_date", "shift", "sys_line_id", "lot_id")
OUT_SCHEMA = ("window_start timestamp_ntz, window_end timestamp_ntz, biz_date date, shift string, "
              "sys_line_id string, move_qty bigint, lot_cnt bigint")


def _utc_instant(clock: Column) -> Column:
    """The instant at which a clock in UTC shows ``clock``, as watermarks need instants."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), clock).cast("timestamp")


def _utc_clock(instant: Column) -> Column:
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant.cast("timestamp_ntz"))


def closed_windows(events: DataFrame, cfg: FabConfig = DEFAULT_CONFIG) -> DataFrame:
    """Wafers and distinct lots per shift window and system line, emitted when a window closes.

    Lots are summed first and counted after, so the state holds one small row per lot.
    """
    # One microsecond less makes the windows right-closed.
    before = F.timestamp_add("MICROSECOND", F.lit(-1), F.col("tkout_date"))
    moves = M.counted_moves(events, cfg).withColumn("event_time", _utc_instant(before)).withWatermark("event_time", LATENESS)
    lots = moves.groupBy(F.window("event_time", *SHIFT_WINDOW).alias("w"), "sys_line_id", "lot_id").agg(
        F.sum("move_qty").alias("move_qty"))
    totals = lots.groupBy(F.window(F.window_time("w"), *SHIFT_WINDOW).alias("shift_window"), "sys_line_id").agg(
        F.sum("move_qty").cast("long").alias("move_qty"), F.count(F.lit(1)).cast("long").alias("lot_cnt"))
    start = _utc_clock(F.col("shift_window.start"))
    return totals.select(start.alias("window_start"), _utc_clock(F.col("shift_window.end")).alias("window_end"),
                         biz_date(start).alias("biz_date"), shift_name_of(shift_index(start)).alias("shift"),
                         "sys_line_id", "move_qty", "lot_cnt")


class LotMoves:
    """Lot totals of micro-batches in folders named by the first and last batch they hold.

    Only batches before the current one are merged. They are committed, so no replay changes
    them, and a merge cut short is not read and is done again. Readers take the widest
    finished folders. Those merged are deleted at the next merge, when readers have moved on,
    if this object wrote them; others stay until the storage's own rules expire them.
    """

    def __init__(self, spark: SparkSession, root: str, width: int = 16):
        self.spark, self.root, self.width = spark, root, width
        self._written: set[str] = set()
        self._merged: list[str] = []

    def folders(self, first: int = 0, last: int | None = None) -> list[str]:
        """The fewest finished folders that hold all batches from ``first`` to ``last``."""
        spans = (tuple(map(int, n.split("-"))) for n in ST.child_names(self.spark, self.root) if n[:1].isdigit())
        out, done = [], first - 1
        for low, high in sorted(spans, key=lambda s: (s[0], -s[1])):
            path = self._path(low, high)
            if low > done and (last is None or high <= last) and ST.path_exists(self.spark, f"{path}/_SUCCESS"):
                out.append(path)
                done = high
        return out

    def read(self) -> DataFrame:
        """Rows of all batches; a lot may have several rows for a shift."""
        return self._rows(self.folders())

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write the lot totals of a micro-batch, after merging what came before it."""
        size = self.width
        while batch_id and batch_id % size == 0:
            self._merge(batch_id - size, batch_id - 1)
            size *= self.width
        self._write(rows, self._path(batch_id, batch_id))

    def _merge(self, first: int, last: int) -> None:
        parts = self.folders(first, last)
        if len(parts) < 2:  # merged before
            return
        self._write(self._rows(parts).groupBy(*LOT_KEYS).agg(
            F.sum("move_qty").alias("move_qty"), F.sum("tkout_cnt").alias("tkout_cnt")), self._path(first, last))
        for path in self._merged:
            ST.delete_path(self.spark, path)
        self._merged = [p for p in parts if p in self._written]
        self._written.difference_update(parts)

    def _path(self, first: int, last: int) -> str:
        return f"{self.root}/{first:09d}-{last:09d}"

    def _rows(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(LOT_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], LOT_SCHEMA)

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").parquet(path)
        self._written.add(path)


def run_shift_streams(spark: SparkSession, source: str, root: str, cfg: FabConfig = DEFAULT_CONFIG,
                      files_per_trigger: int = 1) -> None:
    """Process every file now in ``source`` through both queries and stop.

    ``root`` holds the checkpoints, the lot moves and the table of closed windows.
    Calling it again after more files arrive continues from the checkpoints.
    """
    events = (spark.readStream.schema(TABLES["track_outs"]).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source))

    lots = LotMoves(spark, f"{root}/lot_moves")

    def keep_lot_moves(batch: DataFrame, batch_id: int) -> None:
        lots.add(M.lot_moves(batch), batch_id)

    # A batch is handed over as it was read, so rows and columns are chosen before, in the scan.
    queries = [
        M.counted_moves(events, cfg).writeStream.foreachBatch(keep_lot_moves).option("checkpointLocation", f"{root}/_ckpt_lots")
        .trigger(availableNow=True).start(),
        closed_windows(events, cfg).writeStream.outputMode("append").format("parquet")
        .option("path", f"{root}/shift_windows").option("checkpointLocation", f"{root}/_ckpt_closed")
        .trigger(availableNow=True).start(),
    ]
    for q in queries:
        q.awaitTermination()


def shift_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals of every shift window and system line over all rows read so far, however late."""
    lots = LotMoves(spark, f"{root}/lot_moves").read().groupBy(*LOT_KEYS).agg(F.sum("move_qty").alias("move_qty"))
    start = shift_start(F.col("biz_date"), shift_index_of(F.col("shift")))
    return M.shift_totals(lots).select(start.alias("window_start"), F.timestamp_add("HOUR", F.lit(8), start).alias("window_end"),
                                       "biz_date", "shift", "sys_line_id", "move_qty", "lot_cnt")


def corrected_windows(spark: SparkSession, root: str) -> DataFrame:
    """Current totals of closed windows that late rows have changed since they were written."""
    path = f"{root}/shift_windows"
    closed = spark.read.schema(OUT_SCHEMA).parquet(path) if ST.path_exists(spark, path) else spark.createDataFrame([], OUT_SCHEMA)
    passed = closed.agg(F.max("window_end")).scalar()
    return shift_totals(spark, root).where(F.col("window_end") <= passed).join(
        closed, ["window_start", "sys_line_id", "move_qty", "lot_cnt"], "left_anti")


# Batch shift totals over the whole table: what the stream must equal once everything is read.
STREAM_MOVES_SQL = """
WITH e AS (
  SELECT sys_line_id, lot_id, coalesce(move, 0) AS move_qty, tkout_date - INTERVAL 1 MICROSECOND AS u
  FROM track_outs
  WHERE lot_transn_type = 'TrackOut' AND lot_type IN ('PP', 'PB', 'PG') AND sys_line_id IN ('A', 'B', 'C')
    AND tkout_date IS NOT NULL),
w AS (SELECT *, time_bucket(INTERVAL 8 HOUR, u, TIMESTAMP '2000-01-01 22:00:00') AS window_start FROM e)
SELECT window_start, window_start + INTERVAL 8 HOUR AS window_end,
       CAST(window_start + INTERVAL 2 HOUR AS DATE) AS biz_date,
       ['GY', 'DAY', 'SW'][CAST(floor(hour(window_start + INTERVAL 2 HOUR) / 8) AS INTEGER) + 1] AS shift,
       sys_line_id, CAST(sum(move_qty) AS BIGINT) AS move_qty, CAST(count(DISTINCT lot_id) AS BIGINT) AS lot_cnt
FROM w GROUP BY ALL
"""
