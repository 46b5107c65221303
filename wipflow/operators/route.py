"""Route operators: block numbering, usable steps, remaining route and the current block.

A route is a lot's ordered steps (``order_seq``). Linked steps form blocks: an `S`
step opens a block and `Y` steps continue it. Whether a lot can move is decided over
its current step plus the later steps of the block it sits in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wipflow.config import DEFAULT_CONFIG, FabConfig
from wipflow.functions.values import area_of, contains_wait

ROUTE_KEY = ("line_id", "lot_id", "order_seq")


def dedupe_route(route: DataFrame) -> DataFrame:
    """One row per step key; rows equal in the key are copies of one another."""
    return route.dropDuplicates(list(ROUTE_KEY))


def is_usable(c: str = "step_skip_yn"):
    """A step the lot will visit: skip flag neither `Y` nor NULL."""
    return F.col(c).isNotNull() & (F.col(c) != "Y")


def number_blocks(route: DataFrame) -> DataFrame:
    """Block number of every `S`/`Y` step, skip flags ignored.

    ``block_no`` is the running count of `S` steps up to the row's ``order_seq``; a
    `Y` before any `S` gets 0, and ordinary steps in between do not end a block.
    """
    return dedupe_route(route).where(F.col("delay_step_type").isin("S", "Y")).withColumn("block_no", _block_starts())


def _block_starts():
    """How many blocks a lot's route has opened up to a step."""
    w = (Window.partitionBy("line_id", "lot_id").orderBy("order_seq")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return F.sum(F.when(F.col("delay_step_type") == "S", 1).otherwise(0)).over(w).cast("long")


def route_with_blocks(route: DataFrame) -> DataFrame:
    """The de-duplicated route with ``block_no`` on linked steps (NULL elsewhere, and without a full step key)."""
    linked = F.col("delay_step_type").isin("S", "Y")
    for key in ROUTE_KEY:
        linked &= F.col(key).isNotNull()
    return dedupe_route(route).withColumn("block_no", F.when(linked, _block_starts()))


def usable_steps(route: DataFrame) -> DataFrame:
    """Visited steps with block marks, truncated delay minutes and track-in detail."""
    steps = dedupe_route(route).where(is_usable())
    ein = F.when(F.col("tkin_type_detail").isNull() | (F.col("tkin_type_detail") == "-"),
                 F.col("ext_1st_vals")).otherwise(F.col("tkin_type_detail"))
    return steps.withColumns({
        "is_block_start": F.coalesce(F.col("delay_step_type") == "S", F.lit(False)),
        "delay_mins": F.when(F.col("delay_step_type") == "Y",
                             F.col("delay_time_mins").try_cast("long")),
        "ein": ein,
    })


def _lot_keys(lots: DataFrame) -> DataFrame:
    return lots.select(
        F.col("line").alias("__lot_line"), F.col("lot_id").alias("__lot_id"),
        F.col("order_seq").alias("lot_order_seq"),
    )


# Lot attributes carried onto step rows, renamed with a ``lot_`` prefix.
LOT_CARRY = ("lot_type", "proc_id", "status", "qty", "step_seq", "lot_status")


def lot_side(lots: DataFrame, carry=LOT_CARRY) -> DataFrame:
    """Lot rows keyed for a join to route steps on ``lot_id``."""
    present = [c for c in carry if c in lots.columns]
    # A lot listed on two lines with equal values joins its route once.
    return lots.select(
        F.col("lot_id").alias("__lot_id"), F.col("order_seq").alias("lot_order_seq"),
        *[F.col(c).alias(f"lot_{c}") for c in present],
    ).distinct()


def remaining_route(route: DataFrame, lots: DataFrame) -> DataFrame:
    """Steps of active lots at or after the current one, plus every linked step.

    ``is_after`` is true after the current step, false on it, NULL for earlier
    linked steps kept only for block numbering.
    """
    lk = _lot_keys(lots)
    joined = dedupe_route(route).join(
        lk, (F.col("line_id") == F.col("__lot_line")) & (F.col("lot_id") == F.col("__lot_id")))
    kept = joined.where(
        (F.col("order_seq") >= F.col("lot_order_seq")) | F.col("delay_step_type").isin("S", "Y"))
    is_after = F.when(F.col("order_seq") > F.col("lot_order_seq"), True).when(
        F.col("order_seq") == F.col("lot_order_seq"), False)
    return kept.withColumn("is_after", is_after).drop("__lot_line", "__lot_id")


def routes_of(route: DataFrame, lots: DataFrame) -> DataFrame:
    """Route rows of the given lots only, before any per-lot window runs.

    Blocks are numbered within one lot, so dropping whole other lots first changes
    no block number; the route of every lot in the extract never reaches the
    window. The lot side is one distinct id per lot; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    ids = lots.select(F.col("lot_id").alias("__k")).distinct()
    return route.join(ids, F.col("lot_id") == F.col("__k"), "left_semi")


def _steps_ahead(route: DataFrame, lots: DataFrame) -> DataFrame:
    """Usable steps at or after each lot's current one, with ``current_blocks``: the block of each current step.

    Blocks are numbered on the full route before skipped steps drop. The route is dealt out
    by lot once, and everything after works within a lot. Copies of a lot that stand at
    different steps give several current steps.
    """
    steps = route_with_blocks(routes_of(route, lots).repartition("lot_id")).join(
        lot_side(lots), F.col("lot_id") == F.col("__lot_id")).drop("__lot_id")
    ahead = steps.where(is_usable() & F.col("line_id").isNotNull() & (F.col("order_seq") >= F.col("lot_order_seq")))
    is_current = F.col("order_seq") == F.col("lot_order_seq")
    return ahead.withColumn("is_current", is_current).withColumn("current_blocks", F.collect_list(
        F.when(is_current, F.struct("block_no"))).over(Window.partitionBy("line_id", "lot_id")))


def current_block(route: DataFrame, lots: DataFrame) -> DataFrame:
    """Each lot's current step plus the later usable steps of its block.

    A lot whose current step is skipped, NULL-flagged or missing is absent.
    """
    steps = _steps_ahead(route, lots)
    each = steps.withColumn("__current", F.explode("current_blocks"))
    return each.where(F.col("is_current") | (F.col("block_no") == F.col("__current.block_no"))).drop("current_blocks", "__current")


def remaining_steps(route: DataFrame, lots: DataFrame) -> DataFrame:
    """Usable steps at or after each lot's current step, with block numbers.

    The whole remaining route of a lot whose current step is usable; the same rows
    the full-route path detail expands.
    """
    return _steps_ahead(route, lots).where(F.size("current_blocks") > 0).drop("current_blocks")


def step_areas(route: DataFrame, cfg: FabConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fab area of every distinct tool group on the routes."""
    groups = route.select("eqp_group_id").distinct()
    return groups.withColumn("area", area_of("eqp_group_id", cfg.area_letters))


def flag_virtual(route: DataFrame) -> DataFrame:
    """Placeholder steps: group, recipe, step or description containing WAIT."""
    return dedupe_route(route).select(
        *ROUTE_KEY, contains_wait("eqp_group_id", "recipe_id", "step_seq", "step_desc").alias("is_virtual"))
