"""Equipment operators: current tool and chamber states, group members and tool fan-out.

A chamber id is its tool id followed by `-` or `_` and a suffix. Equipment and tool
groups arrive as several loads; the newest load wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wipflow.functions.timestamps import parse_timestamp
from wipflow.operators.common import latest_rows


def equipment_dims(equipment: DataFrame) -> DataFrame:
    """Newest load per line, tool and chamber rows only, with the parsed change time."""
    newest = latest_rows(equipment, ["line_id"], "loaded_at")
    return (
        newest.where(F.col("tool_kind").isin("EQP", "CHAMBER"))
        .dropDuplicates(["line_id", "eqp_id"])
        .select("line_id", "eqp_id", "tool_kind", "eqp_status", "batch_kind",
                parse_timestamp(F.col("eqp_status_change_time")).alias("changed_at"), "loaded_at")
    )


def latest_members(groups: DataFrame) -> DataFrame:
    """Members of each group's newest load (per group, so removed tools disappear), no OFF ids."""
    newest = latest_rows(groups, ["line_id", "eqp_group_name"], "loaded_at")
    return (
        newest.where(~F.upper("eqp_id").contains("OFF"))
        .dropDuplicates(["line_id", "eqp_group_name", "eqp_id"])
        .select("line_id", "eqp_group_name", "eqp_id", "loaded_at")
    )


def parent_tool(eqp_id):
    """Tool id of a chamber: the part before the first `-`, else before the first `_`."""
    c = F.col(eqp_id) if isinstance(eqp_id, str) else eqp_id
    return (F.when(c.contains("-"), F.substring_index(c, "-", 1))
            .when(c.contains("_"), F.substring_index(c, "_", 1))
            .otherwise(c))


def chamber_status(dims: DataFrame) -> DataFrame:
    """One row per path: every chamber with its parent tool's state, and chamberless tools."""
    tools = dims.where(F.col("tool_kind") == "EQP").select(
        F.col("line_id").alias("__t_line"), F.col("eqp_id").alias("__t_id"),
        F.col("eqp_status").alias("tool_status"), F.col("batch_kind").alias("__t_batch"),
    )
    chambers = dims.where(F.col("tool_kind") == "CHAMBER").select(
        "line_id", F.col("eqp_id").alias("path"), parent_tool("eqp_id").alias("tool_id"),
        F.col("eqp_status").alias("chamber_status"),
    )
    parents = chambers.select(F.col("line_id").alias("__p_line"), F.col("tool_id").alias("__p_id")).distinct()
    lone_tools = (
        dims.where(F.col("tool_kind") == "EQP")
        .join(parents, (F.col("line_id") == F.col("__p_line")) & (F.col("eqp_id") == F.col("__p_id")), "left_anti")
        .select("line_id", F.col("eqp_id").alias("path"), F.col("eqp_id").alias("tool_id"),
                F.lit(None).cast("string").alias("chamber_status"))
    )
    paths = chambers.unionByName(lone_tools)
    return (
        paths.join(tools, (F.col("line_id") == F.col("__t_line")) & (F.col("tool_id") == F.col("__t_id")), "left")
        .select("line_id", "path", "tool_id", "tool_status", "chamber_status",
                F.col("__t_batch").alias("batch_kind"))
    )


def _expand_merge(acc, tok):
    digits = tok.rlike("^[0-9]+$")
    prefix, last = acc["prefix"], acc["last"]
    ids = (
        F.when(~digits, F.array(tok))
        .when(prefix.isNull(), F.array(tok))
        .when(F.length(tok) < F.length(last),
              F.array(F.concat(prefix, tok),
                      F.concat(prefix, F.left(last, F.length(last) - F.length(tok)), tok)))
        .otherwise(F.array(F.concat(prefix, tok)))
    )
    return F.struct(
        F.when(digits, prefix).otherwise(F.regexp_replace(tok, "[0-9]", "")).alias("prefix"),
        F.when(digits, last).otherwise(F.regexp_replace(tok, "[^0-9]", "")).alias("last"),
        F.concat(acc["out"], ids).alias("out"),
    )


def group_name_members(name) -> "F.Column":
    """Member ids an abbreviated group name encodes, as an array.

    Tokens split on `_` are read left to right. A token with a non-digit is an id;
    its letters become the prefix and its digits the last number. A digits-only token
    yields prefix + token and, when shorter than the last number, also the last
    number with its tail replaced by the token.
    """
    c = F.col(name) if isinstance(name, str) else name
    tokens = F.filter(F.split(c, "_"), lambda t: t != "")
    init = F.struct(
        F.lit(None).cast("string").alias("prefix"), F.lit(None).cast("string").alias("last"),
        F.array().cast("array<string>").alias("out"),
    )
    return F.aggregate(tokens, init, _expand_merge, lambda acc: F.array_distinct(acc["out"]))


def expand_group_names(groups: DataFrame) -> DataFrame:
    """One row per (group name containing `_`, derived member id)."""
    names = groups.select("eqp_group_name").where(F.col("eqp_group_name").contains("_")).distinct()
    return names.select("eqp_group_name", F.explode(group_name_members("eqp_group_name")).alias("member_id")).distinct()


def stray_members(members: DataFrame) -> DataFrame:
    """Current members the group's abbreviated name does not account for, ignoring case."""
    named = members.where(F.col("eqp_group_name").contains("_"))
    derived = named.withColumn(
        "__derived", F.transform(group_name_members("eqp_group_name"), lambda x: F.upper(x)))
    return derived.where(~F.array_contains("__derived", F.upper("eqp_id"))).select(
        "line_id", "eqp_group_name", "eqp_id").distinct()


def expand_tools(steps: DataFrame, members: DataFrame, dims: DataFrame) -> DataFrame:
    """Fan each step out to its group's current members and their tool state.

    Steps without a group or members keep one row with NULL ``eqp_id``. Both sides are
    reference tables of fixed size per site, so Spark broadcasts them by its own size
    threshold; beyond it the join falls back to a shuffle.
    """
    m = members.select(F.col("line_id").alias("__m_line"), F.col("eqp_group_name").alias("__m_group"),
                       F.col("eqp_id"))
    e = dims.where(F.col("tool_kind") == "EQP").select(
        F.col("line_id").alias("__e_line"), F.col("eqp_id").alias("__e_id"), "eqp_status", "batch_kind")
    fanned = steps.join(
        m, (F.col("line_id") == F.col("__m_line")) & (F.col("eqp_group_id") == F.col("__m_group")), "left")
    return fanned.join(
        e, (F.col("line_id") == F.col("__e_line")) & (F.col("eqp_id") == F.col("__e_id")), "left"
    ).drop("__m_line", "__m_group", "__e_line", "__e_id")


def mixed_groups(route: DataFrame, members: DataFrame, dims: DataFrame) -> DataFrame:
    """Groups in use whose current members mix batch, single and unmatched tools."""
    used = route.select("line_id", F.col("eqp_group_id").alias("eqp_group_name")).distinct()
    e = dims.where(F.col("tool_kind") == "EQP").select(
        F.col("line_id").alias("__e_line"), F.col("eqp_id").alias("__e_id"), "batch_kind")
    cls = (F.when(F.col("batch_kind").startswith("BATCH"), F.lit("batch"))
           .when(F.col("batch_kind").isNotNull(), F.lit("single"))
           .otherwise(F.lit("unmatched")))
    m = (
        members.join(used, ["line_id", "eqp_group_name"], "left_semi")
        .join(e, (F.col("line_id") == F.col("__e_line")) & (F.col("eqp_id") == F.col("__e_id")), "left")
        .withColumn("cls", cls)
    )
    out = m.groupBy("line_id", "eqp_group_name").agg(
        F.array_sort(F.collect_set("cls")).alias("classes"),
        F.count(F.lit(1)).cast("long").alias("member_cnt"),
    )
    return out.where(F.size("classes") > 1)
