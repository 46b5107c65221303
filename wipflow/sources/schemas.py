"""Declared schemas of every extract and rule table.

Inputs are conformed to these schemas once, at the edge, so operators can rely on
column names and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I, TS, DT, B = (
    T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(),
    T.TimestampNTZType(), T.DateType(), T.BooleanType(),
)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


LOTS = _schema(
    ("object_id", L), ("line", S), ("sys_line_id", S), ("cur_line_id", S), ("origin_line_id", S),
    ("lot_id", S), ("carr_id", S), ("lot_type", S), ("lot_level", L), ("cur_qty", L), ("bay_name", S),
    ("lot_status", S), ("step_status", S), ("proc_id", S), ("order_seq", L), ("step_seq", S),
    ("start_date", S), ("last_tkout_date", S), ("step_arrive_date", S), ("last_event_date", S),
    ("grade", S), ("dest_line_id", S), ("fa_object4", S), ("lot_inform", S),
)

ROUTE_STEPS = _schema(
    ("line_id", S), ("lot_id", S), ("order_seq", L), ("proc_id", S), ("step_seq", S), ("step_desc", S),
    ("step_level", L), ("step_skip_yn", S), ("delay_step_type", S), ("delay_time_mins", D),
    ("layer_id", S), ("eqp_type", S), ("eqp_group_id", S), ("recipe_id", S), ("ext_1st_vals", S),
    ("tkin_type_detail", S),
)

TIP_RULES = _schema(
    ("line_id", S), ("process", S), ("step", S), ("ppid", S), ("eqpid", S), ("chamberid", S),
    ("type", S), ("checkcount", L), ("tkin_count", L), ("updated", TS), ("eventtime", TS),
    ("owner", S), ("lot_type", S),
)

EQUIPMENT = _schema(
    ("line_id", S), ("origin_line_id", S), ("batch_kind", S), ("eqp_id", S), ("eqp_status", S),
    ("tool_kind", S), ("eqp_status_change_time", S), ("loaded_at", TS),
)

TOOL_GROUPS = _schema(("line_id", S), ("eqp_group_name", S), ("eqp_id", S), ("loaded_at", TS))

LOT_ISSUES = _schema(
    ("line_id", S), ("item_type", S), ("status_seq", S), ("lot_id", S), ("step_seq", S),
    ("hold_user_name", S), ("issue_reason_cont", S), ("issue_date", TS), ("version_desc", S),
)

TRACK_OUTS = _schema(
    ("sys_line_id", S), ("line_id", S), ("cur_line_id", S), ("lot_id", S), ("lot_type", S),
    ("lot_transn_type", S), ("move", L), ("ppid", S), ("process_eqp_id", S), ("process_id", S),
    ("step_seq", S), ("step_desc", S), ("eqp_type", S), ("recent_tkout_date", TS), ("tkin_date", TS),
    ("process_start_date", TS), ("process_finish_date", TS), ("tkout_date", TS),
)

TIP_ITEM = T.StructType([T.StructField("name", S), T.StructField("age", D)])
DOWN_ITEM = T.StructType([T.StructField("name", S), T.StructField("state", S)])

WIP_HISTORY = _schema(
    ("snapshot_at", TS), ("biz_date", DT), ("shift", S), ("line", S), ("lot_id", S), ("lot_type", S),
    ("qty", L), ("lot_status", S), ("step_status", S), ("is_current", B), ("order_seq", L),
    ("block_no", L), ("step_seq", S), ("layer_id", S), ("recipe_id", S), ("area", S), ("proc_id", S),
    ("prod1", S), ("prod2", S), ("eqpgroup", S), ("eqpline", T.ArrayType(S)),
    ("tip", T.ArrayType(TIP_ITEM)), ("down", T.ArrayType(DOWN_ITEM)),
    ("hold", D), ("hold_reason", S), ("exception", D), ("exception_reason", S), ("ftp", D),
    ("ftp_reason", S), ("event_age_days", D), ("trackout_age_days", D), ("module1", S),
    ("cause_detail", S),
)

PRODUCT_RULES = _schema(
    ("rule_id", L), ("line_id", S), ("lot_type", S), ("id", S), ("prod1", S), ("prod2", S), ("dept", S),
)

HOLD_TYPE_RULES = _schema(
    ("id", L), ("line", S), ("type", S), ("condition1", S), ("condition2", S), ("condition3", S),
    ("type_name", S),
)

CAUSE_RULES = _schema(("id", L), ("category", S), ("keyword", S), ("label", S), ("sort_no", I))

MODULE_RULES = _schema(
    ("id", L), ("line", S), ("proc_id", S), ("start_layer", S), ("end_layer", S),
    ("start_stepseq", S), ("end_stepseq", S), ("module1", S), ("module2", S),
)

LOT_ATTRS = _schema(("line", S), ("parent_object_id", L), ("attr_name", S), ("attr_value", S))

LOT_COMMENTS = _schema(
    ("line", S), ("lot_id", S), ("parent_order_seq", L), ("comment_type", S), ("step_comment", S), ("update_date", TS),
)

LOT_VALUES = _schema(("line", S), ("lot_id", S), ("value_name", S), ("value", S))

LOAD_LOG = _schema(
    ("id", L), ("snapshot_at", TS), ("table_name", S), ("load_start", TS), ("load_end", TS), ("elapsed_sec", D),
    ("row_count", L), ("col_count", L), ("kind", S), ("query_time", S),
)

TABLES: dict[str, T.StructType] = {
    "lots": LOTS,
    "route_steps": ROUTE_STEPS,
    "tip_rules": TIP_RULES,
    "equipment": EQUIPMENT,
    "tool_groups": TOOL_GROUPS,
    "lot_issues": LOT_ISSUES,
    "track_outs": TRACK_OUTS,
    "wip_history": WIP_HISTORY,
    "product_rules": PRODUCT_RULES,
    "hold_type_rules": HOLD_TYPE_RULES,
    "cause_rules": CAUSE_RULES,
    "module_rules": MODULE_RULES,
    "lot_attrs": LOT_ATTRS,
    "lot_comments": LOT_COMMENTS,
    "lot_values": LOT_VALUES,
    "load_log": LOAD_LOG,
}

# Sort keys used when an extract is written back out.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "lots": ("object_id",),
    "route_steps": ("line_id", "lot_id", "order_seq"),
    "tip_rules": ("line_id", "process", "step", "ppid", "eqpid"),
    "equipment": ("line_id", "eqp_id", "loaded_at"),
    "tool_groups": ("line_id", "eqp_group_name", "eqp_id"),
    "lot_issues": ("line_id", "lot_id", "step_seq"),
    "track_outs": ("sys_line_id", "tkout_date", "lot_id"),
    "product_rules": ("rule_id",),
    "hold_type_rules": ("id",),
    "cause_rules": ("id",),
    "module_rules": ("id",),
    "wip_history": ("snapshot_at", "lot_id", "order_seq"),
}
