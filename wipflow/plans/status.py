"""Can each lot move now, and if not, why: paths, step status and lot status.

The plan expands each kind of in-scope step to its candidate tools, matches restriction
rules to them (one row per tool or chamber path), flags each path that cannot take
the lot, and rolls paths up to steps and steps up to lots with two ladders. Lots of one
product pass the same steps, so there are far fewer kinds than steps; tools, rules and
paths are worked out per kind, and the steps of lots join them last.

Step status, first match wins:

1. current step and the lot is held: HOLD;
2. current step with a hold, exception or FTP record: BLOCKED (the lot is excluded);
3. the lot waits, the step has paths and every path has an issue: BLOCKED;
4. current step, the lot waits, the step is virtual: BLOCKED;
5. a later step of a held or running lot: WAIT;
6. otherwise the lot's status.

Lot status: an excluded lot is HOLD when its current step is, else BLOCKED; a waiting
lot whose current block has a BLOCKED step is BLOCKED; otherwise the current step's.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wipflow.config import DEFAULT_CONFIG, STATUS_RANK, FabConfig
from wipflow.functions.timestamps import age_days
from wipflow.functions.values import contains_wait
from wipflow.operators.equipment import chamber_status, equipment_dims, expand_tools, latest_members
from wipflow.operators.issues import issues_by_step, latest_issues, open_issues
from wipflow.operators.lots import active_lots, add_ages, normalize_timestamps
from wipflow.operators.common import join_null_safe
from wipflow.operators.restrictions import (
    MATCH_KEY, prune_restrictions, resolve_restrictions, restriction_paths, restriction_state, wildcard_join,
)
from wipflow.operators.route import current_block, remaining_steps
from wipflow.session import materialize


@dataclass
class StatusInputs:
    """The six extracts the status build reads."""

    lots: DataFrame
    route: DataFrame
    rules: DataFrame
    equipment: DataFrame
    groups: DataFrame
    issues: DataFrame

    @classmethod
    def from_tables(cls, t) -> "StatusInputs":
        return cls(t.lots, t.route_steps, t.tip_rules, t.equipment, t.tool_groups, t.lot_issues)


def wip_lots(lots: DataFrame, cfg: FabConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active lots with parsed times and ages."""
    return add_ages(normalize_timestamps(active_lots(lots, cfg)), cfg)


def scope_steps(route: DataFrame, lots: DataFrame, scope: str) -> DataFrame:
    """``block``: current step and its block; ``route``: the whole remaining route."""
    if scope == "block":
        return current_block(route, lots)
    if scope == "route":
        return remaining_steps(route, lots)
    raise ValueError("scope must be 'block' or 'route'")


# What decides which tools and restrictions a step meets.
STEP_KIND = ("line_id", "lot_type", "proc_id", "step_seq", "recipe_id", "eqp_group_id")


def candidate_frame(inp: StatusInputs, cfg: FabConfig = DEFAULT_CONFIG, scope: str = "block"):
    """Shared first stage: WIP lots, equipment states, scoped steps, and the tools of their kinds.

    Each feeds several later branches (scope, issues, rule pruning, rule paths, matching,
    path rows), so each is written once and read back: every branch then starts from a
    scan instead of repeating the whole lineage, and the plan stays small.
    """
    lots = materialize(wip_lots(inp.lots, cfg), "wip-lots")
    dims = materialize(equipment_dims(inp.equipment), "equipment")
    scoped = scope_steps(inp.route, lots, scope).withColumnsRenamed(
        {"proc_id": "step_proc_id", "lot_proc_id": "proc_id", "lot_lot_type": "lot_type"})
    steps = materialize(step_attributes(scoped), "steps")
    kinds = _each_kind(steps.select("line_id", "kinds").distinct()).select(*STEP_KIND).distinct()
    tools = materialize(expand_tools(kinds, latest_members(inp.groups), dims), "tools")
    return lots, dims, steps, tools


def _each_kind(steps: DataFrame) -> DataFrame:
    """One row per step and kind, with the ``STEP_KIND`` columns in place of the step's own."""
    own = [c for c in steps.columns if c not in STEP_KIND]
    return steps.select("line_id", *own, F.explode("kinds").alias("__kind")).select("line_id", *own, "__kind.*")


def rule_paths(rules: DataFrame, keys: DataFrame, dims: DataFrame, cfg: FabConfig = DEFAULT_CONFIG) -> DataFrame:
    """Restriction paths, pruned to rules that can meet some match key first.

    Pruning drops whole resolution groups and whole tool/chamber pairs (they share
    the pruned fields), so it changes no match.
    """
    states = prune_restrictions(restriction_state(rules, cfg), keys)
    return restriction_paths(resolve_restrictions(states), dims)


def _path_flags(rows: DataFrame, dims: DataFrame, cfg: FabConfig) -> DataFrame:
    """Path name, its tool or chamber state, and the down and restriction flags of each row."""
    rows = rows.withColumn("path", F.coalesce("rule_path", "eqp_id"))
    cs = chamber_status(dims).select(
        F.col("line_id").alias("__c_line"), F.col("path").alias("__c_path"), F.col("tool_id").alias("path_tool"),
        F.col("tool_status").alias("__c_tool"), F.col("chamber_status").alias("__c_cham"))
    rows = rows.join(cs, (F.col("line_id") == F.col("__c_line")) & (F.col("path") == F.col("__c_path")), "left")
    tool_state = F.coalesce(F.col("__c_tool"), F.col("eqp_status"))
    down = list(cfg.down_states)
    eqp_state = (F.when(tool_state.isin(*down), tool_state)
                 .when(F.col("__c_cham").isin(*down), F.col("__c_cham"))
                 .otherwise(F.coalesce(tool_state, F.col("__c_cham"))))
    rows = rows.withColumns({
        "eqp_state": eqp_state,
        "is_down": F.coalesce(eqp_state.isin(*down), F.lit(False)),
        "down_name": F.when(tool_state.isin(*down), F.coalesce("path_tool", "eqp_id")).otherwise(F.col("path")),
        "is_prevent": F.coalesce(F.col("rule_state") == "PREVENT", F.lit(False)),
        "tip_age": age_days(F.col("path_time"), cfg.now),
    }).withColumn("has_issue", F.col("path").isNotNull() & (F.col("is_prevent") | F.col("is_down")))
    changed = dims.select(F.col("line_id").alias("__u_line"), F.col("eqp_id").alias("__u_id"), "changed_at")
    rows = rows.join(changed, (F.col("line_id") == F.col("__u_line")) & (F.col("down_name") == F.col("__u_id")), "left")
    return rows.withColumn("down_age", age_days(F.col("changed_at"), cfg.now)).drop(
        "__c_line", "__c_path", "__c_tool", "__c_cham", "__u_line", "__u_id", "changed_at")


def key_paths(keys: DataFrame, paths: DataFrame, dims: DataFrame, cfg: FabConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per match key and path, with the path's restriction and equipment flags.

    Lots that stand before the same step and tool share all of this, so it is worked out
    once per distinct key. A key with rule matches gives one row per distinct (path, state,
    time), exact matches preferred, then the smallest rule tool; one without keeps its tool
    as the path. ``has_issue`` covers restriction and equipment; a step's own exception or
    FTP record is applied per step.
    """
    # Written with a number each, so that the many matches are grouped without the texts of their keys.
    keys = materialize(keys.withColumn("key_no", F.monotonically_increasing_id()), "numbered-keys")
    best = F.min(F.struct((F.col("match_kind") != "exact").alias("wild"), F.col("r_eqpid").isNull().alias("nul"),
                          F.col("r_eqpid").alias("eqpid")))
    # The tool is named when its own rule prevents, else the chamber path.
    name = F.when(F.col("r_tool_prevents"), F.coalesce("eqp_id", "r_eqpid")).otherwise(F.coalesce("r_path", "eqp_id"))
    matched = wildcard_join(keys.select("key_no", *MATCH_KEY), paths).groupBy(
        "key_no", F.col("r_path").alias("rule_path"), F.col("r_state").alias("rule_state"),
        F.col("r_path_time").alias("path_time")).agg(best.alias("__b"), F.collect_set(F.struct(name.alias("name"))).alias("tip_names"))
    rows = keys.join(matched.select(
        "key_no", "rule_path", "rule_state", "path_time", "tip_names",
        F.when(F.col("__b.wild"), "wildcard").otherwise("exact").alias("match_kind"), F.col("__b.eqpid").alias("rule_eqpid")),
        "key_no", "left").drop("key_no")
    return _path_flags(rows, dims, cfg)


# Step-level columns carried from path rows to the step frame.
STEP_COLUMNS = (
    "line_id", "lot_id", "order_seq", "step_seq", "step_desc", "layer_id", "eqp_group_id", "recipe_id",
    "step_proc_id", "eqp_type", "block_no", "is_current", "lot_order_seq", "lot_object_id", "lot_type",
    "proc_id", "lot_status", "lot_qty", "hold", "hold_reason", "exception", "exception_reason", "ftp",
    "ftp_reason", "is_virtual",
)


def _sorted_set(c: F.Column) -> F.Column:
    return F.array_sort(F.collect_set(c))


STEP_KEY = ["line_id", "lot_id", "order_seq"]

# Lists that path rows are rolled up to.
PATH_LISTS = ("paths", "issue_paths", "eqpline", "batch_kind", "tip", "down")


def path_lists(rows: DataFrame, key) -> DataFrame:
    """The ``PATH_LISTS`` of each key: sets, so repeated rows don't count."""
    return rows.groupBy(*key).agg(
        F.collect_set("path").alias("paths"),
        F.collect_set(F.when(F.col("has_issue"), F.col("path"))).alias("issue_paths"),
        F.collect_set("eqp_id").alias("eqpline"), F.collect_set("batch_kind").alias("batch_kind"),
        F.array_distinct(F.flatten(F.collect_list(F.when(F.col("is_prevent"), F.transform("tip_names", lambda n: F.struct(
            n["name"].alias("name"), F.col("tip_age").alias("age"))))))).alias("tip"),
        F.collect_set(F.when(F.col("is_down"), F.struct(
            F.col("down_name").alias("name"), F.col("eqp_state").alias("state"), F.col("down_age").alias("age")))).alias("down"))


def step_attributes(rows: DataFrame) -> DataFrame:
    """One row of step-level columns per step key.

    The columns depend on the step key; they travel as one struct and the smallest
    wins, so copies of a lot row resolve the same way every run. ``kinds`` lists the
    step's kinds: one, or several if copies of the lot differ in type or process.
    """
    carried = [c for c in STEP_COLUMNS if c in rows.columns and c not in STEP_KEY]
    return rows.groupBy(*STEP_KEY).agg(
        F.min(F.struct(*carried)).alias("__step"), _sorted_set(F.struct(*STEP_KIND[1:])).alias("kinds")).select(
        *STEP_KEY, *[F.col(f"__step.{c}").alias(c) for c in carried], "kinds")


# The lists of a step as users see them.
STEP_LISTS = ("eqpline", "eqpgroup_cham", "batch_kind", "tip", "down")


def merged_lists(lists: DataFrame, key, cfg: FabConfig = DEFAULT_CONFIG) -> DataFrame:
    """``STEP_LISTS`` of each key, sorted, and its numbers of paths and of paths with an issue."""
    merged = lists.groupBy(*key).agg(*[
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in PATH_LISTS])
    order = F.create_map(*[x for i, s in enumerate(cfg.down_states) for x in (F.lit(s), F.lit(i))])
    down_sorted = F.array_sort(
        "down",
        lambda a, b: F.when(order[a["state"]] < order[b["state"]], -1)
        .when(order[a["state"]] > order[b["state"]], 1)
        .when(a["name"] < b["name"], -1).when(a["name"] > b["name"], 1).otherwise(0),
    )
    return merged.select(*key, F.size("paths").cast("long").alias("path_cnt"), F.size("issue_paths").cast("long").alias("issue_path_cnt"),
                         "eqpline", F.col("paths").alias("eqpgroup_cham"), "batch_kind", "tip", down_sorted.alias("down"))


def step_frame(lists: DataFrame, attrs: DataFrame, cfg: FabConfig = DEFAULT_CONFIG, key=STEP_KEY) -> DataFrame:
    """Steps with their sorted lists, path counts and step status.

    ``attrs`` has the steps' own columns, ``lists`` one row or more of ``PATH_LISTS`` (one for
    each tool) per ``key``, which steps may share.
    """
    s = attrs.join(merged_lists(lists, key, cfg), list(key))
    # A step's own exception or FTP record puts every one of its paths in issue.
    s = s.withColumn("issue_path_cnt", F.when(F.col("exception").isNotNull() | F.col("ftp").isNotNull(), F.col("path_cnt"))
                     .otherwise(F.col("issue_path_cnt")))
    st = F.col("lot_status")
    has_record = F.col("hold").isNotNull() | F.col("exception").isNotNull() | F.col("ftp").isNotNull()
    cur = F.col("is_current")
    step_status = (
        F.when(cur & (st == "HOLD"), F.lit("HOLD"))
        .when(cur & has_record, F.lit("BLOCKED"))
        .when((st == "WAIT") & (F.col("path_cnt") > 0) & (F.col("path_cnt") == F.col("issue_path_cnt")),
              F.lit("BLOCKED"))
        .when(cur & (st == "WAIT") & F.col("is_virtual"), F.lit("BLOCKED"))
        .when(~cur & st.isin("HOLD", "RUN"), F.lit("WAIT"))
        .otherwise(st)
    )
    excluded = cur & ((st == "HOLD") | has_record)
    return s.withColumns({"step_status": step_status, "excluded": excluded})


def lot_status(steps: DataFrame) -> DataFrame:
    """Lot status per the lot ladder, spreading a block's blockage to the waiting lot.

    Of several current rows the worst status counts.
    """
    w = Window.partitionBy("line_id", "lot_id")
    rank = F.create_map(*[F.lit(x) for pair in STATUS_RANK for x in pair])[F.col("step_status")]
    worst = F.max(F.when(F.col("is_current"), F.struct(rank.alias("rank"), F.col("step_status").alias("status")))).over(w)
    s = steps.withColumns({
        "__cur_status": worst["status"],
        "__excluded": F.max(F.when(F.col("is_current"), F.col("excluded"))).over(w),
        "__cur_block": F.max(F.when(F.col("is_current"), F.col("block_no"))).over(w),
    })
    in_block_blocked = (
        (F.col("block_no") == F.col("__cur_block")) & (F.col("order_seq") >= F.col("lot_order_seq"))
        & (F.col("step_status") == "BLOCKED")
    )
    s = s.withColumn("__block_blocked", F.max(F.coalesce(in_block_blocked, F.lit(False))).over(w))
    status = (
        F.when(F.col("__excluded") & (F.col("__cur_status") == "HOLD"), F.lit("HOLD"))
        .when(F.col("__excluded"), F.lit("BLOCKED"))
        .when((F.col("__cur_status") == "WAIT") & F.col("__cur_block").isNotNull() & F.col("__block_blocked"),
              F.lit("BLOCKED"))
        .otherwise(F.col("__cur_status"))
    )
    return s.withColumn("wip_status", status).drop("__cur_status", "__excluded", "__cur_block", "__block_blocked")


def current_scope(steps: DataFrame) -> DataFrame:
    """Rows of a full-route step frame that lie in the current scope.

    The current step, plus later steps of the block the current step is in. Building
    only this scope first (``scope="block"``) gives the same rows and statuses.
    """
    w = Window.partitionBy("line_id", "lot_id")
    cur_block = F.max(F.when(F.col("is_current"), F.col("block_no"))).over(w)
    s = steps.withColumn("__cur_block", cur_block)
    keep = F.col("is_current") | ((F.col("order_seq") > F.col("lot_order_seq"))
                                  & (F.col("block_no") == F.col("__cur_block")))
    return s.where(F.coalesce(keep, F.lit(False))).drop("__cur_block")


# Steps with the same kinds share their tools, paths and lists.
SHARED = ("line_id", "kinds")


@dataclass
class StatusFrames:
    """What the status build works out before steps are rolled up.

    ``tools`` has the candidate tools of each kind of step, ``lists`` the ``PATH_LISTS`` of
    the tools of steps that share their kinds.
    """

    lots: DataFrame
    steps: DataFrame
    tools: DataFrame
    key_paths: DataFrame
    lists: DataFrame

    def path_rows(self, steps: DataFrame) -> DataFrame:
        """One row per path of each of ``steps``. They meet all paths of their kind here, so no later step should shuffle."""
        paths = join_null_safe(self.tools.select(*STEP_KIND, "eqp_id"), self.key_paths, MATCH_KEY)
        own = [c for c in steps.columns if c == "line_id" or c not in paths.columns]
        return join_null_safe(_each_kind(steps.select(*own)), paths, STEP_KIND)

    def statuses(self, cfg: FabConfig = DEFAULT_CONFIG) -> DataFrame:
        """Steps with path counts and with step and lot statuses."""
        return lot_status(step_frame(self.lists, self.steps, cfg, SHARED).drop(*STEP_LISTS))

    def summary(self, cfg: FabConfig = DEFAULT_CONFIG, labels: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """The statuses with the ``STEP_LISTS``, which join last, as they are long.

        ``labels`` adds columns that follow from the lists; it sees the lists of like steps once.
        """
        lists = merged_lists(self.lists, SHARED, cfg).drop("path_cnt", "issue_path_cnt")
        return self.statuses(cfg).join(labels(lists) if labels else lists, list(SHARED))


def status_frames(inp: StatusInputs, cfg: FabConfig = DEFAULT_CONFIG, scope: str = "block") -> StatusFrames:
    """Steps with issues, the tools of their kinds, and the paths of the match keys.

    Paths and lists are written once: they are small, and statuses, lists and details read them.
    """
    lots, dims, steps, tools = candidate_frame(inp, cfg, scope)
    keys = materialize(tools.select(*MATCH_KEY, "eqp_status", "batch_kind").distinct(), "match-keys")
    paths = materialize(key_paths(keys, rule_paths(inp.rules, keys, dims, cfg), dims, cfg), "key-paths")
    issues = issues_by_step(latest_issues(open_issues(inp.issues, lots), cfg))
    per_tool = join_null_safe(tools.select(*STEP_KIND, "eqp_id"), path_lists(paths, MATCH_KEY), MATCH_KEY)
    lists = join_null_safe(_each_kind(steps.select(*SHARED).distinct()), per_tool, STEP_KIND).select(*SHARED, *PATH_LISTS)
    return StatusFrames(lots, with_issues(steps, issues), tools, paths, materialize(lists, "path-lists"))


def with_issues(steps: DataFrame, issues: DataFrame) -> DataFrame:
    """Steps with their issue records, and whether they are virtual."""
    j = steps.join(issues, (F.col("line_id") == F.col("__i_line")) & (F.col("lot_id") == F.col("__i_lot"))
                   & (F.col("step_seq") == F.col("__i_step")), "left").drop("__i_line", "__i_lot", "__i_step")
    return j.withColumn("is_virtual", contains_wait("eqp_group_id", "recipe_id", "step_seq", "step_desc"))


def route_summary(inp: StatusInputs, cfg: FabConfig = DEFAULT_CONFIG, scope: str = "route",
                  labels: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One row per lot and remaining step with lists, labels, issue ages and statuses."""
    return status_frames(inp, cfg, scope).summary(cfg, labels)


def path_detail(inp: StatusInputs, cfg: FabConfig = DEFAULT_CONFIG, scope: str = "route") -> DataFrame:
    """One row per lot, step and path with flags, and the step's columns and statuses."""
    frames = status_frames(inp, cfg, scope)
    recorded = F.col("exception").isNotNull() | F.col("ftp").isNotNull()
    return frames.path_rows(frames.statuses(cfg)).withColumn(
        "has_issue", F.col("has_issue") | (F.col("path").isNotNull() & recorded))
