"""Jobs over the lot extract: parsed times, newest rows, WIP scope, derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipflow.config import DEFAULT_CONFIG
from wipflow.jobs.sql_parts import age_sql, parsed_time_sql
from wipflow.operators import lots as L
from wipflow.session import materialize, write_report
from wipflow.sources.tables import read_table, scan_extract as scan_extract_table, table_path


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """The four raw text times of every lot row parsed into timestamps."""
    lots = read_table(spark, root, "lots")
    return L.normalize_timestamps(lots).select(
        "object_id", "start_at", "last_tkout_at", "step_arrive_at", "last_event_at")


NORMALIZE_TIMESTAMPS_SQL = f"""
SELECT object_id,
       {parsed_time_sql('start_date')} AS start_at,
       {parsed_time_sql('last_tkout_date')} AS last_tkout_at,
       {parsed_time_sql('step_arrive_date')} AS step_arrive_at,
       {parsed_time_sql('last_event_date')} AS last_event_at
FROM lots
"""


def add_ages(spark: SparkSession, root: str) -> DataFrame:
    """Ages in days of every lot row against the pinned extract clock."""
    lots = L.normalize_timestamps(read_table(spark, root, "lots"))
    return L.add_ages(lots, DEFAULT_CONFIG).select(
        "object_id", "start_age_days", "event_age_days", "arrival_age_days", "trackout_age_days")


ADD_AGES_SQL = f"""
SELECT object_id,
       {age_sql(parsed_time_sql('start_date'))} AS start_age_days,
       {age_sql(parsed_time_sql('last_event_date'))} AS event_age_days,
       {age_sql(parsed_time_sql('step_arrive_date'))} AS arrival_age_days,
       {age_sql(parsed_time_sql('last_tkout_date'))} AS trackout_age_days
FROM lots
"""


def latest_lot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each lot's newest rows across every line extract, ties kept."""
    return L.latest_lot_rows(read_table(spark, root, "lots")).select(
        "object_id", "line", "lot_id", "last_event_at")


LATEST_LOT_ROWS_SQL = f"""
WITH p AS (SELECT object_id, line, lot_id, {parsed_time_sql('last_event_date')} AS last_event_at FROM lots)
SELECT object_id, line, lot_id, last_event_at FROM p
WHERE last_event_at IS NOT NULL
  AND last_event_at = (SELECT max(q.last_event_at) FROM p q WHERE q.lot_id = p.lot_id)
"""


def active_lots(spark: SparkSession, root: str) -> DataFrame:
    """Work-in-process lots eligible for a status."""
    return L.active_lots(read_table(spark, root, "lots"), DEFAULT_CONFIG).select(
        "object_id", "line", "lot_id", "lot_type", "qty", "order_seq", "step_seq", "proc_id", "status")


# Active lots as DuckDB common table expressions; the last one, ``act``, holds them.
ACTIVE_LOTS_CTES = f"""
p AS (SELECT *, {parsed_time_sql('last_event_date')} AS last_event_at FROM lots),
newest AS (
  SELECT * FROM p WHERE last_event_at IS NOT NULL
    AND last_event_at = (SELECT max(q.last_event_at) FROM p q WHERE q.lot_id = p.lot_id)),
act AS (
  SELECT object_id, line, lot_id, lot_type, cur_qty AS qty, order_seq, step_seq, proc_id, dest_line_id,
         CASE WHEN lot_status = 'Hold' THEN 'HOLD' ELSE step_status END AS status
  FROM newest
  WHERE lot_status IN ('Active', 'Hold') AND line = sys_line_id AND lot_type IN ('PP', 'PG', 'EG')
    AND (bay_name IS NULL OR bay_name <> 'OFFLINE_BAY') AND order_seq IS NOT NULL)
"""

ACTIVE_LOTS_SQL = f"""WITH {ACTIVE_LOTS_CTES}
SELECT object_id, line, lot_id, lot_type, qty, order_seq, step_seq, proc_id, status FROM act
"""


def lot_columns(spark: SparkSession, root: str) -> DataFrame:
    """Status, grade label and send-fab flag of every lot row."""
    return L.lot_columns(read_table(spark, root, "lots")).select(
        "object_id", "status", F.col("grade_label").alias("grade"), "sendfab")


LOT_COLUMNS_SQL = """
SELECT object_id,
       CASE WHEN lot_status = 'Hold' THEN 'HOLD' ELSE step_status END AS status,
       CASE WHEN grade IS NOT NULL AND grade <> '-' THEN 'G' || grade END AS grade,
       CASE WHEN origin_line_id <> sys_line_id THEN 'OLD_SEND'
            WHEN origin_line_id = sys_line_id AND sys_line_id <> cur_line_id THEN 'NEW_SEND' END AS sendfab
FROM lots
"""


def relabel_lines(spark: SparkSession, root: str) -> DataFrame:
    """Reporting line of each active lot after mapping its destination."""
    lots = L.active_lots(read_table(spark, root, "lots"), DEFAULT_CONFIG)
    return L.relabel_lines(lots, DEFAULT_CONFIG.dest_lines).select("object_id", "lot_id", "line", "report_line")


def prefix_join(spark: SparkSession, root: str) -> DataFrame:
    """Product and department labels of each active lot by the longest lot-id prefix."""
    lots = L.active_lots(read_table(spark, root, "lots"), DEFAULT_CONFIG)
    rules = read_table(spark, root, "product_rules")
    return L.prefix_join(lots, rules).select("object_id", "lot_id", "prod1", "prod2", "dept")


PREFIX_JOIN_SQL = f"""WITH {ACTIVE_LOTS_CTES}
SELECT a.object_id, a.lot_id,
  (SELECT r.prod1 FROM product_rules r
    WHERE r.line_id = a.line AND r.lot_type = a.lot_type AND starts_with(a.lot_id, r.id) AND r.prod1 IS NOT NULL
    ORDER BY length(r.id) DESC, r.rule_id LIMIT 1) AS prod1,
  (SELECT r.prod2 FROM product_rules r
    WHERE r.line_id = a.line AND r.lot_type = a.lot_type AND starts_with(a.lot_id, r.id) AND r.prod2 IS NOT NULL
    ORDER BY length(r.id) DESC, r.rule_id LIMIT 1) AS prod2,
  (SELECT r.dept FROM product_rules r
    WHERE r.line_id = a.line AND r.lot_type = a.lot_type AND starts_with(a.lot_id, r.id) AND r.dept IS NOT NULL
    ORDER BY length(r.id) DESC, r.rule_id LIMIT 1) AS dept
FROM act a
"""

RELABEL_LINES_SQL = f"""WITH {ACTIVE_LOTS_CTES}
SELECT object_id, lot_id, line,
       CASE WHEN line = 'A' AND upper(trim(dest_line_id)) = 'FABX2' THEN 'AX'
            WHEN line = 'B' AND upper(trim(dest_line_id)) = 'FABY1' THEN 'BY' ELSE line END AS report_line
FROM act
"""


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Lots present more than once across line extracts, with the columns that differ."""
    return L.duplicate_keys(read_table(spark, root, "lots"))


def _duplicate_keys_sql() -> str:
    from wipflow.sources.schemas import TABLES

    cols = sorted(c for c in TABLES["lots"].names if c not in ("lot_id", "object_id"))
    # A column differs when its distinct non-NULL values, plus one for any NULL, number more than one.
    flags = ", ".join(
        f"CASE WHEN count(DISTINCT {c}) + (CASE WHEN count({c}) < count(*) THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
        for c in cols)
    return f"""
SELECT lot_id, count(*) AS row_cnt, list_sort(list_filter([{flags}], lambda x: x IS NOT NULL)) AS diff_cols
FROM lots GROUP BY lot_id HAVING count(*) > 1
"""


DUPLICATE_KEYS_SQL = _duplicate_keys_sql()


def parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank, parsed and failed counts per raw lot time column.

    Sample failed values are written as the report ``parse-failure-samples``.
    """
    counts, samples = parse_failure_report(spark, root)
    write_report(samples, "parse-failure-samples")
    return counts


def parse_failure_report(spark: SparkSession, root: str, samples: int = 20) -> tuple[DataFrame, DataFrame]:
    """Counts per raw time column, and up to ``samples`` distinct failed values of each.

    One pass counts the values of all columns, failed ones apart by value; counts and
    samples, the smallest failed values of each column, both come from what it writes.
    """
    lots = L.normalize_timestamps(read_table(spark, root, "lots"))
    items = F.array(*[
        F.struct(F.lit(raw).alias("column_name"), F.col(raw).alias("raw"), F.col(out).alias("parsed"))
        for raw, out in L.TIME_COLUMNS
    ])
    long = lots.select(F.explode(items).alias("__c")).select("__c.*")
    nonblank = F.col("raw").isNotNull() & (F.trim("raw") != "")
    seen = materialize(long.groupBy("column_name", F.when(nonblank & F.col("parsed").isNull(), F.col("raw")).alias("raw")).agg(
        F.count_if(nonblank).alias("nonblank"), F.count("parsed").alias("parsed")), "parsed-times")
    counts = seen.groupBy("column_name").agg(F.sum("nonblank").alias("nonblank"), F.sum("parsed").alias("parsed")).withColumn(
        "failed", F.col("nonblank") - F.col("parsed"))
    return counts, first_row_n(seen.where("raw IS NOT NULL").select("column_name", "raw"), ["column_name"], [F.col("raw")], samples)


def first_row_n(df: DataFrame, keys, order, n: int) -> DataFrame:
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")


PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) <> '') AS nonblank,
       count(*) FILTER (WHERE {parsed_time_sql(c)} IS NOT NULL) AS parsed,
       count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) <> '') - count(*) FILTER (WHERE {parsed_time_sql(c)} IS NOT NULL) AS failed
FROM lots""" for c in ("start_date", "last_tkout_date", "step_arrive_date", "last_event_date"))


def business_order(spark: SparkSession, root: str) -> DataFrame:
    """Business sort rank of every lot type: production types first, the rest by name."""
    from pyspark.sql import Window
    from wipflow.functions.values import rank_in
    types = read_table(spark, root, "lots").select("lot_type").where(F.col("lot_type").isNotNull()).distinct()
    order = DEFAULT_CONFIG.type_order
    fixed = rank_in("lot_type", order)
    # The other types are few (a code list), so one ordered window over them is cheap.
    others = types.where(fixed.isNull()).withColumn(
        "rank", (F.row_number().over(Window.orderBy("lot_type")) + len(order)).cast("int"))
    return types.where(fixed.isNotNull()).select("lot_type", fixed.alias("rank")).unionByName(others)


BUSINESS_ORDER_SQL = """
WITH t AS (SELECT DISTINCT lot_type FROM lots WHERE lot_type IS NOT NULL),
f AS (SELECT lot_type, CASE lot_type WHEN 'PP' THEN 1 WHEN 'PB' THEN 2 WHEN 'PG' THEN 3 WHEN 'EG' THEN 4
                                      WHEN 'EE' THEN 5 WHEN 'HH' THEN 6 END AS r FROM t)
SELECT lot_type, CAST(r AS INTEGER) AS rank FROM f WHERE r IS NOT NULL
UNION ALL
SELECT lot_type, CAST(6 + row_number() OVER (ORDER BY lot_type) AS INTEGER) FROM f WHERE r IS NULL
"""


def scan_extract(spark: SparkSession, root: str, line: str = "B") -> DataFrame:
    """One line's lot extract read with its declared schema and two optional columns added."""
    df = scan_extract_table(spark, table_path(root, "lots"), "lots", line=line,
                            optional=(("lot_dest", "string"), ("grade_seq", "string")))
    return df.select("object_id", "line", "lot_id", "lot_status", "lot_dest", "grade_seq")


SCAN_EXTRACT_SQL = """
SELECT object_id, line, lot_id, lot_status, CAST(NULL AS VARCHAR) AS lot_dest, CAST(NULL AS VARCHAR) AS grade_seq
FROM lots WHERE line = 'B'
"""


def union_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lot extracts of all lines, known to the configuration or not, with their line tag."""
    return scan_extract_table(spark, table_path(root, "lots"), "lots").select("object_id", "line", "lot_id", "lot_status", "order_seq")


UNION_LINES_SQL = """
SELECT object_id, line, lot_id, lot_status, order_seq FROM lots
"""


def enrich_lots(spark: SparkSession, root: str) -> DataFrame:
    """Active lots with the grade, newest comment, destination line and material kept in other extracts."""
    lots = L.active_lots(read_table(spark, root, "lots"), DEFAULT_CONFIG)
    extras = (read_table(spark, root, name) for name in ("lot_attrs", "lot_comments", "lot_values"))
    return L.enrich_lots(lots, *extras).select(
        "object_id", "line", "lot_id", "grade", "lot_inform", "dest_line_id", "fa_object4")


ENRICH_LOTS_SQL = f"""WITH {ACTIVE_LOTS_CTES},
gr AS (SELECT line, parent_object_id AS object_id, max(nullif(attr_value, '')) AS g FROM lot_attrs WHERE attr_name = 'GRADE' GROUP BY ALL),
co AS (SELECT line, lot_id, min(nullif(step_comment, '')) AS c
       FROM (SELECT *, rank() OVER (PARTITION BY line, lot_id ORDER BY update_date DESC) AS r FROM lot_comments
             WHERE parent_order_seq = 0 AND comment_type = 'LOT') WHERE r = 1 GROUP BY ALL)
SELECT a.object_id, a.line, a.lot_id, CASE WHEN gr.g <> '-' THEN 'G' || gr.g END AS grade, co.c AS lot_inform,
       (SELECT min(nullif(v.value, '')) FROM lot_values v WHERE v.value_name = 'DEST_LINE' AND v.lot_id = a.lot_id) AS dest_line_id,
       (SELECT min(nullif(v.value, '')) FROM lot_values v
        WHERE v.value_name = 'MATERIAL' AND v.lot_id = a.lot_id AND v.line = a.line) AS fa_object4
FROM act a LEFT JOIN gr USING (line, object_id) LEFT JOIN co ON co.line = a.line AND co.lot_id = a.lot_id
"""
