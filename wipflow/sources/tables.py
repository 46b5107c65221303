"""Read the extract and rule tables of one folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipflow.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` conformed to the declared schema.

    Column names are matched after trimming and lower-casing; declared columns
    missing from the file are added as NULL, and extra file columns are dropped.
    The projection is a plain select, so Catalyst prunes unused columns at the scan.
    """
    schema = TABLES[name]
    raw = spark.read.parquet(table_path(root, name))
    by_name = {c.strip().lower(): c for c in raw.columns}
    cols = []
    for f in schema.fields:
        if f.name in by_name:
            src = F.col(f"`{by_name[f.name]}`")
            if raw.schema[by_name[f.name]].dataType != f.dataType:
                src = src.cast(f.dataType)
            cols.append(src.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


class Tables:
    """Lazy accessor: ``Tables(spark, root).lots`` reads ``lots.parquet`` once per instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self.get(name)


# Columns that name a row's line, in order of preference.
LINE_COLUMNS = ("line", "line_id", "sys_line_id")


def scan_extract(spark: SparkSession, path: str, table: str | None = None, fmt: str = "parquet",
                 line: str | None = None, optional: tuple[tuple[str, str], ...] = (),
                 options: dict | None = None) -> DataFrame:
    """Read one extract file or folder, optionally one line's rows only.

    Column names are trimmed and lower-cased. With ``table`` given, the declared
    schema's columns are cast to their types. Columns listed in ``optional`` that
    the file lacks are added as NULL of the given type. With ``line`` given, the
    line column is the first of ``line``, ``line_id``, ``sys_line_id`` present and
    rows must equal ``line`` exactly; a file without any of them is an error.
    """
    reader = spark.read.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load(path)
    df = raw.toDF(*[c.strip().lower() for c in raw.columns])
    if table is not None:
        schema = TABLES[table]
        df = df.select(*[
            F.col(f"`{c}`").cast(schema[c].dataType).alias(c) if c in schema.names else F.col(f"`{c}`")
            for c in df.columns
        ])
    for name, dtype in optional:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    if line is not None:
        line_col = next((c for c in LINE_COLUMNS if c in df.columns), None)
        if line_col is None:
            raise ValueError(f"{path} has none of the line columns {LINE_COLUMNS}")
        df = df.where(F.col(line_col) == F.lit(line))
    return df


def union_lines(frames: dict[str, DataFrame], tag: str = "line") -> DataFrame:
    """Stack per-line frames with a line tag, keeping duplicates; missing columns read as NULL."""
    out = None
    for line, df in frames.items():
        tagged = df.withColumn(tag, F.lit(line))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
