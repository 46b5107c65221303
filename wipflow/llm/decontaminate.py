"""Benchmark questions in documents, word for word or with other numbers, names and units.

Questions and documents are turned into templates: a number, a unit behind a number and
a name (a capitalised word inside a sentence) become typed placeholders, all else is
lower case. Windows of five template words are joined by hash. A hit says which document
word stands for which question word; hits on one diagonal (document position less
question position) form an alignment, and an alignment counts only if every slot value
of the question always has the same counterpart. A document leaks a question if aligned
windows hold at least 0.8 of the question's words.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipflow.session import materialize

WINDOW, MIN_COVERED = 5, 0.8

#: A question with a smaller share of plain words counts only with its own numbers, names and units.
MIN_PLAIN = 0.6

#: Question windows looked up in one pass over the documents (some 20 MB); more take more passes.
MAX_KEYS = 200_000

#: Words that are units when they follow a number.
UNITS = (
    "mm cm m km in ft yd mi inches feet yards miles mg g kg t oz lb lbs grams kilograms pounds tons ml cl l liters "
    "litres gallons s sec seconds min minutes h hours days weeks months years kmh mph percent dollars euros cents"
).split()

NUMBER, NAME_SLOT, UNIT_SLOT = 1, 2, 3  # what a template holds in place of a word's hash

#: Marks in front of a name and a unit, from the private use area, so that no text has them.
NAME, UNIT, END = "\ue000", "\ue001", "\ue002"


def _words(text: Column) -> Column:
    """Lower-case words of a text, with a mark in front of names and units."""
    named = F.regexp_replace(text.cast("string"), r"([A-Z\u00c0-\u00de])(?<=[\p{Ll}0-9,;] .)(?=\p{Ll})", NAME + "$1")
    marked = F.regexp_replace(named, rf"([0-9]) ?(?=(?:{'|'.join(UNITS)})\b)", f"$1 {UNIT}")
    return F.array_remove(F.split(F.lower(marked), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _template(words: Column) -> Column:
    """The hash of each word, or the number that stands for its kind of slot."""
    return F.transform(words, lambda w: F.when((w < ":") & (w >= "0"), NUMBER).when((w >= NAME) & (w < END), F.when(
        w < UNIT, NAME_SLOT).otherwise(UNIT_SLOT)).otherwise(F.xxhash64(w)))


def _keyed(df: DataFrame) -> DataFrame:
    """Add ``keys``: a hash for each window of five, made of two words, two such pairs and the fifth word."""
    joined = lambda a, b: F.zip_with(a, b, lambda x, y: F.xxhash64(x, y))
    later = lambda a, n: F.slice(a, n + 1, F.size(a))
    df = df.withColumn("template", _template(F.col("words")))
    df = df.withColumn("two", joined("template", later("template", 1)))
    keys = joined(joined("two", later("two", 2)), later("template", 4))
    return df.withColumn("keys", F.slice(keys, 1, F.greatest(F.size("template") - (WINDOW - 1), F.lit(0)))).drop("two")


def _questions(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """A row for each window of each question, with its words and which of them are slots."""
    items = benchmark.select(F.col(item_col).alias("item_id"), _words(F.col(text_col)).alias("words")).distinct()
    items = _keyed(items).withColumn(
        "slot", F.transform("template", lambda t: t.isin(NUMBER, NAME_SLOT, UNIT_SLOT)))
    plain = F.size(F.filter("slot", lambda s: ~s)) >= MIN_PLAIN * F.size("slot")
    return items.select("item_id", "words", "slot", F.size("words").alias("n_words"), plain.alias("plain"),
                        F.posexplode("keys").alias("item_at", "key")).withColumns(
        {c: F.slice(c, F.col("item_at") + 1, WINDOW) for c in ("words", "slot")})


def _hits(docs: DataFrame, asked: DataFrame, keys: list[int]) -> DataFrame:
    """Question windows that stand in documents, with the question's and the document's words."""
    known = F.expr(f"transform(keys, (k, i) -> if(k IN ({', '.join(map(str, keys))}), i, null))")
    found = docs.select("doc_id", "words", "keys", F.explode(F.array_compact(known)).alias("at"))
    return found.select("doc_id", "at", F.get("keys", F.col("at")).alias("key"),
                        F.slice("words", F.col("at") + 1, WINDOW).alias("said")).join(F.broadcast(asked), "key")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document that holds a question: ``doc_id``, ``item_ids``, ``covered``, ``exact``.

    ``covered`` is the largest share of a question's words found, and ``exact`` says whether
    some question stands there with its own numbers, names and units. Questions of fewer
    than five words, null texts and empty tables give no row. Rows with the same document
    id count as one document, rows without an id as another.
    """
    asked = materialize(_questions(benchmark, item_col, item_text_col), "questions")
    keys = sorted(r.key for r in asked.select("key").distinct().collect())
    said = _keyed(docs.select(F.col(id_col).alias("doc_id"), _words(F.col(text_col)).alias("words"))).drop("template")
    parts = [keys[i:i + MAX_KEYS] for i in range(0, len(keys), MAX_KEYS)] or [[0]]
    hits = functools.reduce(DataFrame.unionByName, (
        _hits(said, asked.where(F.col("key").between(part[0], part[-1])), part) for part in parts))
    pairs = F.filter(F.arrays_zip("slot", F.col("words").alias("q"), F.col("said").alias("d")), lambda p: p["slot"])
    hits = hits.select("doc_id", "item_id", "n_words", "plain", "item_at", (F.col("at") - F.col("item_at")).alias("start"),
                       F.transform(pairs, lambda p: F.struct(p["q"].alias("q"), p["d"].alias("d"))).alias("slots"))
    # On one diagonal a question word has one counterpart, so both sets are as long as the question at most.
    aligned = hits.groupBy("doc_id", "item_id", "n_words", "plain", "start").agg(
        F.collect_set("item_at").alias("found"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    consistent = F.size(F.array_distinct(F.transform("slots", lambda p: p["q"]))) == F.size("slots")
    words = F.array_distinct(F.flatten(F.transform("found", lambda i: F.sequence(i, i + WINDOW - 1))))
    same = F.forall("slots", lambda p: p["q"] == p["d"])
    aligned = aligned.where(same | (consistent & F.col("plain"))).select(
        "doc_id", "item_id", "n_words", F.explode(words).alias("word"), same.alias("same"))
    covered = aligned.groupBy("doc_id", "item_id", "n_words", "word").agg(F.max("same").alias("same")).groupBy(
        "doc_id", "item_id", "n_words").agg((F.count("*") / F.col("n_words")).alias("covered"), F.min("same").alias("exact"))
    return covered.where(F.col("covered") >= MIN_COVERED).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("covered").alias("covered"),
        F.max("exact").alias("exact"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that hold a question; all columns stay, rows without an id are kept."""
    leaks = find_leaks(docs, benchmark, id_col=id_col).select(F.col("doc_id").alias(id_col))
    return docs.join(leaks, id_col, "left_anti").select(*docs.columns)


def leaked_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold questions of the benchmark."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                      spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
