"""Secrets in documents, with a random forest that sorts out false findings.

Every long string of letters, digits and a few signs that holds a digit is a finding, and so is
whatever is assigned to a credential's name or begins like a known kind of key. Most are
harmless: account numbers, file paths, odd words. A forest trained on labelled findings
judges each by its length and characters, by how much of it consists of words that the text
uses elsewhere, by whether it looks like a path, and by the words in front of it.

Reviewed findings can be given. Without them the forest learns from short texts made up here,
whose findings are known to be secrets or not because they were written as such.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipflow.session import materialize

#: Labelled findings used for training at most, chosen by hash.
MAX_LABELLED = 50_000

FINDING = re.compile(r"(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
NAME = r"(?:token|secret|passw(?:or)?d|passphrase|pwd|(?:api|access|private|secret)[_-]?key|auth|credential|bearer)"
CREDENTIAL = re.compile(rf"(?i){NAME}\W*$")

#: A value behind a credential's name: quoted, or assigned and up to the next space.
VALUE = re.compile(rf"""(?i){NAME}["']?(?:\s*(?:=>|:=|[=:])\s*|\s+(?=["']))(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]+))""")

#: Keys that their first characters give away.
KNOWN = re.compile(r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsur]_[A-Za-z0-9]{16,}|github_pat_\w{16,}|glpat-[\w-]{16,}|"
                   r"sk[-_][\w-]{16,}|xox[abeprs]-[\w-]{10,}|AIza[\w-]{30,}|hf_[A-Za-z0-9]{16,}|npm_[A-Za-z0-9]{16,}|"
                   r"eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]*)")
WORD = re.compile(r"(?<![^\W_])[a-z]{3,}(?![^\W_])")
FEATURES = ("length", "digits", "capitals", "changes", "entropy", "in_words", "path", "assigned", "quoted", "credential", "known")

HIDDEN = "<secret>"


def places(text: str) -> list[tuple[int, int]]:
    """Where the findings of a text begin and end; those that overlap are one."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted([m.span() for p in (FINDING, KNOWN) for m in p.finditer(text)] + [m.span(m.lastindex) for m in VALUE.finditer(text)]):
        if out and begin < out[-1][1]:
            begin, end = out[-1][0], max(end, out.pop()[1])
        out.append((begin, end))
    return out


def features(text: str, begin: int, end: int, words: Counter[str]) -> list[float]:
    """What the forest knows about the finding at ``text[begin:end]``, in the order of ``FEATURES``."""
    s, before = text[begin:end], text[max(0, begin - 40):begin]
    kinds = ["0" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "-" for c in s]
    n = len(s)
    own = Counter(WORD.findall(s.lower()))
    runs = [w for w in re.findall(r"[a-z]{3,}", s.lower()) if words[w] > own[w]]
    return [float(n), kinds.count("0") / n, kinds.count("A") / n, sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
            -sum(c / n * math.log2(c / n) for c in Counter(s).values()), sum(map(len, runs)) / n,
            float("/" in s or before.endswith((".", "/", "\\", "://")) or text[end:end + 1] in (".", "/", "\\")),
            float(bool(re.search(r"[=:]\s*[\"']?$", before))), float(before[-1:] in ("\"", "'")), float(bool(CREDENTIAL.search(before))),
            float(bool(KNOWN.match(s)))]


def find_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All findings: ``doc_id``, ``begin`` (in characters), ``found`` and their ``features``."""

    def run(batches):
        for b in batches:
            rows = []
            for key, text in zip(b.column(0).to_pylist(), b.column(1)):
                text, words = text.as_py() or "", None
                for begin, end in places(text):
                    if words is None:
                        words = Counter(WORD.findall(text.lower()))
                    rows.append((key, begin, text[begin:end], features(text, begin, end, words)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (b.column(0).type, pa.int32(), pa.string(), pa.list_(pa.float64())))],
                    ["doc_id", "begin", "found", "features"])

    src = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return src.mapInArrow(run, f"doc_id {src.schema[0].dataType.simpleString()}, begin int, found string, features array<double>")


HEX, ALNUM = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
CAPITALS = ALNUM[:26] + ALNUM[52:]
NAMES = ("token", "secret", "password", "passwd", "pwd", "api_key", "access-key", "private_key", "client_secret", "auth", "db_password")
OTHER_NAMES = ("account", "order", "invoice", "id", "file", "path", "checksum", "commit", "version", "see", "ref", "build")
PLAIN = ("the report of this month was sent to every user and the new order will follow after the next build of our main "
         "service because some account holders want to change their default value before the system module is started again").split()

#: Made-up texts that the forest learns from.
EXAMPLES = 4000


def examples(seed: int = 11) -> Iterator[tuple[str, int, int, float]]:
    """Made-up texts, the place of a string in each, and 1.0 if it was written as a secret."""
    rng = random.Random(seed)
    pick = lambda letters, low, high: "".join(rng.choice(letters) for _ in range(rng.randint(low, high)))
    words = lambda n, by: by.join(rng.choice(PLAIN) for _ in range(n))
    password = lambda: rng.choice((
        pick(ALNUM + "!@#$%&*.?", 7, 16), words(1, "").replace("e", "3").replace("o", "0") + pick("!@#$%&*.?", 1, 2) + pick(ALNUM[52:], 1, 4)))
    secrets = (
        lambda: pick(HEX, 20, 64), lambda: pick(ALNUM, 16, 48), lambda: pick(ALNUM + "+/", 20, 64) + "=", password, password,
        lambda: pick(ALNUM[:52], 14, 32))
    keys = (lambda: "AKIA" + pick(CAPITALS, 16, 16), lambda: "ghp_" + pick(ALNUM, 30, 36), lambda: "sk-" + pick(ALNUM, 24, 48),
            lambda: "xoxb-" + pick(ALNUM[52:], 10, 12) + "-" + pick(ALNUM, 20, 24), lambda: "AIza" + pick(ALNUM, 35, 35))
    numbers = lambda: pick("0123456789", 16, 22)
    harmless = (
        numbers, numbers, lambda: "/".join(("", words(3, "/"), words(2, "_") + pick("0123456789", 1, 3))),
        lambda: words(3, "_") + pick("0123456789", 1, 3), lambda: words(3, "-") + "-" + pick("0123456789", 2, 4),
        lambda: "-".join(pick(HEX, n, n) for n in (8, 4, 4, 4, 12)), lambda: pick(HEX, 40, 64))
    values = (lambda: words(1, ""), lambda: words(2, "_"), lambda: "string", lambda: "null", lambda: "required", lambda: "*" * rng.randint(4, 12))
    for _ in range(EXAMPLES):
        quote, sets = rng.choice(("", "", '"', "'")), rng.choice((" = ", "=", ": ", ":"))
        kind = rng.randrange(6)
        if kind < 3:
            before, value = rng.choice(NAMES) + sets + quote, rng.choice(secrets)()
        elif kind == 3:
            before, value = rng.choice(("", rng.choice(NAMES + OTHER_NAMES) + sets)) + quote, rng.choice(keys)()
        elif kind == 4:
            before, value = rng.choice(("", "", rng.choice(OTHER_NAMES) + rng.choice((sets, " ")))) + quote, rng.choice(harmless)()
        else:
            before, value = rng.choice(NAMES) + sets + quote, rng.choice(values)()
        text = f"{words(rng.randint(3, 40), ' ')} {before}"
        yield text + value + quote + " " + words(rng.randint(0, 40), " "), len(text), len(text) + len(value), float(kind < 4)


def example_findings() -> list[tuple[list[float], float]]:
    """Features and label of what the scan finds at the known places of ``examples``."""
    out = []
    for text, begin, end, label in examples():
        for a, b in places(text):
            if a < end and b > begin:
                out.append((features(text, a, b, Counter(WORD.findall(text.lower()))), label))
    return out


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per finding: ``doc_id``, ``begin``, ``found``, ``probability`` and ``is_secret``.

    ``labelled`` holds reviewed findings, ``features`` and ``label`` (1.0 for a secret); without
    it, ``examples`` serve. The forest alone decides. If all labels agree, or there are none,
    there is nothing to learn, and every finding has their mean as its probability. Null and
    empty texts have no findings; repeated rows and rows without an id give theirs each.
    """
    findings = materialize(find_strings(docs, id_col, text_col), "findings")
    if labelled is None:
        labelled = docs.sparkSession.createDataFrame(example_findings(), "features array<double>, label double")
    known = materialize(labelled.select(
        array_to_vector("features").alias("x"), F.col("label").cast("double").alias("label"), F.xxhash64("features").alias("h")
    ).orderBy("h").limit(MAX_LABELLED).drop("h"), "labelled")
    low, high, mean = known.agg(F.min("label"), F.max("label"), F.avg("label")).first()
    if low == high:
        judged = findings.withColumn("probability", F.lit(float(mean or 0)))
    else:
        forest = RandomForestClassifier(featuresCol="x", numTrees=40, maxDepth=8, seed=5).fit(known)
        judged = forest.transform(findings.withColumn("x", array_to_vector("features"))).withColumn(
            "probability", F.get(vector_to_array("probability"), F.lit(1)))
    return judged.select("doc_id", "begin", "found", "probability", (F.col("probability") >= 0.5).alias("is_secret"))


def hide_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``docs`` with a mark in place of each secret; all rows and columns stay.

    Rows are told apart by their id and text, so that those without an id, or that share one,
    lose their secrets too.
    """
    keyed = docs.withColumn("__key", F.xxhash64(F.col(id_col), F.col(text_col)))
    found = find_secrets(keyed, labelled, "__key", text_col).where("is_secret").groupBy("doc_id").agg(
        F.collect_set(F.struct("begin", F.col("found").alias("s"))).alias("__secrets")).withColumnRenamed("doc_id", "__id")

    def hide(t: Column, x: Column) -> Column:
        after = x["begin"] + F.length(x["s"]) + 1
        return F.when(t.substr(x["begin"] + 1, F.length(x["s"])) == x["s"], F.concat(
            t.substr(F.lit(1), x["begin"]), F.lit(HIDDEN), t.substr(after, F.length(t)))).otherwise(t)

    # From the last to the first, so that places stay right. A short secret may be part of harmless words elsewhere.
    placed = F.aggregate(F.reverse(F.array_sort("__secrets")), F.col(text_col).cast("string"), hide)
    # Long ones are hidden wherever they stand; longer ones first, as a secret may be part of another.
    long = F.array_distinct(F.transform(F.filter("__secrets", lambda x: F.length(x["s"]) >= 16), lambda x: x["s"]))
    ordered = F.reverse(F.array_sort(F.transform(long, lambda s: F.struct(F.length(s).alias("n"), s.alias("s")))))
    hidden = F.aggregate(ordered, placed, lambda t, s: F.replace(t, s["s"], F.lit(HIDDEN)))
    return keyed.join(found, F.col("__key") == F.col("__id"), "left").withColumn(
        text_col, F.when(F.col("__secrets").isNull(), F.col(text_col)).otherwise(hidden)).select(*docs.columns)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge all findings of all documents."""
    return find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
