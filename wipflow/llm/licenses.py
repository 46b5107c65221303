"""License notices and names in documents, found by diagonal voting.

Every text is read as a sequence of words. The hash of each pair of neighbouring words
is joined to the places where the pair stands in a set of templates. A hit votes for a
diagonal, the word at which the template would have to start. Neighbouring diagonals are
merged, as a word left out or put in shifts the rest of a notice by one. A span is verified
by the places of its template that it holds, each counted once and near the word where it
belongs: all of them for the name or short form of a license, most for a longer passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names of licenses, which must stand word for word, and their labels.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Variants of the Creative Commons licenses and how their titles spell them.
VARIANTS = {
    "by": ["attribution"],
    "by sa": ["attribution sharealike", "attribution share alike"],
    "by nd": ["attribution noderivatives", "attribution noderivs", "attribution no derivatives"],
    "by nc": ["attribution noncommercial", "attribution non commercial"],
    "by nc sa": ["attribution noncommercial sharealike", "attribution noncommercial share alike", "attribution non commercial share alike"],
    "by nc nd": ["attribution noncommercial noderivatives", "attribution noncommercial noderivs", "attribution noncommercial no derivatives"],
}

VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")

#: Short forms of licenses, which must stand word for word, and their labels. The names of some
#: Creative Commons licenses begin those of others, so these count only with what ends them.
SHORT_FORMS = {
    f"{form} {end}".strip(): f"cc {variant}".replace(" ", "-")
    for variant, titles in VARIANTS.items()
    for form, ends in [(f"licenses {variant}", VERSIONS), *(
        (f, (*VERSIONS, "license", "international") if variant in ("by", "by nc") else ("",))
        for f in (f"cc {variant}", *(f"creative commons {t}" for t in titles)))]
    for end in ends
} | {
    "cc0 1 0": "cc0", "publicdomain zero 1 0": "cc0",
    "license identifier mit": "mit", "license identifier apache 2 0": "apache", "license identifier gpl": "gpl",
    "license identifier lgpl": "lgpl", "license identifier agpl": "agpl", "license identifier bsd": "bsd",
    "license identifier mpl": "mpl", "license identifier isc": "isc",
    "gnu gpl": "gpl", "gnu gplv2": "gpl", "gnu gplv3": "gpl", "gpl v2": "gpl", "gpl v3": "gpl", "gnu lgpl": "lgpl", "gnu agpl": "agpl",
    "lesser general public license": "lgpl", "affero general public license": "agpl",
    "bsd license": "bsd", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "2 clause bsd": "bsd", "3 clause bsd": "bsd",
    "mozilla public license": "mpl", "isc license": "isc", "eclipse public license": "epl", "boost software license": "bsl",
}

#: Passages from all parts of common license texts and notices, and their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "to deal in the software without restriction including without limitation the rights to use copy modify merge publish": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "in no event shall the authors or copyright holders be liable for any claim damages or other liability": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "software distributed under the license is distributed on an as is basis without warranties or conditions of any kind": "apache",
    "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license": "apache",
    "you must cause any modified files to carry prominent notices stating that you changed the files": "apache",
    "redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "you may copy and distribute verbatim copies of the program s source code as you receive it": "gpl",
    "you may convey verbatim copies of the program s source code as you receive it": "gpl",
    "a covered work means either the unmodified program or a work based on the program": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "may be used to endorse or promote products derived from this software without specific prior written permission": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl",
    "all distribution of covered software in source code form including any modifications that you create": "mpl",
    "covered software is provided under this license on an as is basis without warranty of any kind": "mpl",
    "a program that contains no derivative of any portion of the library but is designed to work with the library": "lgpl",
    "any work that makes use of an interface provided by the library but which is not otherwise based on the library": "lgpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this work is licensed under a creative commons attribution": "cc",
    "by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions": "cc",
    "worldwide royalty free non sublicensable non exclusive irrevocable license to exercise the licensed rights": "cc",
    "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders": "cc0",
}

#: Share of a notice's word pairs that a span must hold, and words it may shift by.
MIN_SHARE, MAX_SHIFT = 0.7, 2

#: ASCII characters that stand between words, once the text is in lower case.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    # Lower-casing letters beyond ASCII too changes no word boundary and no ASCII word of a template.
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), BETWEEN), "")


def _pairs(words: Column) -> Column:
    """Hashes of neighbouring words, in order."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                       lambda w, i: F.xxhash64(w, F.get(words, i + 1)))


def _templates(spark: SparkSession, names: dict[str, str], short_forms: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``pair``, ``template``, ``at``, ``label``, ``pairs`` (in the template), ``exact``; one row has no template."""
    rows = [(i, text, label, i < len(names) + len(short_forms))
            for i, (text, label) in enumerate([*names.items(), *short_forms.items(), *notices.items()])]
    t = spark.createDataFrame(rows, "template int, text string, label string, exact boolean")
    t = t.withColumn("words", _words(F.col("text"))).withColumn("pairs", F.size("words") - 1)
    found = t.select("template", "label", "exact", "pairs", F.posexplode(_pairs(F.col("words"))).alias("at", "pair"))
    whole = spark.range(1).select(*(F.lit(None).cast(found.schema[c].dataType).alias(c) for c in found.columns[:-1]),
                                  F.lit(0).cast("long").alias("pair"))
    return found.unionByName(whole)


def find_licenses(docs: DataFrame, names: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  id_col: str = "doc_id", text_col: str = "text", short_forms: dict[str, str] | None = None) -> DataFrame:
    """One row per input row, by default for the license names, short forms and notices above.

    ``n_words``; ``n_base``, ``first_word``, ``last_word``: number of places where a name
    stands, and the first and last word at which one starts (null if none);
    ``base_labels`` of names and ``labels`` of all templates, sorted and joined by commas; ``score``: the largest share of a template found, among spans that count.
    Null and empty texts have no words. Repeated and null ids give a row each.
    """
    names, notices = NAMES if names is None else names, NOTICES if notices is None else notices
    short_forms = SHORT_FORMS if short_forms is None else short_forms
    templates = F.broadcast(_templates(docs.sparkSession, names, short_forms, notices))  # as many rows as the templates have words
    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        _words(F.col(text_col)).alias("words")).withColumn("n_words", F.size("words"))
    # The zero at the end of each document meets the template-less row and carries documents without hits.
    pairs = words.select("row", "id", "n_words",
                         F.posexplode(F.concat(_pairs(F.col("words")), F.array(F.lit(0).cast("long")))).alias("pos", "pair"))
    start = F.col("pos") - F.col("at")
    merged = F.when(F.col("exact"), F.array(start)).otherwise(F.sequence(start - MAX_SHIFT, start))
    spans = pairs.join(templates, "pair").select(
        "row", "id", "n_words", "template", "label", "exact", "pairs", "at",
        F.explode(F.when(F.col("template").isNull(), F.array(F.col("pos"))).otherwise(merged)).alias("start")
    ).groupBy("row", "id", "n_words", "template", "label", "exact", "pairs", "start").agg(
        (F.size(F.collect_set("at")) / F.col("pairs")).alias("share"))
    counts = F.col("template").isNotNull() & (F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(MIN_SHARE))
    name = counts & (F.col("template") < len(names))
    return spans.groupBy("row", "id", "n_words").agg(
        F.count(F.when(name, 1)).alias("n_base"),
        F.min(F.when(name, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(name, F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(name, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set(F.when(counts, F.col("label")))), ",").alias("labels"),
        F.coalesce(F.max(F.when(counts, F.col("share"))), F.lit(0.0)).alias("score"),
    ).withColumn("n_words", F.col("n_words").cast("long")).withColumnRenamed("id", id_col).drop("row")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License names and notices in all documents."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
