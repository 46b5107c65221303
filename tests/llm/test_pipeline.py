"""The whole way from raw documents to token ids, with copies, questions and secrets put in for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from wipflow.llm.bpe import decode_ids
from wipflow.llm.secrets import HIDDEN
from wipflow.session import work_dir

PASSWORD = "k3J9x!Qz7Lw2pT"  # made up for the test
COPY = 10_000_000


def test_each_stage_takes_effect(spark, small):
    folder = work_dir(spark, "t-corpus")
    docs, labels, benchmark = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "labels", "benchmark"))
    question = benchmark.where(F.size(F.split("text", " ")) >= 12).agg(F.min("text")).first()[0]
    text = F.concat(F.coalesce("text", F.lit("")), F.when(F.col("doc_id") % 5 == 0, f". {question}").when(
        F.col("doc_id") % 5 == 1, f'\npassword = "{PASSWORD}"\n').otherwise(""))
    planted = docs.withColumn("text", text)
    copies = planted.where("doc_id % 3 = 0").withColumns({"doc_id": F.col("doc_id") + COPY, "text": F.upper("text")})
    # Only A to Z are lower-cased before texts are compared, so copies are made of plain ASCII texts.
    copies = copies.where(F.col("text").rlike(r"\A[\x00-\x7F]*\z") & (F.col("doc_id") % 5 > 1))
    planted.unionByName(copies).write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")

    tokens = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id: r.decoded for r in decode_ids(tokens).collect()}
    assert len(kept) == tokens.count() > 0
    given = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    assert kept.keys() < given.keys()
    assert not [i for i in kept if i % 5 == 0 and i < COPY]
    assert not [i for i in kept if i + COPY in kept]
    secret = [i for i in kept if i % 5 == 1 and i < COPY]
    assert secret and all(HIDDEN in kept[i] and PASSWORD not in kept[i] for i in secret)
    assert all(t == given[i] for i, t in kept.items() if HIDDEN not in t)

    clean = {r.doc_id for r in labels.where("quality = 1 AND toxic = 0 AND doc_id % 5 > 1").select("doc_id").collect()}
    alone = {i for i in clean if i + COPY not in given}
    assert len(alone & kept.keys()) > len(alone) / 2
