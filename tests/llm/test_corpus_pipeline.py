"""The corpus pipeline from documents to sequences."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from churnwatch.sources.tables import scan_table


def test_stages_keep_columns_and_take_effect(spark, odd):
    docs = scan_table(spark, odd, "documents")
    near = corpus_pipeline.drop_near_copies(spark, docs, odd)
    again = corpus_pipeline.ngram_jaccard_groups(near)
    assert near.columns == docs.columns and 0 < near.count() < docs.count()
    assert again.where("doc_id != component_id").count() == 0
    known = corpus_pipeline.keep_known_languages(spark, docs, odd)
    assert known.columns == docs.columns and known.where("text is null").count() == 0 and known.count() > 0.97 * docs.count()
    clean = corpus_pipeline.remove_personal_data(spark, docs, odd)
    assert clean.schema == docs.schema and clean.where("text rlike '[a-z]@[a-z0-9]+[.]'").count() == 0
    mixed = corpus_pipeline.mix_to_weights(spark, docs, odd)
    assert mixed.columns == docs.columns and mixed.groupBy("doc_id", "text").count().where("count > 4").count() == 0


def test_one_of_each_group_of_near_copies_stays(spark, small):
    text = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, text("a")), (2, text("a", 59)), (2, text("b")), (3, text("c")), (3, text("c", 59)), (None, text("d")), (None, text("d", 59)), (None, text("d"))]
    rows += [(None, text("a")), (4, text("e")), (4, text("e")), (None, text("f")), (5, text("g")), (5, text("h")), (6, text("h"))]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), small).collect()
    assert sorted((r["text"][0], r["doc_id"] or 0) for r in left) == [("a", 1), ("b", 2), ("c", 3), ("d", 0), ("e", 4), ("f", 0), ("g", 5), ("h", 5)]


def test_unknown_languages_go(spark, medium):
    docs = scan_table(spark, medium, "documents").select("doc_id", "text", "lang")
    # Made-up texts: Russian, Chinese and random letters.
    strange = ["Съешь же ещё этих мягких французских булок, да выпей чаю. " * 5, "敏捷的棕色狐狸跳过懒狗。今天天气很好,我们去公园散步。" * 5, "xqzv wkjp zzxq vbnk qwpx jjkz " * 20]
    more = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(strange)], docs.schema)
    known = corpus_pipeline.keep_known_languages(spark, docs.unionByName(more), medium)
    assert known.where("doc_id < 0").count() == 0 and known.count() > 0.98 * docs.where("text is not null").count()
    # Without labels for Spanish, Spanish is unknown.
    unlabelled = docs.withColumn("lang", F.when(F.col("lang") != "es", F.col("lang"))).withColumn("spanish", F.col("doc_id").isin([r[0] for r in docs.where("lang = 'es'").select("doc_id").collect()]))
    known = corpus_pipeline.keep_known_languages(spark, unlabelled, medium)
    assert known.where("spanish").count() < 0.3 * unlabelled.where("spanish").count()


def test_long_and_unlabelled_documents_stay(spark, medium):
    docs = scan_table(spark, medium, "documents").where("text is not null").select("doc_id", "text", "lang")
    joined = docs.where("lang is not null").groupBy("lang").agg(F.concat_ws("\n", F.collect_list("text")).alias("text"))
    long = joined.select((-F.length("text")).cast("long").alias("doc_id"), "text", "lang")
    known = corpus_pipeline.keep_known_languages(spark, docs.unionByName(long), medium)
    assert known.where("doc_id < -100000").count() == joined.count() == 4
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, medium).count() == docs.where("text rlike '[a-zA-Z]'").count()


def test_run_returns_sequences(spark, small):
    sequences = corpus_pipeline.run(spark, small)
    assert sequences.where("size(tokens) != 1024").count() <= 1 and sequences.count() > 10
