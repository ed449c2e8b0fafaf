"""Turn raw documents into packed training sequences.

Stages, in order: keep documents in a recognisable language, keep one document
of each group of near copies, take out personal data, mix the sources to their
target weights, pack everything into fixed-length token sequences. Each stage
is a function of (spark, docs, data folder). Its result is written as Parquet
and read again as the next stage's documents, so a failed stage can be run
again by itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.llm.disclosure import disclosing_terms, locate_personal_data, redact
from churnwatch.llm.kernel_language import fit_language_model, predict_language
from churnwatch.llm.mixture import mix_sources
from churnwatch.llm.ngram_join import add_set_keys, ngram_jaccard_groups
from churnwatch.llm.packing import encode_stream, pack_sequences, vocabulary_file
from churnwatch.llm.tables import key_filter, may_hold, store
from churnwatch.sources.tables import scan_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that no language fits.

    The languages are learned from the documents that have one. If none has, no
    language is unlike the others, and every document with a letter stays.
    """
    model = fit_language_model(docs.select("doc_id", "text", "lang"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    known = predict_language(rows, model, ["row"]).where("fits")
    return known.select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of documents that share 80 % of their five-word runs: the one with the smallest id.

    Ids may repeat or be missing, so a document is known by its id and its
    runs. A row without an id is kept only if its whole group has none.
    """
    groups = ngram_jaccard_groups(docs, keys=True).groupBy("component_key", "doc_id", "set_key").agg(F.count("*").alias("rows"))
    groups = store(groups, "near-copies")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "set_key")
    first = groups.where("set_key is not null").groupBy("component_key").agg(F.min(order).alias("first"), F.count("*").alias("members")).where("members > 1")
    dropped = store(groups.join(first.drop("members"), "component_key").where(order != F.col("first")).select("doc_id", "set_key"), "dropped-copies")
    repeated = groups.where("rows > 1").select("doc_id")
    bits = spark.sparkContext.broadcast(key_filter(dropped.select("doc_id").unionByName(repeated).where("doc_id is not null")))

    @F.pandas_udf("boolean")
    def may_go(ids: pd.Series) -> pd.Series:
        return pd.Series(ids.isna().to_numpy() | may_hold(bits.value, ids.fillna(0).to_numpy().astype(np.int64)))

    # Most documents are surely kept and needn't be shuffled; only the others are joined.
    doubtful = may_go(F.col("doc_id").cast("long"))
    rows = docs.where(doubtful).select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("id"), "text")
    keyed, dropped = add_set_keys(rows, 5, ["row", "id"]), dropped.toDF("dropped_id", "dropped_key")
    rest = keyed.join(dropped, F.col("id").eqNullSafe(F.col("dropped_id")) & (F.col("set_key") == F.col("dropped_key")), "left_anti")
    wordless = F.when(F.col("set_key").isNull(), F.col("row.text"))
    rest = rest.groupBy("id", "set_key", wordless.alias("wordless")).agg(F.min_by("row", F.coalesce("row.text", F.lit(""))).alias("row"))
    return docs.where(~doubtful).unionByName(rest.select("row.*"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and the terms that disclose it, by what kind of data it was."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    clean = redact(locate_personal_data(rows, disclosing_terms(docs), ["row", "text"]))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(row.alias("row")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: not at all, once or twice."""
    mixed = mix_sources(docs).select(F.xxhash64("doc_id", "text_hash").alias("picked"), "copies")
    picked = mixed.groupBy("picked").agg(F.max("copies").alias("times")).where("times > 0")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", F.xxhash64("text")).alias("picked")).join(picked, "picked")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("time")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens: (sequence_id, tokens, doc_ids)."""
    return pack_sequences(encode_stream(docs, vocabulary_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("personal_data", remove_personal_data),
    ("mixture", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in a data folder."""
    docs = scan_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
