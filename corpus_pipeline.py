"""From raw documents to a shuffled training mix, in five stages.

Every stage takes (spark, docs, root), works on all documents the one before
it kept, and returns a DataFrame; ``root`` is the folder of the input tables.
``run`` writes each stage's result to the shared checkpoint folder and reads it
back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pampaclima.llm import decontamination, minhash, mixing, quality, sharding
from pampaclima.session import checkpoint_root

SHARDS = 40


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    while name in docs.columns:
        name += "_"
    return name


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose quality score is at least one half."""
    labels = spark.read.parquet(f"{root}/labels.parquet").selectExpr("doc_id", "quality as label")
    own = _unused(docs, "own_score")
    scored = quality.score_documents(
        docs.withColumnRenamed("score", own), quality.fit(docs.select("doc_id", "text"), labels)
    )
    return scored.where("score >= 0.5").drop("score").withColumnRenamed(own, "score").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the first in row order.

    Rows get keys of their own, written once, since ids may repeat or be null.
    """
    folder = f"{checkpoint_root(spark)}/rows-{uuid.uuid4().hex}"
    row = _unused(docs, "row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    dropped = minhash.near_duplicates(rows, row).where("not kept").select(F.col("id").alias(row))
    return rows.join(dropped, row, "left_anti").select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' words in the proportions the source weights ask for."""
    return mixing.mix_documents(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mix in random order, with the shard and slot of each row."""
    return sharding.exchange(sharding.assign_shards(docs, SHARDS, ["doc_id", "n_chars"]))


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("source mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; the last one's result."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
