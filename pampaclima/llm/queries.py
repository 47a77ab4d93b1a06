"""Jobs over the corpus tables: each takes (spark, root), applies one operator
of this package to a whole table and returns one row per record."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pampaclima.llm import (
    decontamination, embeddings, licenses, minhash, mixing, quality, repeats, search, secrets, sharding, tokens,
)
from pampaclima.session import checkpoint_root

SHARDS = 40


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that repeat."""
    left = repeats.remove_repeats(_documents(spark, root))
    return left.select(
        F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the weighted mix takes of each document."""
    places, spans = mixing.mix_plan(mixing.document_sizes(_documents(spark, root)))
    taken = (
        spans.select("rank", "start", F.expr("aggregate(spans, 0L, (n, s) -> n + s.words)").alias("words"))
        .groupBy("rank", "start")
        .agg(F.sum("words").alias("taken"))
    )
    return places.join(taken, ["rank", "start"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, through a new ledger in the shared folder."""
    ledger = f"{checkpoint_root(spark)}/secret-ledger-{uuid.uuid4().hex}"
    found = secrets.scan_versions(_documents(spark, root).select("doc_id", "text"), ledger)
    kinds = [r.kind for r in secrets.RULES]
    place = F.array(*[F.lit(k) for k in kinds])
    ordered = F.array_sort(F.transform("findings", lambda f: F.struct(
        f["start"].alias("start"), F.array_position(place, f["kind"]).alias("rule"), f["kind"].alias("kind"), f["end"].alias("end"),
    )))
    spans = F.array_join(F.transform(ordered, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in kinds], spans.alias("spans")).select(
        "doc_id", *[f"n_{k}" for k in kinds], F.sha2("spans", 256).alias("base_sha256"), "spans"
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A uniform shuffle of all documents into 40 shards of equal row counts."""
    text = F.col("text")
    rows = _documents(spark, root).select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(rows, SHARDS, ["doc_id"])
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, on four-word shingles."""
    return minhash.near_duplicates(_documents(spark, root), size=4).withColumnRenamed("id", "doc_id")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of at least 0.95."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return embeddings.near_duplicate_vectors(vectors).withColumnRenamed("id", "vec_id")


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Unigram token counts of all documents.

    ``tokenizers`` is the folder of the vocabulary files, the environment
    variable TOKENIZER_DIR if not given.
    """
    folder = tokenizers or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the vocabulary files in TOKENIZER_DIR or as an argument")
    vocabulary = tokens.read_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))
    counted = tokens.count_tokens(_documents(spark, root).select("doc_id", "text"), vocabulary)
    return counted.select("doc_id", "n_tokens", F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"))


def held_out(key: str = "doc_id") -> Column:
    """Documents whose labels are kept for measuring the quality score."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of all documents, learnt from the labels not held out."""
    docs = _documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out()).selectExpr("doc_id", "quality as label")
    scored = quality.score_documents(docs, quality.fit(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item found."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return decontamination.benchmark_matches(_documents(spark, root), benchmark)


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    return search.search(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License mentions and notices of every document.

    Mentions are counted and placed; ``labels`` adds the notices.  ``score`` is
    the largest share of a license text found, 0 without any.
    """
    found = licenses.find_templates(_documents(spark, root).select("doc_id", "text"))
    mentions = F.filter("matches", lambda m: m["phrase"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    starts = F.transform(mentions, lambda m: m["start"])
    return found.select(
        "doc_id", "n_words", F.size(mentions).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(mentions).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )
