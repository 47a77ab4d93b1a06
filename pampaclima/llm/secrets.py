"""Incremental scan for secrets in versioned texts.

Every version is addressed by the SHA-256 digest of its content.  A ledger
table holds, for each content and rule version, the spans found; a scan reads
only contents with rule versions the ledger lacks, appends its findings, and
joins the ledger back to all paths that hold the content.  Copies are scanned
once, and a rerun or a new rule costs only what is new.  Only built-in
functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a regular expression whose group ``group`` must have
    at least ``least`` characters.  Raise ``version`` when it changes."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

LEDGER_SCHEMA = (
    "blob string, rules array<string>, "
    "findings array<struct<start: bigint, kind: string, version: int, end: bigint>>"
)


def blob_id(text: Column) -> Column:
    """Content address of a text; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def find_spans(blobs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Ledger rows for ``blobs`` (blob, text, rules: names of the rules to run).

    Spans count code points from 0, the end exclusive; matches of a rule are
    leftmost and do not overlap.  A match's place is the running length of the
    gaps and matches before it.
    """
    hits = blobs.select(
        "blob", "text", "rules",
        *[
            F.when(F.array_contains("rules", r.name), F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0)))
            .otherwise(F.array().cast("array<string>")).alias(f"hits_{i}")
            for i, r in enumerate(rules)
        ],
    )

    def lengths(texts: Column) -> Column:
        return F.transform(texts, F.char_length)

    columns = []
    for i, r in enumerate(rules):
        groups = F.regexp_extract_all("text", F.lit(r.pattern), F.lit(r.group)) if r.group else F.col(f"hits_{i}")
        parts = F.arrays_zip(
            F.slice(lengths(F.split("text", r.pattern, -1)), 1, F.size(f"hits_{i}")).alias("gap"),
            lengths(F.col(f"hits_{i}")).alias("hit"),
            lengths(groups).alias("group"),
        )
        columns.append(F.when(F.size(f"hits_{i}") > 0, parts).alias(f"parts_{i}"))
    measured = hits.select("blob", "rules", *columns)
    kinds = F.array(*[
        F.struct(F.lit(i).alias("rule"), F.col(f"parts_{i}").alias("parts")) for i in range(len(rules))
    ])
    # A rule without matches keeps one row, so every blob reaches the ledger.
    rows = (
        measured.select("blob", "rules", F.explode(kinds).alias("r"))
        .select("blob", "rules", "r.rule", F.posexplode_outer("r.parts").alias("at", "part"))
        .select("blob", "rules", "rule", "at", "part.*")
    )
    up_to = Window.partitionBy("blob", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    table = {
        name: F.element_at(F.array(*[F.lit(getattr(r, name)) for r in rules]), F.col("rule") + 1)
        for name in ("kind", "version", "least")
    }
    finding = F.struct(
        (F.col("end") - F.col("hit")).alias("start"), table["kind"].alias("kind"), table["version"].alias("version"), "end"
    )
    return (
        rows.withColumn("end", F.sum(F.col("gap") + F.col("hit")).over(up_to).cast("long"))
        .groupBy("blob")
        .agg(
            F.first("rules").alias("rules"),
            F.sort_array(F.collect_list(F.when(F.col("group") >= table["least"], finding))).alias("findings"),
        )
    )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; an empty one where nothing is stored yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).select(F.from_json(F.lit("{}"), LEDGER_SCHEMA).alias("row")).select("row.*")


def scan_versions(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``versions`` (any columns, with ``text``) plus ``findings``.

    ``ledger`` is the folder of the ledger table, kept from scan to scan.
    Contents that two scans stored at the same time count once.
    Findings of the given rule versions come back for every row, in order of
    start; texts without any, null texts among them, have an empty array.
    Extra columns pass through; one named ``findings`` is replaced.
    """
    spark = versions.sparkSession
    names = [r.name for r in rules]
    known = read_ledger(spark, ledger)
    done = known.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
    wanted = F.array(*[F.lit(n) for n in names])
    blobs = (
        versions.select(blob_id(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
        .dropDuplicates(["blob"])
        .join(done, "blob", "left")
        .select("blob", "text", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))).alias("rules"))
        .where(F.size("rules") > 0)
    )
    find_spans(blobs, rules).write.mode("append").parquet(ledger)

    current = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    found = (
        read_ledger(spark, ledger)
        .select("blob", F.explode("findings").alias("f"))
        .where(F.array_contains(current, F.struct("f.kind", "f.version")))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set("f")).alias("findings"))
    )
    none = F.array().cast("array<struct<start: bigint, kind: string, version: int, end: bigint>>")
    return (
        versions.drop("findings")
        .withColumn("_blob", blob_id(F.col("text")))
        .join(found.withColumnRenamed("blob", "_blob"), "_blob", "left")
        .withColumn("findings", F.coalesce("findings", none))
        .drop("_blob")
    )
