"""Secret scans over every version of every document, with a ledger of scanned blobs.

Texts are addressed by content: the ledger holds one row for each blob (a
distinct text) and version of the rules, with what was found in it.  A scan
reads only the blobs that the ledger lacks for the present rules, adds them,
and joins the findings back to every document that holds the blob.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.llm.storage import Workspace, join_by_key, text_slices
from walletscope.session import ship_package


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``group`` of each match must have ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
)
LEDGER = "blob binary, rules string, findings array<struct<kind:string,start:int,end:int>>"
_FINDINGS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def rules_version(rules: tuple[Rule, ...]) -> str:
    """Changes with any change of the rules."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: str, compiled: list[tuple[Rule, re.Pattern]]) -> list[dict]:
    """Spans in code points (end exclusive), by start, then in the order of the rules."""
    found = [
        (m.start(), i, m.end(), rule.kind)
        for i, (rule, pattern) in enumerate(compiled) for m in pattern.finditer(text)
        if m.end(rule.group) - m.start(rule.group) >= rule.least
    ]
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)]


def _scanner(rules: tuple[Rule, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        version = rules_version(rules)
        for batch in batches:
            for part in text_slices(batch, 1):
                found = pa.array([find_secrets(text or "", compiled) for text in part.column(1).to_pylist()], _FINDINGS)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([version] * part.num_rows), found], ["blob", "rules", "findings"])

    return scan


def scan_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The secrets in every row of ``docs``, scanning only what the ledger lacks.

    ``ledger`` is a folder of Parquet files that this job creates and adds to.
    Rows with one id are versions of one document; each comes back.  Returns
    ``id``, ``blob`` (SHA-256 of the UTF-8 text) and ``findings`` (kind, start,
    end; in code points, end exclusive; empty where there are none).  A null
    text counts as empty.  Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ws = Workspace(spark, "secret-scan")
    text = F.coalesce(text_column, F.lit(""))
    version_key = F.xxhash64(F.col(id_column), text)
    blob = F.unhex(F.sha2(text.cast("binary"), 256))
    versions = ws.save(docs.select(F.col(id_column).alias("id"), blob.alias("blob"), version_key.alias("version")))
    try:
        known = spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = spark.createDataFrame([], LEDGER)
    current = F.col("rules") == rules_version(rules)
    # One version stands for each unseen blob; the scan takes those, or leaves out the others, whichever list is shorter.
    unseen = versions.groupBy("blob").agg(F.min("version").alias("version")).join(known.where(current), "blob", "left_anti")
    chosen = ws.save(unseen.select("version"))
    others = ws.save(versions.select("version").join(chosen, "version", "left_anti").distinct())
    texts = docs.select(version_key.alias("version"), blob.alias("blob"), F.col(text_column).alias("text"))
    if chosen.count() < others.count():
        texts = join_by_key(texts, chosen, "version", "left_semi")
    else:
        texts = join_by_key(texts, others, "version", "left_anti")
    texts.select("blob", "text").mapInArrow(_scanner(rules), LEDGER).write.mode("append").parquet(ledger)
    found = (
        spark.read.schema(LEDGER).parquet(ledger).where(current & (F.size("findings") > 0))
        .groupBy("blob").agg(F.first("findings").alias("findings"))
    )
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return ws.finish(versions.join(ws.save(found), "blob", "left").select("id", "blob", F.coalesce("findings", none).alias("findings")))


def redacted(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """``text`` with each span replaced by ``mark``; overlapping spans become one."""

    def step(done: Column, span: Column) -> Column:
        gap = F.when(span.start >= done.at, F.concat(F.substring(text, done.at + 1, span.start - done.at), F.lit(mark))).otherwise("")
        return F.struct(F.concat(done.out, gap).alias("out"), F.greatest(done.at, span.end).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(findings, start, step, lambda done: F.concat(done.out, F.substring(text, done.at + 1, F.length(text))))


def redact_documents(docs: DataFrame, ledger: str, max_broadcast: int = 200_000) -> DataFrame:
    """``docs`` (doc_id, text, ...) with secrets masked in the texts; no document is dropped.

    Up to ``max_broadcast`` texts with findings (some 100 bytes each) are
    broadcast; beyond that the documents are shuffled to them.
    """
    found = scan_secrets(docs, ledger).where(F.size("findings") > 0)
    key, spans = "__secret_version", "__secret_findings"
    found = found.select(F.xxhash64("id", "blob").alias(key), F.col("findings").alias(spans)).dropDuplicates([key])
    blob = F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    joined = join_by_key(docs.withColumn(key, F.xxhash64("doc_id", blob)), found, key, "left", max_broadcast)
    text = F.when(F.col(spans).isNotNull(), redacted(F.col("text"), F.col(spans))).otherwise(F.col("text"))
    return joined.withColumn("text", text).drop(key, spans)
