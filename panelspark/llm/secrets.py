"""Secret scans with a ledger of text contents, so that no content is scanned twice by one rule.

Every historical version of every document is addressed by the SHA-256 of its text.
The ledger notes for each content which rule versions have scanned it and what they
found.  A scan looks up its contents, runs only the missing pairs of content and rule,
appends them to the ledger, and joins the findings back to all rows that hold the
content.  Changing a rule changes its version, so the next scan runs that rule alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text_arrays import byte_table, text_slices
from panelspark.sources.store import job_root, path_exists, written
from panelspark.sources.tables import read_table

MASK = "[SECRET]"
_HEX_DIGITS = r"[0-9a-f]+"


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    A text that holds none of the strings in ``needs`` can't match and isn't searched.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    needs: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        return f"{self.kind}-{hashlib.sha256(repr(self).encode()).hexdigest()[:8]}"


RULES = (
    SecretRule(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
        needs=(":", "="),
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20, needs=("AKIA",)),
    SecretRule("hex", _HEX_DIGITS, least=24),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?", needs=("-----BEGIN",)),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", needs=("eyJ",)),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]+", least=40, needs=("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
)
#: The kinds of which ``base_spans`` consists.
BASE_KINDS = ("assign", "access", "hex")

_SPANS = "array<struct<kind: string, start: int, end: int>>"
_HEX = byte_table([(0x30, 0x39), (0x61, 0x66)])


def _with_long_hex(column: pa.Array, length: int) -> np.ndarray:
    """Which texts hold ``length`` hexadecimal digits in a row."""
    out = np.zeros(len(column), bool)
    for at, end, data, bounds in text_slices(column):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], _HEX[data], [False]])))
        long = edges[1::2] - edges[::2] >= length
        # Digits may run on from one text into the next ones; all that they touch are searched.
        change = np.zeros(end - at + 1, np.int64)
        np.add.at(change, np.searchsorted(bounds, edges[::2][long], side="right") - 1, 1)
        np.add.at(change, np.searchsorted(bounds, edges[1::2][long] - 1, side="right"), -1)
        out[at:end] = np.cumsum(change)[:-1] > 0
    return out


def _matcher(rule: SecretRule) -> Callable[[str], Iterator[tuple[int, int]]]:
    pattern = re.compile(rule.pattern)

    def spans(text: str) -> Iterator[tuple[int, int]]:
        if not rule.needs or any(n in text for n in rule.needs):
            for m in pattern.finditer(text):
                if m.end(rule.group) - m.start(rule.group) >= rule.least:
                    yield m.span()

    return spans


def _scanned_batches(batches: Iterator[pa.RecordBatch], rules: tuple[SecretRule, ...]) -> Iterator[pa.RecordBatch]:
    matchers = {r.version: (r, _matcher(r)) for r in rules}
    for batch in batches:
        texts, missing = batch.column(1), batch.column(2).to_pylist()
        long_hex = _with_long_hex(texts, min((r.least for r in rules if r.pattern == _HEX_DIGITS), default=1))
        found = []
        for i, versions in enumerate(missing):
            text, spans = texts[i].as_py(), []
            for version in versions:
                rule, matcher = matchers[version]
                if rule.pattern != _HEX_DIGITS or long_hex[i]:
                    spans += [{"kind": rule.kind, "start": a, "end": b} for a, b in matcher(text)]
            found.append(spans)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, kind)], ["blob", "rules", "spans"])


def scan(docs: DataFrame, ledger: str, text_column: str = "text", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """All rows with ``blob`` (the content's digest) and ``secrets``: kind, start and end of each, in code points.

    Secrets are in order of start and then of the rules.  Null texts count as empty and
    hold none.  Columns of the input are kept, but for its own ``blob`` and ``secrets``.
    """
    spark = docs.sparkSession
    versions = [r.version for r in rules]
    text = F.coalesce(F.col(text_column), F.lit(""))
    blob = F.unhex(F.sha2(text, 256))
    contents = docs.select(blob.alias("blob"), text.alias("_text"))
    wanted = F.array(*[F.lit(v) for v in versions])
    if path_exists(spark, ledger):
        # One row for each content: what has scanned it, over all earlier scans.
        seen = _ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("_seen"))
        missing = contents.select("blob").distinct().join(seen, "blob", "left")
        missing = missing.select("blob", F.array_except(wanted, F.coalesce("_seen", F.array().cast("array<string>"))).alias("_missing"))
        missing = written(missing.where(F.size("_missing") > 0))
        contents = contents.join(missing, "blob")
    else:
        contents = contents.withColumn("_missing", wanted)
    once = contents.groupBy("blob").agg(F.first(F.struct("_text", "_missing")).alias("_c")).select("blob", "_c._text", "_c._missing")
    scanned = once.mapInArrow(lambda batches: _scanned_batches(batches, rules), f"blob binary, rules array<string>, spans {_SPANS}")
    scanned.write.mode("append").parquet(ledger)

    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
    rows = _ledger(spark, ledger).where(F.arrays_overlap("rules", wanted)).where(F.size("spans") > 0)
    single = rows.select("blob", F.explode("spans").alias("s")).where(F.col("s.kind").isin([r.kind for r in rules]))
    secrets = F.sort_array(F.collect_set(F.struct("s.start", F.element_at(order, F.col("s.kind")).alias("o"), "s.end", "s.kind")))
    findings = single.groupBy("blob").agg(secrets.alias("_s")).select(
        F.col("blob").alias("_blob"), F.transform("_s", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets")
    )
    kept = docs.drop("blob", "secrets").withColumn("blob", blob)
    return kept.join(findings, kept["blob"] == findings["_blob"], "left").select(
        *[kept[c] for c in kept.columns], F.coalesce("secrets", F.array().cast(_SPANS)).alias("secrets")
    )


def _ledger(spark: SparkSession, ledger: str) -> DataFrame:
    return spark.read.schema(f"blob binary, rules array<string>, spans {_SPANS}").parquet(ledger)


def masked(text: str, secrets: Column, mask: str = MASK) -> Column:
    """The text column with every secret replaced by ``mask``; overlapping secrets are replaced as one."""
    step = F.aggregate(
        secrets,
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda acc, s: F.struct(
            F.when(s["start"] >= acc["at"], F.concat(acc["out"], F.substring(F.col(text), acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask)))
            .otherwise(acc["out"])
            .alias("out"),
            F.greatest(acc["at"], s["end"]).alias("at"),
        ),
        lambda acc: F.concat(acc["out"], F.substring(F.col(text), acc["at"] + 1, F.length(F.col(text)))),
    )
    return F.when(F.size(secrets) > 0, step).otherwise(F.col(text))


def with_masked_text(docs: DataFrame, ledger: str, text_column: str = "text") -> DataFrame:
    """The same rows and columns, with every secret in the text masked; ``n_chars``, if there, is counted anew."""
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_column).alias("text"))
    found = scan(keyed, ledger).select("row", masked("text", F.col("secrets")).alias("clean"), F.size("secrets").alias("n"))
    columns = {c: F.col("row")[c] for c in docs.columns}
    columns[text_column] = F.col("clean")
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.when(F.col("n") > 0, F.length("clean").cast(kind)).otherwise(columns["n_chars"])
    return found.select(*[value.alias(name) for name, value in columns.items()])


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in all documents: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    The source folder's ledger stays for later runs, which scan only texts and rules that are new.
    """
    ledger = f"{job_root(spark, source_dir, 'secret_scan')}/ledger"
    found = scan(read_table(spark, source_dir, "documents").select("doc_id", "text"), ledger)

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(span_list(F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        span_list("secrets").alias("spans"),
    )
