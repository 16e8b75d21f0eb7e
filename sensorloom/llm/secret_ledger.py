"""Incremental secret scanning across every version of every file.

Each distinct text, or *blob*, is identified by its SHA-256. The ledger is an append-only Parquet
table that records which blobs were scanned with which rule versions, along with the findings. A run
scans only the (blob, rule) pairs missing from the ledger, so new history scans only its new blobs
and a rule change reruns only that rule. The ledger stores positions, never the secrets themselves.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from sensorloom.files import Folder
from sensorloom.llm import frames, sieve

_FINDINGS_SCHEMA = "array<struct<rule: bigint, start: int, end: int>>"
_FINDING_ARROW_TYPE = pa.struct(
    [("rule", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]
)
_ENTRIES_SCHEMA = f"digest binary, rules array<bigint>, findings {_FINDINGS_SCHEMA}"


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. The pattern must behave the same in RE2 and Python's ASCII mode.

    Matches are leftmost and non-overlapping. The secret is the capture group ``group``, and is
    ignored if it is shorter than ``min_length`` characters. With ``whole_match``, the reported span
    covers the entire match, including context such as the variable name in an assignment.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> int:
        """A hash of the rule definition, so that any change produces a new version."""
        content = repr((self.kind, self.pattern, self.group, self.min_length))
        if self.whole_match:
            content += " whole match"
        return int.from_bytes(
            hashlib.sha256(content.encode()).digest()[:8], signed=True
        )

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,999}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "url_password", r"://[^\x00-\x20/:@]+:([^\x00-\x20/@]+)@", group=1, min_length=3
    ),
)


class ScanLedger:
    """An append-only record of scans, stored in a folder that is created if it does not exist."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES,
    ):
        if not rules:
            raise ValueError("a ledger needs at least one rule")
        Folder(spark, folder).create()
        self._spark = spark
        self._folder = folder
        self._rules = tuple(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        """Return one row per scan: the blob's ``digest``, the ``rules`` versions and ``findings``.

        A scan and its findings share a row, so an interrupted run cannot record one without the
        other. Concurrent runs may record the same scan twice, which is harmless.
        """
        return self._spark.read.schema(_ENTRIES_SCHEMA).parquet(self._folder)

    def update(self, file_versions: DataFrame) -> int:
        """Scan each distinct ``text`` with its pending rules; return the number of blobs scanned."""
        scanned = self.entries().select("digest", explode("rules").alias("rule"))
        scanned = scanned.groupBy("digest").agg(collect_set("rule").alias("done"))
        current_rules = self._per_rule(lambda rule: lit(rule.version).cast("bigint"))
        pending_rules = coalesce(array_except(current_rules, "done"), current_rules)
        is_unique_and_new = (col("count") == 1) & col("done").isNull()
        blobs = (
            file_versions.groupBy(frames.text_digest().alias("digest"))
            .count()
            .join(scanned, "digest", "left")
            .select(
                "digest",
                pending_rules.alias("rules"),
                is_unique_and_new.alias("is_lone_and_new"),
            )
        )
        blobs = frames.materialize(blobs, "blobs")
        pending = blobs.filter(size("rules") > 0)
        n_pending = pending.count()
        if not n_pending:
            return 0

        # New blobs that occur in only one row are scanned with all rules, without a shuffle.
        texts = file_versions.select(frames.text_digest(), frames.sanitize_text()).toDF(
            "digest", "text"
        )
        candidates, unique_texts = sieve.BloomFilter(
            blobs.filter(~col("is_lone_and_new"))
        ).split(texts)
        pending_texts = sieve.join_texts(pending.select("digest", "rules"), candidates)
        to_scan = pending_texts.unionByName(
            unique_texts.withColumn("rules", current_rules)
        )
        scan_udf = frames.make_chunked_udf(
            self._spark, partial(_scan, self._rules), _FINDINGS_SCHEMA
        )
        entries = to_scan.select(
            "digest", "rules", scan_udf("text", "rules").alias("findings")
        )
        frames.write_table(entries, self._folder, mode="append")
        return n_pending

    def find_secrets(
        self, file_versions: DataFrame, output_col: str = "secrets"
    ) -> DataFrame:
        """Update the ledger and add the secrets found in each row's ``text`` as ``output_col``.

        Secrets are structs of ``kind``, ``start`` and ``end`` (zero-based code point offsets, end
        exclusive), sorted by start and then by rule order. Null and empty texts have no secrets.
        Rows with identical texts, including duplicate rows, share one scan. All other columns, such
        as path and commit, pass through and may be null. Empty input produces empty output.
        """
        self.update(file_versions)
        current_rules = self._per_rule(lambda rule: lit(rule.version).cast("bigint"))
        kinds = self._per_rule(lambda rule: lit(rule.kind))
        findings = self.entries().select("digest", inline("findings"))
        ranked = findings.withColumn(
            "rank", array_position(current_rules, col("rule")).cast("int")
        )
        sorted_spans = sort_array(collect_set(struct("start", "rank", "end")))
        secrets = transform(
            sorted_spans,
            lambda span: struct(
                element_at(kinds, span["rank"]).alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )
        blob_secrets = (
            ranked.filter(col("rank") > 0).groupBy("digest").agg(secrets.alias("value"))
        )
        blob_secrets = frames.materialize(blob_secrets, "findings")
        temp_col = frames.temp_column_name()
        joined = sieve.lookup_by_digest(
            file_versions, frames.text_digest(), blob_secrets, temp_col
        )
        return joined.withColumn(output_col, coalesce(temp_col, array())).drop(temp_col)

    def _per_rule(self, to_column) -> Column:
        return array(*map(to_column, self._rules))


def redact(text: Column, secrets: Column, placeholder: str = "[SECRET]") -> Column:
    """Replace secrets with the placeholder, merging overlaps. Texts without any are unchanged."""
    valid_text = make_valid_utf8(text)

    def redact_span(acc: Column, secret: Column) -> Column:
        gap_text = valid_text.substr(acc["end"] + 1, secret["start"] - acc["end"])
        extended = concat(acc["text"], gap_text, lit(placeholder))
        return struct(
            when(secret["start"] < acc["end"], acc["text"])
            .otherwise(extended)
            .alias("text"),
            greatest(acc["end"], secret["end"]).alias("end"),
        )

    redacted = aggregate(
        secrets,
        struct(lit("").alias("text"), lit(0).alias("end")),
        redact_span,
        lambda acc: concat(acc["text"], substr(valid_text, acc["end"] + 1)),
    )
    return when(size(secrets) > 0, redacted).otherwise(text)


def _scan(rules: Sequence[SecretRule], texts: pa.Array, due: pa.ListArray) -> pa.Array:
    """Prefilter texts with a vectorized RE2 match, then extract spans from the few that match."""
    pending_rows = pc.list_parent_indices(due).to_numpy()
    pending_rules = due.flatten().to_numpy()
    findings = [[] for _ in range(len(texts))]
    for rule in rules:
        version = rule.version
        rows = pending_rows[pending_rules == version]
        matches = pc.match_substring_regex(texts.take(rows), rule.pattern)
        for row in rows[np.asarray(matches)].tolist():
            findings[row] += [
                (version, *span) for span in rule.spans(texts[row].as_py())
            ]
    return pa.array(findings, pa.list_(_FINDING_ARROW_TYPE))
