"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import re

from pyspark.sql.functions import col, explode, lit
from sensorloom.llm.secret_ledger import GENERIC_RULES, ScanLedger, SecretRule, redact
from tests.llm.corpus import to_sorted_tuples, documents, make_numbered_documents

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "MADEUP00" * 2
TEXTS = [
    f"é🙂 TOKEN\" =  '{HEX}' and {ACCESS}, {ACCESS[:-1]}, {HEX[:-1]}",
    "token=token:madeupvalue passwd:short apikey=madeup Api_Key = made/up+value==",
    "toKen=madeupvalue ſecret=madeupvalue secret\t=madeupvalue",
    "x" * 2_000_000 + f" password={ACCESS}",
]


def generic_spans(text: str) -> list[tuple[str, int, int]]:
    keyword_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [("assign", assignment_pattern, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20)]
    rules += [("hex", "[0-9a-f]+", 0, 24)]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def make_history_df(spark, *rows):
    return spark.createDataFrame(list(rows), "path string, commit int, text string")


def test_ledger_distinguishes_whole_match_and_capture_group_rules(spark, tmp_path):
    history = make_history_df(spark, ("a", 1, "pin=0000"))
    for whole_match, start in [(False, 4), (True, 0)]:
        rule = SecretRule("pin", "pin=([0-9]+)", group=1, whole_match=whole_match)
        findings = ScanLedger(spark, str(tmp_path), [rule]).find_secrets(history)
        assert findings.first().secrets == [("pin", start, 8)]


def test_only_new_blobs_and_changed_rules_are_scanned(spark, tmp_path):
    ledger = ScanLedger(spark, str(tmp_path), GENERIC_RULES)
    initial_rows = [("a", 1, HEX), ("b", 1, HEX), ("a", 2, "clean")]
    history = make_history_df(spark, *initial_rows, (None, 3, HEX), ("c", 3, ACCESS))
    assert [
        ledger.update(df)
        for df in (make_history_df(spark, *initial_rows), history, history)
    ] == [2, 1, 0]
    findings = ledger.find_secrets(history).select(
        "path", "commit", explode("secrets.kind")
    )
    expected = [("a", 1, "hex"), ("b", 1, "hex"), (None, 3, "hex"), ("c", 3, "access")]
    assert to_sorted_tuples(findings) == to_sorted_tuples(expected)

    stricter_rule = SecretRule("hex", "[0-9a-f]{32,}")
    updated_ledger = ScanLedger(
        spark, str(tmp_path), [*GENERIC_RULES[:2], stricter_rule]
    )
    findings = updated_ledger.find_secrets(history).select(
        "path", explode("secrets.kind")
    )
    assert to_sorted_tuples(findings) == [("c", "access")]
    scans = [row.rules for row in updated_ledger.entries().collect()]
    assert scans.count([stricter_rule.version]) == 3 and len(scans) == 6


def test_duplicate_ledger_entries_are_reported_once(spark, tmp_path):
    ledger = ScanLedger(spark, str(tmp_path))
    history = make_history_df(spark, ("a", 1, HEX))
    ledger.update(history)
    ledger.entries().write.parquet(str(tmp_path), mode="append")
    assert len(ledger.find_secrets(history).first().secrets) == 1


def test_known_formats_and_overlapping_secrets_are_redacted(spark, tmp_path):
    expected_by_text = {
        f"é token=x{HEX}y, {ACCESS}!": "é token=#, #!",
        "ftp://user:madeup@host.invalid ghp_" + "X" * 36: "ftp://user:#@host.invalid #",
        "xoxb-" + "made-up-00 eyJ" + "X" * 9 + ".eyJ" + "Y" * 9 + "." + "Z" * 9: "# #",
        "-----BEGIN MADE UP PRIVATE KEY-----\nTUFERQ==\n-----END": "#-----END",
        "nothing here": "nothing here",
        None: None,
    }
    docs = make_numbered_documents(spark, expected_by_text).withColumns(
        {"secrets": lit(1), "digest": lit(2)}
    )
    scanned = ScanLedger(spark, str(tmp_path)).find_secrets(docs).filter("digest = 2")
    assert (
        dict(
            to_sorted_tuples(
                scanned.select("text", redact(col("text"), col("secrets"), "#"))
            )
        )
        == expected_by_text
    )


def test_empty_input_returns_no_rows(spark, no_docs, tmp_path):
    assert ScanLedger(spark, f"{tmp_path}/new").find_secrets(no_docs).isEmpty()
