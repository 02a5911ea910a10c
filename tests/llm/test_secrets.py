"""Tests for secret detection and redaction. All credentials are fake and grant no access."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from riskframe.llm import jobs, secret_ledger
from riskframe.llm.secret_ledger import SecretLedger
from riskframe.llm.secret_rules import BASE_RULES, Rule
from tests.helpers import make_df, read
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_table,
    documents,
    collect_records,
    count_row_occurrences,
    with_colliding_columns,
)

HEX = "0123456789abcdef"
ACCESS = "AKIA" + "EXAMPLE0" * 2
SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def base_spans(text):
    text = text or ""
    by_kind = {
        "assign": [
            match
            for match in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(match[2]) >= 12
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 18
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 16
        ],
    }
    return sorted(
        (
            (kind, *match.span())
            for kind, matches in by_kind.items()
            for match in matches
        ),
        key=lambda s: s[1],
    )


def assert_base_findings(findings, texts):
    assert len(findings) == len(texts)
    for row, text in zip(findings, texts):
        spans = base_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{rule.kind}"] == sum(span[0] == rule.kind for span in spans)
            for rule in BASE_RULES
        )


def test_findings_match_reference_regexes(spark, tmp_path, capsys):
    rng = random.Random(0)
    parts = ["token", "Api_Key", "ſecret", "=", " : ", '"', " ", "\n", "😀", "é"]
    parts += ["AKIA", "ABCDEFG", "abcdef12", HEX, ACCESS]
    texts = [None, "", HEX, "token=token =abcdefghijklmnop", f"😀 {HEX} " * 20_000]
    texts += ["".join(rng.choices(parts, k=60)) for _ in range(200)]
    pq.write_table(as_table(texts), tmp_path / "documents.parquet")
    findings_df = jobs.secret_findings(spark, str(tmp_path))
    assert_base_findings(collect_records(findings_df, "doc_id"), texts)

    findings_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_stored_document_findings_match_reference_regexes(spark, medium_dir):
    texts = read(f"{medium_dir}/documents.parquet").sort_values("doc_id").text
    assert_base_findings(
        collect_records(jobs.secret_findings(spark, medium_dir), "doc_id"), texts
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_only_unseen_blobs_and_rule_versions_are_scanned(
    spark, tmp_path, monkeypatch, broadcast
):
    def scan(rules, versions_df):
        ledger = SecretLedger(spark, str(tmp_path / "ledger"), rules)
        rows = collect_records(ledger.scan(versions_df), "revision", "path")
        finding_kinds = [[span["kind"] for span in row["findings"]] for row in rows]
        return finding_kinds, sum(
            len(entry["rule_versions"]) for entry in collect_records(ledger.entries())
        )

    monkeypatch.setattr(secret_ledger, "fits_broadcast", lambda _: broadcast)
    history_df = make_df(
        spark,
        revision=[1, 1, 2, 3],
        path=["a", "b", "a", "a"],
        text=[HEX, HEX, "gone", f"{ACCESS} beef"],
    )
    assert scan(BASE_RULES, history_df.where("revision < 3")) == (
        [["hex"], ["hex"], []],
        2 * 3,
    )
    assert (
        scan(BASE_RULES, history_df)
        == scan(BASE_RULES, history_df)
        == ([["hex"], ["hex"], [], ["access"]], 3 * 3)
    )
    updated_rules = [*BASE_RULES[:2], Rule("hex", r"\b[0-9a-f]{4}\b")]
    assert scan(updated_rules, history_df) == (
        [[], [], [], ["access", "hex"]],
        3 * 3 + 3,
    )


def test_redaction_masks_each_merged_span_once(spark, tmp_path):
    pem_boundary = "-----{} RSA PRIVATE KEY-----"
    cases = {
        f'😀 token = "{HEX}" and {ACCESS}{HEX}.': '😀 [SECRET]" and [SECRET].',
        HEX: "[SECRET]",
        f"{pem_boundary.format('BEGIN')}\nTm90QUtleQ==\n{pem_boundary.format('END')}\nText": "[SECRET]\nText",
        "https://user:hunter2@example.com:80/x": "https://[SECRET]@example.com:80/x",
        f"ghp_{'X' * 36}, Bearer {'Y' * 20}": "[SECRET], Bearer [SECRET]",
        f"(eyJ{'Z' * 8}.eyJ{'Z' * 8}.{'Z' * 8})": "([SECRET])",
        "token = short, https://example.com/a@b": "token = short, https://example.com/a@b",
        f"é{HEX}" * 30_000: "é[SECRET]" * 30_000,
    }
    redacted_df = SecretLedger(spark, str(tmp_path / "ledger")).redact(
        documents(spark, cases)
    )
    assert [row["text"] for row in collect_records(redacted_df, "doc_id")] == list(
        cases.values()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_rows_without_secrets_are_unchanged(spark, tmp_path, rows):
    ledger = SecretLedger(spark, str(tmp_path / "ledger"))
    docs_df = with_colliding_columns(documents(spark, rows))
    assert collect_records(ledger.redact(docs_df), "doc_id", "text") == collect_records(
        docs_df, "doc_id", "text"
    )
    assert count_row_occurrences(
        ledger.scan(docs_df).where("size(findings) = 0"), "doc_id"
    ) == count_row_occurrences(docs_df, "doc_id")
