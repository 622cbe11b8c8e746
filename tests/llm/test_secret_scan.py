"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib
import random
import re

from shelfkin.llm import queries
from shelfkin.llm.secret_scan import scan_secrets
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    make_documents_df,
    with_clashing_columns,
)

OWNERSHIP_SCHEMA = "repo string, owner string"
BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def scan(docs_df):
    return scan_secrets(docs_df, repository="repo", owner="owner")


def base_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_query_matches_reference_regex_scan(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["token", "API_Key", "paſswd", "to\u212aen", "=", " : ", '"']
    fragments += ["AKIA", "01234567", "89abcdef", "🕯", "\n", "Z"]
    texts = [
        "".join(rng.choices(fragments, [3, 3, 1, 1, 4, 2, 1, 2, 8, 6, 1, 1, 1], k=40))
        for _ in range(400)
    ]
    texts += [
        None,
        "",
        "token=a.token = abcdefghijklmnop",
        "é " * 10**6 + "secret='madeup0123456789'",
        "a" * 10**6,
    ]
    docs_df = make_documents_df(
        spark, [(*row, "one") for row in enumerate(texts)], "source string"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    rows = collect_sorted_rows(queries.document_secrets(spark, str(tmp_path)))
    assert len(rows) == len(texts) and all(
        sum(row[column] for row in rows) > 50 for column in (1, 2, 3)
    )
    for (_, *counts, digest, spans, _, _), expected in zip(
        rows, map(base_spans, texts)
    ):
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in BASE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span.startswith(tuple(BASE_PATTERNS))
        ] == expected


def test_ownership_separates_examples_from_live_credentials(spark, either_size):
    tutorial_token = "glpat-" + "madeUp1tutorial2value3"
    private_token = "glpat-" + "madeUp4private5value6"
    rows = [
        (i, f"token=tutorial0123456789 {tutorial_token}", "docs", f"owner{i % 40}")
        for i in range(120)
    ]
    rows += [
        (200 + i, f"passwd: madeup9876543210 {private_token}", f"repo{i}", "owner1")
        for i in range(9)
    ]
    rows += [
        (300, "api_key=YOUR_KEY_HERE_1 db://me:madeup12345@host", "repo0", "owner2")
    ]
    findings_by_doc = {
        row.doc_id: [
            (
                row.text[finding.start : finding.end],
                finding.repositories,
                finding.owners,
                finding.status,
            )
            for finding in row.findings
        ]
        for row in scan(make_documents_df(spark, rows, OWNERSHIP_SCHEMA)).collect()
    }
    assert findings_by_doc[0] == [("token=tutorial0123456789", 40, 40, "example")]
    assert findings_by_doc[200] == [
        ("passwd: madeup9876543210", 9, 1, "live"),
        (private_token, 9, 1, "live"),
    ]
    assert findings_by_doc[300] == [
        ("api_key=YOUR_KEY_HERE_1", 1, 1, "placeholder"),
        ("://me:madeup12345@", 1, 1, "live"),
    ]


def test_scan_handles_edge_case_rows(spark):
    text = "secret=" + "madeup13572468" * 3
    rows = [
        (None, text, None, None),
        *[(1, text, None, None)] * 2,
        (1, None, "r", "o"),
        (2, "", "r", "o"),
    ]
    scanned_df = scan(
        with_clashing_columns(
            make_documents_df(spark, rows, OWNERSHIP_SCHEMA)
        ).selectExpr("*", "1 AS findings")
    )
    actual = collect_sorted_rows(
        scanned_df.select("doc_id", "findings.owners", "findings.repositories")
    )
    assert actual == [
        (None, [1], [1]),
        (1, [], []),
        (1, [1], [1]),
        (1, [1], [1]),
        (2, [], []),
    ]
    assert_clashing_columns_survive(scanned_df)


def test_empty_input(spark):
    assert scan(make_documents_df(spark, [], OWNERSHIP_SCHEMA)).collect() == []
