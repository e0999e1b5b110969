import base64
import hashlib
import math
import random
import re
from collections import Counter

import pytest

from flowatlas.llm import queries, secret_scan
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    get_executed_plan,
    create_documents_df,
)

# All credentials in this file are fake test values.
RANDOM_KEY = base64.b64encode(hashlib.sha256(b"made up").digest()[:30]).decode()
HEX_KEY = hashlib.sha1(b"made up").hexdigest()
FRAGMENTS = [
    *(
        "password",
        "API_KEY",
        "apikey",
        "Token",
        "toKen",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "é😀",
    ),
    *("AKIA", "ABCD1234EFGH", "abc", "hunter2", "0123abcdef01", HEX_KEY, RANDOM_KEY),
]


def base_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def peak_entropy(text, window_size=20):
    window_counts = (
        Counter(text[start : start + window_size]).values()
        for start in range(len(text) - window_size + 1)
    )
    return max(
        -sum(count / window_size * math.log2(count / window_size) for count in counts)
        for counts in window_counts
    )


def detect_secrets(spark, texts, **options):
    rows = (
        secret_scan.scan(create_documents_df(spark, list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [row.secrets for row in rows]


def test_rules_match_reference_regex_search(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(400)]
    texts += ["token=token: abcdefgh", f"é {HEX_KEY} " * 3000]
    spans = [
        [span[:3] for span in secrets if span.entropy is None]
        for secrets in detect_secrets(spark, texts)
    ]
    assert spans == list(map(base_spans, texts))
    assert {span[0] for doc_spans in spans for span in doc_spans} == {
        "assign",
        "access",
        "hex",
    }


def test_assignment_span_starts_at_keyword_and_requires_min_value_length(spark):
    secrets = detect_secrets(
        spark,
        ["é😀 Password = 'hunter2'", "password = 'short'", f"token={HEX_KEY}"],
        classes=(),
    )
    assert [[span[:3] for span in doc_spans] for doc_spans in secrets] == [
        [("assign", 3, 22)],
        [],
        [("assign", 0, 46), ("hex", 6, 46)],
    ]


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices("abcdXY01+/"[: 1 + case % 10], k=rng.randint(20, 300)))
        for case in range(60)
    ]
    match_all_classes = [secret_scan.CharacterClass("any", "abcdXY01+/", -1)]
    peaks = [
        span.entropy
        for (span,) in detect_secrets(
            spark, texts, rules=(), classes=match_all_classes, allow_list=()
        )
    ]
    assert peaks == pytest.approx(list(map(peak_entropy, texts)), abs=1e-7)


def test_entropy_detects_secrets_missed_by_rules_even_when_padded(spark):
    padded_key = "A" * 200 + RANDOM_KEY + "A" * 200
    secrets = detect_secrets(spark, [f"é {RANDOM_KEY}!", padded_key, HEX_KEY.upper()])
    assert [[span[:3] for span in doc_spans] for doc_spans in secrets] == [
        [("entropy_base64", 2, 42)],
        [("entropy_base64", 0, 440)],
        [("entropy_hex", 0, 40)],
    ]


def test_allow_list_suppresses_entropy_findings_but_not_rule_matches(spark):
    false_positives = [
        "1f3e0567-c89b-42da-a456-4f6c14d7b0a9",
        "sha256-" + RANDOM_KEY,
        RANDOM_KEY + "EXAMPLE",
        "AbstractSingletonProxyFactoryBean",
        "org/wiki/Quick_brown_fox/jumps-2024",
        "abcdefghijklmnopqrstuvwxyz0123",
        "3141592653589793238402",
    ]
    assert all(detect_secrets(spark, false_positives, allow_list=()))
    assert not any(detect_secrets(spark, false_positives))
    assert [span.kind for span in detect_secrets(spark, ["password=example1"])[0]] == [
        "assign"
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_have_no_secrets(spark, rows):
    result_df = secret_scan.scan(create_documents_df(spark, rows)).selectExpr(
        "doc_id", "size(secrets)"
    )
    assert collect_row_counts(result_df) == Counter((doc_id, 0) for doc_id, _ in rows)


def test_long_identifier_does_not_cause_stack_overflow(spark):
    assert detect_secrets(spark, ["Some_name/" * 20_000]) == [[]]


def test_query_matches_reference_without_python_udf_or_shuffle(
    spark, corpus_dir, corpus
):
    expected = Counter()
    for doc_id, text in corpus:
        spans = base_spans(text)
        counts = Counter(span[0] for span in spans)
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        expected[doc_id, counts["assign"], counts["access"], counts["hex"], digest] += 1
    result_df = queries.secret_findings(spark, corpus_dir)
    assert result_df.columns == [
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    ]
    assert collect_row_counts(result_df.drop("spans")) == expected
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
