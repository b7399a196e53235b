"""Tests for secret detection and redaction. All credentials in this file are synthetic and not valid anywhere."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import string

from intakeboard.llm import queries
from intakeboard.llm.secret_scan import find_secrets, redact_secrets
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    drop_null_ids,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]


def find_reference_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_key(length, seed):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def collect_secret_spans(spark, texts):
    rows = sorted(find_secrets(create_documents_df(spark, enumerate(texts))).collect())
    return [
        [(span.kind, texts[row.doc_id][span.start : span.end]) for span in row.spans]
        for row in rows
    ]


def test_snapshot_findings_match_reference_patterns(spark, snapshot):
    expected = []
    for doc_id, text in read_stored_rows(snapshot):
        spans = find_reference_spans(text, whole_matches=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PATTERNS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[1] for row in expected)
    assert_same_rows(
        queries.secret_findings(spark, snapshot).drop("max_novelty").collect(), expected
    )


def test_assignment_span_includes_name_but_redaction_masks_only_value(spark, tmp_path):
    # Synthetic credentials. In the second text, the hex match overlaps the first letter of the variable name.
    texts = [
        f"📎 Token = '{'a' * 16}' end",
        f"{'0' * 15}api_key:AKIA{'X' * 14}",
        f"password = {'x' * 11}",
    ]
    expected_spans = ["assign:2:27,hex:11:27", "hex:0:16,assign:15:41,access:23:41", ""]
    docs_df = create_documents_df(spark, enumerate(texts))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    assert [(row.n_assign, row.n_access, row.n_hex) for row in rows] == [
        (1, 0, 1),
        (1, 1, 1),
        (0, 0, 0),
    ]
    assert [row.spans for row in rows] == expected_spans
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans
    ]
    redacted_texts = [
        row.text for row in sorted(redact_secrets(docs_df, "#").collect())
    ]
    assert redacted_texts == ["📎 Token = '#' end", "#pi_key:#", texts[2]]


def test_edge_cases_and_pattern_boundaries_match_reference(spark):
    texts = [
        f"📎é ApiKey':  '{'x' * 12}' passwd={'x' * 11}",
        f"token=secret = {'x' * 12}",
        f"to\u212aen={'x' * 12} ſecret={'x' * 12} token\t={'x' * 12}",
        f"AKIA{'X' * 14} AKIA{'X' * 13} AKIAAKIA{'X' * 10}",
        f"{'a' * 15} {'a' * 16} {'A' * 16} secret={'0' * 20}",
        f"{generate_text(60_000, 1)} password: {'f' * 50_000}",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    actual = [
        (row.doc_id, [span[:3] for span in row.spans])
        for row in find_secrets(create_documents_df(spark, rows)).collect()
    ]
    assert sorted(actual) == sorted(
        (doc_id, find_reference_spans(text)) for doc_id, text in drop_null_ids(rows)
    )


def test_detects_high_entropy_strings_in_sensitive_contexts(spark):
    templates = [
        "Authorization: Bearer {}",
        "the signing key is {}.",
        "postgres://admin:{}@db",
        'client_credential("{}")',
    ]
    keys = [random_key(20 + seed % 40, seed) for seed in range(200)]
    texts = [
        f"{generate_text(80, seed)} {templates[seed % 4].format(key)} {generate_text(80, 1)}"
        for seed, key in enumerate(keys)
    ]
    assert collect_secret_spans(spark, texts) == [[("novel", key)] for key in keys]


def test_detects_repeated_prefixed_and_multiline_secrets(spark):
    key = random_key(32, 1)
    lines = [random_key(64, seed) for seed in range(2, 6)]
    pem_block = "\n".join(
        ["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"]
    )
    actual = collect_secret_spans(
        spark, [f"auth {key} and again auth {key}", f"see ghp_{key} here", pem_block]
    )
    assert [[value for _, value in spans] for spans in actual] == [
        [key, key],
        [f"ghp_{key}"],
        lines,
    ]


def test_detects_and_redacts_keys_surrounded_by_other_keys(spark):
    # Synthetic credentials: seeded random bytes formatted as a 2048-bit key, and lists of random tokens.
    rng, texts, expected = random.Random(0), [], []
    for _ in range(20):
        expected.append(
            re.findall(".{1,64}", base64.b64encode(rng.randbytes(1218)).decode())
        )
        texts.append(
            "\n".join(
                [
                    "-----BEGIN PRIVATE KEY-----",
                    *expected[-1],
                    "-----END PRIVATE KEY-----",
                ]
            )
        )
    for letters in (string.ascii_letters, string.ascii_lowercase, "ABCDEF"):
        for prefix in ("", "key-"):
            expected.append(
                [
                    prefix + "".join(rng.choices(letters + string.digits, k=40))
                    for _ in range(20)
                ]
            )
            texts.append(
                "\n".join(f"Authorization: Bearer {key}" for key in expected[-1])
            )
    assert [
        [value for kind, value in spans if kind == "novel"]
        for spans in collect_secret_spans(spark, texts)
    ] == expected
    for row in redact_secrets(create_documents_df(spark, enumerate(texts))).collect():
        assert not any(key in row.text for key in expected[row.doc_id])


def test_detects_assigned_passwords_regardless_of_character_set(spark):
    # Synthetic credentials.
    values = [
        "x7$Kq!2m#Zp@9vLw",
        "k#9Tz!q2",
        "qzjxkvwpfhgybncd",
        "QZJX-KVWP-FHGY-BNCD",
        "Zk3vQ9xLw2Rb7$p!4Tn",
    ]
    templates = [
        "pwd={}",
        '"passphrase": "{}",',
        "signing_key: {}, then",
        "settings['credential'] = '{}'",
    ]
    cases = [(template, value) for template in templates for value in values]
    cases += [("password: {}", values[0]), ('password = "{}"', "j4% Wq'8 &zX")]
    texts = [
        f"{generate_text(80, 1)} {template.format(value)} {generate_text(80, 2)}"
        for template, value in cases
    ]
    assert collect_secret_spans(spark, texts) == [
        [("novel", value)] for _, value in cases
    ]
    assert (
        redact_secrets(
            create_documents_df(spark, [(1, f"password={values[-1]} end")]), "#"
        )
        .first()
        .text
        == "password=# end"
    )
    placeholders = [
        "password: ************",
        'pwd = "${DATABASE_PASSWORD}"',
        "key: value",
        "author: Quixotry",
    ]
    assert collect_secret_spans(spark, placeholders) == [[]] * len(placeholders)


def test_ignores_identifiers_and_strings_without_sensitive_context(spark):
    code = "def rotate(vault2Handle, quorum7Shares):\n    return vault2Handle.combine(quorum7Shares)\n"
    texts = [
        f"{generate_text(80, 1)} build {random_key(40, 1)} {generate_text(80, 2)}",
        f"{code}key = vault2Handle_quorum7Shares",
        f"{code}auth = default_credentials_provider2",
        "the key is " + "X1" * 20,
        "the key to Donaudampfschifffahrt is well-established-practice",
    ]
    assert collect_secret_spans(spark, texts) == [[]] * len(texts)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    docs_df = create_documents_df(
        spark,
        [(1, f"{'a' * 16} é token = '{'b' * 20}.x' end"), (2, "clean"), (None, None)],
    )
    redacted_df = redact_secrets(docs_df, mask="#")
    assert redacted_df.columns == docs_df.columns
    assert {row.doc_id: row.text for row in redacted_df.collect()} == {
        1: "# é token = '#' end",
        2: "clean",
        None: None,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        find_secrets(create_documents_df(spark, [])).collect()
        == redact_secrets(create_documents_df(spark, [])).collect()
        == []
    )
