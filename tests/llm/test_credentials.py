import hashlib
import random
import re

import pytest

from cardmill.llm.credentials import (
    RULES,
    _candidates,
    RULES,
    find_credentials,
    redact_credentials,
)
from cardmill.llm.reports import credential_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    write_corpus_tables,
)

# All credentials in this file are fake test values.
ACCESS_ID = "AKIA" + "TEST" * 4
KEY = "madeUp0madeUp1madeUp2madeUp3/madeUp4+end"

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def extract_credentials(text: str, **options) -> list[tuple[str, str]]:
    return [
        (RULES[match.rule_no].kind, text[match.start : match.end])
        for match in find_credentials(text, **options)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("password: swordfish", []),
        ("To bypass: click here https://example.test", []),
        ("season pass: available now at https://example.test, login: required", []),
        ("Forgot your password: reset it at HTTP://example.test", []),
        (
            "db_pass=sword endpoint=https://example.test/v1",
            [("password", "sword"), ("endpoint", "example.test")],
        ),
        (
            "pass: sw0rdfish ftp://example.test",
            [("password", "sw0rdfish"), ("endpoint", "example.test")],
        ),
        (
            "host=https://bob:pw@example.test",
            [("user", "bob"), ("password", "pw"), ("endpoint", "example.test")],
        ),
        ("user=alice and host=db.example.test", []),
        (f"checksum {KEY}", []),
        (f"see https://example.test/ {KEY}", []),
        (
            "user=alice\npassword: swordfish",
            [("user", "alice"), ("password", "swordfish")],
        ),
        (
            "pwd='s3cr3t!' host=db.example.test:5432",
            [("password", "s3cr3t!"), ("endpoint", "db.example.test:5432")],
        ),
        (f"{ACCESS_ID},{KEY}", [("access", ACCESS_ID), ("key", KEY)]),
        (
            "db://bob:pw@db.example.test/x",
            [("user", "bob"), ("password", "pw"), ("endpoint", "db.example.test")],
        ),
        (
            "login: bob token = notAREALtoken",
            [("user", "bob"), ("assign", "notAREALtoken")],
        ),
        ("user=alice\n\npassword: swordfish", []),
        ("[one]\nuser=alice\n[two]\npassword: swordfish", []),
        (f"{ACCESS_ID}\r\n \r\n{KEY}", [("access", ACCESS_ID)]),
    ],
)
def test_weak_matches_require_complementary_match_in_scope(text, expected):
    assert extract_credentials(text) == expected


def test_reach_limits_distance_between_values():
    text = "user=alice" + " " * 16 + "pwd=swordfish"
    assert len(extract_credentials(text, reach=20)) == 2 and not extract_credentials(
        text, reach=19
    )


@pytest.mark.parametrize("reach", [0, 12, 256])
def test_candidate_linking_matches_brute_force(reach):
    rng, n_linked = random.Random(reach), 0
    lines = [
        "user=alice",
        "pwd=swordfish",
        "host=db.test",
        "db://bo:pw@db.test",
        "token=notAREALtoken",
        ACCESS_ID,
        KEY,
    ]
    for _ in range(300):
        scopes = [
            "\n".join(rng.choices([*lines, *["# note " * 3] * 9], k=rng.randint(1, 9)))
            for _ in range(3)
        ]
        expected, separator = [], rng.choice(["\n\n", "\n[next]\n"])
        for scope_idx, scope in enumerate(scopes):
            candidates, offset = list(_candidates(scope)), sum(
                len(prev + separator) for prev in scopes[:scope_idx]
            )
            for start, rule_no, end in candidates:
                nearby_rules = [
                    RULES[c.rule_no]
                    for c in candidates
                    if max(c.start - end, start - c.end) <= reach
                ]
                is_covered = any(
                    not RULES[c.rule_no].needs and c.start <= start and end <= c.end
                    for c in candidates
                )
                if not RULES[rule_no].needs or (
                    any(map(RULES[rule_no].is_completed_by, nearby_rules))
                    and not is_covered
                ):
                    expected.append((offset + start, rule_no, offset + end))
                    n_linked += bool(RULES[rule_no].needs)
        assert find_credentials(separator.join(scopes), reach) == sorted(expected)
    assert n_linked >= reach


def test_large_scope_avoids_pairwise_comparison():
    assert len(extract_credentials("user=alice pwd=swordfish " * 30_000)) == 60_000


def test_standalone_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "TOKEN",
        "api_key",
        "Passwd",
        "toKen",
        "=",
        " : ",
        '"',
        "abcdef01",
        "abc",
        "AKIA",
        "ABCDEFG",
        "😀",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{prose(0, 50_000)} secret={ACCESS_ID}",
        f"é token='{'0a' * 8}'",
    ]
    texts += ["".join(rng.choices(fragments, k=200)) for _ in range(200)]
    report = collect_by_id(
        credential_report(
            spark, write_corpus_tables(tmp_path, documents=enumerate(texts))
        )
    )
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, group, min_length)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        row, expected = report[doc_id], [span for _, _, span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span.startswith(tuple(REFERENCE_RULES))
        ] == expected
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_RULES
        )
    assert all(
        sum(row[f"n_{kind}"] for row in report.values()) > 10
        for kind in REFERENCE_RULES
    )


def test_assignment_spans_start_at_key_name_and_sort_by_start(spark, tmp_path):
    texts = [
        f"😀 token = '{'0a' * 8}'",
        "user=secret:notAREALtoken",
        "user=my_token=notAREALtoken",
    ]
    report = collect_by_id(
        credential_report(
            spark, write_corpus_tables(tmp_path, documents=enumerate(texts))
        )
    )
    expected = [
        "assign:2:27,hex:11:27",
        "assign:5:25,user:5:11",
        "user:5:13,assign:8:27",
    ]
    assert [report[doc_id]["spans"] for doc_id in range(3)] == expected
    assert report[0]["base_sha256"] == hashlib.sha256(expected[0].encode()).hexdigest()


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = {
        1: f"😀 token = \"{'ab' * 10}\" end",
        2: "password: swordfish",
        3: None,
        4: "",
    }
    redacted = {
        doc_id: row["text"]
        for doc_id, row in collect_by_id(
            redact_credentials(create_documents_df(spark, texts))
        ).items()
    }
    assert redacted == {**texts, 1: '😀 token = "[SECRET]" end'}
