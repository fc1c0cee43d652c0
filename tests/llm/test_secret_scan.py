"""Test the secret-scanning automaton against Python's regular expressions. All credentials here are fake."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwatch.llm import jobs
from cohortwatch.llm.automata import AnchoredMatcher, compile_patterns
from cohortwatch.llm.batches import Texts
from cohortwatch.llm.secret_scan import BASE_RULES, Rule, find_secrets, redact_secrets
from tests.comparing import collect_sorted_rows
from tests.llm.samples import collect_and_check, make_documents_df, edge_case_rows

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 18),
    ("hex", r"([0-9a-f]+)", 16),
]
FRAGMENTS = [
    *"=: \"'é語\n",
    *"token Secret PASSWD api_key apikey AKIA ABC1234 deadbeef 0123 = = ſecret".split(),
]
COMBINATIONS = ["{}{}", "(?:{}|{})", "(?:{})*{}", "{}(?:{}){{1,2}}"]

patterns = st.recursive(
    st.sampled_from(["a", "b", "[^a]", ".", "(?i:C)", r"\d"]),
    lambda inner: st.builds(str.format, st.sampled_from(COMBINATIONS), inner, inner),
    max_leaves=5,
)


def brute_force(text: str | None, group: int = 1) -> list[dict]:
    findings = [
        {"kind": kind, "start": match.start(group), "end": match.end(group)}
        for kind, pattern, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(findings, key=lambda secret: secret["start"])


@given(patterns, st.text("abc1\n", max_size=9))
@settings(deadline=None)
def test_automata_match_python_regex(pattern, text):
    pattern, data = pattern.encode(), text.encode()
    expected_ends = [
        end for end in range(len(data) + 1) if re.fullmatch(pattern, data[:end])
    ]
    assert list(AnchoredMatcher(pattern).ends(data, 0, len(data))) == expected_ends
    reverse_dfa = compile_patterns([b"ab", pattern], backwards=True, anywhere=True)
    states = reverse_dfa.states_after(Texts.of(pa.array([data[::-1]])))[::-1]
    assert reverse_dfa.accepts[states, 1].tolist() == [
        bool(re.match(pattern, data[i:])) for i in range(len(data))
    ]


def test_equivalent_patterns_compile_to_same_minimal_dfa_size():
    state_counts = {
        len(compile_patterns([pattern]).moves)
        for pattern in (b"(a|b)*abb", b"(a*b*)*ab{2}", b"[ab]*(abb|aabb)")
    }
    assert state_counts == {5}


@pytest.mark.parametrize(
    ("secret", "complaint"),
    [
        (rb"(a)\1", r"express \\1"),
        (b"^a", r"express \^"),
        (b"a(?=b)", "cannot"),
        (b"a+?", "cannot"),
        (b"a*", "empty"),
    ],
)
def test_rejects_rules_with_unsupported_patterns(spark, secret, complaint):
    with pytest.raises(ValueError, match=complaint):
        find_secrets(make_documents_df(spark, []), [Rule("odd", secret)])


def test_base_rules_match_brute_force_on_random_texts_and_edge_cases(spark):
    rng = random.Random(1)
    rows = [
        (i, "".join(rng.choices(FRAGMENTS, k=rng.randrange(300)))) for i in range(600)
    ]
    rows += [
        (700, 'token=secret="abcdefghijklmnop"'),
        (701, "token" + " " * 5000 + "= " + "f" * 5000),
        *edge_case_rows(),
    ]
    actual = collect_and_check(
        find_secrets(
            make_documents_df(spark, rows).selectExpr("*", "1 AS secrets"), BASE_RULES
        )
    )
    assert len(actual) == len(rows) and all(
        row["secrets"] == brute_force(row["text"]) for row in actual
    )
    assert {secret["kind"] for row in actual for secret in row["secrets"]} == {
        "assign",
        "access",
        "hex",
    }


def test_matches_do_not_cross_document_boundaries(spark):
    assert (
        find_secrets(make_documents_df(spark, [(1, "0123456789")] * 4, partitions=1))
        .where("size(secrets) > 0")
        .isEmpty()
    )


def test_redaction_covers_overlapping_matches_and_leaves_no_secrets(spark):
    expected = {
        f'é token = "{"ab12" * 5}" end': 'é token = "[REDACTED]" end',
        f"ghp_{'x' * 36} and AKIA{'X' * 16}": "[REDACTED] and [REDACTED]",
        "see ftp://someone:madeup@example.org/": "see ftp://[REDACTED]example.org/",
        "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----\nrest": "[REDACTED]\nrest",
        "the token: short, https://example.org:80/a@b": "the token: short, https://example.org:80/a@b",
        "": "",
        None: None,
    }
    redacted_df = redact_secrets(make_documents_df(spark, enumerate(expected)))
    assert {
        row["doc_id"]: row["text"] for row in collect_and_check(redacted_df)
    } == dict(enumerate(expected.values()))
    assert find_secrets(redacted_df).where("size(secrets) > 0").isEmpty()


def test_private_keys_are_fully_redacted_across_formats(spark):
    body = ["bWFkZSB1cA" * 6, "Zm9yIHRlc3Rz/+", "QQ=="]
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]
    expected = {}
    for lines, kind in (
        (body, "PRIVATE KEY"),
        (headers + body, "RSA PRIVATE KEY"),
        (body, "PGP PRIVATE KEY BLOCK"),
    ):
        for separator in (
            "\n",
            "\r\n",
            "\n    ",
            "\\n",
            "\\\\r\\\\n",
            '\\n" +\n  "',
            "\n> ",
            " ",
        ):
            unterminated_key = separator.join([f"key: -----BEGIN {kind}-----", *lines])
            expected[
                f"{unterminated_key}{separator}-----END {kind}-----, and so on"
            ] = "key: [REDACTED], and so on"
            if separator != " ":
                expected[f"{unterminated_key} (cut off)"] = "key: [REDACTED] (cut off)"
    actual = collect_and_check(
        redact_secrets(make_documents_df(spark, enumerate(expected)))
    )
    assert {row["doc_id"]: row["text"] for row in actual} == dict(
        enumerate(expected.values())
    )


def test_empty_input(spark):
    assert (
        collect_and_check(find_secrets(redact_secrets(make_documents_df(spark, []))))
        == []
    )


def test_job_matches_brute_force_on_sample_data(spark, small_dir, sample_texts):
    expected = []
    for doc_id, text in sample_texts:
        spans = ",".join(
            "{kind}:{start}:{end}".format(**secret)
            for secret in brute_force(text, group=0)
        )
        counts = (spans.count(kind) for kind, *_ in REFERENCE_RULES)
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert collect_sorted_rows(jobs.secret_findings(spark, small_dir)) == sorted(
        expected, key=repr
    )


def test_job_includes_name_in_assignment_span_but_checks_only_value_length(
    spark, tmp_path
):
    rows = [(1, 'é Token = "0123456789abcdef"'), (2, "password = elevenchars")]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:27,hex:11:27"
    assert collect_sorted_rows(jobs.secret_findings(spark, str(tmp_path))) == [
        (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
