"""Tests for secret spans against reference regexes and for novelty detection. All credentials are fake."""

import random
import re
import string
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattshed.llm import queries
from wattshed.llm.secret_scan import SecretScanner, find_secrets, redact_secrets

SCANNER = SecretScanner()
CODE = "import client\n\ndef connect(region):\n    session = client.Session(region_name=region, retries=3)\n    {}\n"
FRAGMENTS = "PassWord passwd secret ſecret toKen token API_key apikey AKIA = : ' \" é - 0123abcd ABCD1234".split()


def scan_with_reference_regexes(text, whole_matches=False):
    assignment = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = {
        "assign": (f"(?ai){assignment}", 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
    }
    patterns["hex"] = "[0-9a-f]+", 0, 16
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in patterns.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def novel_strings(text, scanner=SCANNER):
    return [
        text[start:end] for kind, start, end in scanner.scan(text) if kind == "novel"
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([*FRAGMENTS, " "]), max_size=30).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert [
        span for span in SCANNER.scan(text) if span[0] != "novel"
    ] == scan_with_reference_regexes(text)


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters + string.digits, "0123456789ABCDEF"]
)
@pytest.mark.parametrize(
    "frame",
    [
        'signing_key = "{}"',
        "Authorization: Bearer {}",
        "db://admin:{}@host/name",
        'auth("{0}") or auth("{0}")',
    ],
)
def test_random_strings_in_sensitive_context_are_novel(alphabet, frame):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for size in (20, 32, 40, 64, 300)
        for _ in range(20)
    ]
    for context in ("{}", CODE):
        assert (
            sum(key in novel_strings(context.format(frame.format(key))) for key in keys)
            >= 97
        )


@pytest.mark.parametrize(
    "line",
    [
        "auth = getAccessTokenFromRequest",
        'signing_key = "YOUR_API_KEY_GOES_HERE"',
        "credentials: default_credential_provider",
        'key = "xxxxxxxxxxxxxxxxxxxxxxxx"',
        'key_file = "/etc/ssl/private/server"',
        "the key to Donaudampfschifffahrt",
        'checksum = "Zq8Lm3Xv9Rt2Kw7Jh5Bn4Yp6"',
    ],
)
def test_identifiers_placeholders_and_strings_without_sensitive_keyword_are_not_novel(
    line,
):
    assert novel_strings(CODE.format(line)) == []


def test_prefixed_tokens_random_passwords_and_private_key_lines_are_novel():
    rng = random.Random(2)
    lines = [
        "".join(rng.choices(string.ascii_letters + string.digits + "+/", k=64))
        for _ in range(9)
    ]
    assert (
        novel_strings(
            "\n".join(
                ["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"]
            )
        )
        == lines
    )
    assert novel_strings(f"use sk-{lines[0]} here") == [f"sk-{lines[0]}"]
    assert novel_strings("db_pass: 'x#9Lq!v7$Zr@2m'") == ["x#9Lq!v7$Zr@2m"]


def test_identifiers_seen_in_context_or_corpus_are_not_novel(documents):
    line = "key = zyxqvolp_kwarzhuf_blixtomj"
    assert novel_strings(line)
    assert not novel_strings(f"def zyxqvolp_kwarzhuf(blixtomj): pass\n{line}")
    names = [
        f"{word}_{suffix}"
        for word in ("zyxqvolp", "kwarzhuf", "blixtomj")
        for suffix in ("a", "b", "c")
    ]
    assert not novel_strings(line, SecretScanner.fit(documents(names)))


def test_find_and_redact_handle_edge_case_rows(documents):
    secret = f'😀 token = "{"0123456789abcdef" * 2}" end'
    rows = [
        (0, None),
        (1, ""),
        (2, secret),
        (2, secret),
        (None, "key " * 300_000 + "AKIA" + "Z" * 14),
    ]
    df = documents(rows).withColumn("secrets", F.lit("taken"))
    scanner = SecretScanner.fit(df)
    spans = [
        list(map(tuple, row.secrets)) for row in find_secrets(df, scanner).collect()
    ]
    assert spans == [
        [],
        [],
        *[[("assign", 11, 43), ("hex", 11, 43)]] * 2,
        [("access", 1_200_000, 1_200_018)],
    ]
    redacted = [row.text for row in redact_secrets(df, scanner).collect()]
    assert redacted == [
        None,
        "",
        *['😀 token = "<SECRET>" end'] * 2,
        "key " * 300_000 + "<SECRET>",
    ]
    assert find_secrets(documents([]), SecretScanner.fit(documents([]))).collect() == []


def test_query_returns_span_counts_digest_and_list(spark, sample_dir, sample_texts):
    def compute_expected_summary(text):
        spans = scan_with_reference_regexes(text, whole_matches=True)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        return (
            *map(serialized.count, ("assign", "access", "hex")),
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    rows = queries.secret_spans(spark, sample_dir).collect()
    result = {
        row[0]: (
            *row[1:5],
            ",".join(re.findall(r"(?:assign|access|hex):[\d:]+", row.spans)),
        )
        for row in rows
    }
    assert result == {
        doc_id: compute_expected_summary(text) for doc_id, text in sample_texts.items()
    }


def test_query_assignment_spans_start_at_keyword(spark, documents, tmp_path):
    # These are fake test credentials.
    expected = {
        '😀 token = "0123456789abcdef" end': (1, 0, 1, "assign:2:27,hex:11:27"),
        "my_API_KEY':AKIAZZZZZZZZZZZZZZ": (1, 1, 0, "assign:3:30,access:12:30"),
        "password    =    elevenchars": (0, 0, 0, ""),
    }
    documents(list(expected)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, (*counts, serialized) in zip(rows, expected.values(), strict=True):
        assert row[1:5] == (*counts, sha256(serialized.encode()).hexdigest())
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("novel")
            )
            == serialized
        )


def test_novelty_detection_finds_assigned_secrets_without_false_positives(large_dir):
    locations = {"assign": set(), "novel": set()}
    for doc_index, text in enumerate(
        pq.read_table(f"{large_dir}/documents.parquet")["text"].to_pylist()
    ):
        for kind, start, _ in SCANNER.scan(text):
            locations.get(kind, set()).add((doc_index, start))
    assert (
        locations["novel"] <= locations["assign"]
        and len(locations["novel"]) >= 0.95 * len(locations["assign"]) > 100
    )
