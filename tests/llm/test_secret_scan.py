"""Tests for guess cost estimation and secret scanning. All credentials are synthetic."""

import hashlib
import random
import re
from collections import Counter
from functools import cache
from math import log2

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tallyforge.llm.guess_cost import SEGMENT_BITS, GuessCostEstimator
from tallyforge.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.support import make_documents_df, make_document_rows
from tests.support import rows_of

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
SECRET_CASES = {
    "db_pwd: x7#Qv!9z and more": "db_pwd: [credential] and more",
    "é😀 passphrase = 'jq wv 81 zx kp'": "é😀 passphrase = '[credential]'",
    "postgres://app:Zk4%mW8r@db.example/shop": "postgres://app:[credential]@db.example/shop",
    "run --password hT5v9Lq2 now": "run --password [credential] now",
    "My password is Rk83!vzp.": "My password is [credential].",
    "Authorization: Bearer q8Zr4.Vn1Xc7": "Authorization: Bearer [credential]",
    '{"dbPassword": "p!K9v"}': '{"dbPassword": "[credential]"}',
    "password=abcd1234efgh!Zq#7": "password=[credential]",
    "password=changeme": "password=[assign]",
}
PLACEHOLDER_SECRETS = [
    "pwd = your_password_here",
    "pwd: xxxxxxxxxxxx",
    "pwd=P@ssw0rd",
    "pwd: qwertyuiop",
    "pwd=12345678",
    "passphrase: ${VAULT_PHRASE}",
    "pwd = <insert-passphrase>",
    "pwd = os.getenv('DB')",
    "The password is incorrect.",
    "https://user:password@db.example/shop",
    "compass: x7#Qv!9z",
]


def reference_report(doc_id, text):
    matches = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(pattern_index for _, pattern_index, _ in matches)
    digest = hashlib.sha256(",".join(span for *_, span in matches).encode()).hexdigest()
    return doc_id, counts[0], counts[1], counts[2], digest


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("", []),
        ("Dr4gon1987-04-23", ["word", "date"]),
        ("zxcvbnmzq7zq7zq7", ["keyboard", "repeat"]),
        ("mnopqrsK7$v", ["sequence", "brute force"]),
    ],
)
def test_segments_value_into_expected_patterns(value, patterns):
    assert [
        segment.pattern for segment in GuessCostEstimator().segments(value)
    ] == patterns


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("a Z 7 1999 key asdf abab pass word".split()), max_size=7
    ).map("".join)
)
def test_guess_cost_is_minimum_over_all_segmentations(value):
    estimator = GuessCostEstimator()
    candidates = list(estimator.candidates(value))

    @cache
    def min_cost(start):
        ends = range(start + 1, len(value) + 1)
        options = [
            (end, sum(log2(10 if char.isdigit() else 26) for char in value[start:end]))
            for end in ends
        ]
        options += [
            (segment.end, segment.bits)
            for segment in candidates
            if segment.start == start
        ]
        return min(
            (bits + SEGMENT_BITS + min_cost(end) for end, bits in options), default=0
        )

    assert estimator.bits(value) == pytest.approx(min_cost(0))


def test_redacts_hard_to_guess_values_and_ignores_placeholders(spark):
    scanned_df = find_secrets(
        make_documents_df(
            spark, make_document_rows([*SECRET_CASES, *PLACEHOLDER_SECRETS])
        )
    )
    assert dict(
        rows_of(redact_secrets(scanned_df), "text", "clean_text")
    ) == SECRET_CASES | dict(zip(PLACEHOLDER_SECRETS, PLACEHOLDER_SECRETS))


def test_long_quoted_values_are_fully_redacted(spark):
    # The passphrases are synthetic. The guess cost of the first word alone is below the reporting threshold.
    phrases = ["my" + " jq7 wv81 zx" * repeats for repeats in (17, 2000)]
    cases = [(quote, phrase) for quote in "'\"" for phrase in phrases]
    texts = [
        f"passphrase = {quote}{phrase}{quote} and {quote}more{quote}"
        for quote, phrase in cases
    ]
    expected = [
        f"passphrase = {quote}[credential]{quote} and {quote}more{quote}"
        for quote, _ in cases
    ]
    redacted_df = redact_secrets(
        find_secrets(make_documents_df(spark, make_document_rows(texts)))
    )
    assert rows_of(redacted_df, "doc_id", "clean_text") == list(enumerate(expected))
