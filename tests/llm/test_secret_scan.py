"""Rules match their regex patterns, and randomness tests also flag random strings but not ordinary ones.

All credentials in this file are fake test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from playfactor.llm import queries, randomness, secret_scan
from tests.llm import corpora

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

NOT_SECRETS = [
    "AbstractSingletonProxyFactoryBean",
    "Donaudampfschifffahrtsgesellschaft",
    "docs/getting-started/install-on-linux",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "Q1Q1Q1Q1Q1Q1Q1Q1Q1Q1Q1Q1Q1",
    "----------------------------------------",
    "MAXIMUM_NUMBER_OF_RETRIES_2",
]


def rule_spans(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT, text, re.ASCII)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fake_key(rng, encoding, length):
    return "".join(rng.choices(randomness.ALPHABETS[encoding], k=length))


def test_scan_for_secrets_counts_and_hashes_rule_spans(medium):
    texts = dict(
        queries.read(medium.spark, medium.folder).select("doc_id", "text").collect()
    )
    rows = queries.scan_for_secrets(medium.spark, medium.folder).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = rule_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row.spans == ",".join(serialized_spans)


def test_detection_and_redaction_handle_edge_cases_and_overlapping_rules(spark):
    hex_digits = "0123456789abcdef" * 2
    redactions = {
        f"é😀 Token = '{hex_digits}' end": "é😀 [REDACTED]' end",
        "AKIAMADEUP000000 and AKIATOOSHORT": "[REDACTED] and AKIATOOSHORT",
        "passwd=short api_key: made.up/value": "passwd=short [REDACTED]",
        f"{corpora.generate_text(3, 20_000)} {hex_digits}": f"{corpora.generate_text(3, 20_000)} [REDACTED]",
    }
    unmatched_texts = [
        f"{hex_digits[:31]} toKenK=madeupvalue ſecret=madeupvalue",
        "secret=token = madeupvalue",
    ]
    docs_df = corpora.documents(
        spark,
        corpora.EDGE_CASE_TEXTS + list(enumerate([*redactions, *unmatched_texts], 100)),
    )
    cutoffs = secret_scan.fit_cutoffs(docs_df)

    findings = secret_scan.find_secrets(docs_df, cutoffs).collect()
    assert [row.spans for row in findings] == [
        rule_spans(row.text or "") for row in docs_df.collect()
    ]
    for before, after in zip(
        docs_df.collect(),
        secret_scan.redact_secrets(docs_df, cutoffs).collect(),
        strict=True,
    ):
        redacted_text = redactions.get(before.text)
        assert after.asDict() == before.asDict() | (
            {"text": redacted_text, "n_chars": len(redacted_text)}
            if redacted_text
            else {}
        )


def test_flags_random_keys_but_not_ordinary_strings(spark):
    rng = random.Random(8)
    keys = [
        generate_fake_key(rng, encoding, length)
        for encoding in ("base32", "base64", "upper_hex")
        for length in (24, 40, 90) * 30
    ]
    docs_df = corpora.documents(
        spark, list(enumerate(f"é {token}." for token in keys + NOT_SECRETS * 20))
    )
    spans = [
        row.spans
        for row in secret_scan.find_secrets(
            docs_df, secret_scan.fit_cutoffs(docs_df)
        ).collect()
    ]
    assert (
        np.mean(
            [
                doc_spans == [("random", 2, 2 + len(key))]
                for key, doc_spans in zip(keys, spans)
            ]
        )
        > 0.97
    )
    assert not any(spans[len(keys) :])


def test_empty_input_returns_no_cutoffs(no_docs):
    assert secret_scan.fit_cutoffs(no_docs) == {}
    assert (
        secret_scan.find_secrets(no_docs, {}).collect()
        == secret_scan.redact_secrets(no_docs, {}).collect()
        == []
    )


@pytest.mark.parametrize(
    "encoding, length", [("hex", 20), ("base32", 32), ("base62", 24), ("base64", 300)]
)
def test_combined_p_value_rarely_rejects_random_strings(encoding, length):
    rng = random.Random(1)
    p_values = np.array(
        [
            randomness.combined_p_value(
                generate_fake_key(rng, encoding, length), encoding
            )
            for _ in range(2_000)
        ]
    )
    assert (p_values <= 0.01).mean() < 0.02


def test_randomness_functions_match_known_values():
    for statistic, degrees_of_freedom in [
        (3.841, 1),
        (5.991, 2),
        (24.996, 15),
        (82.529, 63),
    ]:
        assert randomness.chi_squared_tail(
            statistic, degrees_of_freedom
        ) == pytest.approx(0.05, abs=1e-4)
    assert randomness.uniformity_p("abab", "ab") == 1
    assert (
        randomness.runs_p([1, -1] * 20)
        < 1e-8
        < 0.5
        < randomness.runs_p([1, 1, -1, -1] * 10)
    )
    assert randomness.serial_correlation_p([step - 19.5 for step in range(40)]) < 1e-4
    assert (
        randomness.benjamini_hochberg({0.001: 1, 0.012: 2, 0.03: 1, 0.8: 6}, rate=0.05)
        == 0.012
    )
    assert randomness.benjamini_hochberg({0.02: 1, 0.8: 9}, rate=0.05) == 0
    assert list(map(randomness.infer_encoding, ["0af", "Z27", "aZ", "a+"])) == [
        "hex",
        "base32",
        "base62",
        "base64",
    ]
