"""Test secret detection and redaction. All passwords, keys and tokens here are fake."""

import hashlib
import random
import re
import string
from statpanel.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_documents,
    get_physical_plan,
    generate_text,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
HEX = "9f86d081884c7d659a2feaa0"
ACCESS = "AKIA" + "X" * 16
KEY = "q7Zt2LmVx9Rk4HbW0cYs8NfJ3pGd"
FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "ſecret",
        "toKen",
        "api_key",
        "APIKEY",
        "=",
        ": ",
        " = ",
        '"',
        "'",
    ),
    *(HEX, HEX[:12], ACCESS, "AKIA", "abcde", " ", "\n", "🙂", "é", ".", "=", KEY),
]


def find_reference_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_random_key_recall_meets_per_length_thresholds_across_encodings(spark):
    rng = random.Random(2)
    base62 = string.ascii_letters + string.digits
    alphabets = [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        base62,
        base62 + "-_",
    ]
    for length, min_recall in [(20, 0.85), (40, 0.95), (120, 0.98)]:
        keys = [
            "".join(rng.choices(alphabet, k=length)) for alphabet in alphabets * 100
        ]
        detections = collect_ordered_by_id(
            find_secrets(make_documents(spark, [f"né {key}." for key in keys])),
            "secrets",
        )
        expected_spans = [{"kind": "random", "start": 3, "end": 3 + length}]
        assert detections.count(expected_spans) / len(keys) >= min_recall


def test_long_structured_tokens_are_not_flagged(spark):
    tokens = [
        "Donaudampfschifffahrtsgesellschaft",
        "counterrevolutionaries",
        "INTERNATIONALIZATIONS",
        "AbstractSingletonProxyFactoryBean",
        "src/main/resources/application",
        "a-very-long-title-of-a-blog-post-2021",
        "MAX_CONCURRENT_REQUESTS_PER_HOST",
        "550e8400-e29b-41d4-a716-446655440000",
        "31415926535897932384626",
        "0123456789ABCDEF0123456789ABCDEF",
        "aB3aB3aB3aB3aB3aB3aB3aB3",
        "-" * 40,
    ]
    texts = [*tokens, " ".join(tokens), generate_text(3, 2000).replace(" ", "", 1000)]
    assert collect_ordered_by_id(
        find_secrets(make_documents(spark, texts)), "secrets"
    ) == [[]] * len(texts)


def test_detects_key_inside_path(spark):
    path = "internal/services/accounts/settings/integrations/webhooks/incoming/"
    expected = {"kind": "random", "start": len(path), "end": len(path + KEY)}
    assert collect_ordered_by_id(
        find_secrets(make_documents(spark, [path + KEY])), "secrets"
    ) == [[expected]]


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark):
    cases = {
        f'🙂 token = "{HEX}", then\n{KEY}': '🙂 token = "[SECRET]", then\n[SECRET]',
        f"password=x.{HEX}.{ACCESS}.y z": "password=[SECRET] z",
        f"{ACCESS}\ufeffé": "[SECRET]\ufeffé",
        f"é {HEX}" * 3000: "é [SECRET]" * 3000,
    } | {text: text for text in EDGE_CASE_TEXTS}
    assert collect_ordered_by_id(
        redact_secrets(make_documents(spark, list(cases))), "text"
    ) == list(cases.values())


def test_scan_runs_once_in_jvm_even_when_filtered(spark, sample_source):
    result = find_secrets(spark.read.parquet(f"{sample_source}/documents.parquet"))
    plan = get_physical_plan(result.filter("size(secrets) > 0"))
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("AKIA") == get_physical_plan(result).count("AKIA")


def test_secrets_inside_longer_token_have_correct_offsets(spark):
    path = f"🙂 a/very/long/folder/name/{ACCESS}/and/some/other/{HEX}/then/one/more/{KEY}/readme"
    [spans] = collect_ordered_by_id(
        find_secrets(make_documents(spark, [path])), "secrets"
    )
    secrets = [(span["kind"], path[span["start"] : span["end"]]) for span in spans]
    assert secrets == [("access", ACCESS), ("hex", HEX), ("random", KEY)]
