"""All credentials in this file are synthetic."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.llm.automaton import compile_automaton
from staycast.llm.reports import secrets
from staycast.llm.secret_scan import BASE_RULES, find_secrets
from tests.llm.support import (
    collect_column,
    create_documents_df,
    documents,
    collect_sorted,
)
from tests.support import read_table_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_SECRET_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)

REGEX_PATTERNS = ["a(b|ca)*c", "(ab){2,3}", "[^a]b?a+", "(?i)C.{2}A", "b(|a)b{2,}"]
COMBINED_AUTOMATON = compile_automaton(REGEX_PATTERNS)


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in BASE_SECRET_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(df):
    return [
        [tuple(span.values()) for span in spans]
        for spans in collect_column(df, "spans")
    ]


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=24), st.integers(240, 256))
def test_automaton_accepts_at_regex_match_ends(text, padding):
    accept_masks = COMBINED_AUTOMATON.accepts[
        COMBINED_AUTOMATON.run(b"\xff" * padding + text.encode())
    ][padding:]
    for bit, pattern in enumerate(REGEX_PATTERNS):
        is_match_end = [
            bool(re.search(pattern + r"\Z", text[: pos + 1]))
            for pos in range(len(text))
        ]
        assert (accept_masks >> bit & 1).tolist() == is_match_end


def test_automaton_is_minimal():
    assert len(compile_automaton(["(a|b)*abb"]).transitions) == 4
    assert len(compile_automaton(["aa*|a{2,5}"]).transitions) == 2


@pytest.mark.parametrize("expression", ["a*", r"(a)\1", "^a", "a(?=b)", "a+?"])
def test_rejects_unsupported_regex_patterns(expression):
    with pytest.raises(ValueError):
        compile_automaton([expression])


def test_spans_match_regex_on_random_text(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "Secret",
        "API_key",
        "apikey",
        "passwd",
        "=",
        "=",
        ":",
        " ",
        '"',
    ]
    fragments += [
        "AKIA",
        "ABCDEF12",
        "0123abcd",
        "é",
        "😀",
        "\n",
        "x.y/z",
        "to\u212aen",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(600)]
    texts += [
        None,
        "",
        "token=secret = abcdefghijklmnop",
        "0123abcd",
        "0123abcd",
        "é token=" + "0123abcd" * 30_000,
    ]
    assert collect_spans(find_secrets(documents(spark, texts), BASE_RULES)) == list(
        map(brute_force, texts)
    )


def test_sample_report_matches_brute_force(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_dir, "documents")
    }
    rows = collect_sorted(secrets(spark, sample_dir))
    assert len(rows) == len(texts) and any(row["n_assign"] for row in rows)
    for row in rows:
        spans = brute_force(texts[row["doc_id"]])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind, *_ in BASE_SECRET_RULES] == [
            serialized.count(kind) for kind, *_ in BASE_SECRET_RULES
        ]


def test_detects_additional_secret_types(spark):
    examples = {
        "github": "ghp_" + "Zz" * 18,
        "slack": "xoxb-" + "Z-" * 10,
        "stripe": "sk_live_" + "Z" * 24,
        "google": "AIza" + "Z" * 35,
        "jwt": ".".join(["eyJ" + "Z" * 12] * 3),
        "private_key": "-----BEGIN EC PRIVATE KEY-----",
        "url_password": "://admin:pässword@",
    }
    texts = [f"é {example} ghp_short" for example in examples.values()]
    expected = [[(kind, 2, 2 + len(example))] for kind, example in examples.items()]
    assert collect_spans(find_secrets(documents(spark, texts))) == expected


def test_handles_null_and_duplicate_ids_and_empty_input(spark):
    docs_df = create_documents_df(
        spark, [(None, "f" * 16), (1, "f" * 16), (1, "f" * 16)]
    )
    assert collect_spans(find_secrets(docs_df, BASE_RULES)) == [[("hex", 0, 16)]] * 3
    assert find_secrets(documents(spark, []), BASE_RULES).isEmpty()
