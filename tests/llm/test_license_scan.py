import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.llm.license_scan import align, find_licenses, winnow
from staycast.llm.license_templates import TEMPLATES, LicenseTemplate
from staycast.llm.reports import licenses
from staycast.llm.words import ALPHANUMERIC, TokenizedTexts
from tests.llm.support import (
    collect_column,
    create_documents_df,
    documents,
    collect_sorted,
    generate_words,
    generate_prose,
)
from tests.support import read_table_rows

SAMPLE_NOTICES = {
    "All-Rights-Reserved": "all rights reserved",
    "Apache-2.0": "licensed under the apache license version 2 0",
    "CC-BY-NC-4.0": "licensed under cc by nc 4 0",
    "GPL-3.0": "licensed under the gnu general public license version 3",
    "MIT": "released under the mit license",
}


def collect_license_matches(spark, texts, *options):
    matches = collect_column(
        find_licenses(documents(spark, texts), *options), "matches"
    )
    return [
        [
            (match["license"], match["coverage"], text[match["start"] : match["end"]])
            for match in doc_matches
        ]
        for text, doc_matches in zip(texts, matches)
    ]


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_wide_band_alignment_matches_full_smith_waterman_score(template, text):
    scores = [[0] * (len(text) + 1) for _ in range(len(template) + 1)]
    for i, x in enumerate(template):
        for j, y in enumerate(text):
            scores[i + 1][j + 1] = max(
                0,
                scores[i][j] + (2 if x == y else -1),
                scores[i][j + 1] - 1,
                scores[i + 1][j] - 1,
            )
    assert align(template, text, -12, 12).score == max(map(max, scores))


def test_three_shared_words_produce_shared_fingerprint():
    rng = random.Random(0)
    for _ in range(50):
        shared_words = generate_words(rng, 3)
        texts = [
            " ".join(generate_words(rng, n) + shared_words + generate_words(rng, 4 - n))
            for n in (0, 3)
        ]
        fingerprints_a, fingerprints_b = (
            set(winnow(TokenizedTexts(pa.array([text]), ALPHANUMERIC))[1])
            for text in texts
        )
        assert fingerprints_a & fingerprints_b


def test_each_template_matches_only_its_own_license(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_prose(rng, 2)}\n{template.text.upper()}\n{generate_prose(rng, 2)}"
        for template in TEMPLATES
    ]
    assert collect_license_matches(spark, texts) == [
        [(t.license, 1, t.text.upper().strip(" \n."))] for t in TEMPLATES
    ]


def test_detects_edited_license_text_and_reports_coverage(spark):
    rng = random.Random(2)
    terms = [f"term{n}" for n in range(100)]
    texts, expected = [], []
    for n_edits in [0, 5, 10, 15, 20, 30, 60] * 10:
        edited_positions = set(rng.sample(range(5, 95), n_edits))
        body = " ".join(
            rng.choice(["", "other", "two others"]) if n in edited_positions else t
            for n, t in enumerate(terms)
        )
        texts.append(f"{generate_prose(rng)} {body} {generate_prose(rng)}")
        expected.append([("own", (100 - n_edits) / 100, body)] if n_edits <= 20 else [])
    assert (
        collect_license_matches(spark, texts, [LicenseTemplate("own", " ".join(terms))])
        == expected
    )


def test_handles_edge_case_texts(spark):
    notice = ("All-Rights-Reserved", 1, "all rights reserved")
    texts = [
        None,
        "",
        "all rights",
        "reserved",
        "Released under the Acme License.",
        "all rights reserved, " * 2,
    ]
    texts += [generate_prose(random.Random(3), 40_000) + " 😀 all rights reserved"]
    assert collect_license_matches(spark, texts) == [[]] * 5 + [[notice] * 2, [notice]]


def test_detects_notices_in_sample_data(spark, sample_dir):
    normalized_texts = {
        doc["doc_id"]: re.sub(r"\W+", " ", doc["text"].lower())
        for doc in read_table_rows(sample_dir, "documents")
    }
    rows = collect_sorted(licenses(spark, sample_dir))
    assert len(rows) == len(normalized_texts) and any(row["n_matches"] for row in rows)
    for row in rows:
        expected_licenses = {
            name
            for name, notice in SAMPLE_NOTICES.items()
            if notice in normalized_texts[row["doc_id"]]
        }
        assert expected_licenses <= set(row["licenses"].split(","))
        assert not row["licenses"] or re.search(
            "licen|rights", normalized_texts[row["doc_id"]]
        )


def test_handles_null_and_duplicate_ids_empty_input_and_invalid_template(spark):
    docs = create_documents_df(
        spark, [(doc_id, "Released under the MIT License") for doc_id in (None, 1, 1)]
    )
    assert [
        matches[0]["license"]
        for matches in collect_column(find_licenses(docs), "matches")
    ] == ["MIT"] * 3
    assert find_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        find_licenses(docs, [LicenseTemplate("own", "too short")])
