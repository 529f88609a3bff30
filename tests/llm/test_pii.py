"""All addresses and numbers in this file are synthetic."""

import hashlib
import random
import re

from staycast.llm.pii import find_personal_data
from staycast.llm.reports import personal_data
from tests.llm.support import (
    collect_column,
    create_documents_df,
    documents,
    collect_sorted,
)
from tests.support import read_table_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_seed_spans(df):
    return [
        {(s["kind"], s["start"], s["end"]) for s in spans if s["is_seed"]}
        for spans in collect_column(df, "spans")
    ]


def collect_learned_spans(spark, texts, **options):
    texts_with_spans = zip(
        texts,
        collect_column(find_personal_data(documents(spark, texts), **options), "spans"),
    )
    return [
        (s["kind"], text[s["start"] : s["end"]])
        for text, spans in texts_with_spans
        for s in spans
        if not s["is_seed"]
    ]


def test_seed_spans_match_regex_on_random_text(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b.c",
        "@",
        "@x.y",
        ".",
        "_",
        "+",
        "-",
        " ",
        "(",
        "1",
        "25.",
        "256.",
        "007.",
        "4111111111111111",
    ]
    fragments += ["+44 20", "7946", "10.0.0.1", "é", "😀", "\n"]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(500)),
    ]
    assert collect_seed_spans(find_personal_data(documents(spark, texts))) == [
        set(brute_force_pii_spans(text)) for text in texts
    ]


def test_long_repetitive_text_does_not_hang_or_overflow(spark):
    runs = ["a" * 400_000, "1" * 400_000, "1 " * 200_000, "1." * 200_000 + "x"]
    runs += ["a@b" + ".c" * 200_000, "a@b.c " * 20_000]
    counts = [
        len(seeds)
        for seeds in collect_seed_spans(
            find_personal_data(documents(spark, [f"{run} 1@x.y" for run in runs]))
        )
    ]
    assert counts == [1, 1, 1, 50_001, 2, 20_001]


def test_sample_report_matches_brute_force(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_dir, "documents")
    }
    rows = collect_sorted(personal_data(spark, sample_dir))
    assert len(rows) == len(texts) and any(row["n_phone"] for row in rows)
    for row in rows:
        spans = [
            ":".join(map(str, span))
            for span in brute_force_pii_spans(texts[row["doc_id"]])
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert [span for span in row["spans"].split(",") if span in spans] == spans
        assert [row[f"n_{kind}"] for kind in FORMATS] == [
            "".join(spans).count(kind) for kind in FORMATS
        ]


def test_bootstrapped_patterns_discover_identifiers_iteratively(spark, no_broadcasts):
    local_numbers = [f"020 7946 000{n}" for n in range(8)]
    texts = [f"Please call +44 20 7946 1{n:03d} today" for n in range(60)]
    texts += [f"Please call {number} today" for number in local_numbers]
    texts += [f"Our hotline: {number}" for number in [*local_numbers, "555-0100-77"]]
    texts += ["Invoice 1234567890 is due", "Please call Maria today"]
    first_iteration_spans = [("phone", number) for number in local_numbers * 2]
    assert collect_learned_spans(spark, texts, iterations=1) == first_iteration_spans
    assert collect_learned_spans(spark, texts) == [
        *first_iteration_spans,
        ("phone", "555-0100-77"),
    ]


def test_detects_obfuscated_emails_in_learned_contexts(spark):
    obfuscated_emails = ["ann(at)example(dot)com", "bo.li [at] example.org"]
    texts = [
        f"Write to {address}."
        for address in [
            *(f"user{n}@example.com" for n in range(10)),
            *obfuscated_emails,
        ]
    ]
    assert collect_learned_spans(spark, texts) == [
        ("email", address) for address in obfuscated_emails
    ]


def test_does_not_learn_from_duplicates_or_ambiguous_contexts(spark):
    texts = ["ring +44 20 7946 0000"] * 30 + ["ring 5550100123", "see 5550100124"]
    texts += [
        f"see {value}{n}" for n in range(20) for value in ("10.0.0.", "+44 20 7946 10")
    ]
    assert collect_learned_spans(spark, texts) == []


def test_does_not_learn_from_high_frequency_words(spark):
    texts = [f"one of the user{n}@example.com" for n in range(40)] + [
        "one of the RX7900XT"
    ]
    assert collect_learned_spans(spark, texts) == [("email", "RX7900XT")]
    assert collect_learned_spans(spark, [*texts, "some of the best " * 1000]) == []


def test_known_identifiers_seed_new_pii_type(spark):
    known_df = spark.createDataFrame(
        [("patient", f"PX-100{n}") for n in range(8)], "kind string, value string"
    )
    values = [*(f"PX-100{n}" for n in range(8)), "QZ-7777"]
    assert collect_learned_spans(
        spark, [f"Patient no. {value}" for value in values], known=known_df
    ) == [("patient", v) for v in values]


def test_handles_null_and_duplicate_ids_and_empty_input(spark):
    docs_df = create_documents_df(
        spark, [(None, "at a@b.c"), (1, "at a@b.c"), (1, "at a@b.c")]
    )
    assert collect_seed_spans(find_personal_data(docs_df)) == [{("email", 3, 8)}] * 3
    assert find_personal_data(documents(spark, [])).isEmpty()
