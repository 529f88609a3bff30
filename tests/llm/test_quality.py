import random
from collections import Counter
from statistics import mean

import pytest

from staycast.llm.quality import (
    BAD,
    GOOD,
    Rule,
    fit_label_model,
    remove_low_quality,
    score_quality,
)
from staycast.llm.reports import quality_verdicts
from tests.llm.support import (
    collect_column,
    create_documents_df,
    documents,
    collect_sorted,
    generate_prose,
    split_words,
)
from tests.support import read_table_rows


def base_signals(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": sum(
            count - 1 for line, count in Counter(lines).items() if split_words(line)
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 2 * n_repeat_words > len(words),
    }


def assert_base_signals(rows, texts):
    assert [{name: row[name] for name in base_signals("")} for row in rows] == list(
        map(base_signals, texts)
    )


def test_computes_signals_for_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a a a a",
        "a b c\na b c\r\na b c",
        "é\u00a0😀 <#>\x0bx",
        "a b",
        "a b",
        "x" * 3_000_000,
    ]
    texts += ["one two three\n" * 50_000, generate_prose(random.Random(0))]
    rows = collect_sorted(score_quality(documents(spark, texts).coalesce(1)))
    assert_base_signals(rows, texts)
    assert [row["kept"] for row in rows] == [False] * 10 + [True]


def test_counts_words_by_shape(spark):
    # The insults are synthetic test data.
    texts = [
        "only bare Words été",
        "HTTP 404 wait!! End. mIxed (aside) Idiot losers!",
        "",
        "I 語",
    ]
    count_columns = [
        f"n_{shape}_words"
        for shape in ("plain", "letterless", "shouted", "noisy", "abusive")
    ]
    rows = collect_sorted(score_quality(documents(spark, texts)))
    counts = [
        [row[name] for name in (*count_columns, "n_sentence_ends")] for row in rows
    ]
    assert counts == [
        [4, 0, 0, 0, 0, 0],
        [4, 1, 1, 1, 2, 2],
        [0] * 6,
        [2, 0, 0, 0, 0, 0],
    ]


def test_sample_verdicts_match_held_out_labels(spark, sample_dir):
    rows = {
        row["doc_id"]: row
        for row in collect_sorted(quality_verdicts(spark, sample_dir))
    }
    docs = read_table_rows(sample_dir, "documents")
    assert_base_signals(
        [rows[doc["doc_id"]] for doc in docs], [doc["text"] for doc in docs]
    )
    labeled_rows = [
        rows[label["doc_id"]] | label for label in read_table_rows(sample_dir, "labels")
    ]
    clean_kept = [
        row["kept"]
        for row in labeled_rows
        if row["quality"] and not row["toxic"] and not row["base_failed"]
    ]
    low_quality_kept = [row["kept"] for row in labeled_rows if not row["quality"]]
    assert sum(clean_kept) >= 0.99 * len(clean_kept) > 0
    assert sum(low_quality_kept) <= 0.02 * len(low_quality_kept)


def test_tolerates_single_negative_vote_but_rejects_low_quality_text(spark):
    rng = random.Random(1)
    clean_texts = [generate_prose(rng) for _ in range(30)]
    text_with_separator = generate_prose(rng) + " " + "#" * 40
    # Synthetic low-quality and abusive text.
    low_quality_texts = [
        generate_prose(rng).upper().replace(" ", "!! "),
        generate_prose(rng).replace(" ", " | "),
    ]
    low_quality_texts.append(generate_prose(rng) + " stupid idiot")
    rows = collect_sorted(
        score_quality(
            documents(spark, [text_with_separator, *low_quality_texts, *clean_texts])
        )
    )
    assert rows[0]["objections"] == ["symbols"]
    assert [row["kept"] for row in rows] == [True, False, False, False] + [True] * 30


def test_label_model_learns_accuracies_from_rule_agreement(spark):
    rng = random.Random(2)
    rule_specs = [(GOOD, 0.9, 0.02), (GOOD, 0.5, 0.09), (GOOD, 0.15, 0.08)]
    rule_specs += [(BAD, 0.8, 0.01), (BAD, 0.4, 0.05), (BAD, 0.2, 0.09)]
    labels = rng.choices([GOOD, BAD], [7, 3], k=20_000)
    vote_matrix = [
        [
            rng.random() < (tp_rate if vote == label else fp_rate)
            for vote, tp_rate, fp_rate in rule_specs
        ]
        for label in labels
    ]
    signals_df = spark.createDataFrame(
        vote_matrix, [f"v{n}" for n in range(len(rule_specs))]
    )
    rules = [
        Rule(name, vote, name)
        for name, (vote, *_) in zip(signals_df.columns, rule_specs)
    ]
    true_accuracies = [
        mean(label == rule.vote for label, row in zip(labels, vote_matrix) if row[n])
        for n, rule in enumerate(rules)
    ]
    assert fit_label_model(signals_df, rules).accuracies() == pytest.approx(
        true_accuracies, abs=0.03
    )


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    clean_text = generate_prose(random.Random(3))
    docs_df = create_documents_df(
        spark,
        [(None, clean_text), (1, clean_text), (1, clean_text), (2, None), (2, "short")],
    )
    assert collect_column(score_quality(docs_df), "kept") == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert collect_sorted(remove_low_quality(docs_df)) == collect_sorted(docs_df)[:3]


def test_handles_empty_input(spark):
    assert score_quality(documents(spark, [])).isEmpty()
