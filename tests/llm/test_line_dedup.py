import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.llm import line_dedup
from staycast.llm.buckets import into_tiles
from staycast.llm.edit_distance import EncodedStrings
from staycast.llm.line_dedup import (
    dedup_lines,
    find_duplicate_lines,
    remove_duplicate_lines,
)
from staycast.llm.reports import deduplicated_lines
from tests.llm.support import (
    collect_column,
    create_documents_df,
    documents,
    collect_sorted,
    generate_prose,
    split_words,
)
from tests.support import collect_rows, read_table_rows


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(rng, line, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "x", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def brute_force_duplicates(texts, max_edits, min_length):
    first_seen, duplicates = {}, {}
    for doc_id, text in enumerate(texts):
        for line_number, line in enumerate(text.split("\n")):
            if line in first_seen:
                duplicates[doc_id, line_number] = first_seen[line], 0
            elif split_words(line):
                for seen_line, location in first_seen.items():
                    shorter_len, longer_len = sorted([len(line), len(seen_line)])
                    is_candidate = shorter_len >= max(
                        min_length, longer_len - max_edits
                    )
                    if (
                        is_candidate
                        and (distance := levenshtein(line, seen_line)) <= max_edits
                    ):
                        duplicates[doc_id, line_number] = location, distance
                        break
                first_seen[line] = doc_id, line_number
    return duplicates


def find_duplicates_by_join(spark, texts, *options):
    def to_tuple(location):
        return location["key"]["doc_id"], location["line"]

    rows = collect_rows(find_duplicate_lines(documents(spark, texts), *options))
    return {
        to_tuple(row["place"]): (to_tuple(row["original"]), row["distance"])
        for row in rows
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab😀", max_size=9), min_size=2, max_size=12),
    st.integers(0, 5),
    st.integers(0, 70),
)
def test_banded_distance_matches_capped_levenshtein(texts, limit, padding):
    left, right = np.triu_indices(len(texts))
    actual = EncodedStrings(
        pa.array(["a" * padding + text + "b" * padding for text in texts])
    ).distances(left, right, limit)
    assert actual.tolist() == [
        min(levenshtein(texts[a], texts[b]), limit + 1) for a, b in zip(left, right)
    ]


@pytest.mark.parametrize(("max_edits", "min_length"), [(0, 1), (1, 1), (2, 20), (3, 1)])
def test_duplicate_lines_match_brute_force(spark, max_edits, min_length):
    rng = random.Random(max_edits)
    base_lines = [
        generate_prose(rng)[:length]
        for length in (2, 5, 19, 21, 32, 47, 49, 64, 72, 96)
    ]
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4))
            for _ in range(6)
        )
        for _ in range(40)
    ]
    assert find_duplicates_by_join(
        spark, texts, max_edits, min_length
    ) == brute_force_duplicates(texts, max_edits, min_length)


def test_finds_all_duplicates_in_skewed_buckets(spark):
    rng = random.Random(4)
    templated_lines = [
        f"Your order number {rng.randrange(10**6):06d} is on its way"
        for _ in range(150)
    ]
    edited_lines = [
        apply_random_edits(rng, "Nothing but variants of this line", 3)
        for _ in range(100)
    ]
    texts = templated_lines + edited_lines
    assert find_duplicates_by_join(spark, texts, 2, 20, 16) == brute_force_duplicates(
        texts, 2, 20
    )


@pytest.mark.parametrize(
    "frame", ["A shared opening here {}{}", "{} a shared middle part of the line {}"]
)
def test_lines_that_share_only_a_segment_are_not_paired(spark, monkeypatch, frame):
    rng, entry_counts = random.Random(5), []
    texts = [
        frame.format(*(rng.randbytes(8).hex() for _ in range(2))) for _ in range(2_000)
    ]

    def spy_into_tiles(entries, block_weight):
        entry_counts.append(entries.count())
        return into_tiles(entries, block_weight)

    monkeypatch.setattr(line_dedup, "into_tiles", spy_into_tiles)
    assert find_duplicates_by_join(
        spark, [*texts, f"x{texts[0][1:]}y"], 2, 20, 100
    ) == {(2_000, 0): ((0, 0), 2)}
    assert entry_counts[0] < 100


def test_rebuilds_text_without_duplicate_lines(spark):
    footer = "Copyright 2021 by the example company"
    long_line = generate_prose(random.Random(5), 10_000)
    texts = [
        f"first\n\n{footer}\n{long_line}",
        f"{footer.replace('21', '22')}\n\nsecond\nfirst\n",
    ]
    texts += [long_line + "!", None, " "]
    rows = collect_sorted(dedup_lines(documents(spark, texts)))
    assert [row["text"] for row in rows] == [texts[0], "\nsecond\n", "", None, " "]
    counts = [
        (row["n_lines"], row["n_exact"], row["n_near"], row["removed"]) for row in rows
    ]
    assert counts == [
        (3, 0, 0, []),
        (3, 1, 1, [0, 3]),
        (1, 0, 1, [0]),
        (0, 0, 0, []),
        (0, 0, 0, []),
    ]
    assert collect_column(
        remove_duplicate_lines(documents(spark, texts)), "doc_id"
    ) == [0, 1, 3, 4]


def test_deduplicates_document_with_many_lines(spark):
    lines = [f"line {n % 100_000}" for n in range(300_000)]
    assert collect_column(
        remove_duplicate_lines(documents(spark, ["\n".join(lines)])), "text"
    ) == ["\n".join(lines[:100_000])]


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    docs_df = create_documents_df(
        spark, [(None, "a"), (1, "a\nb"), (1, "a\nb"), (2, "b")]
    )
    expected_df = create_documents_df(spark, [(None, "a"), (1, "b"), (1, "b")])
    assert collect_sorted(remove_duplicate_lines(docs_df)) == collect_sorted(
        expected_df
    )


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_sample_report_keeps_each_line_once(spark, sample_dir):
    def extract_nonblank_lines(rows):
        return [
            line
            for row in rows
            for line in row["text"].split("\n")
            if split_words(line)
        ]

    rows = collect_rows(deduplicated_lines(spark, sample_dir))
    before = set(extract_nonblank_lines(read_table_rows(sample_dir, "documents")))
    after = extract_nonblank_lines(rows)
    assert (
        len(after)
        == len(set(after) & before)
        == len(before) - sum(row["n_near"] for row in rows)
    )
