import hashlib
import random
import re
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.llm.decontamination import find_contamination, remove_contaminated
from staycast.llm.reports import contamination
from staycast.llm.suffix_array import SuffixArray
from tests.llm.support import (
    collect_column,
    create_documents_df,
    documents,
    collect_sorted,
    generate_words,
    lower_ascii,
)
from tests.support import read_table_rows


def benchmark(spark, items):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(texts, items, ngram_size=10):
    """Yield the word count, contaminated word count and matching benchmark item ids for each text."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(len(words) - ngram_size + 1, 1)):
                ngram_index[words[start : start + ngram_size]].add(item_id)
    sizes = set(map(len, ngram_index))
    for words in map(tokenize, texts):
        hit_positions, matched_item_ids = set(), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    matched_item_ids |= ngram_index[words[start : start + size]]
        yield len(words), len(hit_positions), matched_item_ids


def collect_summary(df):
    return [
        (row["n_words"], row["n_hit"], {m["item_id"] for m in row["matches"]})
        for row in collect_sorted(df)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 1), max_size=80), st.integers(1, 90))
def test_suffixes_are_sorted_up_to_depth(values, depth):
    tokens = [*values, 2**40]
    suffixes = SuffixArray(np.array(tokens), depth).suffixes
    assert [tokens[i : i + depth] for i in suffixes] == sorted(
        tokens[i : i + depth] for i in range(len(tokens))
    )


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    items = [
        (item["item_id"], item["text"])
        for item in read_table_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, item_ids in brute_force_contamination(
            [doc["text"] for doc in docs], items
        )
    ]
    assert [
        tuple(row.values())[1:6]
        for row in collect_sorted(contamination(spark, sample_dir))
    ] == expected
    assert any(row[-1] for row in expected)


def test_repetitive_texts_match_brute_force_across_shards_and_blocks(spark):
    rng = random.Random(0)

    def generate_text(max_words):
        return "".join(
            rng.choice("aAbé") + rng.choice([" ", "_", ",\n"])
            for _ in range(rng.randint(0, max_words))
        )

    texts = [None, "", "?!", "a " * 200_000, *(generate_text(60) for _ in range(100))]
    items = [
        (0, None),
        (1, "..."),
        (None, "b b b b"),
        (2, "a " * 30),
        *((n // 2, generate_text(16)) for n in range(20)),
    ]
    result_df = find_contamination(
        documents(spark, texts),
        benchmark(spark, items),
        6,
        shard_bytes=500,
        block_bytes=400,
    )
    assert collect_summary(result_df) == list(
        brute_force_contamination(texts, items, 6)
    )


def test_reports_position_of_longest_match(spark):
    item_words = generate_words(random.Random(1), 40)
    text = " ".join(
        ["x", *item_words[:11], "y", "z", *item_words[15:35], "w", *item_words[20:29]]
    )
    (row,) = collect_sorted(
        find_contamination(
            documents(spark, [text]), benchmark(spark, [(7, " ".join(item_words))])
        )
    )
    assert row["matches"] == [
        {"item_id": 7, "item_start": 15, "start": 14, "length": 20}
    ]
    assert row["spans"] == [{"start": 1, "end": 12}, {"start": 14, "end": 34}]


def test_handles_null_and_duplicate_ids_and_preserves_extra_columns(spark):
    clean_rows = [(None, "fine"), (1, "fine"), (1, "fine"), (2, None)]
    docs = create_documents_df(
        spark, [*clean_rows, (None, "a leak"), (1, "A leak!"), (3, "leak"), (3, "leak")]
    )
    decontaminated_df = remove_contaminated(
        docs, benchmark(spark, [(0, "leak"), (0, "leak")])
    )
    assert collect_sorted(decontaminated_df) == collect_sorted(
        create_documents_df(spark, clean_rows)
    )


def test_handles_empty_tables(spark):
    assert collect_column(
        find_contamination(documents(spark, ["two words"]), benchmark(spark, [])),
        "n_hit",
    ) == [0]
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(0, "leak")])
    ).isEmpty()
