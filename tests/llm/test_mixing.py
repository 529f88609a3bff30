import math
import random
from collections import Counter

import pytest

from staycast.llm.mixing import MixPlan
from staycast.llm.reports import source_mix
from tests.llm.support import (
    CLASHING_NAMES,
    collect_sorted,
    generate_words,
    split_words,
    with_clashing_columns,
)
from tests.support import collect_rows, read_table_rows


def create_corpus_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )


def generate_corpus(**doc_counts_by_source):
    rng = random.Random(0)
    sources = [
        source for source, count in doc_counts_by_source.items() for _ in range(count)
    ]
    return [
        (n, " ".join(generate_words(rng, rng.randint(1, 60))), source)
        for n, source in enumerate(sources)
    ]


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_targets = {
            source: 3 * sizes[source]
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        }
        targets |= capped_targets or {
            source: weight * scale for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_meets_targets(allocation_df, docs):
    rows = collect_sorted(allocation_df)
    sizes = Counter()
    allocated_words = Counter()
    assert [(row["doc_id"], row["size"]) for row in rows] == sorted(
        (n, len(split_words(text))) for n, text, _ in docs
    )
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    targets = expected_targets(sizes)
    for row in rows:
        allocated_words[row["source"]] += row["taken"]
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert 0 <= row["taken"] <= 3 * row["size"]
    assert dict(allocated_words) == pytest.approx(targets, abs=0.5001)


def test_sample_allocation_meets_targets(spark, sample_dir):
    docs = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_table_rows(sample_dir, "documents")
    ]
    assert_meets_targets(source_mix(spark, sample_dir), docs)


def test_allocation_is_deterministic_with_small_empty_and_null_sources(
    spark, no_broadcasts
):
    docs = generate_corpus(B=1, a=40, b=200, é=3)
    docs += [
        (900, "one two", None),
        (901, None, "😀"),
        (902, " ", "\uffff"),
        (903, "word " * 100_000, "b"),
    ]
    allocation_df = MixPlan(create_corpus_df(spark, docs), block_words=50).allocation()
    assert_meets_targets(allocation_df, docs)
    rerun_df = MixPlan(
        create_corpus_df(spark, docs[::-1]).repartition(3), block_words=50
    ).allocation()
    assert collect_sorted(rerun_df) == collect_sorted(allocation_df)


def test_schedule_has_equal_sized_blocks_and_every_prefix_matches_weights(spark):
    docs = generate_corpus(a=100, b=100, c=100, unweighted=5)
    weights = {"a": 0.6, "b": 0.3, "c": 0.1}
    weights_df = spark.createDataFrame(
        list(weights.items()), "source string, weight double"
    )
    words_by_slot, source_by_slot = Counter(), {}
    for chunk in collect_rows(
        MixPlan(create_corpus_df(spark, docs), weights_df, block_words=16)
        .schedule()
        .orderBy("slot", "offset")
    ):
        assert chunk["offset"] == words_by_slot[chunk["slot"]]
        words_by_slot[chunk["slot"]] += chunk["n_words"]
        source_by_slot[chunk["slot"]] = docs[chunk["key"]["doc_id"]][2]
    assert sum(count != 16 for count in words_by_slot.values()) <= 3
    # Béjian-Faure discrepancy bound for one interval. It applies to each source's points and to all assigned points.
    block_counts = Counter()
    discrepancy = math.log2(max(words_by_slot)) / 3 + 1
    for prefix_length, source in enumerate(source_by_slot.values(), 1):
        block_counts[source] += 1
        for name, weight in weights.items():
            assert (
                abs(block_counts[name] - weight * prefix_length)
                <= (1 + weight) * discrepancy
            )
    assert set(block_counts) == set("abc")


def test_documents_are_upsampled_and_truncated_to_allocation(spark):
    docs = [
        (None, "one two\tthree", "a"),
        (1, "x " * 21, "b"),
        (1, "x " * 21, "b"),
        (2, None, "b"),
    ]
    rows = collect_rows(
        MixPlan(create_corpus_df(spark, docs).withColumnRenamed("line", "slot"))
        .documents()
        .orderBy("doc_id", "epoch")
    )
    expected = [(None, epoch, 3, "one two\tthree") for epoch in range(3)] + [
        (1, 0, 15, " ".join("x" * 15))
    ]
    assert [
        (row["doc_id"], row["epoch"], row["taken"], row["text"]) for row in rows
    ] == expected
    assert all(
        row[name] == f"own {name}"
        for row in rows
        for name in CLASHING_NAMES
        if name != "line"
    )


def test_handles_empty_input_and_empty_text(spark):
    assert MixPlan(create_corpus_df(spark, [])).allocation().isEmpty()
    assert MixPlan(create_corpus_df(spark, [(1, "", "a")])).allocation().select(
        "target", "taken"
    ).collect() == [(0, 0)]
