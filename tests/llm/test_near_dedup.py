import random
from itertools import combinations

import numpy as np
import pytest

from staycast.llm import hyperminhash, near_dedup
from staycast.llm.buckets import into_tiles
from staycast.llm.near_dedup import find_near_duplicate_groups, remove_near_duplicates
from staycast.llm.reports import near_duplicates
from tests.llm.support import (
    create_documents_df,
    documents,
    collect_sorted,
    generate_words,
    lower_ascii,
    split_words,
)
from tests.support import read_table_rows


def brute_force_dedup(texts_by_id):
    shingles = {}
    for doc_id, text in sorted(texts_by_id.items()):
        words = split_words(lower_ascii(text))
        shingles[doc_id] = {
            " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        if (overlap := len(shingles_a & shingles_b)) and 100 * overlap >= 75 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def collect_summary(df):
    return [
        (row["doc_id"], row["n_shingles"], row["component_id"], row["kept"])
        for row in collect_sorted(df)
    ]


def generate_variants(rng, length, count, max_changes):
    original = generate_words(rng, length)
    for _ in range(count):
        changed_positions = set(rng.sample(range(length), rng.randint(0, max_changes)))
        yield " ".join(
            generate_words(rng, 1)[0] if pos in changed_positions else word
            for pos, word in enumerate(original)
        )


def sketch_random_sets(size, overlap, count):
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (count, 2 * size - overlap), np.uint64
    )
    return (
        hyperminhash.sketch(list(np.sort(hash_sets)))
        for hash_sets in (hashes[:, :size], hashes[:, -size:])
    )


@pytest.mark.parametrize("size", [7, 70, 7_000])
def test_pairs_at_jaccard_threshold_become_candidates(size):
    a, b = sketch_random_sets(size, size * 6 // 7, 300)
    band_width = hyperminhash.choose_band_width(0.75)
    sizes = np.full(300, size)
    estimates = hyperminhash.estimate_jaccard(a, b, sizes, sizes, 0.75)
    assert (
        (hyperminhash.band_keys(a, band_width) == hyperminhash.band_keys(b, band_width))
        .any(1)
        .all()
    )
    assert estimates.min() > 0
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)


def test_expected_collisions_match_observed_for_disjoint_sets():
    a, b = sketch_random_sets(1_000, 0, 200)
    observed = ((a[:, None] == b[None]) & (b[None] > 0)).sum(2).mean()
    assert hyperminhash.expected_collisions(np.array([1_000]), np.array([1_000]))[
        0
    ] == pytest.approx(observed, rel=0.1)


def test_sample_report_matches_brute_force(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_dir, "documents")
    }
    assert collect_summary(near_duplicates(spark, sample_dir)) == brute_force_dedup(
        texts
    )


def test_large_clusters_near_threshold_match_brute_force_with_small_blocks(
    spark, no_broadcasts
):
    rng = random.Random(0)
    chain_words = generate_words(rng, 400)
    texts = [
        *generate_variants(rng, 60, 150, 3),
        *generate_variants(rng, 200, 60, 8),
        *generate_variants(rng, 12, 40, 1),
    ]
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 300, 10)]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(documents(spark, texts), block_documents=16)
    assert collect_summary(groups_df) == brute_force_dedup(dict(enumerate(texts)))


@pytest.fixture
def compared(monkeypatch):
    """Return a list that records the size of each bucket sent for pairwise comparison."""
    bucket_sizes = []

    def spy_into_tiles(entries, block_weight):
        bucket_sizes.extend(
            row["count"] for row in entries.groupBy("bucket").count().collect()
        )
        return into_tiles(entries, block_weight)

    monkeypatch.setattr(near_dedup, "into_tiles", spy_into_tiles)
    return bucket_sizes


def test_documents_that_share_a_long_passage_are_not_paired(spark, compared):
    rng = random.Random(2)
    passage = generate_words(rng, 200)
    texts = [
        " ".join(passage + generate_words(rng, rng.randint(20, 120)))
        for _ in range(600)
    ]
    groups_df = find_near_duplicate_groups(documents(spark, texts), block_documents=20)
    assert collect_summary(groups_df) == brute_force_dedup(dict(enumerate(texts)))
    assert max(compared, default=0) < len(texts) / 3


def test_groups_variants_of_one_document_without_all_pairs_comparison(spark, compared):
    rng = random.Random(3)
    original = generate_words(rng, 150)
    changes = [rng.sample(range(150), 3) for _ in range(5_000)] + [[]]
    texts = [
        " ".join(f"v{n}" if i in positions else word for i, word in enumerate(original))
        for n, positions in enumerate(changes)
    ]
    assert {
        row[2]
        for row in collect_summary(find_near_duplicate_groups(documents(spark, texts)))
    } == {0}
    assert compared == []


def test_edge_case_texts_match_brute_force(spark):
    long_text = " ".join(generate_words(random.Random(1), 300_000))
    texts = [
        None,
        None,
        "",
        " ",
        "One two",
        "one\tTWO\n",
        "one two three",
        "É",
        "é",
        long_text,
        long_text + " more",
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "z " * 5,
        "z " * 7,
        "z " * 4,
    ]
    assert collect_summary(
        find_near_duplicate_groups(documents(spark, texts))
    ) == brute_force_dedup(dict(enumerate(texts)))


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    docs_df = create_documents_df(
        spark,
        [
            (None, "a"),
            (1, "A"),
            (2, "b"),
            (2, "b"),
            (3, "c"),
            (3, "B"),
            (4, None),
            (5, None),
        ],
    )
    expected_df = create_documents_df(
        spark, [(None, "a"), (2, "b"), (3, "c"), (4, None), (5, None)]
    )
    assert collect_sorted(remove_near_duplicates(docs_df)) == collect_sorted(
        expected_df
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
