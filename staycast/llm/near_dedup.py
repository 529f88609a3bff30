"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Identical texts collapse into one ``member``, and members are assigned to LSH buckets by banding their
HyperMinHash registers. Matches are found in two passes, each of which filters candidates by estimated
similarity and then verifies them on the full shingle sets:

1. Each member is verified against at most two of its buckets' leaders. This merges a near-duplicate
   group of any size into one connected component (the ``party`` column) with linear work.
2. In buckets that still span several components, members of different components are compared. Hot
   buckets are first pruned of members with too many unshared shingles to reach the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.evaluation import evaluate_once
from staycast.llm import hyperminhash
from staycast.llm.arrays import to_list_array, run_start_indices, to_struct_array
from staycast.llm.buckets import (
    into_tiles,
    map_tiles,
    iter_candidate_pairs,
    has_multiple_values,
)
from staycast.llm.corpus import (
    content_digest,
    document_key,
    exclude_by_key,
    drop_duplicate_documents,
)
from staycast.llm.words import map_texts, iter_text_batches
from staycast.operators.components import connected_components
from staycast.operators.joins import Lookup
from staycast.sources.scratch import materialize, workspace

THRESHOLD = 0.75
SHINGLE_WORDS = 5
BLOCK_DOCUMENTS = 1_000

# Documents with more shingles than this count as more than one document when sizing blocks.
_DOCUMENT_SHINGLES = 1_000


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, the group's ``component_id``, a ``kept`` flag and ``key`` for each row.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. Groups
    are the connected components of these matches; the document with the lowest id supplies the
    ``component_id`` and is kept. Null ids sort first, and ties are broken by a hash of the text.

    Texts are split on ASCII whitespace with A-Z lowercased, and a text with fewer than ``shingle_words``
    words is a single shingle. Texts that are null or have no words have no shingles and are never grouped.
    Rows with the same id and text get the same result. ``block_documents`` only affects task size.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    matcher = _SimilarityMatcher(threshold, shingle_words)
    block_weight = block_documents * _DOCUMENT_SHINGLES
    texts = docs.select(document_key(), content_digest("text").alias("member"), "text")
    sketch_struct = map_texts(
        matcher.describe, "n_shingles bigint, sketch binary, buckets array<bigint>"
    )
    with workspace() as persist_result:
        sketched_docs = materialize(
            texts.select("key", "member", sketch_struct.alias("it")).select(
                "key", "member", "it.*"
            )
        )
        entries = _find_shared_bucket_entries(sketched_docs)
        sketches, full_texts = _fetch_sketches_and_texts(entries, sketched_docs, docs)

        def merge_components(candidates: DataFrame) -> Lookup:
            # Candidates are the small side of the join (a few per member and bucket). Texts are never broadcast.
            with_texts = Lookup.stored(candidates).attach(full_texts, ["member"])
            edges = map_tiles(
                with_texts, ["seat"], matcher.confirm, "a binary, b binary"
            )
            return Lookup(connected_components(edges).toDF("party", "merged"))

        leader_merges = merge_components(
            _generate_leader_candidates(entries, sketches, matcher, block_weight)
        )
        unresolved = materialize(
            _filter_multi_value_buckets(
                _assign_components(entries, leader_merges), "party"
            )
        )
        unresolved = _prune_hot_buckets(unresolved, full_texts, matcher, block_weight)
        cross_merges = merge_components(
            _generate_cross_component_candidates(
                unresolved, sketches, matcher, block_weight
            )
        )
        return persist_result(
            _assign_group_ids(
                _assign_components(
                    sketched_docs.select("key", "member", "n_shingles"),
                    leader_merges,
                    cross_merges,
                )
            )
        )


def remove_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return the row :func:`find_near_duplicate_groups` keeps for each group, unchanged and without exact duplicates."""
    return exclude_by_key(
        drop_duplicate_documents(docs),
        find_near_duplicate_groups(docs, **options).filter("NOT kept"),
    )


def _find_shared_bucket_entries(sketched_docs: DataFrame) -> DataFrame:
    """Return the distinct entries of buckets with more than one member.

    Exact duplicates keep their ``key`` through joins, here and elsewhere, because salting can only
    spread rows that differ.
    """
    weight = F.greatest("n_shingles", F.lit(_DOCUMENT_SHINGLES)).alias("weight")
    entries = sketched_docs.select(
        "key", "member", "n_shingles", weight, F.explode("buckets").alias("bucket")
    )
    return materialize(
        _filter_multi_value_buckets(entries, "member").drop("key").distinct()
    )


def _fetch_sketches_and_texts(
    entries: DataFrame, sketched_docs: DataFrame, docs: DataFrame
) -> tuple[Lookup, DataFrame]:
    """Return the sketch and text of each member in ``entries``.

    Only each member's first document is fetched, by ``key``, so the corpus join has no hot keys to count and salt.
    """
    members = Lookup.stored(entries.select("member").distinct())
    member_docs = members.attach(
        sketched_docs.select("key", "member", "sketch"), ["member"]
    )
    representatives = Lookup.stored(
        member_docs.groupBy("member", "sketch").agg(F.min("key").alias("key"))
    )
    texts = drop_duplicate_documents(docs.select("doc_id", "text")).select(
        document_key(), "text"
    )
    member_texts = texts.join(
        Lookup(representatives.rows.drop("sketch")).hinted, "key"
    ).select("member", "text")
    return Lookup(representatives.rows.drop("key"), representatives.size), materialize(
        member_texts
    )


def _filter_multi_value_buckets(entries: DataFrame, column: str) -> DataFrame:
    buckets = (
        entries.groupBy("bucket")
        .agg(has_multiple_values(column).alias("varied"))
        .filter("varied")
        .select("bucket")
    )
    return Lookup.stored(buckets).attach(entries, ["bucket"])


def _assign_components(df: DataFrame, *component_maps: Lookup) -> DataFrame:
    df = df.withColumn("party", F.col("member"))
    for component_map in component_maps:
        df = (
            component_map.attach(df, ["party"], "left")
            .withColumn("party", F.coalesce("merged", "party"))
            .drop("merged")
        )
    return materialize(df)


def _select_bucket_leaders(entries: DataFrame, block_weight: int) -> DataFrame:
    """Return each bucket's number of ``blocks`` and its most central member as ``leader``.

    Centrality (``company``) is the total size of all of a member's buckets. Among variants of one
    text, this selects the one closest to the original.
    """
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("size"))
    centrality = (
        Lookup.stored(bucket_sizes)
        .attach(entries, ["bucket"])
        .groupBy("member")
        .agg(F.sum("size").alias("company"))
    )
    return (
        Lookup.stored(centrality)
        .attach(entries, ["member"])
        .groupBy("bucket")
        .agg(
            F.expr(
                "max(struct(company, member AS leader, n_shingles AS leader_size)) AS central"
            ),
            F.ceil(F.sum("weight") / block_weight).alias("blocks"),
        )
        .select("bucket", "central.*", "blocks")
    )


def _generate_leader_candidates(
    entries: DataFrame, sketches: Lookup, matcher: _SimilarityMatcher, block_weight: int
) -> DataFrame:
    """Pair each member with the most similar and the most central of its bucket leaders that pass the sketch filter."""
    leader_pairs = (
        Lookup.stored(_select_bucket_leaders(entries, block_weight))
        .attach(entries, ["bucket"])
        .filter("member <> leader")
        .groupBy("member", "n_shingles", "leader", "leader_size", "company")
        .agg(F.expr("min(xxhash64(bucket, pmod(xxhash64(member), blocks))) AS tile"))
    )
    leader_sketches = sketches.rows.selectExpr(
        "member AS leader", "sketch AS leader_sketch"
    )
    sketch_pairs = Lookup(leader_sketches, sketches.size).attach(
        sketches.attach(leader_pairs, ["member"], costly=True), ["leader"], costly=True
    )

    @F.arrow_udf("double")
    def estimate_similarity(
        sketch_a: pa.Array, sketch_b: pa.Array, size_a: pa.Array, size_b: pa.Array
    ) -> pa.Array:
        registers = map(hyperminhash.from_binary, (sketch_a, sketch_b))
        sizes = (size_a.to_numpy(), size_b.to_numpy())
        return pa.array(
            hyperminhash.estimate_jaccard(*registers, *sizes, matcher.threshold)
        )

    return (
        evaluate_once(
            sketch_pairs,
            estimate=estimate_similarity(
                "sketch", "leader_sketch", "n_shingles", "leader_size"
            ),
        )
        .filter("estimate >= 0")
        .groupBy("member")
        .agg(
            *(
                F.expr(
                    f"max_by(struct(leader, tile), struct({metric}, leader)) AS {metric}"
                )
                for metric in ("estimate", "company")
            )
        )
        .selectExpr("member", "inline(array(estimate, company))")
        .selectExpr("tile", "stack(2, leader, 0, member, 1) AS (member, seat)")
        .distinct()
        .selectExpr(
            "tile",
            "member",
            "member AS party",
            "seat",
            "array_repeat(0, seat) AS partners",
        )
    )


def _prune_hot_buckets(
    entries: DataFrame, texts: DataFrame, matcher: _SimilarityMatcher, block_weight: int
) -> DataFrame:
    """Drop members of hot buckets that provably cannot match another component in the same bucket.

    A shingle found in only one component across the hot buckets adds to the union but never to the
    intersection, which gives an upper bound on Jaccard similarity. Any number of documents that only
    share a passage are therefore ruled out in linear time.
    """
    bucket_flags = entries.groupBy("bucket").agg(
        (F.sum("weight") > block_weight).alias("crowded")
    )
    hot_buckets = Lookup.stored(bucket_flags.filter("crowded"))
    if not hot_buckets.size:
        return entries
    flagged_entries = hot_buckets.attach(entries, ["bucket"], "left")
    hot_entries = flagged_entries.filter("crowded")
    members = Lookup.stored(hot_entries.select("member", "party").distinct()).attach(
        texts, ["member"]
    )
    shingle = F.explode(map_texts(matcher.shingles, "array<bigint>"))
    shingle_entries = members.select("member", "party", shingle.alias("bucket"))
    shared_counts = (
        _filter_multi_value_buckets(shingle_entries, "party")
        .groupBy("member")
        .agg(F.count("*").alias("shared"))
    )
    with_counts = materialize(
        Lookup.stored(shared_counts).attach(hot_entries, ["member"])
    )
    min_unshared = Lookup.stored(
        with_counts.groupBy("bucket").agg(
            F.expr("min(n_shingles - shared) AS fewest_own")
        )
    )
    min_union_size = F.col("n_shingles") + F.col("fewest_own")
    candidates = min_unshared.attach(with_counts, ["bucket"]).filter(
        F.col("shared") / min_union_size >= matcher.threshold
    )
    unresolved = _filter_multi_value_buckets(
        candidates.select(entries.columns), "party"
    )
    return materialize(
        flagged_entries.filter("crowded IS NULL")
        .drop("crowded")
        .unionByName(unresolved)
    )


def _generate_cross_component_candidates(
    entries: DataFrame, sketches: Lookup, matcher: _SimilarityMatcher, block_weight: int
) -> DataFrame:
    """Pair members of different components that share a bucket and pass the sketch filter."""
    tiles = into_tiles(entries, block_weight)
    schema = "tile bigint, member binary, party binary, seat int, partners array<int>"
    return map_tiles(
        sketches.attach(tiles, ["member"]), ["party", "member"], matcher.propose, schema
    )


def _assign_group_ids(members: DataFrame) -> DataFrame:
    groups = (
        members.filter("n_shingles > 0")
        .groupBy("party")
        .agg(F.min("key").alias("first"), F.count("*").alias("n"))
    )
    return (
        Lookup.stored(groups.filter("n > 1").drop("n"))
        .attach(members, ["party"], "left")
        .withColumn("first", F.coalesce("first", "key"))
        .selectExpr(
            "key.doc_id",
            "n_shingles",
            "first.doc_id AS component_id",
            "key = first AS kept",
            "key",
        )
    )


@dataclass(frozen=True)
class _SimilarityMatcher:
    """Sketching, candidate generation and verification steps that run on the executors.

    A candidate row holds a member's position (``seat``) within a ``tile`` and the earlier positions
    to compare it with (``partners``).
    """

    threshold: float
    shingle_words: int

    def _buckets(self, registers: np.ndarray) -> np.ndarray:
        return hyperminhash.band_keys(
            registers, hyperminhash.choose_band_width(self.threshold)
        )

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return the full shingle set of each text."""
        shingle_sets = hyperminhash.shingle_sets(texts, self.shingle_words)
        return pa.array(
            [shingles.view(np.int64) for shingles in shingle_sets], pa.list_(pa.int64())
        )

    def describe(self, texts: pa.Array) -> pa.StructArray:
        """Return the shingle count, sketch and LSH buckets of each text."""
        shingle_sets = hyperminhash.shingle_sets(texts, self.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        registers = hyperminhash.sketch(shingle_sets)
        band_keys = self._buckets(registers[sizes > 0])
        buckets = to_list_array(
            band_keys.ravel(),
            np.repeat(np.flatnonzero(sizes), band_keys.shape[1]),
            len(texts),
        )
        return to_struct_array(
            n_shingles=sizes, sketch=hyperminhash.to_binary(registers), buckets=buckets
        )

    def propose(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Generate candidates by comparing sketches within each tile. Only a pair's first shared bucket emits it."""
        registers = hyperminhash.from_binary(tiles["sketch"])
        sizes = tiles["n_shingles"].to_numpy()
        band_keys = self._buckets(registers)
        bucket = tiles["bucket"].to_numpy()
        pair_batches = [np.empty((2, 0), np.int32)]
        for rows, other_rows in iter_candidate_pairs(tiles, np.ones(len(tiles), bool)):
            is_first_bucket = (
                band_keys[rows, (band_keys[rows] == band_keys[other_rows]).argmax(1)]
                == bucket[rows]
            )
            pairs = np.array(
                [rows[is_first_bucket], other_rows[is_first_bucket]], np.int32
            )
            estimates = hyperminhash.estimate_jaccard(
                *registers[pairs], *sizes[pairs], self.threshold
            )
            pair_batches.append(pairs[:, estimates >= 0])
        rows, other_rows = np.concatenate(pair_batches, axis=1)
        order = np.argsort(rows, kind="stable")
        positions = (
            np.arange(len(tiles)) - run_start_indices(tiles["tile"].to_numpy())
        ).astype(np.int32)
        candidates = tiles.select(["tile", "member", "party"]).append_column(
            "seat", pa.array(positions)
        )
        candidates = candidates.append_column(
            "partners",
            to_list_array(positions[other_rows[order]], rows[order], len(tiles)),
        )
        return candidates.take(np.union1d(rows, other_rows))

    def confirm(self, candidates: pa.RecordBatch) -> pa.RecordBatch:
        """Return edges between components, verified by exact Jaccard similarity. Already connected pairs are skipped."""
        batches = (
            hyperminhash.shingle_sets(texts, self.shingle_words)
            for texts in iter_text_batches(candidates["text"])
        )
        shingle_sets = [shingles for batch in batches for shingles in batch]
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        tiles, positions, components = (
            candidates[name].to_pylist() for name in ("tile", "seat", "party")
        )
        row_by_position = {
            tile_position: row
            for row, tile_position in enumerate(zip(tiles, positions))
        }
        parents: dict[bytes, bytes] = {}
        for row, other_positions in enumerate(candidates["partners"]):
            for position in other_positions.values.to_numpy().tolist():
                other_row = row_by_position[tiles[row], position]
                root_a = _root(parents, components[row])
                root_b = _root(parents, components[other_row])
                if root_a != root_b:
                    n_shared = len(
                        np.intersect1d(
                            shingle_sets[row],
                            shingle_sets[other_row],
                            assume_unique=True,
                        )
                    )
                    if denominator * n_shared >= numerator * (
                        len(shingle_sets[row]) + len(shingle_sets[other_row]) - n_shared
                    ):
                        parents[max(root_a, root_b)] = min(root_a, root_b)
        edges = {"a": list(parents), "b": list(parents.values())}
        return pa.record_batch(
            edges, schema=pa.schema(dict.fromkeys(edges, pa.binary()))
        )


def _root(parents: dict[bytes, bytes], node: bytes) -> bytes:
    while node in parents:
        parent = parents[node]
        parents[node] = parents.get(parent, parent)
        node = parent
    return node
