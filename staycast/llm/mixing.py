"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled and concatenated into a word stream (keyed by the ``tape`` column),
which is repeated if needed and split into fixed-size blocks. Van der Corput points, mapped through the
sources' cumulative shares, assign a source to each output slot; a source's n-th slot gets its n-th
block. Any contiguous range of slots therefore approximates the target proportions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.corpus import (
    document_key,
    pack_documents,
    row_with_text,
    drop_duplicate_documents,
)
from staycast.operators.joins import Lookup
from staycast.operators.ordered import with_cumulative_weights
from staycast.sources.scratch import materialize

WEIGHT_CYCLE = (5, 2, 1)
MAX_EPOCHS = 3
BLOCK_WORDS = 2_048

_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]"


class MixPlan:
    """Sampling plan for a mix of ``share`` times the corpus word count. ``docs`` must have a ``source`` column.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, or a sequence assigned round-robin to
    the sources in code point order, nulls last. Sources without a positive weight are excluded. Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other
    sources by weight. Target word counts are met exactly, so at most one document per source is
    truncated. The mix is deterministic for a given seed.

    A null source is treated as a regular source. Texts that are null or have no words have size 0 and
    are never sampled. Rows with the same id and text are deduplicated and assigned to the first of their
    sources in sort order. Ids may be null.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame | Sequence[float] = WEIGHT_CYCLE,
        share: float = 1.0,
        max_epochs: int = MAX_EPOCHS,
        block_words: int = BLOCK_WORDS,
        seed: int = 0,
    ):
        self._docs = docs
        self._block_words = block_words
        self._seed = seed
        word_count = F.coalesce(
            F.regexp_count("text", F.lit(f"{_WORD}+")), F.lit(0)
        ).cast("long")
        doc_sizes = docs.select(
            document_key(), _source_join_key().alias("tape"), word_count.alias("size")
        )
        self._sizes = materialize(
            doc_sizes.groupBy("key", "size").agg(F.min("tape").alias("tape"))
        )
        sources = materialize(
            self._sizes.groupBy("tape").agg(F.sum("size").alias("source_size"))
        )
        self._sources = Lookup(
            _with_targets(
                materialize(_with_weights(sources, weights)), share, max_epochs
            )
        )

    def schedule(self) -> DataFrame:
        """Return the mix as document segments, to be read in ``slot``, ``offset`` order. Slot numbers have gaps.

        A segment covers ``n_words`` words starting at ``first_word`` of document ``key``, in one ``epoch``.
        """
        return (
            self._pieces().join(self._slots(), ["tape", "block"]).drop("tape", "block")
        )

    def allocation(self) -> DataFrame:
        """Return each document's ``doc_id``, ``size`` and words ``taken``, with its source's ``source_size`` and ``target``."""
        sampled_word_counts = (
            self.schedule().groupBy("key").agg(F.sum("n_words").alias("taken"))
        )
        return (
            self._sources.attach(self._sizes, ["tape"])
            .join(sampled_word_counts, "key", "left")
            .selectExpr(
                "key.doc_id",
                "size",
                "source_size",
                "target",
                "coalesce(taken, 0) AS taken",
                "tape.source",
            )
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled document and ``epoch``, with its first ``slot`` and number of words ``taken``.

        Partially sampled documents have their text truncated. The three added columns overwrite any
        existing columns with the same names.
        """
        samples = self.schedule().groupBy("key", "epoch", "size")
        samples = samples.agg(
            F.min("slot").alias("slot"), F.sum("n_words").alias("taken")
        )
        truncated_text = F.regexp_substr(
            "row.text", F.format_string(f"^(?:{_SPACE}*+{_WORD}++){{%d}}+", "taken")
        )
        row = F.when(
            F.expr("taken < size"), row_with_text(self._docs, truncated_text)
        ).otherwise(F.col("row"))
        for name in ("epoch", "slot", "taken"):
            row = row.withField(name, F.col(name))
        sampled_docs = pack_documents(drop_duplicate_documents(self._docs)).join(
            Lookup.stored(samples).hinted, "key"
        )
        return sampled_docs.select(F.inline(F.array(row)))

    def _pieces(self) -> DataFrame:
        """Split each source's shuffled documents into segments at block boundaries, up to the source's quota."""
        block_words = self._block_words
        sort_key = F.struct(F.xxhash64(F.lit(self._seed), "key"), "key")
        shuffled = with_cumulative_weights(
            self._sizes.filter("size > 0").withColumn("turn", sort_key),
            ["tape"],
            "turn",
            "size",
        )
        doc_offsets = shuffled.selectExpr("tape", "key", "size", "running - size AS at")
        return (
            self._sources.attach(doc_offsets, ["tape"], costly=True)
            .filter("at < quota")
            .withColumn(
                "epoch",
                F.expr("explode(sequence(0L, (quota - at - 1) DIV source_size))"),
            )
            .withColumn("start", F.expr("epoch * source_size + at"))
            .withColumn("stop", F.expr("least(start + size, quota)"))
            .withColumn(
                "block",
                F.expr(
                    f"explode(sequence(start DIV {block_words}, (stop - 1) DIV {block_words}))"
                ),
            )
            .withColumn("cut", F.expr(f"greatest(start, block * {block_words})"))
            .selectExpr(
                *("tape", "block", "key", "size", "epoch"),
                f"cut % {block_words} AS offset",
                "cut - start AS first_word",
                f"least(stop, (block + 1) * {block_words}) - cut AS n_words",
            )
        )

    def _slots(self) -> DataFrame:
        """Assign each ``slot`` a source and a ``block`` index within that source.

        The first 2 ** k van der Corput points, scaled by 2 ** k, are a permutation of ``range(2 ** k)``.
        A source whose interval covers n of them therefore gets exactly n slots. Points outside every
        interval are skipped.
        """
        source_blocks = self._sources.rows.filter("quota > 0")
        source_blocks = source_blocks.selectExpr(
            "tape", f"(quota - 1) DIV {self._block_words} + 1 AS blocks"
        )
        n_blocks, n_sources = source_blocks.selectExpr(
            "coalesce(sum(blocks), 0)", "greatest(count(*), 1)"
        ).first()
        n_bits = max(n_blocks - 1, 1).bit_length()
        cell_width = max(n_blocks // n_sources, 1)
        # Bin into equal-width cells to turn the point-in-interval range join into an equi-join.
        intervals = with_cumulative_weights(
            source_blocks, [], "tape", "blocks"
        ).selectExpr(
            "tape",
            "running - blocks AS low",
            "running AS high",
            f"explode(sequence((running - blocks) DIV {cell_width}, (running - 1) DIV {cell_width})) AS cell",
        )
        bit_reversal_sql = " | ".join(
            f"shiftleft(shiftright(id, {bit}) & 1, {n_bits - 1 - bit})"
            for bit in range(n_bits)
        )
        points = source_blocks.sparkSession.range(1 << n_bits).selectExpr(
            "id AS slot", f"{bit_reversal_sql} AS point"
        )
        candidates = Lookup.stored(intervals).attach(
            points.withColumn("cell", F.expr(f"point DIV {cell_width}")), ["cell"]
        )
        slots = candidates.filter("low <= point AND point < high").selectExpr(
            "tape", "slot", "1 AS one"
        )
        return with_cumulative_weights(slots, ["tape"], "slot", "one").selectExpr(
            "tape", "running - 1 AS block", "slot"
        )


def _source_join_key() -> Column:
    """Build a non-null join key from ``source`` that sorts the null source last."""
    return F.struct(
        F.isnull("source").alias("unnamed"),
        F.col("source").cast("string").alias("source"),
    )


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_source_join_key().alias("tape")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        weighted = sources.join(source_weights, "tape", "left")
    else:
        ranked = with_cumulative_weights(
            sources.withColumn("one", F.lit(1)), [], "tape", "one"
        )
        weight_index = ((F.col("running") - 1) % len(weights)).cast("int")
        weighted = ranked.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
        )
    return weighted.selectExpr("tape", "source_size", "greatest(weight, 0D) AS weight")


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add target word counts by water-filling, redistributing the excess of capped sources to the rest by weight."""
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (capacity <= weight * words_per_weight)
        remaining_words, uncapped_weight = sources.select(
            F.sum("source_size") * share
            - F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            break
        words_per_weight = remaining_words / uncapped_weight
    target = F.least(capacity, weight * words_per_weight)
    return sources.select(
        "tape",
        "source_size",
        target.alias("target"),
        F.round(target).cast("long").alias("quota"),
    )
