"""Detect personal data (PII) by bootstrapping context patterns, using only DataFrame operations.

Strict format matches provide the *seeds*. Their surrounding words become *patterns*, which form a
bipartite graph with all identifier-like *values* they occur next to in the corpus. A pattern is trusted
if its words are selective for values rather than common everywhere, and if its values are mostly known
to be of one kind. Trusted patterns label their remaining values, which in turn support more patterns
(Agichtein and Gravano, "Snowball", 2000).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.operators.joins import Lookup
from staycast.sources.scratch import materialize, workspace

ITERATIONS = 3
MIN_CONFIDENCE = 0.8
MIN_SELECTIVITY = 0.05

# Penalty weight of an unlabeled value when scoring a pattern. A value of a different kind has weight 1.
_UNKNOWN_WEIGHT = 0.2
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class _PiiFormat:
    """A regex ``pattern``, a SQL ``hint`` that prefilters texts, and a SQL ``check`` on the matched ``value`` or ``digits``."""

    kind: str
    hint: str
    pattern: str
    check: str


_LUHN_SUM_SQL = """
    aggregate(
        transform(sequence(1, length(digits)), i -> (ascii(substr(digits, -i, 1)) - 48) * (2 - i % 2)),
        0, (total, term) -> total + IF(term > 9, term - 9, term))"""

# The lookbehinds and possessive quantifiers do not change what matches. They keep Java's regex engine
# linear and prevent stack overflows on very long runs of letters or digits.
_SEED_FORMATS = (
    _PiiFormat(
        "email",
        "has_at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    _PiiFormat(
        "ip",
        "has_digit",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(value, '[.]'), part -> double(part) <= 255)",
    ),
    _PiiFormat(
        "card",
        "has_digit",
        r"[0-9](?:[\x20-]?[0-9])++",
        f"IF(length(digits) BETWEEN 13 AND 19, {_LUHN_SUM_SQL} % 10 = 0, false)",
    ),
    _PiiFormat(
        "phone",
        "has_digit",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "length(digits) BETWEEN 9 AND 15",
    ),
)
KINDS = tuple(seed.kind for seed in _SEED_FORMATS)

# Candidate identifiers: an obfuscated email address, seven or more digits with optional separators,
# or any token containing a digit or an at sign.
_TOKEN_PATTERN = r"[\w.%+@-]*[A-Za-z0-9]"
_IDENTIFIER_PATTERNS = (
    r"[\w.%+-]++\x20?[(\[]at[)\]]\x20?[\w-]++(?:(?:\x20?[(\[]dot[)\]]\x20?|\.)[\w-]++)++",
    rf"[(+]?[0-9](?:[\x20()./-]{{0,2}}[0-9]){{6,}}+(?:{_TOKEN_PATTERN})?",
    rf"(?=[A-Za-z._%+-]*+[0-9@]){_TOKEN_PATTERN}",
)
_CANDIDATE_FORMAT = _PiiFormat(
    "candidate",
    "has_at OR has_digit OR contains(text, '(at)') OR contains(text, '[at]')",
    rf"(?<![\w.%+@-])(?:{'|'.join(_IDENTIFIER_PATTERNS)})",
    "length(value) >= 6",
)
_FORMATS = (*_SEED_FORMATS, _CANDIDATE_FORMAT)


def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    iterations: int = ITERATIONS,
    min_confidence: float = MIN_CONFIDENCE,
    min_selectivity: float = MIN_SELECTIVITY,
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``start``, exclusive ``end``, ``kind``, ``is_seed``, ``confidence``).

    Seeds are the leftmost non-overlapping matches for each of the :data:`KINDS` that pass validation.
    ``known`` optionally supplies more identifiers as ``value`` and an arbitrary ``kind``. A learned value
    is reported wherever it occurs outside a seed; ties between kinds go to the name that sorts last. Each
    of the ``iterations`` propagates labels one step further from the seeds. At least ``min_selectivity``
    of all occurrences of a pattern's words must be next to a value. Span offsets are in code points, and
    spans are sorted by start.

    A null text has no spans. Ids may be null or duplicated; every row gets its own result, and duplicate
    rows do not increase a pattern's support.
    """
    with workspace() as persist_result:
        doc_matches = materialize(_extract_format_matches(docs))
        mentions = materialize(_extract_mentions(doc_matches))
        seeds = mentions.filter("is_seed").withColumn("confidence", F.lit(1.0))
        seed_labels = seeds.select("value", "kind", "confidence")
        if known is not None:
            seed_labels = seed_labels.union(
                known.select("value", "kind")
                .dropna()
                .select(F.lower("value"), "kind", F.lit(1.0))
            )
        graph = _build_pattern_graph(mentions, docs, min_confidence, min_selectivity)
        labels = _bootstrap(graph, seed_labels, iterations, min_confidence)
        detections = seeds.unionByName(
            labels.attach(mentions.filter("NOT is_seed").drop("kind"), ["value"])
        )
        span = F.struct("start", "end", "kind", "is_seed", "confidence")
        spans = detections.groupBy("row").agg(
            F.sort_array(F.collect_list(span)).alias("spans")
        )
        return persist_result(
            doc_matches.join(spans, "row", "left").select(
                "doc_id", F.coalesce("spans", F.array()).alias("spans")
            )
        )


def _extract_format_matches(docs: DataFrame) -> DataFrame:
    """Extract every format's matches into ``pieces``, each with the length, prefix and suffix of the preceding gap."""

    def extract_matches(pii_format: _PiiFormat) -> Column:
        def build_match(gap: Column, value: Column) -> Column:
            return F.struct(
                F.lit(pii_format.kind).alias("kind"),
                F.length(gap).alias("gap"),
                F.left(gap, F.lit(_CONTEXT_CHARS)).alias("gap_start"),
                F.right(gap, F.lit(_CONTEXT_CHARS)).alias("before"),
                value.alias("value"),
            )

        matches = F.zip_with(
            F.split("text", pii_format.pattern),
            F.regexp_extract_all("text", F.lit(pii_format.pattern), 0),
            build_match,
        )
        return F.when(F.expr(pii_format.hint), matches).otherwise(F.array())

    flagged_docs = docs.selectExpr(
        "doc_id",
        "text",
        "contains(text, '@') AS has_at",
        "text RLIKE '[0-9]' AS has_digit",
    )
    row_id = F.monotonically_increasing_id().alias("row")
    return flagged_docs.select(
        "doc_id", row_id, F.concat(*map(extract_matches, _FORMATS)).alias("pieces")
    )


def _extract_mentions(doc_matches: DataFrame) -> DataFrame:
    """Return all seeds and the candidates that do not overlap a seed, with their offsets and context ``patterns``."""
    match_window = Window.partitionBy("row", "kind").orderBy("number")
    validation_cases = " ".join(
        f"WHEN '{pii_format.kind}' THEN {pii_format.check}" for pii_format in _FORMATS
    )
    matches = (
        doc_matches.select("row", F.posexplode("pieces").alias("number", "piece"))
        .select("row", "number", "piece.*")
        .repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(match_window))
        .withColumn("after", F.lead("gap_start").over(match_window))
        .withColumn("digits", F.regexp_replace("value", "[^0-9]", ""))
        .filter(f"value IS NOT NULL AND CASE kind {validation_cases} END")
        .withColumns(
            {
                "start": F.col("end") - F.length("value"),
                "is_seed": F.col("kind") != _CANDIDATE_FORMAT.kind,
            }
        )
    )
    doc_window = Window.partitionBy("row")
    prev_seed_end = F.max(F.when(F.col("is_seed"), F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(F.col("is_seed"), F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    return (
        matches.withColumn(
            "overlaps",
            (prev_seed_end > F.col("start")) | (next_seed_start < F.col("end")),
        )
        .filter("is_seed OR overlaps IS NOT true")
        .withColumns({"value": F.lower("value"), "patterns": _context_patterns()})
        .select("row", "kind", "is_seed", "start", "end", "value", "patterns")
    )


def _extract_words(column: str) -> Column:
    return F.regexp_extract_all(F.lower(column), F.lit(r"\p{L}+"), 0)


def _bigram(first: Column, second: Column) -> Column:
    return F.concat(first, F.lit(" "), second)


def _context_patterns() -> Column:
    """Return a value's preceding word, preceding bigram and following bigram, each with ``side`` and ``has_letters``."""
    before = F.reverse(_extract_words("before"))
    after = _extract_words("after")
    contexts = [
        ("before", F.get(before, 0)),
        ("before", _bigram(F.get(before, 1), F.get(before, 0))),
        ("after", _bigram(F.get(after, 0), F.get(after, 1))),
    ]
    has_letters = F.col("value").rlike("[A-Za-z]").alias("has_letters")
    patterns = (
        F.struct(words.alias("words"), F.lit(side).alias("side"), has_letters)
        for side, words in contexts
    )
    return F.array(*patterns)


def _build_pattern_graph(
    mentions: DataFrame, docs: DataFrame, min_confidence: float, min_selectivity: float
) -> DataFrame:
    """Return pattern-value edges for patterns that have enough distinct values and are selective across the corpus."""
    edges = mentions.select(F.explode("patterns").alias("pattern"), "value").filter(
        "pattern.words IS NOT NULL"
    )
    edges = materialize(edges.groupBy("pattern", "value").count())
    candidate_patterns = Lookup.stored(
        edges.groupBy("pattern")
        .agg(
            F.sum("count").alias("uses"), F.expr("count(*) / (count(*) + 1) AS at_best")
        )
        .filter(F.col("at_best") >= min_confidence)
        .select("pattern", "pattern.words", "uses")
    )
    word_pairs = F.arrays_zip(
        "word", F.slice("word", 2, F.size("word")).alias("following")
    )
    ngrams = (
        docs.select(_extract_words("text").alias("word"))
        .select(F.inline(word_pairs))
        .select(
            F.explode(
                F.array("word", _bigram(F.col("word"), F.col("following")))
            ).alias("words")
        )
    )
    if candidate_patterns.is_small:
        ngrams = ngrams.join(candidate_patterns.hinted, "words", "left_semi")
    pattern_counts = candidate_patterns.rows.join(
        ngrams.groupBy("words").count(), "words"
    )
    selective_patterns = Lookup.stored(
        pattern_counts.filter(F.col("uses") >= min_selectivity * F.col("count")).select(
            "pattern"
        )
    )
    return materialize(selective_patterns.attach(edges.drop("count"), ["pattern"]))


def _bootstrap(
    graph: DataFrame, seeds: DataFrame, iterations: int, min_confidence: float
) -> Lookup:
    """Propagate seed labels through the graph and return each labeled ``value`` with its ``kind`` and ``confidence``."""
    labels = Lookup.stored(_select_best_label(seeds))
    for _ in range(iterations):
        edges = labels.attach(graph, ["value"], "left")
        trusted_patterns = Lookup.stored(
            _score_patterns(edges).filter(F.col("confidence") >= min_confidence)
        )
        unlabeled_edges = edges.filter("kind IS NULL").select("pattern", "value")
        new_labels = Lookup.stored(
            _select_best_label(
                trusted_patterns.attach(unlabeled_edges, ["pattern"], costly=True)
            )
        )
        if not new_labels.size:
            break
        labels = Lookup(
            labels.rows.union(new_labels.rows), labels.size + new_labels.size
        )
    return labels


def _select_best_label(labels: DataFrame) -> DataFrame:
    best = F.max(F.struct("confidence", "kind")).alias("best")
    return (
        labels.groupBy("value")
        .agg(best)
        .select("value", "best.kind", "best.confidence")
    )


def _score_patterns(edges: DataFrame) -> DataFrame:
    """Return each pattern's most likely kind and its confidence.

    Confidence is that kind's weighted share of the pattern's values, smoothed with one negative
    pseudo-count. Decimal sums are independent of row order, so reruns trust the same patterns.
    """
    weight = F.when(F.isnull("kind"), _UNKNOWN_WEIGHT).otherwise(1)
    support, weight = (
        F.sum(column.cast("decimal(7, 6)")) for column in (F.col("confidence"), weight)
    )
    return (
        edges.groupBy("pattern", "kind")
        .agg(support.alias("support"), weight.alias("weight"))
        .groupBy("pattern")
        .agg(
            F.max(F.struct("support", "kind")).alias("best"),
            F.sum("weight").alias("weight"),
        )
        .selectExpr(
            "pattern",
            "best.kind",
            "double(best.support) / double(weight + 1) AS confidence",
        )
    )
