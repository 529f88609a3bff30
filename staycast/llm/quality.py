"""Score document quality with weak supervision.

Labeling rules vote good or bad, or abstain. Expectation-maximization estimates each rule's accuracy
from their agreement alone, and a document is kept if its posterior probability of being good is high
enough (Dawid and Skene, 1979). A single bad vote therefore does not necessarily reject a document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.evaluation import evaluate_once
from staycast.llm.arrays import is_run_start, to_struct_array
from staycast.llm.words import NON_SPACE, TokenizedTexts, dictionary_encode, map_texts
from staycast.sources.scratch import materialize

GOOD, BAD = 1, -1

# The most common function words in English, French, German and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for was on with as be by are this at from have not
    de la le et les des en un du une que pour est par dans qui sur pas avec au
    der die und den von das zu mit sich für auf ist nicht im dem ein eine als
    el y los del se las por con su no una para es al lo
""".split()

# Common English insults.
ABUSIVE_WORDS = """
    asshole bastard bitch clown cretin dickhead disgusting dumb dumbass idiot imbecile jackass jerk loser
    moron motherfucker pathetic scum scumbag shithead slut stupid trash whore worthless
""".split()

# Fast path: most words are bare (letters only, lowercase after the first) and count as plain without further checks.
_BARE_WORD_PATTERN = r"^\pL\p{Ll}*$"

# Signals that count the words matching a pattern. None of these patterns can match a bare word.
_WORD_PATTERNS = {
    "n_letterless_words": r"^\PL+$",
    "n_shouted_words": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "n_noisy_words": r"[!?#*$%&|<>~^=]{2}",
    "n_sentence_ends": r"""[\pL\pN][.!?]["')”»]?$""",
}
_ABUSIVE_WORD_PATTERN = rf"(?i)^[[:punct:]]*({'|'.join(ABUSIVE_WORDS)})s?[[:punct:]]*$"
_PLAIN_WORD_PATTERN = (
    r"""^["'(“«¿¡]?\pL[\p{Ll}\p{Lo}\pM'’-]*["')”»]?[.,;:!?]?["')”»]?$"""
)

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_dup_line_words",
    "n_stutters",
    "n_plain_words",
    "n_function_words",
    *_WORD_PATTERNS,
    "n_abusive_words",
)

# Documents that are too short or too repetitive are rejected regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class Rule:
    """A labeling rule that votes when its SQL condition on the :data:`SIGNALS` is true and abstains otherwise."""

    name: str
    vote: int
    condition: str


_ABUSE_CONDITION = "n_abusive_words >= greatest(2, 0.002 * n_words)"
_PROSE_CONDITION = f"n_plain_words >= 0.7 * n_words AND NOT ({_ABUSE_CONDITION})"

RULES = (
    Rule(
        "function_words",
        GOOD,
        f"{_PROSE_CONDITION} AND n_function_words > 0.1 * n_words",
    ),
    Rule(
        "sentences",
        GOOD,
        f"{_PROSE_CONDITION} AND n_words BETWEEN 3 * n_sentence_ends + 1 AND 60 * n_sentence_ends",
    ),
    Rule("varied", GOOD, f"{_PROSE_CONDITION} AND n_repeat_words < 0.3 * n_words"),
    Rule("few_plain_words", BAD, "n_plain_words < 0.6 * n_words"),
    Rule("no_function_words", BAD, "n_function_words < 0.03 * n_words"),
    Rule("odd_word_length", BAD, "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("symbols", BAD, "n_symbols > 0.1 * n_words"),
    Rule("letterless", BAD, "n_letterless_words > 0.2 * n_words"),
    Rule("shouting", BAD, "n_shouted_words > 0.3 * n_words"),
    Rule("punctuation_runs", BAD, "n_noisy_words > 0.1 * n_words"),
    Rule("stutter", BAD, "n_stutters > 0.2 * n_words"),
    Rule("repeated_lines", BAD, "n_dup_line_words > 0.3 * n_words"),
    Rule("abuse", BAD, _ABUSE_CONDITION),
)

# Fitting collects one count per vote combination to the driver, so at most 2 ** MAX_RULES rows.
MAX_RULES = 20

# Priors for how often a rule fires on its target class (true positive rate) and on the other class
# (false positive rate), and the prior strength as a pseudo-count of documents.
_PRIOR_HIT_RATE = 0.3
_PRIOR_SLIP_RATE = 0.02
_PRIOR_DOCUMENTS = 10
# Rates are clipped because rules are never fully independent. The middle bound keeps the latent
# classes aligned with good and bad, even in a corpus that contains only one of them.
_LOWEST_RATE = 0.005
_MIDDLE_RATE = 0.1
_HIGHEST_RATE = 0.95
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents and each rule's true positive (hit) and false positive (slip) rates."""

    rules: Sequence[Rule]
    good_share: float
    hit_rates: np.ndarray
    slip_rates: np.ndarray

    def accuracies(self) -> np.ndarray:
        """Return each rule's probability of being correct when it votes."""
        class_priors = np.array(
            [
                self.good_share if rule.vote == GOOD else 1 - self.good_share
                for rule in self.rules
            ]
        )
        return (
            class_priors
            * self.hit_rates
            / (class_priors * self.hit_rates + (1 - class_priors) * self.slip_rates)
        )

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the intercept (log odds of good when all rules abstain) and the weight each rule's vote adds."""
        votes = np.array([rule.vote for rule in self.rules])
        abstain_weights = votes * np.log((1 - self.hit_rates) / (1 - self.slip_rates))
        vote_weights = votes * np.log(self.hit_rates / self.slip_rates)
        return (
            math.log(self.good_share / (1 - self.good_share))
            + abstain_weights.sum().item(),
            vote_weights - abstain_weights,
        )

    def probability(self) -> Column:
        """Return the posterior probability that a document is good."""
        intercept, weights = self.log_odds()
        terms = (
            F.when(F.expr(rule.condition), float(weight)).otherwise(0)
            for rule, weight in zip(self.rules, weights)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))

    def keeps(self, min_probability: float) -> Column:
        """Return whether a document passes the base filter and has a posterior of at least ``min_probability``."""
        return ~F.expr(BASE_FAILURE_CONDITION) & (self.probability() >= min_probability)


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the :data:`SIGNALS`, ``base_failed``, ``kept``, ``quality`` and ``objections`` for each row.

    ``quality`` is the posterior probability, and ``objections`` lists the rules that voted bad. A null
    text has no words and fails the base filter. ``min_probability`` is inclusive. Ids are only passed
    through, so rows with null or duplicate ids are counted and scored individually.
    """
    signals = materialize(_with_signals(docs.select("doc_id", "text")))
    model = fit_label_model(signals, rules)
    violated_rules = [
        F.when(F.expr(rule.condition), rule.name) for rule in rules if rule.vote == BAD
    ]
    return signals.withColumns(
        {
            "base_failed": F.expr(BASE_FAILURE_CONDITION),
            "kept": model.keeps(min_probability),
            "quality": model.probability(),
            "objections": F.array_compact(F.array(*violated_rules)).cast(
                "array<string>"
            ),
        }
    )


def remove_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` keeps, unchanged. Texts are read twice and never shuffled."""
    model = fit_label_model(_with_signals(docs.select("text")), rules)
    docs_with_signals = _with_signals(docs.select(F.struct("*").alias("row"), "text"))
    return docs_with_signals.filter(model.keeps(min_probability)).select("row.*")


def fit_label_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies by expectation-maximization over the row counts of each vote combination."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"a label model takes 1 to {MAX_RULES} rules")
    vote_bitmask = sum(
        F.when(F.expr(rule.condition), 1 << bit).otherwise(0)
        for bit, rule in enumerate(rules)
    )
    vote_counts = (
        signals.groupBy(vote_bitmask.alias("cast")).count().toArrow().sort_by("cast")
    )
    vote_matrix = vote_counts["cast"].to_numpy()[:, None] >> np.arange(len(rules)) & 1
    model = LabelModel(
        rules,
        0.5,
        np.full(len(rules), _PRIOR_HIT_RATE),
        np.full(len(rules), _PRIOR_SLIP_RATE),
    )
    p_good = _expectation_step(model, vote_matrix)
    while True:
        model = _maximization_step(
            rules, vote_matrix, vote_counts["count"].to_numpy(), p_good
        )
        prev_p_good = p_good
        p_good = _expectation_step(model, vote_matrix)
        if np.all(np.abs(p_good - prev_p_good) < _TOLERANCE):
            return model


def _expectation_step(model: LabelModel, vote_matrix: np.ndarray) -> np.ndarray:
    intercept, weights = model.log_odds()
    return 1 / (1 + np.exp(-intercept - vote_matrix @ weights))


def _maximization_step(
    rules: Sequence[Rule],
    vote_matrix: np.ndarray,
    counts: np.ndarray,
    p_good: np.ndarray,
) -> LabelModel:
    def estimate_vote_rates(class_probs: np.ndarray, prior: float) -> np.ndarray:
        return (counts @ (class_probs * vote_matrix) + prior * _PRIOR_DOCUMENTS) / (
            counts @ class_probs + _PRIOR_DOCUMENTS
        )

    p_target_class = np.column_stack(
        [p_good if rule.vote == GOOD else 1 - p_good for rule in rules]
    )
    return LabelModel(
        rules,
        float(counts @ p_good + _PRIOR_DOCUMENTS)
        / float(counts.sum() + 2 * _PRIOR_DOCUMENTS),
        estimate_vote_rates(p_target_class, _PRIOR_HIT_RATE).clip(
            _MIDDLE_RATE, _HIGHEST_RATE
        ),
        estimate_vote_rates(1 - p_target_class, _PRIOR_SLIP_RATE).clip(
            _LOWEST_RATE, _MIDDLE_RATE
        ),
    )


def _with_signals(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its quality signal columns."""
    other_columns = [name for name in df.columns if name != "text"]
    signals = map_texts(_measure, ", ".join(f"{name} bigint" for name in SIGNALS))
    return evaluate_once(df, signals=signals).select(*other_columns, "signals.*")


def _measure(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts(texts, NON_SPACE, lower=False)

    def map_to_words(vocab_values: pa.Array) -> np.ndarray:
        return vocab_values.to_numpy(zero_copy_only=False)[words.ids]

    is_non_bare = pc.invert(
        pc.match_substring_regex(words.vocabulary, _BARE_WORD_PATTERN)
    )
    non_bare_vocab = words.vocabulary.filter(is_non_bare)

    def match_non_bare_words(pattern: str) -> np.ndarray:
        return map_to_words(
            pc.replace_with_mask(
                is_non_bare,
                is_non_bare,
                pc.match_substring_regex(non_bare_vocab, pattern),
            )
        )

    is_adjacent_repeat = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    dup_line_text_indices, dup_line_word_counts = _find_duplicate_lines(words)
    word_signals = {
        "word_chars": map_to_words(pc.utf8_length(words.vocabulary)),
        "n_repeat_words": _repeated_window_mask(words, 3),
        "n_stutters": is_adjacent_repeat,
        "n_plain_words": (
            ~map_to_words(is_non_bare) | match_non_bare_words(_PLAIN_WORD_PATTERN)
        )
        & ~is_adjacent_repeat,
        "n_function_words": map_to_words(
            pc.is_in(words.vocabulary, pa.array(FUNCTION_WORDS))
        ),
        "n_abusive_words": map_to_words(
            pc.match_substring_regex(words.vocabulary, _ABUSIVE_WORD_PATTERN)
        ),
    } | {
        name: match_non_bare_words(pattern) for name, pattern in _WORD_PATTERNS.items()
    }
    symbol_offsets = np.flatnonzero(words.bytes.mask(rb"[#*$%&|<>]"))
    signals = {name: words.totals(values) for name, values in word_signals.items()} | {
        "n_words": words.counts,
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.bytes.offsets)),
        "n_dup_lines": np.bincount(dup_line_text_indices, minlength=len(texts)),
        "n_dup_line_words": np.bincount(
            dup_line_text_indices, dup_line_word_counts, len(texts)
        ).astype(np.int64),
    }
    return to_struct_array(**{name: signals[name] for name in SIGNALS})


def _find_duplicate_lines(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and word count of each non-blank line that duplicates an earlier line in its text."""
    line_offsets = np.concatenate(
        [[0], np.flatnonzero(words.bytes.data == ord("\n")) + 1]
    )
    line_ids, _ = dictionary_encode(words.bytes.data, line_offsets)
    text_indices = words.bytes.owners(line_offsets[:-1])
    word_counts = np.diff(np.searchsorted(words.starts, line_offsets))
    is_duplicate = pd.Index(text_indices * len(line_ids) + line_ids).duplicated() & (
        word_counts > 0
    )
    return text_indices[is_duplicate], word_counts[is_duplicate]


def _repeated_window_mask(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    starts = np.flatnonzero(words.remaining() >= ngram_size)
    # Polynomial hash of the text index and word ids. An odd base keeps earlier terms from vanishing on overflow.
    ngram_hashes = words.owners[starts]
    for offset in range(ngram_size):
        ngram_hashes = (
            ngram_hashes * (len(words.vocabulary) | 1) + words.ids[offset:][starts]
        )
    sorted_hashes = np.sort(ngram_hashes)
    repeat_starts = starts[
        pc.is_in(
            ngram_hashes, pa.array(sorted_hashes[~is_run_start(sorted_hashes)])
        ).to_numpy(zero_copy_only=False)
    ]
    mask = np.zeros(len(words.ids), bool)
    mask[repeat_starts[:, None] + np.arange(ngram_size)] = True
    return mask
