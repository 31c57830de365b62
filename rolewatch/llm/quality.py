"""Document quality scoring from labeling rules that vote or abstain, using only built-in DataFrame functions.

No rule acts as a hard filter. Each rule's accuracy on good and bad documents is estimated from rule agreement
over the whole corpus by expectation-maximization (Dawid and Skene, 1979), and a document is kept if it is more
likely good than bad. Fitting only requires the document count for each vote pattern.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolewatch.llm.corpus import WORD_PATTERN
from rolewatch.session import stored

GOOD, BAD, ABSTAIN = 1, -1, 0
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Prior accuracy of every rule, and the weight of that prior as a pseudo-count of documents.
PRIOR_ACCURACY = {GOOD: 0.95, BAD: 0.4}
PRIOR_WEIGHT = 10

# English, German, French and Spanish stop words.
STOP_WORDS = (
    "the of and to in is that it with be have "
    "der die das und den von zu mit ist nicht "
    "de la le les des et un une du est "
    "el los las que y en del por con para"
).split()


@dataclass(frozen=True)
class LabelingRule:
    """A rule with two SQL predicates on the columns of :func:`compute_text_stats`. It abstains if neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return a column of ``GOOD``, ``BAD`` or ``ABSTAIN``. Every rule abstains on texts with no words."""
        vote_expr = F.when(F.col("n_words") == 0, ABSTAIN).when(F.expr(self.bad), BAD)
        return vote_expr.when(F.expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    LabelingRule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    LabelingRule("punctuation", "n_marks <= 0.35 * n_words", "n_marks > 0.8 * n_words"),
    LabelingRule(
        "letters",
        "n_marks + n_digits <= 0.1 * word_chars",
        "n_marks + n_digits > 0.2 * word_chars",
    ),
    LabelingRule(
        "words_with_letters",
        "n_letterless_words <= 0.05 * n_words",
        "n_letterless_words > 0.2 * n_words",
    ),
    LabelingRule(
        "capitals", "n_capitals <= 0.15 * word_chars", "n_capitals > 0.4 * word_chars"
    ),
    LabelingRule(
        "exclamations",
        "n_exclamations <= 0.03 * n_words",
        "n_exclamations > 0.2 * n_words",
    ),
    LabelingRule(
        "word_length",
        "word_chars / n_words BETWEEN 3.5 AND 8",
        "word_chars / n_words NOT BETWEEN 3 AND 10",
    ),
    LabelingRule(
        "sentences",
        "n_sentence_ends / n_words BETWEEN 0.02 AND 0.3",
        "n_words > 100 * (n_sentence_ends + 1)",
    ),
    LabelingRule(
        "stop_words", "n_stop_words >= 4", "n_stop_words < 2 AND n_words >= 30"
    ),
    LabelingRule(
        "vocabulary",
        "n_distinct_words >= pow(n_words, 0.8)",
        "n_distinct_words < pow(n_words, 0.65)",
    ),
    LabelingRule(
        "repeated_phrases",
        "n_repeat_words <= 0.15 * n_words",
        "n_repeat_words > 0.35 * n_words",
    ),
    LabelingRule(
        "repeated_lines",
        "n_dup_lines <= 0.1 * n_lines",
        "n_dup_lines > 1 + 0.3 * n_lines",
    ),
)


@dataclass(frozen=True)
class QualityModel:
    """A label model: the prior probability of a good document, and each rule's accuracy on ``GOOD`` and ``BAD``."""

    good_share: float
    accuracies: Sequence[Mapping[int, float]]

    def _evidence(self, rule_idx: int, vote: int) -> float:
        accuracy = self.accuracies[rule_idx]
        # Clamp at zero so that a rule no better than chance is ignored rather than inverted.
        return vote and vote * max(
            math.log(accuracy[vote] / (1 - accuracy[-vote])), 0.0
        )

    def _log_prior(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        log_odds = self._log_prior() + sum(
            self._evidence(rule_idx, vote) for rule_idx, vote in enumerate(votes)
        )
        return (1 + math.tanh(log_odds / 2)) / 2

    def posterior(self, votes: Column) -> Column:
        """Return :meth:`probability` as an expression over a column of vote arrays."""
        evidence = (
            F.lit(
                [float(self._evidence(rule_idx, vote)) for vote in (BAD, ABSTAIN, GOOD)]
            )[votes[rule_idx] + 1]
            for rule_idx in range(len(self.accuracies))
        )
        return (1 + F.tanh(sum(evidence, F.lit(self._log_prior())) / 2)) / 2


def fit_quality_model(
    patterns: Mapping[tuple[int, ...], int], n_rules: int, max_iter: int = 200
) -> QualityModel:
    """Fit the model by expectation-maximization from document counts per vote pattern. No labels are required."""
    model, previous = QualityModel(0.5, [PRIOR_ACCURACY] * n_rules), {}
    for _ in range(max_iter):
        posteriors = {votes: model.probability(votes) for votes in patterns}
        if all(
            abs(posterior - previous.get(votes, -1)) < 1e-7
            for votes, posterior in posteriors.items()
        ):
            break
        n_correct = [
            {label: PRIOR_WEIGHT * prior for label, prior in PRIOR_ACCURACY.items()}
            for _ in range(n_rules)
        ]
        n_votes = [dict.fromkeys(PRIOR_ACCURACY, PRIOR_WEIGHT) for _ in range(n_rules)]
        for votes, count in sorted(patterns.items()):
            for label, expected in (
                (GOOD, count * posteriors[votes]),
                (BAD, count * (1 - posteriors[votes])),
            ):
                for i, vote in enumerate(votes):
                    n_votes[i][label] += expected * (vote != ABSTAIN)
                    n_correct[i][label] += expected * (vote == label)
        n_good = math.fsum(
            count * posteriors[votes] for votes, count in patterns.items()
        )
        accuracies = [
            {label: n_correct[i][label] / n_votes[i][label] for label in (GOOD, BAD)}
            for i in range(n_rules)
        ]
        model, previous = (
            QualityModel((n_good + 1) / (sum(patterns.values()) + 2), accuracies),
            posteriors,
        )
    return model


def _sorted_trigrams() -> Column:
    """Return the trigrams of ``words`` with their positions, sorted so that duplicates are adjacent."""
    count = F.greatest(F.size("words") - 2, F.lit(0))
    slices = (
        F.slice("words", offset + 1, count).alias(name)
        for offset, name in enumerate("abc")
    )
    return F.sort_array(
        F.arrays_zip(
            *slices, F.slice(F.sequence(F.lit(0), count), 1, count).alias("place")
        )
    )


def _count_repeated_trigram_words() -> Column:
    """Count the words covered by duplicate trigrams in the sorted ``triples`` column."""

    def word_positions(index: Column) -> Column:
        return F.array(
            *(
                F.get("triples", index - lag).place + offset
                for lag in (0, 1)
                for offset in range(3)
            )
        )

    def equals_previous(index: Column) -> Column:
        current = F.get("triples", index)
        previous = F.get("triples", index - 1)
        return (
            (current.c == previous.c)
            & (current.b == previous.b)
            & (current.a == previous.a)
        )

    duplicate_indices = F.filter(
        F.sequence(F.lit(0), F.size("triples")), equals_previous
    )
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicate_indices, word_positions)))
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the statistics the rules use, without a shuffle. Null text is treated as empty.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words in
    trigrams that occur more than once. ``n_marks`` counts characters other than letters, digits and
    whitespace, and ``n_stop_words`` counts distinct stop words.
    """
    tokenized_df = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")),
            # Prose is mostly lowercase letters and whitespace; strip them so the character counts scan less text.
            "rest": F.regexp_replace("text", r"[\p{Ll}\s\p{Lo}\p{Lm}\p{M}]+", ""),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("rest", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_stop_words": F.size(F.array_intersect("words", F.lit(STOP_WORDS))),
        "n_letterless_words": F.regexp_count(
            F.concat(F.lit(" "), "text"), F.lit(r"\s[^\s\p{L}]++(?!\S)")
        ),
        "n_capitals": F.length(F.regexp_replace("rest", r"\P{Lu}+", "")),
        "n_digits": F.length(F.regexp_replace("rest", r"\P{N}+", "")),
        "n_marks": F.length(F.regexp_replace("rest", r"[\p{L}\p{N}]+", "")),
        "n_exclamations": F.regexp_count("rest", F.lit("!")),
        "n_sentence_ends": F.regexp_count("rest", F.lit("[.!?。]")),
    }
    return tokenized_df.withColumn("triples", _sorted_trigrams()).select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def score_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, *, min_quality: float = 0.5
) -> DataFrame:
    """Return :func:`compute_text_stats` plus ``votes``, the posterior ``quality``, ``base_failed`` and ``kept``.

    A text fails the base check, and is never kept, if it has fewer than 50 words (including null and empty texts)
    or if over half of its words are in repeated trigrams. Other texts are kept if they score at least ``min_quality``.
    Duplicate rows are scored and counted separately. At most ``3 ** len(rules)`` vote patterns are collected
    to the driver. Texts are never truncated, and empty input gives an empty result.
    """
    votes_df = stored(compute_text_stats(docs)).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    patterns = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        votes_df.withColumn(
            "quality", fit_quality_model(patterns, len(rules)).posterior(F.col("votes"))
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_quality))
    )
