"""Quality filtering by weak supervision: rules vote, and each rule's accuracy is estimated from their agreement.

Uses the Dawid and Skene (1979) label model with abstentions, which needs no labelled documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from swaymeter.llm.text import has_word, split_lines, null_to_empty, words
from swaymeter.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# The model is fitted to the counts of at most 3 ** MAX_RULES vote patterns.
MAX_RULES = 12

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that for it with as was on be by are this from have
    der die das und den von zu mit sich des auf für ist im nicht ein eine als
    de la le les et un une du en est que pour dans pas au sur
    el los las y del se por con una para es no
""".split()


@dataclass(frozen=True)
class QualityRule:
    """A labelling function defined by two SQL predicates on a document's signals. Abstains if neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    QualityRule("length", good="n_words >= 50", bad="n_words < 20"),
    QualityRule(
        "word_length",
        good="mean_word_length BETWEEN 4 AND 8",
        bad="mean_word_length NOT BETWEEN 3 AND 10",
    ),
    QualityRule(
        "symbols", good="n_symbols < 0.02 * n_words", bad="n_symbols > 0.25 * n_words"
    ),
    QualityRule(
        "letters",
        good="n_letters > 0.92 * word_chars",
        bad="n_letters < 0.75 * word_chars",
    ),
    QualityRule(
        "capitals",
        good="n_capitals < 0.1 * n_letters",
        bad="n_capitals > 0.5 * n_letters",
    ),
    QualityRule(
        "stop_words",
        good="n_stop_words > 0.1 * n_words",
        bad="n_words >= 20 AND n_stop_words < 0.04 * n_words",
    ),
    QualityRule(
        "plain_words",
        good="n_odd_words < 0.1 * n_words",
        bad="n_odd_words > 0.3 * n_words",
    ),
    QualityRule(
        "repeated_words",
        good="n_repeat_words < 0.05 * n_words",
        bad="n_repeat_words > 0.3 * n_words",
    ),
    QualityRule(
        "repeated_lines",
        good="n_lines >= 3 AND n_dup_lines = 0",
        bad="n_dup_lines > greatest(2, 0.5 * n_lines)",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's accuracy when it votes on good and bad documents."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio per vote. A rule no better than chance contributes zero."""
        return [
            {
                GOOD: max(0.0, log(sensitivity / (1 - specificity))),
                ABSTAIN: 0.0,
                BAD: min(0.0, log((1 - sensitivity) / specificity)),
            }
            for sensitivity, specificity in zip(
                self.accuracy_on_good, self.accuracy_on_bad
            )
        ]

    def prior_log_odds(self) -> float:
        return log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        weights = (
            when(votes[i] == GOOD, weight[GOOD])
            .when(votes[i] == BAD, weight[BAD])
            .otherwise(0.0)
            for i, weight in enumerate(self.evidence())
        )
        return 1 / (1 + F.exp(-sum(weights, lit(self.prior_log_odds()))))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    n_rules: int,
    prior_votes: float = 10.0,
    max_steps: int = 50_000,
) -> LabelModel:
    """Fit the label model by expectation-maximisation from document counts per vote pattern.

    The prior assumes that a rule rarely votes against a good document, while a bad document often
    passes any single rule. It has the weight of ``prior_votes`` votes, which stabilises small or uniform corpora.
    Raises ``ArithmeticError`` if the estimates do not converge within ``max_steps``.
    """
    prior_model = model = LabelModel(0.7, (0.95,) * n_rules, (0.5,) * n_rules)
    sorted_counts = sorted(pattern_counts.items())

    def estimate_accuracies(
        class_probs: Sequence[float], correct_vote: int, priors: Sequence[float]
    ) -> tuple[float, ...]:
        tallies = [{GOOD: 0.0, ABSTAIN: 0.0, BAD: 0.0} for _ in priors]
        for (votes, count), prob in zip(sorted_counts, class_probs):
            for tally, vote in zip(tallies, votes):
                tally[vote] += count * prob
        return tuple(
            (tally[correct_vote] + prior_votes * prior)
            / (tally[GOOD] + tally[BAD] + prior_votes)
            for tally, prior in zip(tallies, priors)
        )

    previous_probs = None
    for _ in range(max_steps):
        evidence, prior_log_odds = model.evidence(), model.prior_log_odds()
        good_probs = [
            1 / (1 + exp(-prior_log_odds - sum(map(dict.get, evidence, votes))))
            for votes, _ in sorted_counts
        ]
        if previous_probs is not None and all(
            abs(new - old) < 1e-9 for new, old in zip(good_probs, previous_probs)
        ):
            return model
        n_good = sum(
            count * prob for (_, count), prob in zip(sorted_counts, good_probs)
        )
        previous_probs = good_probs
        model = LabelModel(
            (n_good + prior_votes * prior_model.good_share)
            / (sum(pattern_counts.values()) + prior_votes),
            estimate_accuracies(good_probs, GOOD, prior_model.accuracy_on_good),
            estimate_accuracies(
                [1 - prob for prob in good_probs], BAD, prior_model.accuracy_on_bad
            ),
        )
    raise ArithmeticError(
        f"the rules' accuracies had not settled after {max_steps} steps"
    )


def score_quality(
    docs: DataFrame,
    passthrough_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's ``passthrough_cols``, text quality signals, rule ``votes`` and filter decision.

    ``quality`` is the posterior probability that the text is good. ``base_failed`` flags texts with fewer than
    20 words, or with over 30% of their words in repeated 8-grams. ``kept`` is true for the remaining rows
    whose ``quality`` is at least ``min_probability``, so that no single rule can reject a document.

    Null text is treated as empty and fails. Only ``text`` is inspected, so other columns may hold anything.
    A result column replaces a passthrough column of the same name. Duplicate rows are each scored and counted
    in the fit. Empty input gives an empty result. A text of any length costs at most a sort of its words.

    Texts are read once and never shuffled. The model is fitted to all documents, aggregated by vote pattern.
    """
    scored = _score(docs, struct(*passthrough_cols), rules, min_probability)
    result_cols = scored.drop("row").columns
    return scored.select(
        *(
            col("row")[name].alias(name)
            for name in passthrough_cols
            if name not in result_cols
        ),
        *result_cols,
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` keeps, unchanged."""
    return (
        _score(docs, struct("*"), rules, min_probability).where("kept").select("row.*")
    )


def _score(
    docs: DataFrame, row: Column, rules: Sequence[QualityRule], min_probability: float
) -> DataFrame:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules are needed")
    votes_df = materialize(_compute_signals(docs, row)).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        votes_df.withColumn("quality", model.posterior(col("votes")))
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("quality") >= min_probability))
    )


def _compute_signals(docs: DataFrame, row: Column) -> DataFrame:
    """Compute the signals used by the rules. Each array is built in a separate step so it is evaluated only once."""
    text = col("text")
    word_list = col("words")
    line_list = col("lines")

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    word_chars = length(concat_ws("", word_list))
    counts = {
        "n_words": size(word_list),
        "word_chars": word_chars,
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": size(line_list) - size(array_distinct(line_list)),
        "n_repeat_words": _count_covered_words(col("repeat_starts")),
        "n_lines": size(line_list),
        "n_letters": word_chars - count_matches(r"[^a-z\s\p{L}\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_stop_words": size(F.filter(word_list, lambda word: word.isin(STOP_WORDS))),
        # Words that end in a symbol or doubled punctuation, or are a single punctuation mark.
        "n_odd_words": count_matches(
            r"\s(?<=[#*$%&|<>=~^_]\s|[!?]{2}\s|\s\p{Punct}\s)"
        ),
    }
    return (
        docs.select(row.alias("row"), null_to_empty("text").alias("text"))
        .withColumns(
            {
                "words": words(text),
                "lines": F.filter(split_lines(text), lambda line: has_word(line)),
            }
        )
        .withColumn("windows", _sorted_windows(word_list))
        .withColumn("repeat_starts", _repeat_starts(col("windows")))
        .select(
            "row", *(count.cast("bigint").alias(name) for name, count in counts.items())
        )
        .withColumn("mean_word_length", try_divide("word_chars", "n_words"))
    )


def _sorted_windows(word_list: Column) -> Column:
    """Return all 8-grams with their offsets, sorted so duplicates are adjacent, or null if hashes rule out duplicates."""
    n_windows = size(word_list) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(0), n_windows - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [
            word_list[start],
            *(word_list[start + offset] for offset in range(1, REPEAT_WINDOW)),
        ]

    # Duplicate n-grams share a prefix, and five words are enough to distinguish nearly all others.
    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)[:5]))
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    return when(
        n_windows > 1,
        when(size(array_distinct(hashes)) < n_windows, sort_array(ngrams)),
    )


def _repeat_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return (window.words == get(windows, i - 1).words) | (
            window.words == get(windows, i + 1).words
        )

    return sort_array(F.filter(windows, is_duplicate).start)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, which must be sorted ascending."""
    increments = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))
    )
    return zeroifnull(
        aggregate(increments, lit(0), lambda total, increment: total + increment)
    )
