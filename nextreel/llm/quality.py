"""Document quality filtering with a rule cascade, using only built-in Spark functions.

Rules are evaluated in order and short-circuit at the first rejection, so later rules never compute
their metrics for that document. The order is chosen by profiling each rule on a sample and greedily
picking the one that rejects the most remaining documents per unit of time (Babu et al., "Adaptive
Ordering of Pipelined Stream Filters", 2004). The order never affects which documents are kept.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextreel.functions.binding import let
from nextreel.llm.frames import with_derived_columns, fields, store, text_or_empty
from nextreel.operators.partitioning import repartition_small_input

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Planning collects one row per combination of rule outcomes, so the number of rules is capped.
MAX_RULES = 62


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda items: F.size(items) - F.size(F.array_distinct(items)))


def _split_words(text: Column) -> Column:
    """Return the ``WORD_PATTERN`` matches. Splitting on a literal is much faster than matching."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _adjacent_duplicates(
    items: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return both elements of each adjacent pair in sorted ``items`` that satisfies ``is_equal``."""
    last_index = F.size(items) - 1
    indices = F.when(last_index > 0, F.sequence(F.lit(1), last_index)).otherwise(
        F.array()
    )
    match_indices = F.filter(indices, lambda i: is_equal(items[i - 1], items[i]))
    return F.flatten(
        F.transform(match_indices, lambda i: F.array(items[i - 1], items[i]))
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes equal trigrams adjacent. They are first sorted as integers (hash in the high bits,
    position in the low bits), and only those with a duplicate hash are sorted again by text.
    """

    def pack_hash_and_position(word: Column, i: Column) -> Column:
        return F.shiftleft(F.xxhash64(word, words[i + 1], words[i + 2]), 32) + i

    def build_trigram(i: Column) -> Column:
        text = F.concat_ws(" ", words[i], words[i + 1], words[i + 2])
        return F.struct(text.alias("text"), i.alias("at"))

    def find_hash_matches(sorted_keys: Column) -> Column:
        duplicates = _adjacent_duplicates(
            sorted_keys, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
        )
        return F.array_distinct(
            F.transform(duplicates, lambda key: key.bitwiseAND(0x7FFFFFFF).cast("int"))
        )

    def find_text_matches(sorted_trigrams: Column) -> Column:
        return _adjacent_duplicates(
            sorted_trigrams, lambda a, b: a["text"] == b["text"]
        )["at"]

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    candidates = let(
        F.sort_array(F.transform(first_words, pack_hash_and_position)),
        find_hash_matches,
    )
    starts = let(
        F.sort_array(F.transform(candidates, build_trigram)), find_text_matches
    )
    covered_positions = F.flatten(
        F.transform(starts, lambda i: F.array(i, i + 1, i + 2))
    )
    return F.size(F.array_distinct(covered_positions))


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


# Metrics available to rules, each computed from a document's text and words.
METRICS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.concat_ws("", words)),
    "n_symbols": lambda text, words: _count_matches(text, SYMBOL_PATTERN),
    "n_lines": lambda text, words: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicates(_non_blank_lines(text)),
    "n_repeat_words": lambda text, words: _count_repeated_trigram_words(words),
    "n_letterless_words": lambda text, words: _count_matches(
        text, r"(?<!\S)[^\s\p{L}]++(?!\S)"
    ),
    "n_shouted_words": lambda text, words: _count_matches(
        text, r"\p{Lu}{2,}+(?!\p{Ll})"
    ),
}


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate. ``rejects`` receives a function to look up metrics by name."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


TOO_SHORT = QualityRule("too_short", lambda metric: metric("n_words") < 50)
REPETITIVE = QualityRule(
    "repetitive", lambda metric: 100 * metric("n_repeat_words") > 50 * metric("n_words")
)
# Most thresholds are from Rae et al., "Scaling Language Models" (2021), appendix A.
RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule(
        "odd_word_length",
        lambda metric: ~F.try_divide(metric("word_chars"), metric("n_words")).between(
            3, 10
        ),
    ),
    QualityRule(
        "symbol_heavy", lambda metric: 10 * metric("n_symbols") > metric("n_words")
    ),
    QualityRule(
        "repeated_lines", lambda metric: 2 * metric("n_dup_lines") > metric("n_lines")
    ),
    QualityRule(
        "few_letters",
        lambda metric: 5 * metric("n_letterless_words") > metric("n_words"),
    ),
    QualityRule(
        "shouting", lambda metric: 2 * metric("n_shouted_words") > metric("n_words")
    ),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's mean evaluation time per document and its rejection rate, measured on a sample."""

    rule: QualityRule
    nanoseconds: float
    rejected: float


@dataclass(frozen=True)
class Cascade:
    """Quality rules in evaluation order, and the metrics to ``report`` for every document.

    Reported metrics are precomputed once, so rules reuse them at no extra cost. A null text has no
    words, and a rule that evaluates to null does not reject. Texts are never truncated. Each row,
    including duplicates, is evaluated independently without a shuffle. Empty input gives empty
    output. Other columns pass through unchanged, unless ``judge`` adds one with the same name.
    """

    steps: tuple[RuleEstimate, ...]
    report: tuple[str, ...] = ()

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        rules: Sequence[QualityRule] = RULES,
        report: Sequence[str] = (),
        sample_rows: int = 1000,
    ) -> "Cascade":
        """Order ``rules`` by profiling them on a uniform sample of about ``sample_rows`` documents.

        Rules that reject no additional documents go last, cheapest first. If the sample is empty,
        the input order is preserved.
        """
        if not 1 <= len(rules) <= MAX_RULES:
            raise ValueError(f"a cascade takes between 1 and {MAX_RULES} rules")
        fraction = min(sample_rows / max(docs.count(), 1), 1.0)
        sample_df = store(
            docs.select(text_or_empty().alias("text")).sample(fraction, seed=0)
        )
        profile = _with_metrics(report, lambda metric: _timed_outcomes(rules, metric))
        total_times = F.array(
            *(F.sum(F.col("trial.times")[i]) for i in range(len(rules)))
        )
        by_outcome = sample_df.select(profile.alias("trial")).groupBy(
            F.col("trial.outcomes")
        )
        stats = by_outcome.agg(F.count("*"), total_times).collect()
        outcome_counts = {tuple(outcome): n_docs for outcome, n_docs, _ in stats}
        n_sampled = max(sum(outcome_counts.values()), 1)
        costs = [
            max(sum(row[2][i] for row in stats) / n_sampled, 1)
            for i in range(len(rules))
        ]
        steps = (
            RuleEstimate(
                rules[i], costs[i], _count_rejected(outcome_counts, i) / n_sampled
            )
            for i in order_by_rejection_per_cost(outcome_counts, costs)
        )
        return cls(tuple(steps), tuple(report))

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the reported metrics, ``kept``, and ``rejected_by`` (the first rejecting rule)."""

        def build_result(metric: Callable[[str], Column]) -> Column:
            reported_metrics = (metric(name).alias(name) for name in self.report)
            return F.struct(
                *reported_metrics, self._first_rejection(metric).alias("rejected_by")
            )

        columns = fields(*self.report, "rejected_by")
        evaluated_df = with_derived_columns(
            repartition_small_input(docs),
            _with_metrics(self.report, build_result),
            columns,
        )
        return evaluated_df.withColumn("kept", F.isnull("rejected_by"))

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, with no added columns."""
        passes = _with_metrics(self.report, self._first_rejection).isNull()
        # Unlike a filter, a generator is not pushed down below ``repartition_small_input``.
        return with_derived_columns(
            repartition_small_input(docs),
            F.explode(F.when(passes, F.array(F.lit(1)))),
            fields(),
        )

    def _first_rejection(self, metric: Callable[[str], Column]) -> Column:
        """Return the first rejecting rule's name. ``coalesce`` short-circuits the later rules."""
        return F.coalesce(
            *(F.when(step.rule.rejects(metric), step.rule.name) for step in self.steps)
        )


def order_by_rejection_per_cost(
    outcome_counts: Mapping[tuple, int], costs: Sequence[float]
) -> list[int]:
    """Return rule indices in cascade order, given document counts per combination of outcomes."""
    remaining, order = list(range(len(costs))), []
    while remaining:
        best = max(
            remaining,
            key=lambda i: (_count_rejected(outcome_counts, i) / costs[i], -costs[i]),
        )
        outcome_counts = {
            outcome: n_docs
            for outcome, n_docs in outcome_counts.items()
            if not outcome[best]
        }
        remaining.remove(best)
        order.append(best)
    return order


def _count_rejected(outcome_counts: Mapping[tuple, int], rule_index: int) -> int:
    return sum(
        n_docs for outcome, n_docs in outcome_counts.items() if outcome[rule_index]
    )


def _with_metrics(
    precomputed: Sequence[str], build_expr: Callable[[Callable[[str], Column]], Column]
) -> Column:
    """Call ``build_expr`` with a metric lookup, evaluating words and ``precomputed`` only once."""
    text = text_or_empty()

    def with_words(words: Column) -> Column:
        def compute_metric(name: str) -> Column:
            return METRICS[name](text, words).cast("long")

        def with_precomputed(values: Column) -> Column:
            return build_expr(
                lambda name: (
                    values[name] if name in precomputed else compute_metric(name)
                )
            )

        return let(
            F.struct(*(compute_metric(name).alias(name) for name in precomputed)),
            with_precomputed,
        )

    return let(_split_words(text), with_words)


def _timed_outcomes(
    rules: Sequence[QualityRule], metric: Callable[[str], Column]
) -> Column:
    """Return each rule's outcome and elapsed time. Relies on left-to-right struct evaluation."""

    def time_rule(rule: QualityRule) -> Column:
        start, end = (
            F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")) for _ in range(2)
        )
        outcome = F.coalesce(rule.rejects(metric), F.lit(False))
        return F.struct(
            start.alias("start"), outcome.alias("outcome"), end.alias("end")
        )

    def summarize(runs: Column) -> Column:
        durations = F.transform(
            runs, lambda run: run["end"].cast("long") - run["start"].cast("long")
        )
        return F.struct(runs["outcome"].alias("outcomes"), durations.alias("times"))

    return let(F.array(*map(time_rule, rules)), summarize)
