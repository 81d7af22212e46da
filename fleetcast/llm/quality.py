"""Document quality filters with cutoffs calibrated to bound the false rejection rate.

All rules tighten together over a fixed sequence of strictness levels. Labelled documents form the holdout set: within
each stratum, every level is checked with an exact binomial test, and only levels that pass can be selected
(Angelopoulos et al. 2021, "Learn then Test"). Only built-in Spark expressions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.frames import unique_column_name, version
from fleetcast.operators.partitioning import broadcast_if_small
from fleetcast.session import materialize, materialize_with_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Level 0 rejects nothing; at level LEVELS every rule is at its strictest.
LEVELS = 32


@dataclass(frozen=True)
class Rule:
    """Rejects a document when the ratio of two metrics exceeds a cutoff that decreases geometrically with the level."""

    name: str
    numerator: str
    denominator: str
    lenient: float
    strict: float

    @property
    def cutoffs(self) -> list[float]:
        """The cutoffs for levels 1 to ``LEVELS``."""
        return [
            self.lenient * (self.strict / self.lenient) ** (step / (LEVELS - 1))
            for step in range(LEVELS)
        ]

    def last_level_passed(self) -> Column:
        """Return the strictest level at which a document passes this rule. A zero denominator passes every level."""
        ratio = F.coalesce(F.try_divide(self.numerator, self.denominator), F.lit(0.0))
        return F.size(F.filter(F.lit(self.cutoffs), lambda cutoff: ratio <= cutoff))


RULES = (
    Rule("symbols", "n_symbols", "n_words", 2.0, 0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.9, 0.2),
    Rule("long_words", "word_chars", "n_words", 30.0, 8.0),
    Rule("short_words", "n_words", "word_chars", 0.7, 0.25),
    Rule("few_letters", "n_non_letters", "word_chars", 0.9, 0.25),
    Rule("capitals", "n_capitals", "word_chars", 0.9, 0.2),
)


@dataclass(frozen=True)
class FalseRejectionGuarantee:
    """With probability ``confidence``, the rules reject at most ``false_rejection`` of good documents in every stratum.

    Applies only to documents that pass the base checks, and assumes labelled and unlabelled documents come from the
    same distribution.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "false_rejection must lie in (0, 1) and confidence in [0.5, 1)"
            )


def _evaluate_once(
    df: DataFrame, passthrough_cols: Sequence[str], **columns: Column
) -> DataFrame:
    """Add columns through a generator so the optimizer cannot inline their expressions into lambdas and filters."""
    return df.select(
        *passthrough_cols,
        F.inline(
            F.array(F.struct(*(col.alias(name) for name, col in columns.items())))
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of ``WINDOW_WORDS`` words that occur more than once.

    Most texts have no repeats, so comparing n-gram hashes is the fast path. The remaining texts sort the n-grams
    themselves for an exact count.
    """
    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, WINDOW_WORDS))
    )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS)).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram.words == F.get(sorted_ngrams, index - 1).words) | (
                ngram.words == F.get(sorted_ngrams, index + 1).words
            )

        positions = F.transform(
            F.filter(sorted_ngrams, is_duplicate),
            lambda x: F.sequence(x.start, x.start + WINDOW_WORDS - 1),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - WINDOW_WORDS + 1, 0)
        .otherwise(
            F.transform(
                F.array(F.sort_array(F.transform(starts, build_ngram))),
                count_covered_words,
            )[0]
        )
    )


def compute_quality_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute the per-row metrics used by the rules, plus ``base_failed`` (too few words or too much repetition)."""
    key_cols = ["doc_id", "version", "stratum"]
    text_df = docs.select(
        "doc_id", version("text", stratum), stratum, F.coalesce("text", F.lit(""))
    ).toDF(*key_cols, "text")
    tokenized_df = _evaluate_once(
        text_df,
        [*key_cols, "text"],
        words=F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        unusual=F.regexp_replace("text", r"[a-z\x20\x09-\x0D]+", ""),
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("unusual", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_non_letters": F.regexp_count("unusual", F.lit(r"[^\p{L}\p{M}]")),
        "n_capitals": F.regexp_count("unusual", F.lit(r"\p{Lu}")),
    }
    metrics_df = _evaluate_once(
        tokenized_df,
        key_cols,
        **{name: metric.cast("long") for name, metric in metrics.items()},
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def max_allowed_rejections(trials: Column, rate: float, significance: Column) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= significance, or -1 if there is none.

    Observing at most k rejections is equivalent to an exact (Clopper-Pearson) upper bound of at most ``rate``.
    The terms are summed in log space because they underflow at roughly ten thousand trials or more.
    """

    def make_state(log_pmf: Column, log_cdf: Column, max_k: Column) -> Column:
        return F.struct(
            log_pmf.alias("term"),
            log_cdf.alias("total"),
            max_k.cast("long").alias("largest"),
        )

    def update_state(acc: Column, k: Column) -> Column:
        log_pmf = acc.term + F.log((trials - k) / (k + 1)) + math.log(rate / (1 - rate))
        max_k = F.when(acc.total <= F.log(significance), k).otherwise(acc.largest)
        return make_state(
            log_pmf, acc.total + F.log1p(F.exp(log_pmf - acc.total)), max_k
        )

    log_pmf_zero = trials * math.log1p(-rate)
    k_values = F.sequence(F.lit(0).cast("long"), F.floor(trials * rate))
    return F.aggregate(
        k_values, make_state(log_pmf_zero, log_pmf_zero, F.lit(-1)), update_state
    ).largest


def _find_limiting_rule(rules: Sequence[Rule]) -> Column:
    """Return a struct of the strictest ``level`` a document passes and the ``rule`` that limits it."""
    rule_levels = [
        F.struct(
            rule.last_level_passed().alias("level"), F.lit(rule.name).alias("rule")
        )
        for rule in rules
    ]
    return F.array_min(F.array(*rule_levels))


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Select a ``level`` for each labelled stratum and return it with its ``cutoffs`` and holdout error counts.

    Levels are nested, so testing them in order needs no multiple-testing correction; the error probability is split
    equally across strata (Bonferroni). Of the certified levels with the fewest holdout errors, the middle one is
    selected to leave a margin on both sides, unless level 0 (reject nothing) performs equally well.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good). Null labels are ignored, and a document with conflicting
    labels is treated as good.
    """
    doc_labels_df = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.max("quality") > 0).alias("good"))
    )
    holdout_df = (
        metrics_df.filter(~F.col("base_failed"))
        .groupBy("doc_id", "stratum")
        .agg(F.min(_find_limiting_rule(rules).level).alias("passed"))
        .join(doc_labels_df, "doc_id")
    )
    histogram_df = materialize(holdout_df.groupBy("stratum", "passed", "good").count())
    n_strata = max(1, histogram_df.select("stratum").distinct().count())

    def count_docs_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_good = F.col("good")
    is_rejected = F.col("passed") < F.col("level")
    max_rejections = max_allowed_rejections(
        F.col("n_good"),
        guarantee.false_rejection,
        F.lit((1 - guarantee.confidence) / n_strata),
    )
    certified_df = (
        histogram_df.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
        .groupBy("stratum", "level")
        .agg(
            count_docs_where(is_good).alias("n_good"),
            count_docs_where(is_good & is_rejected).alias("good_rejected"),
            count_docs_where(~is_good & ~is_rejected).alias("bad_kept"),
        )
        .filter((F.col("level") == 0) | (F.col("good_rejected") <= max_rejections))
    )
    error_window = Window.partitionBy("stratum").orderBy(
        F.col("good_rejected") + F.col("bad_kept"), "good_rejected"
    )
    selected_level = (
        F.when(F.min("level") == 0, 0).otherwise(F.floor(F.avg("level"))).cast("int")
    )
    cutoffs = [
        F.get(F.lit(rule.cutoffs), F.col("level") - 1).alias(rule.name)
        for rule in rules
    ]
    return (
        certified_df.withColumn("place", F.rank().over(error_window))
        .filter("place = 1")
        .groupBy("stratum", "n_good", "good_rejected", "bad_kept")
        .agg(selected_level.alias("level"))
        .withColumn("cutoffs", F.struct(*cutoffs))
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return each row's metrics from ``compute_quality_metrics``, plus a ``kept`` flag and the rejection ``reason``.

    Null or empty text has no words and fails the base checks. Null is treated as its own stratum. A stratum with no
    labels, or too few to certify a level, gets only the base checks. A ratio equal to its cutoff passes. Rows with a
    null id are evaluated but cannot be labelled, and duplicate ids count once in the holdout set.
    """
    metrics_df = materialize(compute_quality_metrics(docs, stratum))
    levels_df = calibrate_cutoffs(metrics_df, labels, guarantee, rules).select(
        F.col("stratum").alias("calibrated"), "level"
    )
    levels_df = broadcast_if_small(*materialize_with_count(levels_df))
    limiting_rule = _find_limiting_rule(rules)
    return (
        metrics_df.join(
            levels_df, F.col("stratum").eqNullSafe(F.col("calibrated")), "left"
        )
        .withColumn(
            "reason",
            F.when(F.col("base_failed"), "base").when(
                limiting_rule.level < F.col("level"), limiting_rule.rule
            ),
        )
        .withColumn("kept", F.col("reason").isNull())
        .drop("calibrated", "level")
    )


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    key_col = unique_column_name(docs, "rejected")
    rejected_df = evaluate_quality(docs, labels, stratum, guarantee).filter(
        ~F.col("kept")
    )
    rejected_df = broadcast_if_small(
        *materialize_with_count(
            rejected_df.select(F.struct("doc_id", "version").alias(key_col))
        )
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(key_col).doc_id) & (
        version("text", stratum) == F.col(key_col).version
    )
    return docs.join(rejected_df, join_condition, "left_anti")
