"""Document quality rules with statistically calibrated cutoffs, implemented with Spark SQL functions only.

Each rule scores a document from 0 to 1, where higher is worse. If the combined cutoffs lie beyond the m most extreme of
n good holdout documents, the false rejection rate over all good documents exceeds a limit a with probability at most
P(Binomial(n, a) < m), regardless of the scores' joint distribution (Tukey, "Non-parametric estimation II", 1947). Each
stratum uses the largest m whose exact tail probability is within the Bonferroni-corrected significance level, and
splits m across the rules. Cutoffs are then fitted to the labels within that allowance.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    least,
    length,
    lit,
    log,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from rallynest.llm.documents import attach, unused_column_name, whole_text, with_fields
from rallynest.sources.scratch import frees_scratch, materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
CAPITALS = r"\p{Lu}+"
REPEAT_WORDS = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Each rule's score as (numerator, denominator). If the holdout is too small for all rules, earlier ones take priority.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeats": ("n_repeat_words", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_capitals", "word_chars"),
    "long_words": ("word_chars - n_words", "word_chars"),
    "short_words": ("n_words", "word_chars"),
}
# Cutoffs are multiples of 1 / SCORE_LEVELS.
SCORE_LEVELS = 1000
# Binomial mass beyond this many standard deviations, plus the same number of counts, is below rounding error.
BINOMIAL_HALF_WIDTH = 40


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the rules, and a ``base_failed`` flag for texts under 50 words or over 50% repeated.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_capitals``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line) and
    ``n_repeat_words`` (words in any trigram that occurs more than once in the text). All are 0 for null or empty
    text. All rows and columns are preserved, except that output columns overwrite those with the same name. No
    shuffle is needed, and a text of n words takes O(n log n) time.
    """

    def build_metrics(text: Column, words: Column, lines: Column) -> Column:
        def count_chars(pattern: str) -> Column:
            return length(text) - length(regexp_replace(text, pattern, ""))

        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars(SYMBOLS),
            "n_capitals": count_chars(CAPITALS),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in metrics.items())
        )

    def measure_text(text: Column) -> Column:
        words = regexp_extract_all(text, lit(WORD), 0)
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        return _evaluate_once(
            words,
            lambda words: _evaluate_once(
                lines, lambda lines: build_metrics(text, words, lines)
            ),
        )

    too_short = col("n_words") < MIN_WORDS
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return with_fields(docs, _evaluate_once(whole_text(), measure_text)).withColumn(
        "base_failed", too_short | too_repetitive
    )


@frees_scratch
def calibrate(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    label: str = "quality",
    most_rejected: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Fit a ``cutoff`` per ``stratum`` and ``rule`` on all labelled documents that pass the base rules.

    Assuming these are a random sample, with probability ``confidence`` the combined rules reject at most a fraction
    ``most_rejected`` of the good documents (``label`` above 0) in every stratum. Among the cutoffs that meet this
    guarantee, each rule uses the one that minimises holdout errors, placed midway to the next observed score. A rule
    gets no credit for bad documents already rejected by an earlier rule. It is omitted if it gives no net gain or the
    stratum has too few good labels. The result also includes the stratum's ``good_labels`` count, and the rule's
    ``good_rejected`` and incremental ``bad_rejected`` counts on the holdout.

    Null is treated as its own stratum. Null ids and labels are skipped. Duplicate ids count once per stratum, using
    their best label and worst scores.
    """
    if not (0 < most_rejected < 1 and 0 < confidence < 1):
        raise ValueError("most_rejected and confidence must lie between 0 and 1")
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.max(label).cast("int") > 0).alias("is_good"))
        .dropna()
    )
    scores = (
        measured.filter(~col("base_failed"))
        .groupBy("doc_id", struct(col(stratum).alias("stratum")).alias("key"))
        .agg(array(*(F.max(_quantise_score(rule)) for rule in RULES)).alias("levels"))
    )
    holdout = materialize(scores.join(doc_labels, "doc_id").drop("doc_id"))
    strata = (
        holdout.filter("is_good").groupBy("key").agg(F.count("*").alias("good_labels"))
    )
    allowances = materialize(
        compute_allowances(
            strata, most_rejected, (1 - confidence) / max(strata.count(), 1)
        )
    )

    with_limits = attach(
        holdout,
        col("key"),
        _pivot_cutoffs(_select_best_cutoffs(holdout, allowances, lit(True))),
        "limits",
    )
    violations = (
        when(col("levels")[index] > col("limits")[rule], index)
        for index, rule in enumerate(RULES)
    )
    return _select_best_cutoffs(
        with_limits, allowances, col("rule") <= coalesce(*violations, col("rule"))
    )


def apply_rules(
    measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add ``failed_rules``, the rules whose score exceeds the cutoff for the document's stratum, and a ``kept`` flag.

    A document is kept if it passes both the calibrated and the base rules. A score equal to the cutoff passes, as does
    any score in a stratum without cutoffs. All rows and columns are preserved, except that output columns overwrite
    those with the same name.
    """
    limits_col = unused_column_name(measured)
    failed_rules = array_compact(
        array(
            *(
                when(_quantise_score(rule) > col(limits_col)[rule], rule)
                for rule in RULES
            )
        )
    )
    output_cols = {
        "failed_rules": failed_rules,
        "kept": ~col("base_failed") & (size(failed_rules) == 0),
    }
    join_key = struct(col(stratum).alias("stratum"))
    return (
        attach(measured, join_key, _pivot_cutoffs(cutoffs), limits_col)
        .withColumns(output_cols)
        .drop(limits_col)
    )


def compute_allowances(strata: DataFrame, rate: float, alpha: float) -> DataFrame:
    """For each ``key, good_labels``, find the largest ``allowance`` m with P(Binomial(good_labels, rate) < m) <= alpha.

    The probability mass function is computed from ratios of consecutive terms to avoid factorials.
    """
    trials = col("good_labels")
    count = col("count")
    margin = BINOMIAL_HALF_WIDTH * (sqrt(trials * rate * (1 - rate)) + 1)
    lower = greatest(floor(trials * rate - margin), lit(0))
    upper = least(ceil(trials * rate + margin), trials)
    stratum_window = Window.partitionBy("key")
    cumulative_window = stratum_window.orderBy("count")
    log_ratio = when(
        count > lower, log((trials - count + 1) / count) + math.log(rate / (1 - rate))
    ).otherwise(0.0)
    return (
        strata.withColumn("count", explode(sequence(lower, upper)))
        .withColumn("log_mass", F.sum(log_ratio).over(cumulative_window))
        .withColumn(
            "mass", exp(col("log_mass") - F.max("log_mass").over(stratum_window))
        )
        .withColumn(
            "tail",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(stratum_window),
        )
        .groupBy("key", "good_labels")
        .agg(F.min(when(col("tail") > alpha, count)).alias("allowance"))
    )


def _select_best_cutoffs(
    holdout: DataFrame, allowances: DataFrame, is_credited: Column
) -> DataFrame:
    """Select each rule's best cutoff within its share of the allowance. Bad documents count only if ``is_credited``."""
    histogram = (
        holdout.select("*", posexplode("levels").alias("rule", "level"))
        .groupBy("key", "rule", "level")
        .agg(
            count_if("is_good").alias("good"),
            count_if(~col("is_good") & is_credited).alias("bad"),
        )
    )
    rule_window = Window.partitionBy("key", "rule").orderBy(desc("level"))
    preceding_window = rule_window.rowsBetween(Window.unboundedPreceding, -1)
    candidates = histogram.join(allowances, "key").withColumns(
        {
            "good_rejected": F.sum("good").over(preceding_window),
            "bad_rejected": F.sum("bad").over(preceding_window),
            "cutoff": floor((col("level") + lag("level").over(rule_window)) / 2)
            / SCORE_LEVELS,
        }
    )
    rule_allowance = ceil((col("allowance") - col("rule")) / len(RULES))
    gain = col("bad_rejected") - col("good_rejected")
    best = F.max(struct(gain, "cutoff", "good_rejected", "bad_rejected")).alias("best")
    eligible = candidates.filter(
        (col("good_rejected") < rule_allowance) & (gain > 0)
    ).groupBy("key", "rule", "good_labels")
    rule_name = get(array(*map(lit, RULES)), "rule").alias("rule")
    columns = [
        "key.stratum",
        rule_name,
        "best.cutoff",
        "good_labels",
        "best.good_rejected",
        "best.bad_rejected",
    ]
    return materialize(eligible.agg(best).select(*columns))


def _pivot_cutoffs(cutoffs: DataFrame) -> DataFrame:
    """Pivot cutoffs to one row per stratum ``key``, with the highest passing score level for each rule."""
    limits = (
        F.max(when(col("rule") == rule, F.round(col("cutoff") * SCORE_LEVELS))).alias(
            rule
        )
        for rule in RULES
    )
    return cutoffs.groupBy(struct("stratum").alias("key")).agg(*limits)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is referenced repeatedly or inside a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, and overlaps count once."""
    positions = sequence(lit(1), size(words) - REPEAT_WORDS + 1)
    ngrams = transform(
        positions,
        lambda pos: concat_ws(
            " ", F.slice(words, pos, REPEAT_WORDS), pos.cast("string")
        ),
    )

    def find_repeated_positions(sorted_ngrams: Column) -> Column:
        def select_duplicates(texts: Column) -> Column:
            return F.filter(
                sorted_ngrams,
                lambda _, i: texts[i].isin(get(texts, i - 1), get(texts, i + 1)),
            )

        duplicates = _evaluate_once(
            transform(
                sorted_ngrams, lambda ngram: substring_index(ngram, " ", REPEAT_WORDS)
            ),
            select_duplicates,
        )
        return sort_array(
            transform(
                duplicates, lambda ngram: substring_index(ngram, " ", -1).cast("int")
            )
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WORDS)),
        )
        return aggregate(gaps, lit(0), lambda total, gap: total + gap)

    count = _evaluate_once(
        _evaluate_once(sort_array(ngrams), find_repeated_positions), count_covered_words
    )
    return when(size(words) > REPEAT_WORDS, count).otherwise(0)


def _quantise_score(rule: str) -> Column:
    """Return a rule's score rounded up to an integer level, or null for a text without words."""
    numerator, denominator = map(expr, RULES[rule])
    return ceil(try_divide(numerator * SCORE_LEVELS, denominator))
