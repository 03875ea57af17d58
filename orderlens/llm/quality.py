"""Quality filters with thresholds calibrated to bound the false rejection rate.

Only built-in Spark functions are used. Each rule has a nominal limit, and its threshold is that
limit times a *scale* from a fixed grid, selected per stratum on a labelled holdout set.

Suppose each of m rules rejects at most k of a stratum's n documents labelled good. For any data
distribution, the probability that the rules together reject more than ``max_false_rejection`` of
all its good documents is at most the exact binomial tail of m(k + 1) - 1 in n trials (Tukey's
statistically equivalent blocks). This corrects for multiple testing across rules and scales, and a
Bonferroni correction is applied across strata. A scale that passes this test is *certified*. With
probability ``confidence``, any choice of certified scales satisfies the bound in all strata
simultaneously, so it is safe to select those with the fewest errors on the holdout set.

If a stratum has too few labels to calibrate five rules separately, the rules share one scale and
count as a single rule.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    log1p,
    map_from_entries,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from orderlens.llm.corpus import documents, materialize
from orderlens.operators.joins import join_null_safe

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule's metric expression (higher is worse) and its nominal limit at scale 1.
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", 0.1),
    "duplicate_lines": ("try_divide(n_dup_lines, n_lines)", 0.3),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 0.3),
    "long_words": ("try_divide(word_chars, n_words)", 10.0),
    "short_words": ("try_divide(n_words, word_chars)", 1 / 3),
}
THRESHOLD_SCALES = [2 ** (step / 8) for step in range(-8, 25)]
POOLED_STRATUM = "other strata"


@dataclass(frozen=True)
class RiskConfig:
    """The maximum false rejection rate per stratum and the confidence level for that bound.

    With ``pool_small_strata``, strata with too few labels to be certified individually are pooled.
    The bound then holds for the pool as a whole, not for each stratum in it.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    pool_small_strata: bool = False

    def enough_labels(self) -> int:
        """Return the good-label count needed to certify a stratum alone, assuming few strata."""
        return math.ceil(
            math.log((1 - self.confidence) / 10, 1 - self.max_false_rejection)
        )


def compute_quality_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return each document's ``stratum`` and the counts used by the rules, over its full text.

    Words are split on ASCII whitespace, and null text has no words. ``n_lines`` counts non-blank
    lines and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by trigrams that occur more than once. ``base_failed`` flags texts with fewer
    than 50 words or with more than half of their words repeated.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    tokenized_df = documents(docs, "text", stratum).select(
        "doc_id",
        col(stratum).cast("string").alias("stratum"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size("lines"),
    }
    metrics_df = tokenized_df.withColumn(
        "windows", _sorted_trigrams(col("words"))
    ).select(
        "doc_id",
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    count = greatest(size(words) - 2, lit(0))
    columns = [
        F.slice(words, start, count).alias(name) for start, name in enumerate("abc", 1)
    ]
    positions = F.slice(sequence(lit(0), count), 1, count).alias("at")
    return sort_array(arrays_zip(*columns, positions))


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_next(trigram: Column, index: Column) -> Column:
        successor = get(trigrams, index + 1)
        return (
            (trigram.c == successor.c)
            & (trigram.b == successor.b)
            & (trigram.a == successor.a)
        )

    def word_positions(index: Column) -> Column:
        return array(
            *(trigrams[index + k].at + offset for k in (0, 1) for offset in (0, 1, 2))
        )

    duplicates = transform(
        trigrams, lambda trigram, i: when(equals_next(trigram, i), i)
    )
    return size(
        array_distinct(flatten(transform(array_compact(duplicates), word_positions)))
    )


def _threshold_ratios() -> Column:
    """Return a (``multiple``, ``rule``) struct per rule: its metric-to-limit ratio and its name."""
    ratios = {name: expr(metric) / limit for name, (metric, limit) in RULES.items()}
    pairs = (struct(ratio, lit(name)) for name, ratio in ratios.items())
    return array(*pairs).cast("array<struct<multiple:double,rule:string>>")


def binomial_tail(failures: Column, trials: Column, rate: float) -> Column:
    """Return the exact probability of at most ``failures`` in ``trials``, summed in log space."""
    first_term = trials * math.log1p(-rate)

    def add_term(acc: Column, k: Column) -> Column:
        term = acc.term + log((trials - k + 1) / k) + math.log(rate / (1 - rate))
        total = greatest(acc.total, term) + log1p(exp(-F.abs(acc.total - term)))
        return struct(term.alias("term"), total.alias("total"))

    counts = F.slice(sequence(lit(0), failures), 2, failures.cast("int"))
    initial = struct(first_term.alias("term"), first_term.alias("total"))
    return aggregate(counts, initial, add_term, lambda acc: exp(acc.total))


def calibrate_thresholds(
    metrics_df: DataFrame, labels: DataFrame, risk: RiskConfig = RiskConfig()
) -> DataFrame:
    """Return the certified ``scale`` and its test statistics for each ``stratum`` and ``rule``.

    ``labels`` (``doc_id``, ``quality`` 1 or 0) must be a random sample of the corpus. Null labels
    are ignored, and a document with conflicting labels is treated as good. Only documents that pass
    the base rules are used, and a bad document counts only toward the rule it violates most. Ties
    go to the most permissive scale. A stratum with no certified scale has no rows.
    """
    labels_df = documents(
        labels.filter(col("quality").cast("int").isin(0, 1)), "quality"
    )
    is_good = col("quality").cast("int") == 1
    holdout = metrics_df.filter(~col("base_failed")).select(
        "doc_id", "stratum", _threshold_ratios()
    )
    holdout = holdout.toDF("doc_id", "stratum", "multiples").join(labels_df, "doc_id")
    holdout = materialize(
        holdout.select("stratum", "multiples", is_good.alias("is_good"))
    )

    strata = holdout.groupBy("stratum").agg(count_if("is_good").alias("own"))
    is_pooled = lit(risk.pool_small_strata) & (col("own") < risk.enough_labels())
    pool = when(is_pooled, POOLED_STRATUM).otherwise(to_json(struct("stratum")))
    strata = strata.withColumn("pool", pool)
    strata = materialize(
        strata.withColumn("good", F.sum("own").over(Window.partitionBy("pool")))
    )
    alpha = (1 - risk.confidence) / max(strata.select("pool").distinct().count(), 1)

    def p_value(n_blocks: Column) -> Column:
        return binomial_tail(n_blocks - 1, col("good"), risk.max_false_rejection)

    def is_certified(n_blocks: Column) -> Column:
        is_feasible = n_blocks - 1 < risk.max_false_rejection * col("good")
        return when(is_feasible, p_value(n_blocks) <= alpha).otherwise(False)

    strata = materialize(strata.withColumn("by_rule", is_certified(lit(len(RULES)))))
    by_rule = col("by_rule")
    worst = array_max("multiples")
    ratio = when(by_rule, col("multiple")).otherwise(worst.multiple)
    n_exceeded = size(
        F.filter(lit(THRESHOLD_SCALES), lambda scale: col("multiple") > scale)
    )
    is_rejected = col("exceeded") > col("step")
    candidates_df = (
        join_null_safe(holdout, strata, ["stratum"])
        .select("*", inline("multiples"))
        .filter(col("is_good") | ~by_rule | (col("rule") == worst.rule))
        .withColumn("multiple", ratio)
        .groupBy(
            "pool", "good", "by_rule", "rule", "is_good", n_exceeded.alias("exceeded")
        )
        .count()
        .select("*", posexplode(lit(THRESHOLD_SCALES)).alias("step", "scale"))
        .groupBy("pool", "good", "by_rule", "rule", "scale")
        .agg(
            _count_where(col("is_good") & is_rejected).alias("good_rejected"),
            _count_where(~col("is_good") & ~is_rejected).alias("bad_kept"),
        )
    )
    n_blocks = when(by_rule, len(RULES)).otherwise(1) * (col("good_rejected") + 1)
    n_errors = col("good_rejected") + col("bad_kept")
    window = Window.partitionBy("pool", "rule").orderBy(n_errors, desc("scale"))
    best_df = candidates_df.filter(is_certified(n_blocks)).withColumn(
        "rank", row_number().over(window)
    )
    best_df = (
        best_df.filter("rank = 1").drop("rank").withColumn("p_value", p_value(n_blocks))
    )
    return materialize(strata.select("stratum", "pool").join(best_df, "pool"))


def _count_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def apply_rules(metrics_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add ``kept`` and ``failed_rule`` (null if none), replacing existing columns of those names.

    If several rules fail, the one with the highest ratio to its nominal limit is reported. Only the
    base rules apply to a stratum without certified scales.
    """
    scales = map_from_entries(collect_list(struct("rule", "scale")))
    scales_df = thresholds_df.groupBy("stratum").agg(scales.alias("scales"))
    ratios_df = metrics_df.select(
        "stratum", _threshold_ratios().alias("multiples"), struct("*").alias("row")
    )
    violations = F.filter(
        "multiples", lambda entry: entry.multiple > col("scales")[entry.rule]
    )
    failed_rule = when(col("row.base_failed"), "base").otherwise(
        array_max(violations).rule
    )
    result_row = (
        col("row")
        .withField("failed_rule", failed_rule)
        .withField("kept", failed_rule.isNull())
    )
    joined_df = join_null_safe(ratios_df, materialize(scales_df), ["stratum"], "left")
    return joined_df.select(result_row.alias("row")).select("row.*")


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Compute metrics once, calibrate on the labelled documents and apply the rules to all.

    Null is treated as a separate stratum. Null and empty texts fail the base rules.
    """
    metrics_df = materialize(compute_quality_metrics(docs, stratum))
    return apply_rules(metrics_df, calibrate_thresholds(metrics_df, labels, risk))
