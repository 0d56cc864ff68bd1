"""Quality rules with cutoffs calibrated to bound the false rejection rate, using only Spark SQL.

Each rule rejects documents in which a ratio exceeds a cutoff. The cutoff for a stratum is the
strictest value on a fixed grid that passes an exact binomial test on hand-labelled good documents.
With probability ``confidence``, the rules then reject at most a fraction ``false_rejection`` of the
good documents in every stratum. The error budget is split over rules and strata (Bonferroni). No
correction is needed along the grid, since going from lenient to strict and stopping at the first
failure is fixed-sequence testing. See Angelopoulos et al., "Learn then Test" (2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.documents import doc_id, text_or_empty
from blotter.llm.expressions import let
from blotter.operators.keyed import lookup_join
from blotter.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SPACE = r"\x20\x09-\x0D"
_GRID = 200


@dataclass(frozen=True)
class Rule:
    """An upper limit on the metric ratio ``part / whole``, with a cutoff of at least ``strictest``.

    The false rejection rate is an upper bound, not a target. The minimum cutoff keeps ordinary
    text from being rejected even when the labels would allow a stricter one.
    """

    name: str
    part: str
    whole: str
    strictest: float

    def level(self) -> Column:
        """Return the ratio in grid steps, rounded up, or 0 if the denominator is 0."""
        return F.ceil(_GRID * F.col(self.part) / F.greatest(self.whole, F.lit(1)))


RULES = (
    Rule("symbols", "n_symbols", "word_chars", 0.05),
    Rule("capitals", "n_capitals", "word_chars", 0.3),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.5),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.4),
)


def _count_chars(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words in repeated trigrams, sorting by hash to make duplicate trigrams adjacent."""

    def count_covered(trigrams: Column) -> Column:
        def is_repeated(trigram: Column, i: Column) -> Column:
            before = F.get(trigrams, i - 1)
            after = F.get(trigrams, i + 1)
            return (trigram["hash"] == before["hash"]) | (
                trigram["hash"] == after["hash"]
            )

        starts = F.filter(trigrams, is_repeated)["start"]
        indices = F.flatten(
            F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
        )
        return F.size(F.array_distinct(indices))

    def build_trigram(start: Column) -> Column:
        trigram_hash = F.xxhash64(words[start], words[start + 1], words[start + 2])
        return F.struct(trigram_hash.alias("hash"), start.alias("start"))

    trigrams = F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
    return F.when(
        F.size(words) > 3, let(F.sort_array(trigrams), count_covered)
    ).otherwise(0)


def compute_text_metrics(docs: DataFrame, stratum: Column) -> DataFrame:
    """Return ``doc_id, stratum, text_hash``, the counts used by the rules, and ``base_failed``.

    Words are split on ASCII whitespace. ``n_lines`` counts non-blank lines and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts the words in trigrams
    that occur more than once. A text fails the base rule if it is too short or too repetitive.
    Null or empty text fails it with all counts 0.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    texts = docs.select(doc_id(), stratum.alias("stratum"), text_or_empty())
    tokenized = texts.withColumns(
        {
            "words": F.array_remove(F.split(text, f"[{_SPACE}]+"), ""),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")
            ),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": _count_chars(text, r"#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(words, _count_repeated_trigram_words),
        "n_lines": F.size(lines),
        "n_capitals": _count_chars(text, r"\p{Lu}"),
    }
    metric_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    metrics = tokenized.select(
        "doc_id", "stratum", F.xxhash64(text).alias("text_hash"), *metric_cols
    )
    return metrics.withColumn("base_failed", base_failed)


def max_allowed_rejections(trials: Column, rate: float, significance: Column) -> Column:
    """Return the largest k with P[Binomial(trials, rate) <= k] <= significance, or -1 if none.

    The CDF is accumulated in log space to avoid underflow. ``significance`` is below 0.5, so k is
    below the mean.
    """

    def make_state(log_pmf: Column, log_cdf: Column, max_k: Column) -> Column:
        return F.struct(
            log_pmf.alias("term"), log_cdf.alias("total"), max_k.alias("tolerated")
        )

    def step(acc: Column, k: Column) -> Column:
        log_pmf = acc.term + F.log((trials - k) / (k + 1) * (rate / (1 - rate)))
        log_cdf = acc.total + F.log1p(F.exp(log_pmf - acc.total))
        return make_state(
            log_pmf,
            log_cdf,
            F.when(acc.total <= F.log(significance), k).otherwise(acc.tolerated),
        )

    log_pmf_zero = trials * F.log1p(F.lit(-rate))
    initial_state = make_state(log_pmf_zero, log_pmf_zero, F.lit(-1).cast("long"))
    candidates = F.sequence(F.lit(0).cast("long"), F.floor(trials * rate))
    return F.aggregate(candidates, initial_state, step, lambda acc: acc.tolerated)


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``stratum, rule, cutoff, n_good`` for each cutoff calibrated by the binomial test.

    The holdout is every distinct text that passes the base rule and is labelled ``quality = 1``.
    A stratum with too few such texts gets no cutoffs. Null is treated as its own stratum.
    """
    if not (0 < false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "false_rejection must lie between 0 and 1, confidence between 0.5 and 1"
        )
    good_ids = labels.filter(F.col("quality") == 1).select(doc_id())
    levels = F.create_map(
        *[item for rule in rules for item in (F.lit(rule.name), rule.level())]
    )
    min_cutoffs = F.create_map(
        *[F.lit(item) for rule in rules for item in (rule.name, rule.strictest)]
    )
    histogram = materialize(
        metrics.filter(~F.col("base_failed"))
        .join(good_ids, "doc_id", "left_semi")
        .drop("doc_id")
        .distinct()
        .select("stratum", F.explode(levels).alias("rule", "level"))
        .groupBy("stratum", "rule", "level")
        .count()
    )
    n_tests = histogram.select("stratum", "rule").distinct().agg(F.count("*")).scalar()
    n_good = F.col("n_good")
    n_rejected = F.col("n_rejected")
    n_allowed = max_allowed_rejections(
        n_good, false_rejection / len(rules), F.col("significance")
    )
    rule_window = Window.partitionBy("stratum", "rule")
    higher_levels = rule_window.orderBy(F.desc("level")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoff = F.greatest(F.min("level") / _GRID, min_cutoffs[F.col("rule")])
    return (
        histogram.withColumns(
            {
                "n_good": F.sum("count").over(rule_window),
                "n_rejected": F.zeroifnull(F.sum("count").over(higher_levels)),
                "significance": F.try_divide(F.lit(1 - confidence), n_tests),
            }
        )
        .filter(n_rejected <= n_allowed)
        .groupBy("stratum", "rule", n_good)
        .agg(cutoff.alias("cutoff"))
        .select("stratum", "rule", "cutoff", n_good)
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the ``failed_rules`` and ``kept`` columns. A ratio equal to its cutoff passes."""
    entries = F.collect_list(F.struct("rule", "cutoff"))
    by_stratum = cutoffs.groupBy("stratum").agg(
        F.map_from_entries(entries).alias("cutoffs")
    )
    failures = [
        F.when(rule.level() / _GRID > F.col("cutoffs")[rule.name], rule.name)
        for rule in rules
    ]
    return (
        lookup_join(metrics, materialize(by_stratum), ["stratum"])
        .select(
            *metrics.columns, F.array_compact(F.array(*failures)).alias("failed_rules")
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: Column,
    rules: Sequence[Rule] = RULES,
    false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute metrics, calibrate cutoffs on labelled documents, and apply them to all documents.

    Null and empty texts fail the base rule. Labels with a null id or quality are ignored.
    """
    metrics = materialize(compute_text_metrics(docs, stratum))
    cutoffs = calibrate(metrics, labels, rules, false_rejection, confidence)
    return apply_cutoffs(metrics, cutoffs, rules)


def drop_rejected(
    docs: DataFrame, quality_results: DataFrame, stratum: Column
) -> DataFrame:
    """Drop documents rejected by ``evaluate_quality``, which must have used the same ``stratum``."""
    join_keys = {
        "doc_id": doc_id(),
        "stratum": stratum,
        "text_hash": F.xxhash64(text_or_empty()),
    }
    rejected = materialize(
        quality_results.filter(~F.col("kept")).select(*join_keys).distinct()
    )
    keyed_docs = docs.select(*join_keys.values(), F.struct("*")).toDF(*join_keys, "row")
    return lookup_join(keyed_docs, rejected, list(join_keys), "left_anti").select(
        "row.*"
    )
