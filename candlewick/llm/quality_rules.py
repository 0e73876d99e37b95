"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule has a grid of cutoff levels from loose to strict. A candidate applies one level to all
rules, or to all but one in case a rule does not suit a stratum. On labelled documents, an exact
binomial test checks whether each candidate rejects more than ``risk`` of the stratum's good
documents. Levels use fixed-sequence testing, with a Bonferroni correction across strata and rule
sets. The bound therefore holds simultaneously for all passing candidates, and the one with the
fewest errors is selected.

Text metrics are computed per row, and everything runs in the JVM.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    log1p,
    map_from_arrays,
    min_by,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from candlewick.llm.expressions import WORD_PATTERN, bind, words
from candlewick.llm.frames import restore_columns, named, stash_columns
from candlewick.llm.labelled import get_consistent_labels
from candlewick.operators.lookups import Lookup
from candlewick.workspace import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
CUTOFF_LEVELS = 16
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)


class Rule(NamedTuple):
    """A rule that rejects a document when the ratio ``count`` / ``per`` exceeds a cutoff."""

    name: str
    count: str
    per: str
    loosest: float
    strictest: float

    def ladder(self) -> Column:
        """Return the candidate cutoffs, geometrically spaced from loosest to strictest."""
        factor = (self.strictest / self.loosest) ** (1 / (CUTOFF_LEVELS - 1))
        return lit([self.loosest * factor**level for level in range(CUTOFF_LEVELS)])

    def is_broken(self, cutoff: Column) -> Column:
        """Return whether the row violates the rule, or false if the cutoff or ratio is null."""
        return coalesce(try_divide(self.count, self.per) > cutoff, lit(False))


RULES = (
    Rule("symbols", "n_symbols", "n_words", 3.0, 0.1),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.9, 0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.5, 0.3),
    Rule("long_words", "word_chars", "n_words", 30.0, 10.0),
    Rule("short_words", "n_words", "word_chars", 0.9, 1 / 3),
    Rule("capitals", "n_capitals", "word_chars", 0.9, 0.2),
    Rule("punctuation", "n_marks", "word_chars", 0.7, 0.15),
)


def add_text_counts(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, computed over the full ``text``. All are zero for null or empty text.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an earlier
    line. ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    ``n_marks`` counts non-alphanumeric characters within words.
    """
    text = col("text")
    all_words = col("words")
    lines = col("lines")

    def count_chars(pattern: str) -> Column:
        return length("unusual") - length(regexp_replace("unusual", f"{pattern}+", ""))

    intermediate_cols = {
        "words": words(text),
        "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        # Strip a-z and spaces in one pass, so the character counts only scan the small remainder.
        "unusual": regexp_replace(text, r"[a-z\x20]+", ""),
    }
    counts = {
        "n_words": size(all_words),
        "word_chars": length(concat_ws("", all_words)),
        "n_symbols": count_chars(r"[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(all_words, col("windows")),
        "n_lines": size(lines),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_marks": count_chars(r"[^\p{L}\x20\x09-\x0D\p{M}\p{N}]"),
    }
    counts_struct = struct(
        *[counts[name].cast("long").alias(name) for name in COUNT_COLUMNS]
    )
    # Use a separate projection for each step, since Spark has no codegen inside lambdas.
    work_df = (
        stash_columns(docs, text=coalesce(text, lit("")))
        .withColumns(intermediate_cols)
        .withColumn("windows", _sorted_trigram_hashes(all_words))
        .select("*", inline(array(counts_struct)))
    )
    return restore_columns(work_df, *COUNT_COLUMNS)


def calibrate_cutoffs(
    counts_df: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return a ``cutoffs`` map keyed by rule, and its calibration statistics, for each ``stratum``.

    ``labels`` assigns each ``doc_id`` a ``quality`` of 1 (good) or 0 (bad). If the labelled
    documents are a random sample, then with the given ``confidence`` no stratum rejects more than
    ``risk`` of its good documents that pass the base rules. Null is its own stratum, duplicate
    documents count once, and null or conflicting labels are ignored. Strata with too few labels to
    reach significance are omitted.
    """
    if not (0 < risk < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "risk must lie between 0 and 1, and confidence between 0.5 and 1"
        )
    rule_sets = [
        rules,
        *[[rule for rule in rules if rule != excluded] for excluded in rules],
    ]
    counts = counts_df.select("doc_id", named(stratum).alias("stratum"), *COUNT_COLUMNS)
    passing = counts.filter(~_fails_base_rules()).distinct()
    holdout = passing.join(get_consistent_labels(labels, "quality"), "doc_id")
    outcomes = materialize(
        _count_rejections(holdout, rules, rule_sets), "rule-outcomes"
    )

    # Stricter levels never have smaller p-values, so this filter is the fixed-sequence test.
    num_sequences = outcomes.select(count_if(col("rung") == 0)).scalar()
    good_rejected = col("good_rejected")
    good = col("good")
    candidates = (
        outcomes.withColumn(
            "p_value",
            when(good_rejected < good * risk, binomial_cdf(good_rejected, good, risk)),
        )
        .filter(col("p_value") * num_sequences <= 1 - confidence)
        .withColumn("errors", good_rejected + col("bad") - col("bad_rejected"))
    )

    def get_cutoff(rule: Rule) -> Column:
        set_ids = [
            set_id for set_id, rule_set in enumerate(rule_sets) if rule in rule_set
        ]
        return when(col("rule_set").isin(set_ids), get(rule.ladder(), "rung"))

    cutoffs = map_from_arrays(
        lit([rule.name for rule in rules]), array(*map(get_cutoff, rules))
    )
    stat_cols = ["good", "good_rejected", "bad", "bad_rejected", "p_value"]
    calibration = struct(cutoffs.alias("cutoffs"), *stat_cols)
    # Break ties with the middle level, which has the widest margin to both good and bad documents.
    middle_level = avg("rung").over(Window.partitionBy("stratum", "rule_set", "errors"))
    candidates = candidates.withColumn("off_centre", F.abs(col("rung") - middle_level))
    best = min_by(
        calibration, struct("errors", "rule_set", "off_centre", "rung")
    ).alias("best")
    return candidates.groupBy("stratum").agg(best).select("stratum", "best.*")


def apply_cutoffs(
    counts_df: DataFrame,
    cutoffs: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add ``base_failed``, ``broken_rules`` (rule names) and ``kept`` (true if no rule failed).

    The base rules reject short documents, including null and empty ones, and mostly repetitive
    documents. Only the base rules apply in a stratum without cutoffs. A ratio equal to its cutoff
    passes. Rows are evaluated independently, so duplicate rows get the same result.
    """
    counts = {name: col(name) for name in COUNT_COLUMNS}
    work_df = stash_columns(
        counts_df, doc_id=col("doc_id"), stratum=named(stratum), **counts
    )
    cutoff_lookup = Lookup(cutoffs, struct("stratum"), col("cutoffs"))
    work_df = cutoff_lookup.attach(
        work_df, "cutoffs", struct("stratum"), spread=col("doc_id")
    )
    violations = [
        when(rule.is_broken(col("cutoffs")[rule.name]), rule.name) for rule in rules
    ]
    result_cols = {
        "base_failed": _fails_base_rules(),
        "broken_rules": array_compact(array(*violations)),
    }
    is_kept = ~col("base_failed") & (size("broken_rules") == 0)
    evaluated = work_df.withColumns(result_cols).withColumn("kept", is_kept)
    return restore_columns(evaluated, "base_failed", "kept", "broken_rules")


def evaluate_quality(
    counts_df: DataFrame, labels: DataFrame, *, stratum: str = "lang", **options
) -> DataFrame:
    """Calibrate cutoffs, passing ``options`` to ``calibrate_cutoffs``, and apply them to every row.

    The input is materialized first so the counts are computed once. Empty input gives empty output.
    """
    counts_df = materialize(counts_df, "measured")
    cutoffs = calibrate_cutoffs(counts_df, labels, stratum=stratum, **options)
    return apply_cutoffs(
        counts_df, cutoffs, stratum=stratum, rules=options.get("rules", RULES)
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, *, stratum: str = "lang", **options
) -> DataFrame:
    """Return the documents that ``evaluate_quality`` would keep, unchanged.

    Counts are computed twice for labelled documents to avoid materializing the corpus. The corpus
    is shuffled only if the labels are too large to broadcast.
    """
    doc_id = col("doc_id")
    work_df = stash_columns(
        docs, doc_id=doc_id, text=col("text"), stratum=named(stratum)
    )
    label_lookup = Lookup(
        get_consistent_labels(labels, "quality"), doc_id, col("label")
    )
    labelled = label_lookup.attach(work_df, "label", doc_id, spread=col("text")).filter(
        "label IS NOT NULL"
    )
    cutoffs = calibrate_cutoffs(
        add_text_counts(labelled), labels, stratum="stratum", **options
    )
    rules = options.get("rules", RULES)
    evaluated = apply_cutoffs(
        add_text_counts(work_df).drop("text"), cutoffs, stratum="stratum", rules=rules
    )
    return restore_columns(evaluated.filter("kept"))


def binomial_cdf(successes: Column, trials: Column, p: float) -> Column:
    """Return the exact probability of at most ``successes`` in ``trials``, summed in log space."""

    def make_state(term: Column, total: Column) -> Column:
        return struct(term.alias("term"), total.alias("total"))

    def add_term(acc: Column, count: Column) -> Column:
        term = acc["term"] + log((trials - count + 1) / count * (p / (1 - p)))
        total = greatest(term, acc["total"]) + log1p(exp(-F.abs(term - acc["total"])))
        return when(count == 0, acc).otherwise(make_state(term, total))

    log_p_zero = trials * math.log1p(-p)
    counts = sequence(lit(0), successes)
    return aggregate(
        counts,
        make_state(log_p_zero, log_p_zero),
        add_term,
        lambda acc: exp(acc["total"]),
    )


def _fails_base_rules() -> Column:
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | is_repetitive


def _count_rejections(
    holdout: DataFrame, rules: Sequence[Rule], rule_sets: Sequence
) -> DataFrame:
    """Count good and bad documents, total and rejected, per stratum, rule set and cutoff level."""

    def count_levels_passed(rule: Rule) -> Column:
        return size(F.filter(rule.ladder(), lambda cutoff: ~rule.is_broken(cutoff)))

    def first_failing_level(rule_set: Sequence[Rule]) -> Column:
        levels_passed = [col("passed")[rules.index(rule)] for rule in rule_set]
        return array_min(array(lit(CUTOFF_LEVELS), *levels_passed))

    first_failures = posexplode(array(*map(first_failing_level, rule_sets))).alias(
        "rule_set", "first"
    )
    histogram = (
        holdout.withColumn("passed", array(*map(count_levels_passed, rules)))
        .select("stratum", "label", first_failures)
        .groupBy("stratum", "label", "rule_set", "first")
        .count()
    )
    is_good = col("label") == 1
    is_rejected = col("first") <= col("rung")
    conditions = {
        "good": is_good,
        "good_rejected": is_good & is_rejected,
        "bad": ~is_good,
        "bad_rejected": ~is_good & is_rejected,
    }
    totals = [
        F.sum(col("count") * cond.cast("int")).alias(name)
        for name, cond in conditions.items()
    ]
    by_level = histogram.withColumn("rung", explode(lit(list(range(CUTOFF_LEVELS)))))
    return by_level.groupBy("stratum", "rule_set", "rung").agg(*totals)


def _sorted_trigram_hashes(all_words: Column) -> Column:
    """Return one sorted long per trigram: hash in the high 32 bits, start index in the low 32."""

    def pack_trigram(third_word: Column, start: Column) -> Column:
        hashed = F.hash(get(all_words, start), get(all_words, start + 1), third_word)
        return shiftleft(hashed.cast("long"), 32).bitwiseOR(start)

    return sort_array(transform(F.slice(all_words, 3, size(all_words)), pack_trigram))


def _count_repeated_words(all_words: Column, trigram_hashes: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Only the few entries from ``_sorted_trigram_hashes`` that share a hash are compared as text.
    """

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        trigram = concat_ws(
            " ", *[get(all_words, start + offset) for offset in range(3)]
        )
        return struct(trigram.alias("window"), start.alias("start"))

    candidates = _filter_duplicate_keys(
        trigram_hashes, lambda packed: shiftright(packed, 32)
    )
    by_text = sort_array(transform(candidates, unpack_trigram))
    duplicates = bind(
        by_text,
        lambda trigrams: _filter_duplicate_keys(
            trigrams, lambda entry: entry["window"]
        ),
    )
    covered = transform(
        duplicates, lambda entry: sequence(entry["start"], entry["start"] + 2)
    )
    return size(array_distinct(flatten(covered)))


def _filter_duplicate_keys(
    sorted_entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the entries whose ``key`` occurs more than once. The array must be sorted by ``key``."""

    def has_duplicate_key(entry: Column, index: Column) -> Column:
        prev_key, next_key = (
            key(get(sorted_entries, index + offset)) for offset in (-1, 1)
        )
        return (key(entry) == prev_key) | (key(entry) == next_key)

    return F.filter(sorted_entries, has_duplicate_key)
