"""Heuristic quality rules, with results recorded in a ledger of per-document failure bitmasks.

The text is scanned once, by :func:`build_ledger`. The resulting ledger is small enough to store,
and applying a policy, comparing policy versions and computing rule ablations only need bitwise
operations on it. Only built-in Spark SQL functions are used.

The rules are modelled on those used for MassiveText (Rae et al., "Scaling Language Models", 2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgermart.llm.columns import (
    WHITESPACE,
    expand_struct,
    has_word,
    let,
    coalesce_empty,
)


@dataclass(frozen=True)
class Rule:
    """A SQL predicate over the text metrics. Stored ledgers depend on ``bit``, so it must never be reused."""

    bit: int
    name: str
    fails_if: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "too_long", "n_words > 100000"),
    Rule(3, "odd_word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule(4, "symbol_heavy", "100 * n_symbols > 10 * n_words"),
    Rule(5, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(6, "mostly_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(7, "trailing_ellipses", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(8, "few_letters", "100 * n_letterless_words > 20 * n_words"),
    Rule(9, "shouting", "100 * n_capitals > 40 * word_chars"),
)


@dataclass(frozen=True)
class Policy:
    """A document is rejected if it fails a ``fatal`` rule, or more than ``tolerated`` of the ``minor`` ones."""

    version: str
    fatal: tuple[Rule, ...]
    minor: tuple[Rule, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        fatal, minor = (
            failures.bitwiseAND(sum({rule.mask for rule in rules}))
            for rules in (self.fatal, self.minor)
        )
        return (fatal == 0) & (bit_count(minor) <= self.tolerated)


def get_rules_by_name(*names: str) -> tuple[Rule, ...]:
    by_name = {rule.name: rule for rule in RULES}
    return tuple(by_name[name] for name in names)


BASE_POLICY = Policy("1", get_rules_by_name("too_short", "repeated_phrases"))
STANDARD_POLICY = Policy(
    "2",
    fatal=BASE_POLICY.fatal
    + get_rules_by_name("symbol_heavy", "repeated_lines", "few_letters", "shouting"),
    minor=get_rules_by_name(
        "too_long", "odd_word_length", "mostly_bullets", "trailing_ellipses"
    ),
    tolerated=1,
)


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Compute metrics over each full text and evaluate every rule, without a shuffle.

    Returns one row per input row, including duplicates: ``doc_id``, the metrics, and ``failures``,
    a bitmask of the failed rules. Words are delimited by ASCII whitespace, and only lines that
    contain a word are counted. A null text is treated as empty, so all its metrics are zero. Other
    input columns are ignored, and empty input returns no rows.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    metrics_df = docs.select(
        "doc_id", expand_struct(_measurements(coalesce_empty("text")))
    )
    failure_masks = (
        when(expr(rule.fails_if), rule.mask).otherwise(0) for rule in rules
    )
    return metrics_df.withColumn(
        "failures",
        reduce(lambda a, b: a.bitwiseOR(b), failure_masks, lit(0).cast("long")),
    )


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add or replace the ``policy_version`` column and the ``kept`` flag."""
    return ledger.withColumns(
        {"policy_version": lit(policy.version), "kept": policy.keeps(col("failures"))}
    )


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count documents and words by outcome under two policies, with the bitwise OR and AND of their failures."""
    failures = col("failures")
    return ledger.groupBy(
        old.keeps(failures).alias("kept_before"), new.keeps(failures).alias("kept_now")
    ).agg(
        F.count("*").alias("n_documents"),
        F.sum("n_words").alias("n_words"),
        bit_or(failures).alias("failed_by_any"),
        bit_and(failures).alias("failed_by_all"),
    )


def compute_ablations(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Measure the effect of removing each rule from a policy, omitting rules that no document fails.

    ``n_failed`` documents fail the rule. ``n_regained`` of them, with ``words_regained`` words, would
    be kept without it. ``always_with`` is a bitmask of the other rules that every failing document also fails.
    """
    rules = array(
        *(
            struct(lit(r.name).alias("rule"), lit(r.mask).alias("mask"))
            for r in policy.fatal + policy.minor
        )
    )
    failures = col("failures")
    mask = col("mask").cast("long")
    other_failures = failures.bitwiseAND(bitwise_not(mask))
    is_regained = (policy.keeps(other_failures) & ~policy.keeps(failures)).cast("long")
    return (
        ledger.groupBy("failures")
        .agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))
        .select("*", inline(rules))
        .filter(failures.bitwiseAND(mask) != 0)
        .groupBy("rule")
        .agg(
            F.sum("documents").alias("n_failed"),
            F.sum(is_regained * col("documents")).alias("n_regained"),
            F.sum(is_regained * col("words")).alias("words_regained"),
            bit_and(other_failures).alias("always_with"),
        )
    )


def _measurements(text: Column) -> Column:
    def count_matches(items: Column, pattern: str) -> Column:
        return F.size(F.filter(items, lambda item: item.rlike(pattern)))

    def compute_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_letterless_words": F.size(words) - count_matches(words, r"\p{L}"),
            "n_repeat_words": _count_words_in_repeated_windows(words, 3),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_bullet_lines": count_matches(lines, r"^\s*[-*•‣◦]"),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(r"\S+"), 0)
    return let(
        all_words,
        lambda words: let(
            F.filter(split(text, "\n"), has_word), lambda x: compute_metrics(words, x)
        ),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    stripped = rtrim(line, lit(WHITESPACE))
    return stripped.endswith("...") | stripped.endswith("…")


def _count_words_in_repeated_windows(words: Column, size: Column) -> Column:
    """Count the words covered by n-grams of length ``size`` that occur more than once.

    Each n-gram is packed into one integer (hash in the high bits, position in the low bits) for fast sorting.
    Only n-grams that share a hash are then sorted by their words, which rules out hash collisions.
    """
    position_mask = (1 << 31) - 1

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(size)]

    def pack_ngram(start: Column) -> Column:
        return xxhash64(*get_ngram(start)).bitwiseAND(~position_mask) + start

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda start, index: least(get(starts, index + 1) - start, lit(size)),
        )
        return aggregate(gaps, lit(0), lambda total, gap: total + gap)

    packed_ngrams = transform(sequence(lit(0), F.size(words) - size), pack_ngram)
    candidates = _items_with_duplicate_keys(
        packed_ngrams, lambda packed: shiftright(packed, 31)
    )
    ngrams = transform(
        candidates,
        lambda packed: build_ngram_struct(packed.bitwiseAND(position_mask).cast("int")),
    )
    duplicate_starts = _items_with_duplicate_keys(ngrams, lambda ngram: ngram["words"])[
        "start"
    ]
    return when(
        F.size(words) > size, let(sort_array(duplicate_starts), count_covered_words)
    ).otherwise(0)


def _items_with_duplicate_keys(items: Column, key) -> Column:
    """Return the items whose ``key`` occurs more than once. ``key`` must be a prefix of the items' sort order."""

    def select_duplicates(ordered: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(get(ordered, index - 1))) | (
                key(item) == key(get(ordered, index + 1))
            )

        return F.filter(ordered, is_duplicate)

    return let(sort_array(items), select_duplicates)
