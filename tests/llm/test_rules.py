import random
from collections import Counter
from dataclasses import replace

import pytest

from ledgermart.catalog import get_reference_sql
from ledgermart.llm.queries import rule_verdicts
from ledgermart.llm.rules import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    Rule,
    compute_ablations,
    apply_policy,
    build_ledger,
    compare_policies,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_by_id,
    documents,
    generate_words,
    run_sql,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_tables_equal, frame, plan_of, sorted_rows

CLEAN_WORDS = [f"word{number}" for number in range(60)]


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c",
        "a b c",
        "ab c d a bc d",
        " ".join(generate_words(rng, 150_000)),
    ]
    texts += [
        "".join(rng.choices(["a", "b", "#", " ", " ", "\n", "\x0b"], k=120))
        for _ in range(40)
    ]
    ledger = collect_by_id(build_ledger(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        words = split_words(text)
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated_positions = {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        row = ledger[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (
            len(words),
            len("".join(words)),
            len(repeated_positions),
        )
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_symbols == sum(character in "#*$%&|<>" for character in text or "")


def test_each_quality_rule_sets_its_own_failure_bit(spark):
    # Each case is (text, rules it deliberately violates, whether the policy keeps it).
    cases = [
        (" ".join(CLEAN_WORDS), [], True),
        (" ".join(CLEAN_WORDS[:50]), [], True),
        (" ".join(CLEAN_WORDS[:49]), ["too_short"], False),
        (None, ["too_short"], False),
        (" ".join(CLEAN_WORDS * 2), ["repeated_phrases"], False),
        ("$ ".join(CLEAN_WORDS), ["symbol_heavy"], False),
        (" ".join(CLEAN_WORDS) + "\nend" * 3, ["repeated_lines"], False),
        (" 1234 ".join(CLEAN_WORDS), ["few_letters"], False),
        (" ".join(CLEAN_WORDS).upper(), ["shouting"], False),
        ("-" + "\n-".join(CLEAN_WORDS), ["mostly_bullets"], True),
        (
            "-" + "... \n-".join(CLEAN_WORDS),
            ["mostly_bullets", "trailing_ellipses"],
            False,
        ),
    ]
    results = collect_by_id(
        apply_policy(build_ledger(documents(spark, [text for text, _, _ in cases])))
    )
    for doc_id, (_, expected_failures, expected_kept) in enumerate(cases):
        row = results[doc_id]
        assert (
            [rule.name for rule in RULES if row.failures & rule.mask],
            row.kept,
        ) == (expected_failures, expected_kept)


def test_ablations_match_policy_with_rule_removed(spark):
    rng = random.Random(1)
    masks = [
        sum(rule.mask for rule in RULES if rng.random() < 0.15) for _ in range(400)
    ]
    ledger_df = frame(
        spark, "failures BIGINT, n_words BIGINT", [(mask, 3) for mask in masks]
    )
    baseline_count = apply_policy(ledger_df).filter("kept").count()
    report = collect_by_id(compute_ablations(ledger_df), "rule")
    for rule in RULES:
        fatal, minor = (
            tuple(set(rules) - {rule})
            for rules in (STANDARD_POLICY.fatal, STANDARD_POLICY.minor)
        )
        recovered_count = (
            apply_policy(ledger_df, replace(STANDARD_POLICY, fatal=fatal, minor=minor))
            .filter("kept")
            .count()
            - baseline_count
        )
        failed_count = sum(bool(mask & rule.mask) for mask in masks)
        assert report[rule.name][1:4] == (
            failed_count,
            recovered_count,
            3 * recovered_count,
        )


def test_compares_policy_versions(spark):
    ledger_df = frame(
        spark,
        "failures BIGINT, n_words BIGINT",
        [(0, 60), (1, 5), (16, 70), (16 | 512, 80)],
    )
    assert sorted_rows(compare_policies(ledger_df, BASE_POLICY, STANDARD_POLICY)) == [
        (False, False, 1, 5, 1, 1),
        (True, False, 2, 150, 528, 16),
        (True, True, 1, 60, 0, 0),
    ]


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    docs_df = frame(
        spark, "doc_id BIGINT, text STRING", [(None, "a b"), (1, "a"), (1, "a")]
    )
    ledger_df = build_ledger(
        with_conflicting_columns(docs_df, "n_words", "failures", "kept")
    )
    assert sorted_rows(ledger_df.select("doc_id", "n_words")) == [
        (None, 2),
        (1, 1),
        (1, 1),
    ]


def test_empty_table(spark):
    assert compute_ablations(build_ledger(documents(spark, []))).isEmpty()


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        build_ledger(documents(spark, []), [*RULES, Rule(0, "again", "true")])


def test_query_matches_reference_sql_in_single_pass_without_python_udfs(
    spark, sample_source
):
    result_df = rule_verdicts(spark, sample_source)
    assert_tables_equal(
        result_df.toArrow(), run_sql(sample_source, get_reference_sql(rule_verdicts))
    )
    assert_no_python_udfs(result_df)
    plan = plan_of(result_df.filter("kept"))
    assert "Exchange" not in plan and plan.count(r"\S+") == 1
