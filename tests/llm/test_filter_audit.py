import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.compare import sort_rows, rows
from tests.llm.texts import (
    make_documents,
    make_edge_case_documents,
    make_prose,
    with_conflicting_columns,
)
from wardlake.llm.filter_audit import (
    audit_filters,
    evaluate_common_filters,
    first_permutation_rank,
)
from wardlake.operators.frames import create_local_df


def apply_filter_permutations(docs, filter_names):
    """Yield the expected audit rows by applying every filter order to each group's documents."""
    for group in {group for group, _, _ in docs}:
        group_docs = [
            (failed, flagged)
            for doc_group, failed, flagged in docs
            if doc_group == group
        ]
        steps, shapley = [], Counter()
        for order in permutations(filter_names):
            remaining, already_removed = group_docs, []
            for step, name in enumerate(order, 1):
                removed = [doc for doc in remaining if name in doc[0]]
                remaining = [doc for doc in remaining if name not in doc[0]]
                counts = (
                    len(remaining),
                    len(removed),
                    sum(name in failed for failed, _ in already_removed),
                    sum(failed == name for failed, _ in group_docs),
                    sum(bool(flagged) for _, flagged in removed),
                )
                steps.append((group, list(order), step, name, *counts))
                already_removed += removed
                shapley[name] += len(removed)
        yield from ((*step, shapley[step[3]]) for step in steps)


@pytest.mark.parametrize("names", ["a", "abc", "abcde"])
def test_audit_matches_brute_force_over_all_permutations(spark, names):
    rng = random.Random(1)

    def sample_failed_filters():
        return "".join(name for name in names if rng.random() < 0.3)

    docs = [
        (rng.choice([*"xxy", None]), sample_failed_filters(), rng.choice([True, None]))
        for _ in range(200)
    ]
    docs += [("all pass", "", False), *[("all fail", names, True)] * 2]
    docs_df = with_conflicting_columns(
        create_local_df(spark, docs, "step string, mask string, rank boolean")
    )
    failures = {name: F.when(F.col("mask").contains(name), True) for name in names}
    audit_df = audit_filters(docs_df, failures, F.col("step"), {"lost": F.col("rank")})
    assert rows(audit_df) == sort_rows(apply_filter_permutations(docs, names))


def test_prefix_rank_is_index_of_first_matching_permutation():
    orders = list(permutations(range(5)))
    for order in orders:
        for length in range(6):
            first_match = (*order[:length], *sorted(order[length:]))
            assert first_permutation_rank(order[:length], 5) == orders.index(
                first_match
            )


def test_filter_threshold_boundaries(spark):
    texts = {
        1: make_prose(1, 200),
        2: make_prose(2, 199),
        3: "a b\x0ba b",
        4: "a b a b a",
        5: "A" + "é" * 49,
        6: "A" + "😀" * 48,
        7: f"{make_prose(3, 100_000, 10**6)} |",
        8: None,
        9: "",
        0: make_prose(1, 200),
    }
    flags_df = evaluate_common_filters(make_documents(spark, texts))
    failed_filters = {
        row[0]: [c for c in flags_df.columns[1:] if row[c]]
        for row in flags_df.collect()
    }
    assert failed_filters == {
        0: [],
        1: ["is_copy"],
        2: ["too_short"],
        3: ["too_short"],
        4: ["too_short", "repetitive"],
        5: ["too_short"],
        6: ["too_short", "shouting"],
        7: ["has_symbols"],
        8: ["too_short"],
        9: ["too_short", "is_copy"],
    }


def test_evaluates_all_edge_case_rows(spark):
    flags_df = evaluate_common_filters(make_edge_case_documents(spark), ["row"])
    assert rows(flags_df, "doc_id", "is_copy", "row") == [
        (doc_id, is_copy, "clash")
        for doc_id, is_copy in [
            (None, False),
            *[(1, False)] * 3,
            (2, False),
            (2, True),
            (3, False),
        ]
    ]


def test_empty_input_returns_no_rows_and_empty_filters_raise(spark):
    empty_df = evaluate_common_filters(make_documents(spark, []), ["source"])
    assert (
        rows(audit_filters(empty_df, {"copy": F.col("is_copy")}, F.col("source"))) == []
    )
    with pytest.raises(ValueError, match="1 to 8 filters"):
        audit_filters(empty_df, {}, F.col("source"))
