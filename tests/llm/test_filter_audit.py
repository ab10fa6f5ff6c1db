"""Test the filter audit against applying every filter order to each document."""

import random
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from barsieve.llm.decision_diagram import FailureDiagram
from barsieve.llm.filter_audit import audit_filters, profile_texts
from tests.llm.made_up_text import to_sorted_tuples, make_edge_case_rows, split


@settings(deadline=None, database=None)
@given(st.integers(1, 5), st.data())
def test_swaps_enumerate_all_permutations_and_preserve_counts(n_filters, data):
    mask_counts = data.draw(
        st.dictionaries(st.integers(0, 2**n_filters - 1), st.integers(1, 3), min_size=1)
    )
    diagram = FailureDiagram(n_filters, {mask: (n,) for mask, n in mask_counts.items()})
    orders = []
    for order in diagram.every_order():
        orders.append(order)
        remaining, expected = mask_counts, []
        for filter_index in order:
            previous, remaining = remaining, {
                mask: n for mask, n in remaining.items() if not mask >> filter_index & 1
            }
            n_kept = sum(remaining.values())
            expected.append(
                (filter_index, (n_kept,), (sum(previous.values()) - n_kept,))
            )
        assert list(diagram.all_pass_path()) == expected
    assert sorted(orders) == list(permutations(range(n_filters)))


def test_audit_steps_match_sequential_filtering(frame):
    rng = random.Random(0)
    filter_names = ["mask", "part", "weight"]
    rows = [
        (
            rng.choice(["hot", "hot", "", None, "cold"]),
            *rng.choices([True, False, None], k=4),
        )
        for _ in range(400)
    ]
    docs_df = frame(
        "source string, mask boolean, part boolean, weight boolean, good boolean", rows
    )
    filters = {name: col(name) for name in filter_names}
    losses = {"good lost": col("good")}
    audit_rows = audit_filters(
        docs_df, filters, col("source"), losses, separator=">"
    ).collect()

    assert len({row[:3] for row in audit_rows}) == len(audit_rows) == 3 * 6 * 3
    for row in audit_rows:
        part_flags = [flags for source, *flags in rows if (source or "") == row.part]
        outcomes = [
            ({n for n, failed in zip(filter_names, flags) if failed}, flags[3])
            for flags in part_flags
        ]
        *upstream_filters, name = row.filter_order.split(">")[: row.step]
        step_inputs = [
            (failures, good)
            for failures, good in outcomes
            if failures.isdisjoint(upstream_filters)
        ]
        assert row.filter == name
        assert row.kept == sum(name not in failures for failures, _ in step_inputs)
        assert row.removed == sum(name in failures for failures, _ in step_inputs)
        assert row.removed + row.redundant == sum(
            name in failures for failures, _ in outcomes
        )
        assert row.unique_fails == sum(failures == {name} for failures, _ in outcomes)
        assert row["good lost"] == sum(
            name in failures and good is True for failures, good in step_inputs
        )
        same_filter_rows = [
            other
            for other in audit_rows
            if (other.part, other.filter) == (row.part, name)
        ]
        assert row.shapley == sum(other.removed for other in same_filter_rows)
    assert audit_filters(docs_df.limit(0), filters, col("source")).collect() == []


def test_rejects_too_many_filters(docs):
    with pytest.raises(ValueError, match="1 to 8 filters"):
        audit_filters(docs([]), dict.fromkeys("ABCDEFGHI", lit(True)), lit(""))


def test_profiles_full_text_of_edge_case_rows(docs):
    rows = [*make_edge_case_rows(), (None, "one"), (-4, "other"), (70, "A a A Z z")]
    profiled_df = profile_texts(docs(rows, clash="row digest first profile is_copy"))
    assert (
        profiled_df.select("row", "digest", "first", "profile").distinct().count() == 1
    )

    def reference_profile(doc_id, text):
        words, text = split(text), text or ""
        duplicate_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == text and other_id is not None
        ]
        n_capitals = sum("A" <= char <= "Z" for char in text)
        is_copy = doc_id in duplicate_ids and doc_id > min(duplicate_ids)
        return doc_id, len(words), len(set(words)), n_capitals, len(text), is_copy

    columns = "doc_id n_words n_distinct_words n_capitals n_code_points is_copy".split()
    actual = profiled_df.select(columns).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_profile(*row) for row in rows
    )
    assert profile_texts(docs([])).collect() == []
