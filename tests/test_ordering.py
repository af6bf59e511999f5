"""Tests that distributed row numbering matches an in-memory sort."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest

from tests.comparison import collect_row_counts
from tests.tables import make_df
from tillhouse.operators.frames import (
    COPIES_PER_CHUNK,
    MIN_COPIES_PER_TASK,
    repeat_rows,
)
from tillhouse.operators.ordering import with_ranks, with_row_numbers, with_running_sums

pytestmark = pytest.mark.usefixtures("cluster_like")


def test_rows_are_numbered_by_code_point_with_nulls_first(spark):
    rng = random.Random(0)
    texts = [None, "", "B", "a", "\N{FULLWIDTH TILDE}", "\N{DOG}"]
    rows = [(rng.choice(texts), rng.randint(-5, 5)) for _ in range(400)] + [
        ("a", 0)
    ] * 200
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or "", row[1])
    )

    numbered_df = with_row_numbers(
        make_df(spark, rows, text="string", n="int"), ["text", "n"]
    )

    assert collect_row_counts(numbered_df) == Counter(
        (number, *row) for number, row in enumerate(sorted_rows, 1)
    )


@pytest.mark.parametrize("count", [0, 1, 2])
def test_row_numbers_start_at_offset_with_fewer_rows_than_partitions(spark, count):
    df = spark.range(count).toDF("n")
    numbered_df = with_row_numbers(df, ["n"], first=2**40)
    assert collect_row_counts(numbered_df) == Counter(
        (2**40 + n, n) for n in range(count)
    )


def test_running_sums_reset_per_group_and_carry_across_blocks(spark):
    rng = random.Random(0)
    amounts = {
        "large": [rng.randint(-9, 9) for _ in range(300)],
        "one": [4],
        "two": [1, 2],
    }
    rows = [(group, *entry) for group in amounts for entry in enumerate(amounts[group])]

    running_sums_df = with_running_sums(
        make_df(spark, rows, kind="string", day="int", amount="int"),
        ["day"],
        {"so_far": "amount"},
        ["kind"],
    )

    assert collect_row_counts(
        running_sums_df.select("kind", "day", "so_far")
    ) == Counter(
        (group, *entry)
        for group in amounts
        for entry in enumerate(accumulate(amounts[group]))
    )


def test_ties_share_a_rank_and_leave_a_gap(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice("aab"), rng.choice([0, 0, rng.randint(-9, 9)])) for _ in range(200)
    ]

    ranked_df = with_ranks(
        make_df(spark, rows, kind="string", value="int"), "value", ["kind"], "place"
    )

    assert collect_row_counts(ranked_df) == Counter(
        (group, value, 1 + sum(g == group and v > value for g, v in rows))
        for group, value in rows
    )


def test_repeat_rows_indexes_copies_across_chunks_and_tasks(spark):
    repeat_counts = [1, COPIES_PER_CHUNK, COPIES_PER_CHUNK + 1, MIN_COPIES_PER_TASK]
    repeated_df = repeat_rows(
        make_df(spark, zip(repeat_counts), times="bigint"), "times", "copy"
    )
    assert collect_row_counts(repeated_df) == Counter(
        (count, index) for count in repeat_counts for index in range(count)
    )
