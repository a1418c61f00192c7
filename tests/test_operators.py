"""Test the DataFrame operators against brute-force reference implementations."""

from collections import Counter
from decimal import Decimal
from itertools import combinations, groupby, pairwise, product
from random import Random
from statistics import median_low

import pytest

from orderloom.operators import joins
from orderloom.operators.components import label_components, star_edges
from orderloom.operators.faults import Check, explode_faults, with_faults
from orderloom.operators.numbering import number_rows, running_totals, with_previous
from orderloom.operators.ranking import (
    lower_medians,
    rank_by_amount,
    filter_by_rank,
    top_ranks,
)
from orderloom.operators.runs import collapse_runs
from orderloom.operators.similarity import find_similar_pairs
from tests.support import bag, edit_distance, create_dataframe, collect_rows


@pytest.fixture(scope="module")
def amounts() -> list[tuple]:
    """Return (id, key, amount) rows with a hot key, many ties and a full decimal(10,2) range."""
    rng = Random(1)
    values = [
        Decimal(rng.randrange(-(10**size), 10**size)) / 100
        for size in [2, 5, 7, 10] * 6
    ]
    return [(n, rng.choice([0, 0, 0, 1, 2, n]), rng.choice(values)) for n in range(300)]


def create_amounts_df(spark, amounts):
    return create_dataframe(
        spark, "id bigint, key bigint, amount decimal(10,2)", amounts
    ).repartition(5)


def test_with_previous_spans_blocks_and_gaps(spark):
    positions = sorted(Random(3).sample(range(-400, 400), 60))
    df = create_dataframe(
        spark, "position bigint", [(position,) for position in positions]
    )
    result_df = with_previous(df, "position", "position", "before", reach=400, width=8)
    assert dict(result_df.collect()) == dict(zip(positions, [None, *positions]))


def test_number_rows_is_gapless_for_any_range_and_partitioning(spark):
    positions = [-(2**63), -16_385, -16_384, -1, 0, 1, 16_383, 16_384, 2**40, 2**63 - 1]
    df = create_dataframe(
        spark, "position bigint", [(position,) for position in reversed(positions)]
    )
    expected = {position: 101 + index for index, position in enumerate(positions)}
    for partitioned_df in (df.coalesce(1), df.repartition(7)):
        assert (
            dict(number_rows(partitioned_df, "position", "id", after=100).collect())
            == expected
        )


def test_running_totals_accumulate_across_block_levels(spark):
    rng = Random(2)
    key_positions = [
        (key, pos) for key in (1, 2) for pos in rng.sample(range(-99, 99), 70)
    ]
    data = [(key, pos, rng.randint(-9, 9)) for key, pos in key_positions]
    df = create_dataframe(spark, "key bigint, position bigint, value bigint", data)
    totals_df = running_totals(
        df, "position", {"total": "value"}, reach=99, within=["key"], width=3
    )
    assert bag(totals_df) == Counter(
        (key, pos, value, sum(v for k, p, v in data if k == key and p <= pos))
        for key, pos, value in data
    )


@pytest.mark.parametrize(
    ("values", "n", "expected"),
    [
        ([9, 8, 7], 1, [9]),
        ([9, 8, 8, 8, 7], 2, [8, 8, 8]),
        ([9, 9, 7], 2, []),
        ([9, 9, 7, 7], 3, [7, 7]),
        ([9], 2, []),
        ([], 1, []),
    ],
)
def test_filter_by_rank_handles_ties(spark, values, n, expected):
    df = create_dataframe(
        spark, "value bigint", [(value,) for value in values]
    ).repartition(3)
    assert [row.value for row in filter_by_rank(df, "value", n).collect()] == expected


def test_top_ranks(spark, amounts):
    ranks = {
        n: 1 + sum(k == key and a > amount for _, k, a in amounts)
        for n, key, amount in amounts
    }
    top_df = top_ranks(create_amounts_df(spark, amounts), ["key"], "amount", 9, "rank")
    assert dict(top_df.select("id", "rank").collect()) == {
        n: r for n, r in ranks.items() if r <= 9
    }


def test_rank_by_amount_adds_rank_and_cumulative_sum(spark, amounts):
    ranked_df = rank_by_amount(create_amounts_df(spark, amounts), "amount")
    values = [amount for *_, amount in amounts]
    assert bag(ranked_df.select("id", "rank", "cumulative")) == Counter(
        (n, 1 + sum(v > amount for v in values), sum(v for v in values if v >= amount))
        for n, _, amount in amounts
    )


def test_lower_medians(spark, amounts):
    groups = {key: [a for _, k, a in amounts if k == key] for _, key, _ in amounts}
    medians_df = lower_medians(create_amounts_df(spark, amounts), ["key"], "amount")
    assert bag(medians_df) == Counter(
        (key, median_low(values), len(values)) for key, values in groups.items()
    )


@pytest.mark.parametrize("slices", [1, 4, 40])
def test_collapse_runs_is_independent_of_slice_boundaries(spark, slices):
    rng = Random(3)
    values = {
        "hot": ["x"] * 40 + rng.choices(["x", "x", "y", None], k=80),
        "lone": [None],
    }
    data = [
        (key, tick, value) for key in values for tick, value in enumerate(values[key])
    ]
    expected = []
    for key, series in values.items():
        start = 0
        for run_no, (value, run) in enumerate(groupby(series), start=1):
            end = start + len(list(run))
            expected.append(
                (key, value, run_no, end - start, start, end % len(series) or None)
            )
            start = end
    df = create_dataframe(
        spark, "key string, tick bigint, detail string", rng.sample(data, len(data))
    )
    runs_df = collapse_runs(df, "key", ["tick"], ["detail"], slices)
    flat_df = runs_df.select(
        "key", "detail", "run_no", "run_length", "run_start.tick", "next_start.tick"
    )
    assert Counter(map(tuple, flat_df.collect())) == Counter(expected)


def test_label_components_handles_long_chain_star_and_cycle(spark):
    node_ids = Random(4).sample(range(-200, 200), 400)
    chain = node_ids[:200]
    star = node_ids[200:380]
    cycle = node_ids[380:390]
    isolated = node_ids[390:]
    edges = [
        *pairwise(chain),
        *((star[0], spoke) for spoke in star),
        *pairwise(cycle + cycle),
    ]
    labelled_df = label_components(
        create_dataframe(spark, "node bigint", [(node,) for node in node_ids]),
        "node",
        create_dataframe(spark, "a bigint, b bigint", edges),
        "label",
    )
    groups = [chain, star, cycle, *([node] for node in isolated)]
    assert dict(labelled_df.collect()) == {
        node: min(group) for group in groups for node in group
    }


def test_star_edges_emits_one_edge_per_member_and_skips_null_groups(spark):
    members = [(n, "shared") for n in range(50)] + [
        (50, "alone"),
        (51, None),
        (52, None),
    ]
    edges_df = star_edges(
        create_dataframe(spark, "node bigint, tie string", members), "node", ["tie"]
    )
    assert sorted(collect_rows(edges_df)) == [(n, 0) for n in range(50)]


@pytest.mark.parametrize("crowded", [1, 4, 10_000])
def test_find_similar_pairs_matches_all_pairs_comparison(spark, crowded):
    rng = Random(5)

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(["", *"AKZ9 é𝐀"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    # Synthetic names with deliberate typos.
    base_names = [
        "KIRMEN HARDWARE LTD",
        "KIRBEN HARDWARE LTD",
        "倉庫株式会社",
        "LONG " * 12,
    ]
    texts = {
        "",
        *base_names,
        *(add_typos(name) for name in base_names for _ in range(12)),
    }
    texts |= {
        "".join(letters) for size in (1, 2, 3) for letters in product("AB", repeat=size)
    }
    df = create_dataframe(
        spark, "text string", [(text,) for text in [*texts, *base_names, None]]
    )
    distances = ((a, b, edit_distance(a, b)) for a, b in combinations(sorted(texts), 2))
    assert bag(find_similar_pairs(df, "text", crowded)) == Counter(
        d for d in distances if d[2] <= 2
    )


def test_find_similar_pairs_compares_long_strings_without_truncation(spark):
    texts = [("ABCDEFGHIJ" * 300 + "é" * n,) for n in range(40)]
    counts_df = (
        find_similar_pairs(create_dataframe(spark, "text string", texts), "text")
        .groupBy("distance")
        .count()
    )
    assert dict(counts_df.collect()) == {1: 39, 2: 38}


def test_lookups_do_not_duplicate_rows(spark):
    df = create_dataframe(
        spark, "name string", [("one",), ("two",), ("none",), (None,)]
    )
    lookup_df = create_dataframe(
        spark, "name string, id bigint", [("one", 1), ("two", 2), ("two", 3), (None, 4)]
    )
    unique_match_df = joins.lookup_unique_match(df, lookup_df, ["name"], "id")
    expected = [("one", 1, 1), ("two", None, 2), ("none", None, 0), (None, None, 0)]
    assert bag(unique_match_df) == Counter(expected)
    max_match_df = joins.lookup_max(df, lookup_df, ["name"], "id")
    assert dict(max_match_df.collect()) == {
        "one": 1,
        "two": 3,
        "none": None,
        None: None,
    }
    assert collect_rows(joins.anti_join(df, lookup_df, ["name"])) == [("none",)]


@pytest.mark.parametrize("wanted", [0, 3, joins.MAX_FILTER_VALUES + 1])
def test_semi_join_returns_all_matches_below_and_above_filter_limit(spark, wanted):
    matched_df = joins.semi_join(spark.range(2000), spark.range(wanted), "id")
    assert sorted(row.id for row in matched_df.collect()) == list(range(wanted))


def test_only_first_failed_check_is_reported_per_column(spark):
    checks = [
        Check("a", "huge", "a > 100"),
        Check("a", "large", "a > 10"),
        Check("b", "not_null", "b IS NULL"),
    ]
    data = [(1, 500, None), (2, 50, ""), (3, None, "")]
    df = create_dataframe(spark, "id bigint, a bigint, b string", data)
    assert bag(explode_faults(with_faults(df, checks), "id")) == Counter(
        [
            (1, "a", "huge", "500"),
            (1, "b", "not_null", "(missing)"),
            (2, "a", "large", "50"),
        ]
    )
