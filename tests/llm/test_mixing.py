"""Test mixture targets against hand-computed values and positions against numerical integration."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom.llm.mixing import (
    plan_mixture,
    assign_schedules_round_robin,
    training_order,
    with_stored_order,
)
from orderloom.sources.scratch import materialize
from tests.support import bag, get_final_plan, create_dataframe

DOC_SIZE_SCHEMA = "doc_id bigint, source string, tokens bigint"


def build_mixture_plan(spark, rows: list, schedules: list, **options):
    docs = create_dataframe(spark, DOC_SIZE_SCHEMA, rows)
    return plan_mixture(
        docs,
        assign_schedules_round_robin(docs, schedules),
        size=F.col("tokens"),
        **options,
    )


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    sizes = {"B": 10, "a": 70, "b": 800, "é": 100, None: 20}
    sources = [source for source, size in sizes.items() for _ in range(size // 2)]
    rows = [(n, source, 2) for n, source in enumerate(sources)]
    by_source = build_mixture_plan(spark, rows, [[5], [2], [1]]).groupBy(
        "source", "source_size", "target"
    )
    # Four sources hit the three-epoch cap (`a` only after one redistribution). `b` gets the remaining 400.
    targets = {"B": 30, "a": 210, "b": 400, "é": 300, None: 60}
    assert bag(by_source.sum("taken")) == Counter(
        (source, sizes[source], target, target) for source, target in targets.items()
    )


def test_planning_shuffles_rows_once(spark):
    plan = get_final_plan(
        build_mixture_plan(spark, [(n, "ab"[n % 2], 3) for n in range(20)], [[1]])
    )
    # One exchange shuffles the rows; the other shuffles their offsets.
    assert plan.count("Exchange hashpartitioning") == 2


def test_cumulative_tokens_match_schedule_integral(spark):
    rng = Random(1)
    schedules = {"a": [4, 0], "b": [0, 0, 6, 1], "c": [1, 0, 0, 3]}
    rows = [(n, rng.choice("aaabc"), rng.randint(1, 40)) for n in range(3000)]
    plan = build_mixture_plan(spark, rows, list(schedules.values()), budget=1.2)
    targets = dict(plan.select("source", "target").distinct().collect())
    assert sum(targets.values()) == pytest.approx(1.2 * sum(row[2] for row in rows))

    samples = training_order(plan).collect()
    assert [sample.position for sample in samples] == sorted(
        sample.position for sample in samples
    )
    grid = np.linspace(0, 1, 100_001)
    for source, knots in schedules.items():
        area = np.cumsum(np.interp(grid, np.linspace(0, 1, len(knots)), knots))
        source_samples = [sample for sample in samples if sample.source == source]
        tokens = np.array([sample.tokens for sample in source_samples])
        expected = np.interp(
            [sample.position for sample in source_samples],
            grid,
            targets[source] * area / area[-1],
        )
        np.testing.assert_allclose(np.cumsum(tokens) - tokens / 2, expected, atol=1)
        assert abs(tokens.sum() - targets[source]) <= 20

    epochs = defaultdict(list)
    for sample in samples:
        epochs[sample.doc_id].append(sample.epoch)
    assert set(map(tuple, epochs.values())) == {(0,), (0, 1), (0, 1, 2)}


@pytest.mark.parametrize("seed", range(3))
def test_skips_oversized_row_for_one_that_fits_remaining_budget(spark, seed):
    rows = [(n, "a", 1000) for n in range(9)] + [(9, "a", 100)]
    plan = build_mixture_plan(spark, rows, [[1]], budget=2100 / 9100, seed=seed)
    assert plan.agg(F.sum("taken")).first()[0] == 2100


def test_recovers_row_order_of_materialized_table(spark):
    df = spark.range(500).selectExpr("id", "repeat(md5(string(id)), int(id)) AS file")
    stored_df = materialize(
        df.repartitionByRange(12, "id").sortWithinPartitions("id"), "test"
    )
    assert bag(with_stored_order(stored_df).drop("file")) == Counter(
        (n, n) for n in range(500)
    )
    assert with_stored_order(df).first().sequence is None


def test_plan_depends_on_seed_but_not_row_order(spark):
    rows = [(n, "ab"[n % 2], 1 + n % 7) for n in range(200)]

    def collect_positions(input_rows: list, seed: int):
        return dict(
            build_mixture_plan(spark, input_rows, [[3], [1]], seed=seed)[
                "doc_id", "positions"
            ].collect()
        )

    assert (
        collect_positions(rows, 0)
        == collect_positions(rows[::-1], 0)
        != collect_positions(rows, 1)
    )


def test_counts_duplicate_and_null_key_rows_and_skips_empty_or_unscheduled_rows(spark):
    rows = (
        [(1, "a", "x y")] * 2
        + [(None, "a", "x\ty")] * 2
        + [(2, "a", None), (3, "a", " ")]
    )
    rows += [
        (4, "unscheduled", "w " * 100_000),
        (5, "wordless", ""),
        (6, "weightless", "x"),
    ]
    docs = create_dataframe(spark, "doc_id bigint, source string, text string", rows)
    schedules = assign_schedules_round_robin(docs.filter("doc_id <> 4"), [[1], [0]])
    plan = plan_mixture(docs, schedules).select("doc_id", "size", "target", "taken")
    assert bag(plan) == Counter(
        [(1, 2, 24, 6), (None, 2, 24, 6)] * 2
        + [(2, 0, 24, 0), (3, 0, 24, 0), (4, 100_000, 0, 0), (5, 0, 0, 0), (6, 1, 0, 0)]
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(PySparkException, match="0 or more"):
        build_mixture_plan(spark, [(1, "a", 1)], [[1, -1]])
