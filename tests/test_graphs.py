"""Test the graph and Markov chain operators against brute-force reference implementations."""

from __future__ import annotations

import random
import threading
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from intakeboard.operators import chains, graphs
from intakeboard.operators.chains import absorption_probabilities
from intakeboard.plans.audiences import competing_cohorts
from intakeboard.plans.forms import form_completion_chance
from intakeboard.session import run_concurrently
from intakeboard.sources.folders import materialize
from tests.comparing import SQL, assert_matches_sql, assert_same_rows, connect_duckdb

TRANSITION_SCHEMA = "chain long, state string, next_state string, success boolean, weight long, first_seen long"


def reference_success_probabilities(transitions):
    """Compute success probabilities by fixed-point iteration, setting each state to its successors' weighted mean."""
    state_index = {
        state: index
        for index, state in enumerate({transition[:2] for transition in transitions})
    }
    sources = np.array([state_index[transition[:2]] for transition in transitions])
    targets = np.array(
        [
            state_index.get((chain, target), len(state_index) + success)
            for chain, _, target, success, _ in transitions
        ]
    )
    weights = np.array([transition[4] for transition in transitions])
    probabilities, previous = np.zeros(len(state_index)), None
    while not np.array_equal(probabilities, previous):
        target_values = np.append(probabilities, [0, 1])[targets]
        probabilities, previous = (
            np.bincount(sources, weights * target_values)
            / np.bincount(sources, weights),
            probabilities,
        )
    return {state: float(probabilities[index]) for state, index in state_index.items()}


def test_co_occurring_products_with_high_degree_users(spark, monkeypatch):
    monkeypatch.setattr(graphs, "BLOCK_ROWS", 7)
    rng = random.Random(2)
    sizes = [60, 25, 25, 12, *[rng.randint(1, 3) for _ in range(150)]]
    products_by_user = {
        user: sorted(rng.sample(range(60), size)) for user, size in enumerate(sizes)
    }
    pair_counts = Counter(
        pair
        for products in products_by_user.values()
        for pair in combinations(products, 2)
    )
    user_products = [
        (user, product)
        for user, products in products_by_user.items()
        for product in products
    ]
    edges = graphs.find_co_occurring_products(
        spark.createDataFrame(user_products, "user_id long, product_id long")
    )
    all_edges = edges.every.collect()
    spanning_edges = edges.spanning.collect()
    assert_same_rows(
        all_edges, [pair for pair, user_count in pair_counts.items() if user_count > 1]
    )
    assert (
        set(spanning_edges) < set(all_edges)
        and len(spanning_edges) < len(all_edges) / 3
    )
    assert_same_rows(
        *(graphs.connected_components(edges_df).collect() for edges_df in edges)
    )


def test_connected_components_of_long_path_cycle_and_single_edge(spark):
    ids = random.Random(3).sample(range(-5000, 5000), 1100)
    components = [ids[:1000], [*ids[1000:1098], ids[1000]], ids[1098:]]
    edges = [tuple(sorted(edge)) for nodes in components for edge in pairwise(nodes)]
    roots_df = graphs.connected_components(
        spark.createDataFrame(edges, "low long, high long")
    )
    assert_same_rows(
        roots_df.collect(),
        {
            (node, min(nodes))
            for nodes in components
            for node in nodes
            if node != min(nodes)
        },
    )


def test_competing_cohorts_with_small_block_size(spark, messy, monkeypatch):
    monkeypatch.setattr(graphs, "BLOCK_ROWS", 3)
    assert_matches_sql(competing_cohorts(spark, messy), messy, SQL["competing_cohorts"])


@pytest.fixture
def solve(spark, monkeypatch):
    """Provide a solver that checks its result against the reference and returns the probabilities and sweep count."""
    thread_state = threading.local()
    original_sweep = chains._sweep

    def counting_sweep(*args):
        thread_state.sweeps += 1
        return original_sweep(*args)

    def run(transitions, block_states):
        thread_state.sweeps = 0
        df = spark.createDataFrame(
            [
                (*transition, first_seen)
                for first_seen, transition in enumerate(transitions)
            ],
            TRANSITION_SCHEMA,
        )
        rows = (
            absorption_probabilities(materialize(df), "chain", block_states)
            .drop("visits")
            .collect()
        )
        assert_same_rows(
            rows,
            [
                (*state, probability)
                for state, probability in reference_success_probabilities(
                    transitions
                ).items()
            ],
        )
        return list(map(tuple, rows)), thread_state.sweeps

    monkeypatch.setattr(chains, "_sweep", counting_sweep)
    return run


def test_sweep_count_does_not_grow_with_state_count_in_well_connected_chain(
    spark, solve
):
    def count_sweeps(num_states):
        rng = random.Random(num_states)
        states = list(map(str, range(num_states)))
        transitions = [
            (1, state, target, False, 1)
            for state in states
            for target in rng.sample(states, 10)
        ]
        return solve(
            [
                *transitions,
                *((1, state, None, rng.random() < 0.3, 1) for state in states),
            ],
            100,
        )[1]

    small_chain_sweeps, large_chain_sweeps = run_concurrently(
        spark, count_sweeps, [1000, 5000]
    )
    assert large_chain_sweeps <= small_chain_sweeps + 2 < 35


def test_long_linear_chain_converges_in_few_sweeps(solve):
    transitions = [(1, str(state), str(state + 1), False, 1) for state in range(2999)]
    assert solve([*transitions, (1, "2999", None, True, 1)], 1000)[1] < 6


@pytest.mark.parametrize("block_states", [1000, 12])
def test_absorption_probabilities_with_single_and_multiple_blocks(solve, block_states):
    rng, counts = random.Random(4), Counter()
    for walk in range(40):
        states = [
            rng.choice(["a", "b", "c", f"rare {walk} {rng.randint(0, 2)}"])
            for _ in range(rng.randint(1, 9))
        ]
        counts.update(
            (walk % 2, state, next_state, False)
            for state, next_state in pairwise(states)
        )
        counts[walk % 2, states[-1], None, rng.random() < 0.4] += 1
    counts.update(
        [
            (0, "a", "trap", False),
            (0, "trap", "trap", False),
            (0, "trap", None, False),
            (2, "a", None, True),
        ]
    )
    transitions = [(*transition, weight) for transition, weight in counts.items()]

    probabilities, sweeps = solve(transitions, block_states)
    assert (0, "trap", 0.0) in probabilities
    assert (sweeps == 1) == (block_states == 1000)


@pytest.mark.parametrize("school", ["snapshot", "messy"])
def test_form_completion_chance(spark, request, school):
    source = request.getfixturevalue(school)
    sql = f"""
        SELECT product_id, title,
               lead(title) OVER (PARTITION BY application_id ORDER BY submitted_at, form_id) AS onward,
               onward IS NULL AND status IS NOT DISTINCT FROM 'submitted', 1
        FROM ({SQL["counted_applications"]})
        JOIN application_form_submission USING (application_id)
        WHERE product_id IS NOT NULL AND title IS NOT NULL AND submitted_at IS NOT NULL
    """
    transitions = connect_duckdb(source).sql(sql).fetchall()
    visits = Counter(transition[:2] for transition in transitions)
    probabilities = reference_success_probabilities(transitions)
    rows = form_completion_chance(spark, source).collect()
    assert_same_rows(
        rows,
        [
            (*state, visits[state], probability)
            for state, probability in probabilities.items()
        ],
    )
    assert all((row.chance == 0) == (probabilities[row[:2]] == 0) for row in rows)


def test_form_completion_chance_without_forms(spark, empty):
    assert form_completion_chance(spark, empty).collect() == []
