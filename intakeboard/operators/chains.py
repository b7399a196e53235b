"""Compute the probability of absorption in success for many absorbing Markov chains at once.

Each chain is partitioned into blocks of states. A sweep solves each block exactly, using the current estimates for
states outside it (block Jacobi). The next estimate is the linear combination of recent sweeps that minimizes the
residual (Anderson acceleration; Anderson, 1965). A chain has converged when a sweep no longer changes the values
exchanged between its blocks, so a single-block chain takes one sweep. Otherwise the number of sweeps depends on how
walks move between blocks, not on the number of blocks.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zip_with,
)

from intakeboard.operators.joins import lookup_join
from intakeboard.operators.ordering import with_window_measures, row_number
from intakeboard.session import distribute_library
from intakeboard.sources.folders import materialize, release_materialized

STATES_PER_BLOCK = 1000
ANDERSON_HISTORY_SIZE = 32
TOLERANCE = 1e-12
_STATE = ["chain", "number"]
_BLOCK = ["chain", "block"]


def absorption_probabilities(
    transitions: DataFrame, chain: str, block_size: int = STATES_PER_BLOCK
) -> DataFrame:
    """Return, per chain and `state`, its `visits` and the probability (`chance`) that a walk from it ends in success.

    Each row of `transitions` has an integer chain id, a `state`, a `next_state` and a positive `weight`. A null next
    state ends the walk, with the outcome given by `success`. Absorption must be reachable from every state. States are
    assigned to blocks in order of the minimum `first_seen` of their transitions. If that matches the walk order, common
    states share the first block and each walk's rare states stay together. `transitions` is read twice, so it should be
    cheap to compute.
    """
    distribute_library(transitions.sparkSession)
    transitions = transitions.withColumnRenamed(chain, "chain")
    states = transitions.groupBy("chain", "state").agg(
        F.sum("weight").alias("visits"), F.min("first_seen").alias("seen")
    )
    states = materialize(
        with_window_measures(
            materialize(states), ["chain"], ["seen", "state"], number=row_number()
        )
    )
    targets = states.select(
        "chain", col("state").alias("next_state"), col("number").alias("target")
    )
    indexed = lookup_join(
        lookup_join(transitions, states, ["chain", "state"]),
        targets,
        ["chain", "next_state"],
        "left",
    )
    block, target_block = (
        floor((col(name) - 1) / block_size) for name in ("number", "target")
    )
    steps = materialize(
        indexed.select(
            *_STATE,
            block.alias("block"),
            when(target_block == block, col("target")).alias("inside"),
            when(target_block != block, col("target")).alias("outside"),
            (col("weight") / col("visits")).alias("share"),
            (isnull("target") & col("success")).cast("double").alias("worth"),
        )
    )
    probability = least(greatest("chance", lit(0.0)), lit(1.0)).alias("chance")
    return states.join(_solve_chains(steps), _STATE).select(
        col("chain").alias(chain), "state", "visits", probability
    )


def _solve_chains(steps: DataFrame) -> DataFrame:
    """Solve for every state's probability. Estimates are kept only for entry states, the targets of cross-block edges."""
    empty_history = array().cast("array<double>")
    entries = steps.select("chain", col("outside").alias("number")).dropna().distinct()
    entries = entries.withColumns(
        {"guess": lit(0.0), "results": empty_history, "errors": empty_history}
    )
    converged, n_pending = [], None
    while True:
        solution = materialize(_sweep(steps, entries))
        history_cols = _remember("results", col("chance")), _remember(
            "errors", col("chance") - col("guess")
        )
        with_history = materialize(
            entries.join(solution, _STATE).select(*_STATE, "block", *history_cols)
        )
        entries, previous = materialize(_update_estimates(with_history)), entries
        release_materialized(previous, with_history)
        n_pending, prev_n_pending = entries.count(), n_pending
        if not n_pending:
            return reduce(DataFrame.union, converged, solution)
        if n_pending != prev_n_pending:
            unconverged = entries.select("chain").distinct()
            converged.append(
                materialize(lookup_join(solution, unconverged, "chain", "left_anti"))
            )
            steps, previous = (
                materialize(lookup_join(steps, unconverged, "chain", "left_semi")),
                steps,
            )
            release_materialized(previous)
        release_materialized(solution)


def _remember(history_col: str, value: Column) -> Column:
    return F.slice(array_prepend(history_col, value), 1, ANDERSON_HISTORY_SIZE).alias(
        history_col
    )


def _sweep(steps: DataFrame, entries: DataFrame) -> DataFrame:
    """Run one block Jacobi sweep. Block exits are pre-aggregated per state, so task input is O(block size squared)."""
    estimates = entries.select("chain", col("number").alias("outside"), "guess")
    exits = lookup_join(
        steps.filter(isnull("inside")), estimates, ["chain", "outside"], "left"
    )
    rhs = exits.groupBy(*_STATE, "block").agg(
        F.sum(col("share") * coalesce("guess", "worth")).alias("share")
    )
    terms = (
        steps.filter(isnotnull("inside"))
        .drop("outside", "worth")
        .unionByName(rhs, allowMissingColumns=True)
    )
    return terms.groupBy(_BLOCK).applyInArrow(
        _solve_block, "chain long, block long, number long, chance double"
    )


def _solve_block(terms: pa.Table) -> pa.Table:
    state_ids, sources = np.unique(terms["number"], return_inverse=True)
    augmented = np.zeros((len(state_ids), len(state_ids) + 1))
    targets = np.searchsorted(state_ids, terms["inside"].fill_null(state_ids[-1] + 1))
    np.add.at(augmented, (sources, targets), terms["share"])
    transitions = augmented[:, :-1]
    rhs = augmented[:, -1]
    # Solve only for states that can reach success, so that all others stay at exactly 0.
    can_succeed = frontier = rhs != 0
    while frontier.any():
        frontier = transitions[:, frontier].any(axis=1) & ~can_succeed
        can_succeed = can_succeed | frontier
    probs = np.zeros(len(state_ids))
    probs[can_succeed] = np.linalg.solve(
        np.eye(can_succeed.sum()) - transitions[can_succeed][:, can_succeed],
        rhs[can_succeed],
    )
    return pa.table(
        {key: terms[key][: len(state_ids)] for key in _BLOCK}
        | {"number": state_ids, "chance": probs}
    )


def _update_estimates(entries: DataFrame) -> DataFrame:
    """Return the entry states of unconverged chains, with estimates updated by Anderson acceleration."""
    cells = (
        entries.groupBy(_BLOCK)
        .applyInArrow(
            _residual_products, "chain long, error double, products array<double>"
        )
        .select("chain", "error", posexplode("products"))
        .groupBy("chain", "pos")
        .agg(F.sum("col").alias("product"), F.max("error").alias("error"))
    )
    gram_matrix = sort_array(collect_list(struct("pos", "product")))["product"]
    unconverged = (
        cells.filter(col("error") > TOLERANCE)
        .groupBy("chain")
        .agg(gram_matrix.alias("matrix"))
    )
    weights = unconverged.select(
        "chain",
        arrow_udf(_batch_anderson_weights, "array<double>")("matrix").alias("mix"),
    )
    estimate = aggregate(
        zip_with("mix", "results", lambda w, x: w * x), lit(0.0), lambda acc, x: acc + x
    )
    return (
        lookup_join(entries, weights, "chain")
        .withColumn("guess", estimate)
        .drop("mix", "block")
    )


def _residual_products(entries: pa.Table) -> pa.Table:
    """Return a block's maximum absolute residual in the latest sweep and its partial Gram matrix of stored residuals."""
    residuals = np.stack(entries["errors"].to_numpy())
    products = (residuals.T @ residuals).ravel()
    return pa.table(
        {
            "chain": entries["chain"][:1],
            "error": [abs(residuals[:, 0]).max()],
            "products": [products],
        }
    )


def _batch_anderson_weights(matrices: pa.Array) -> pa.Array:
    return pa.array(
        map(_anderson_weights, matrices.to_numpy(zero_copy_only=False)),
        pa.list_(pa.float64()),
    )


def _anderson_weights(cells: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, that minimize the combined residual norm. `cells` is the flattened Gram matrix.

    Falls back to the latest sweep if the improvement is negligible, since unaccelerated sweeps always converge.
    """
    gram = cells.reshape(round(len(cells) ** 0.5), -1)
    scales = 1 / np.sqrt(gram.diagonal())
    weights = scales * np.linalg.solve(
        gram * np.outer(scales, scales) + 1e-14 * np.eye(len(scales)), scales
    )
    weights /= weights.sum()
    return (
        weights
        if weights @ gram @ weights < 0.999 * gram.diagonal().min()
        else np.eye(len(scales))[0]
    )
