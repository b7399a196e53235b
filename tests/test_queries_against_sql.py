"""Test that every query expressible in SQL matches its reference SQL."""

from __future__ import annotations

import inspect
import re

import pytest

from intakeboard.plans import (
    audiences,
    cancellations,
    catalogue,
    figures,
    forms,
    people,
    report,
    stages,
    steps,
    trends,
)
from tests.comparing import SQL, assert_matches_sql, get_physical_plan
from tests.samples import generate_edge_case_tables, write_tables


def discover_queries(*modules):
    return [
        pytest.param(function, id=name)
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if function is not forms.form_completion_chance
    ]


@pytest.mark.parametrize(
    "query",
    discover_queries(
        report, catalogue, steps, trends, people, audiences, forms, cancellations
    ),
)
def test_query_matches_sql(spark, on_every_school, query):
    @on_every_school
    def check(source):
        result = query(spark, source)
        assert_matches_sql(result, source, SQL[query.__name__])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
        )


@pytest.mark.parametrize("query", [steps.step_funnel, trends.family_payment_cube])
def test_bitmasks_handle_sparse_and_negative_values(spark, tmp_path, query):
    tables = generate_edge_case_tables(seed=3)
    step_order_map = {0: -(2**31), 1: -1, 2: 0, 3: 63, 4: 64, 10: 127, 30: 2**31 - 1}
    user_id_map = {user_id: (user_id - 80) ** 9 - 1 for user_id in range(160)}
    tables["application_step"] = [
        (*step[:2], step_order_map.get(step[2])) for step in tables["application_step"]
    ]
    tables["app_user"] = [
        (user_id_map[user[0]], *user[1:]) for user in tables["app_user"]
    ]
    tables["application"] = [
        (row[0], user_id_map.get(row[1]), *row[2:]) for row in tables["application"]
    ]
    source = write_tables(tmp_path, **tables)
    assert_matches_sql(query(spark, source), source, SQL[query.__name__])


@pytest.mark.parametrize("query", discover_queries(stages, figures))
def test_stage_or_figure_matches_sql(spark, messy, query):
    assert_matches_sql(query(spark, messy), messy, SQL[query.__name__])
