"""Compare each query with its reference SQL on sample data, edge-case data with cluster plans, and empty tables."""

import math
import re

import pytest

from tests.helpers import (
    assert_matches_sql,
    get_physical_plan,
    running_cases,
    values,
    watching_writes,
)
from tillhouse.queries import all_queries
from tillhouse.sources.scratch import materialize
from tillhouse.statements import load_statement, get_statement_files

QUERIES = all_queries()

# Queries with columns that SQL can't reproduce: query name -> (reference statement, excluded columns).
PARTIAL_SQL_REFERENCES = {
    "quarantine_capture": ("quarantined_originals", ["dq_reason", "raw_row_json"]),
    "dim_product_build": ("built_products", ["product_key"]),
    "dim_customer_build": ("built_customers", ["customer_key"]),
    "dim_product_upsert": ("merged_products", ["product_key"]),
    "dim_customer_upsert": ("merged_customers", ["customer_key"]),
    "customer_edits_upsert": ("edited_customers", ["customer_key"]),
    "fact_partition_inventory": ("fact_rows_per_month", ["file_count", "stored_bytes"]),
    "marts_refresh_all": ("refresh_outcomes", ["duration_seconds"]),
    "customer_kmeans_segments": ("segment_features", ["cluster"]),
    "churn_prediction": ("churn_outcomes", ["churn_probability"]),
    "daily_revenue_forecast": (
        "revenue_after_cutoff",
        ["forecast_revenue", "lower_bound", "upper_bound"],
    ),
    "product_demand_forecast": ("units_around_cutoff", ["forecast_units"]),
}
SQL_REFERENCES = {
    name: (name, []) for name in QUERIES if name in get_statement_files()
} | PARTIAL_SQL_REFERENCES

FORBIDDEN_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")


def refuse_unwanted_steps(plan):
    assert not FORBIDDEN_OPERATORS.search(plan)


@pytest.fixture(scope="module", autouse=True)
def written_plans_are_checked():
    with watching_writes(refuse_unwanted_steps):
        yield


def test_plan_check_detects_cross_join_in_write(spark):
    with pytest.raises(AssertionError, match="NestedLoopJoin"):
        materialize(spark.range(2).join(spark.range(3).toDF("other")))


@pytest.fixture(scope="module")
def comparisons(request, spark, cluster, sample_tables, awkward_tables, empty_tables):
    scenarios = {
        "sample": (spark, sample_tables),
        "awkward": (cluster, awkward_tables),
        "empty": (spark, empty_tables),
    }
    with running_cases(
        request,
        lambda tables, name: assert_query_matches_reference(*scenarios[tables], name),
    ) as futures:
        yield futures


def assert_query_matches_reference(spark, data_dir, name):
    statement_name, excluded_columns = SQL_REFERENCES[name]
    result_df = QUERIES[name](spark, data_dir)
    refuse_unwanted_steps(get_physical_plan(result_df))
    assert_matches_sql(
        result_df.drop(*excluded_columns), data_dir, load_statement(statement_name)
    )
    for column in excluded_columns:
        column_values = values(result_df, column)
        assert all(
            isinstance(value, str) or 0 <= value < math.inf for value in column_values
        )
        if column.endswith("_key"):
            assert len(set(column_values) - {0}) == len(column_values)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_REFERENCES)
def test_query_matches_reference_sql(request, comparisons, tables, name):
    comparisons[request.node.nodeid].result()


@pytest.fixture(scope="module")
def trial_runs(request, cluster, awkward_tables, empty_tables):
    def run_query(name):
        return [
            QUERIES[name](cluster, data_dir).toArrow()
            for data_dir in (awkward_tables, empty_tables)
        ]

    with running_cases(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_REFERENCES.keys()))
def test_approximate_and_ml_queries_handle_edge_cases_and_empty_input(
    request, trial_runs, name
):
    edge_case_result, empty_result = trial_runs[request.node.nodeid].result()
    assert edge_case_result.num_rows
    assert empty_result.schema.types == edge_case_result.schema.types
    assert empty_result.num_rows == 0
