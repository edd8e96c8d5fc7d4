"""Every query that can be expressed in SQL must match its DuckDB reference result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    LandingZone,
    assert_matches_sql,
    changed_settings,
    get_reference_sql,
)
from trilane import queries
from trilane.sources.tables import MissingInput

QUERIES_WITH_REFERENCE_SQL = [
    name for name in queries.__all__ if get_reference_sql(getattr(queries, name))
]
QUERIES_REQUIRING_AIR_STATES = {
    "air_ingest",
    "air_dashboard_refresh",
    "air_logbook_refresh",
    "all_feeds_load",
    "feeds_to_pages_refresh",
    "store_integrity_audit",
}

# Force large-table query plans on small inputs: sliced and salted keys, and shuffle joins.
CLUSTER_PLAN_CONF = {
    "spark.trilane.minSliceRows": "4",
    "spark.trilane.maxBroadcastBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def run_queries_concurrently(request, spark, input_dir, conf):
    """Run a test class's selected queries concurrently, as one query leaves most cores idle."""

    def run_and_check_query(name):
        query = getattr(queries, name)
        result = query(spark, input_dir)
        if get_reference_sql(query):
            assert_matches_sql(result, input_dir, get_reference_sql(query))
        return result

    tests = (item for item in request.session.items if item.cls is request.cls)
    query_names = sorted({item.callspec.params["name"] for item in tests})
    with changed_settings(spark, conf), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_and_check_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
class TestOrdinaryTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, data_dir):
        yield from run_queries_concurrently(request, spark, data_dir("sf0.01"), {})

    def test_query_matches_sql(self, checks, name):
        checks[name].result()

    def test_plan_has_no_cross_join_or_row_wise_python_udf(self, checks, name, capsys):
        checks[name].result().explain()
        plan = capsys.readouterr().out
        assert not any(
            operator in plan
            for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
        )


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
class TestOddTablesWithClusterPlans:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, data_dir):
        yield from run_queries_concurrently(
            request, spark, data_dir("odd"), CLUSTER_PLAN_CONF
        )

    def test_query_matches_sql(self, checks, name):
        checks[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
class TestEdgeCaseTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, tmp_path_factory):
        input_dir = (
            LandingZone(spark, tmp_path_factory.mktemp("awkward"))
            .add(**generate_edge_case_tables(1))
            .dir
        )
        yield from run_queries_concurrently(request, spark, input_dir, {})

    def test_query_matches_sql(self, checks, name):
        checks[name].result()


@pytest.mark.parametrize("name", queries.__all__)
class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, tmp_path_factory):
        input_dir = LandingZone(spark, tmp_path_factory.mktemp("empty")).fill_up().dir
        yield from run_queries_concurrently(request, spark, input_dir, {})

    def test_query_handles_empty_input(self, checks, name):
        if name in QUERIES_REQUIRING_AIR_STATES:
            assert isinstance(checks[name].exception(), MissingInput)
        else:
            result = checks[name].result()
            assert name in QUERIES_WITH_REFERENCE_SQL or result.isEmpty()
