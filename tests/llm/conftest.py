"""Shared fixtures for the corpus tests."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.llm.corpus import CLUSTER_PLAN_CONF


@pytest.fixture(params=[{}, CLUSTER_PLAN_CONF], ids=["broadcast", "shuffled"])
def both_plans(request, settings):
    """Run a test with both broadcast (small-table) and shuffle (large-table) plans."""
    settings(request.param)


@pytest.fixture
def plans_of(monkeypatch, capsys):
    """Return a function that captures a query's physical plans, including pre-checkpoint ones."""
    original_checkpoint = DataFrame.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    def capture_plans(build_df):
        monkeypatch.setattr(DataFrame, "checkpoint", explain_and_checkpoint)
        build_df().explain()
        return capsys.readouterr().out

    return capture_plans
