"""Test the physical plan properties that the library relies on to scale."""

import re

import pytest

from shelfcast.operators import reports
from shelfcast.queries import forecasting, histories, profiles, reporting, upkeep
from tests.support import assert_same_rows


@pytest.fixture
def plan_of(spark, odd_dir, configure, capsys):
    """Return a function that explains a query as if its tables were too large to broadcast."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain_query(query, mode="simple"):
        query(spark, odd_dir).explain(mode)
        return capsys.readouterr().out

    return explain_query


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(store,1), EqualTo(item,1)" in plan_of(histories.series_history)
    assert "In(date, [2013-01-08,2013-03-27])" in plan_of(histories.wide_history_days)
    assert "ReadSchema: struct<date:date,sales:int>" in plan_of(profiles.sales_by_year)
    assert "sales:int" not in plan_of(histories.future_frame)
    assert "yhat_upper" not in plan_of(reporting.forecast_revisions)


def test_complete_history_packs_multiple_sums_per_shuffle_row(plan_of):
    plan = plan_of(histories.daily_history_complete, "formatted")
    (shuffle_input,) = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_input.count("sum#") == 16


def test_top_n_queries_apply_limit_per_partition(plan_of):
    assert "TakeOrderedAndProject" in plan_of(profiles.top_store_items)
    assert re.search("WindowGroupLimit.*Partial", plan_of(profiles.top_items_per_store))


@pytest.mark.parametrize(
    "query",
    [
        forecasting.forecast_components,
        forecasting.trend_bends,
        forecasting.lead_time_demand,
    ],
)
def test_each_series_is_fitted_once(plan_of, query):
    assert plan_of(query).count("ArrowEvalPython") == 1


def test_tuned_forecast_fits_once_and_reuses_packed_series(plan_of):
    plan = plan_of(forecasting.tuned_forecast)
    assert plan.count("ArrowEvalPython") == 1
    assert "collect_list" not in plan and "daily_sales" not in plan


def test_sales_without_forecast_are_filtered_before_shuffle(
    spark, plan_of, run, odd_dir, monkeypatch
):
    plan = plan_of(reporting.forecast_report)
    expected = run("forecast_report", odd_dir)
    assert "BroadcastHashJoin" in plan[plan.rindex("- Exchange ") :]
    assert "GreaterThanOrEqual(date,2014-05-01)" in plan
    monkeypatch.setattr(reports, "MAX_BROADCAST_SPANS", 0)
    assert "Broadcast" not in plan_of(reporting.forecast_report)
    assert_same_rows(reporting.forecast_report(spark, odd_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        forecasting.forecast_components,
        forecasting.component_uncertainty,
        forecasting.holiday_forecast,
        upkeep.score_saved_models,
        reporting.forecast_vs_actual,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(plan_of, query):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(query, "codegen"))
    assert max(map(int, method_sizes)) < 8000
