"""End-to-end tests for the jobs and the CLI, from input path to output tables and metrics."""

import csv
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from shelfcast import cli
from shelfcast.columns import SALES_COLUMNS, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.operators.reports import BUSINESS_NAMES
from shelfcast.plans import all_series, exploration, ingest, single_series
from shelfcast.sources.tables import table_path
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    assert_valid_bounds,
    interval_coverage,
    horizon_dates,
    read_table,
    to_pandas,
)

PROFILES = ["sales_by_year", "sales_by_month", "sales_by_weekday"]


@pytest.fixture(scope="module")
def sales_csv(tmp_path_factory):
    """Write the edge-case sales to a CSV file with a header and return its path."""
    path = tmp_path_factory.mktemp("upload") / "daily_sales.csv"
    with path.open("w", newline="") as file:
        csv.writer(file).writerows(
            [SALES_COLUMNS, *odd_tables.build_tables()["daily_sales"]]
        )
    return str(path)


def test_forecast_all_series_publishes_forecasts_and_report(
    spark, run, odd_dir, sales_csv, tmp_path
):
    job = all_series.forecast_all_series(spark, sales_csv, str(tmp_path), horizon=30)
    forecasts = to_pandas(spark.table("new_forecasts"))
    history = run("daily_history", odd_dir).dropna(subset=SERIES_DAY_KEYS)
    history = history[history.groupby(SERIES_KEYS).y.transform("count") > 0]
    assert_same_rows(
        forecasts[history.columns], pd.concat([history, horizon_dates(history, 30)])
    )
    assert_valid_bounds(forecasts)
    assert (forecasts.training_date.dt.date == date.today()).all()
    report = forecasts.rename(columns=BUSINESS_NAMES)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "report")).drop("observed"), report
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "report/observed=true")), report.dropna()
    )
    assert_same_rows(job.tables["report"], report)
    assert job.figures["elapsed_seconds"] > 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        all_series.forecast_all_series(spark, sales_csv, str(tmp_path))


def test_metrics_match_saved_daily_errors(spark, odd_dir, odd_history, tmp_path):
    sales_path = table_path(odd_dir, "daily_sales")
    cutoff = date(2017, 9, 1)
    job = all_series.evaluate_all_series(
        spark, sales_path, str(tmp_path), cutoff, cutoff
    )
    errors = to_pandas(job.tables["daily_errors"])
    assert_same_rows(
        errors[odd_history.columns], odd_history[odd_history.ds < str(cutoff)]
    )
    expected = errors.groupby(SERIES_KEYS, as_index=False).agg(
        n_days=("y", "size"),
        y_variance=("y", lambda y: y.var(ddof=0)),
        mae=("error", lambda error: error.abs().mean()),
        mse=("error", lambda error: (error**2).mean()),
    )
    metrics = job.tables["metrics"].drop("training_date")
    assert_same_rows(metrics, expected.assign(rmse=np.sqrt(expected.mse)))


def test_single_series_is_profiled_forecast_and_evaluated(
    spark, run, odd_dir, sales_csv, tmp_path
):
    cutoff = date(2017, 1, 1)
    job = single_series.forecast_one_series(
        spark, sales_csv, str(tmp_path), 2, 1, cutoff=cutoff
    )
    for name in PROFILES:
        assert_same_rows(spark.read.parquet(str(tmp_path / name)), run(name, odd_dir))
    expected = run("forecast_components", odd_dir).query("store == 2 and item == 1")
    assert_same_rows(job.tables["components"].select(*expected), expected)
    (csv_path,) = (tmp_path / "forecast").glob("*.csv")
    forecast = pd.read_csv(csv_path)
    assert forecast.ds.is_monotonic_increasing and forecast.ds.iloc[-1] == "2018-03-30"
    error = (forecast.y - forecast.yhat)[forecast.ds < str(cutoff)]
    assert job.figures["mae"] == pytest.approx(error.abs().mean())
    assert job.figures["mse"] == pytest.approx((error**2).mean())
    assert job.figures["rmse"] == pytest.approx(job.figures["mse"] ** 0.5)


def test_outlook_has_sixty_day_horizon_and_close_up_table(spark, sales_csv, tmp_path):
    job = single_series.outlook_for_one_series(spark, sales_csv, str(tmp_path))
    outlook = to_pandas(job.tables["components"])
    assert outlook.y.isna().sum() == 60
    days_to_end = (outlook.ds.max() - outlook.ds).dt.days
    assert_same_rows(job.tables["close_up"], outlook[days_to_end.between(90, 545)])


def test_exploration_tables_match_named_queries(
    spark, run, odd_dir, sales_csv, tmp_path
):
    job = exploration.explore_stores_and_items(
        spark, sales_csv, str(tmp_path), range(1, 11)
    )
    query_by_table = {
        "stores": "distinct_stores",
        "wide_history_without_item": "wide_history_no_item",
    }
    assert len(job.tables) == 8
    for name, table in job.tables.items():
        assert_same_rows(table, run(query_by_table.get(name, name), odd_dir))
    assert job.figures["distinct_stores"] == [None, -1, *range(1, 8), 2**40]
    assert job.figures["distinct_items"] == 7


def test_stores_over_pivot_limit_are_split_across_tables(
    spark, sales_csv, tmp_path, configure
):
    configure({"spark.sql.pivotMaxValues": "5"})
    tables = exploration.explore_stores_and_items(
        spark, sales_csv, str(tmp_path)
    ).tables
    assert tables["store_totals_wide"].columns == ["ds", "-1", "1", "2", "3", "4"]
    assert tables["wide_history_without_item_2"].columns == [
        "ds",
        "5",
        "6",
        "7",
        str(2**40),
    ]
    assert tables["top_store_items"].count() == 10


@pytest.mark.parametrize("name", ["rolling_backtest"])
def test_named_query_returns_same_rows_from_csv(run, odd_dir, sales_csv, name):
    assert_same_rows(run(name, str(Path(sales_csv).parent)), run(name, odd_dir))


@pytest.mark.parametrize("name", ["forecast_one_series", "outlook_for_one_series"])
def test_cli_passes_model_settings_to_single_series_jobs(
    spark, sales_csv, tmp_path, name
):
    options = [
        "--store",
        "2",
        "--seasonality-mode",
        "additive",
        "--interval-width",
        "0.8",
    ]
    cli.main(["job", name, sales_csv, str(tmp_path), *options])
    rows = to_pandas(spark.read.parquet(str(tmp_path / "components")))
    assert (rows.multiplicative_terms == 0).all() and rows.additive_terms.std() > 5
    assert interval_coverage(rows) == pytest.approx(0.8, abs=0.03)


def test_ingested_sales_are_queryable_from_sql(spark, odd_dir, sales_csv, tmp_path):
    ingest.ingest_sales(spark, sales_csv, str(tmp_path))
    assert_same_rows(spark.table("train"), read_table(odd_dir, "daily_sales"))


def test_rejected_lines_are_quarantined_with_source_location_and_reasons(
    spark, tmp_path
):
    # Lines 2 and 5 are intentionally malformed.
    lines = [
        odd_tables.HEADER,
        "2018-02-30,1,x,5",
        "2018-04-02,1,1,5",
        "",
        "2018-04-02,1,1",
    ]
    (tmp_path / "upload.csv").write_text("\n".join(lines))
    job = ingest.validate_uploads(
        spark, str(tmp_path / "upload.csv"), str(tmp_path / "out")
    )
    rejected = job.tables["quarantine"].orderBy("line_no").collect()
    assert [row[1:] for row in rejected] == [
        (2, lines[1], ["date", "item"]),
        (5, lines[4], ["sales"]),
    ]
    assert all(row.file_name.endswith("/upload.csv") for row in rejected)
    assert job.tables["verdicts"].first()[1:] == (3, 1, 2, 1, 0, 1, 1, 5)


def test_cli_passes_options_to_job(spark, sales_csv, tmp_path):
    options = [
        "--horizon",
        "7",
        "--training-date",
        "2018-01-02",
        "--interval-width",
        "0.5",
    ]
    cli.main(["job", "forecast_all_series", sales_csv, str(tmp_path), *options])
    forecasts = spark.read.parquet(str(tmp_path / "forecasts"))
    rows = to_pandas(forecasts.where("store = 2 AND item = 1"))
    assert rows.y.isna().sum() == 7 and (rows.training_date == "2018-01-02").all()
    assert interval_coverage(rows) == pytest.approx(0.5, abs=0.05)


def test_cli_shows_or_saves_query_result(spark, odd_dir, tmp_path, capsys):
    cli.main(["query", "top_store_items", odd_dir, "--count", "2"])
    assert "total_sale_items" in capsys.readouterr().out
    output_path = str(tmp_path / "wide")
    cli.main(
        [
            "query",
            "store_totals_wide",
            odd_dir,
            "--stores",
            "2",
            "1",
            "--save",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).columns == ["ds", "2", "1"]


def test_cli_boolean_flags_can_be_disabled():
    argv = ["job", "forecast_one_series", "in", "out", "--no-yearly-seasonality"]
    args = cli.build_parser().parse_args(argv)
    assert args.weekly_seasonality and not args.yearly_seasonality
