"""Forecast daily call volume per account, to help detect incomplete or missing reports.

The model is a linear trend with multiplicative day-of-week seasonality. It is fitted to daily
counts with window aggregates, for all accounts at once.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    greatest,
    lit,
    regr_avgx,
    regr_slope,
    when,
)

from ringledger.config import HOLDOUT_START
from ringledger.loads.tables import Tables, TableSource
from ringledger.storage.warehouse import Target, Warehouse
from ringledger.traffic.volume import daily_calls

FORECAST = "call_volume_forecast"
ERRORS = "call_volume_forecast_errors"
TRAINING_START = date(2022, 10, 1)
HORIZON_DAYS = 28

# Pseudocount added to every weekday, which shrinks low-volume accounts' factors towards 1.
_SMOOTHING_CALLS = 2.0


def forecast_from(daily_counts: DataFrame, forecast_start: date) -> DataFrame:
    """Fit on days before ``forecast_start``; return the rest with a forecast and mean baseline."""
    account_window = Window.partitionBy("acct_af")
    weekday_window = Window.partitionBy("acct_af", dayofweek("call_date"))
    day_offset = datediff("call_date", lit(forecast_start))
    training_calls = when(day_offset < 0, col("actual_calls"))

    def smooth(call_count: Column) -> Column:
        return call_count + _SMOOTHING_CALLS

    mean = avg(training_calls).over(account_window)
    seasonal_factor = smooth(F.sum(training_calls).over(weekday_window)) / smooth(
        count(training_calls).over(weekday_window) * mean
    )
    with_seasonality = daily_counts.withColumns(
        {"mean_calls": mean, "factor": seasonal_factor}
    )

    deseasonalized = training_calls / col("factor")
    slope = coalesce(
        regr_slope(deseasonalized, day_offset).over(account_window), lit(0.0)
    )
    mean_offset = regr_avgx(deseasonalized, day_offset).over(account_window)
    trend = greatest(col("mean_calls") + slope * (day_offset - mean_offset), lit(0.0))
    forecasts = with_seasonality.withColumn("forecast_calls", trend * col("factor"))
    return forecasts.filter((day_offset >= 0) & (col("mean_calls") > 0)).drop("factor")


def call_volume_forecast(
    spark: SparkSession,
    source: TableSource,
    warehouse: Target = None,
    *,
    training_start: date = TRAINING_START,
    forecast_start: date = HOLDOUT_START,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast daily calls per account; store absolute errors for the model and mean baseline."""
    warehouse = Warehouse.open(spark, warehouse)
    forecast_end = forecast_start + timedelta(days=horizon_days - 1)
    calls = Tables.open(spark, source).calls("acct_af", "call_date")
    daily_counts = daily_calls(calls, training_start, forecast_end)
    actuals = daily_counts.withColumnRenamed("call_count", "actual_calls")
    forecast = warehouse.store(FORECAST, forecast_from(actuals, forecast_start))
    error_exprs = [
        F.sum(F.abs(col(f"{estimate}_calls") - col("actual_calls"))).alias(
            f"{estimate}_error"
        )
        for estimate in ("forecast", "mean")
    ]
    warehouse.table(ERRORS).replace(forecast.rollup("acct_af").agg(*error_exprs))
    return forecast.drop("mean_calls")
