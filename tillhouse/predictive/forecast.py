"""Four-week forecast of daily revenue per category.

The forecast multiplies three components: the category's recent level, day-of-week seasonality, and
yearly seasonality (the same week last year relative to the level at that time). Both seasonal
factors are estimated from order counts across all categories, as per-category revenue is too noisy.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.marts.inputs import MartInputs
from tillhouse.reports.products import category_totals_by
from tillhouse.sources.lake import Lake

DEFAULT_CUTOFF = date(2023, 9, 3)
HORIZON_DAYS = 28
LEVEL_DAYS = 56

# Fraction of trading days winsorized at each tail, so that a single bulk order or mistyped total
# does not inflate the whole four-week forecast.
WINSORIZE_FRACTION = 1 / 16

# A category with this many recent trading days takes half of its level from the past year's mean.
SPARSE_DAYS = 4

# Exactly 52 weeks, so that year-over-year comparisons fall on the same weekday.
YEAR_DAYS = 364

# Exponent that damps the yearly factor, which is estimated from a single noisy sample.
YEARLY_DAMPING = 0.5


def forecast_revenue(sales: DataFrame, products: DataFrame, cutoff: date) -> DataFrame:
    """Forecast revenue for each category known at `cutoff` from prior sales, alongside actuals."""
    # Days are offsets from the cutoff. Those older than the lookback window share a single bucket.
    day_offset = F.datediff("sale_date", F.lit(cutoff))
    period = F.greatest(day_offset, F.lit(-(YEAR_DAYS + LEVEL_DAYS + 1)))
    daily_totals = category_totals_by(
        sales.filter(day_offset < HORIZON_DAYS), products, period
    )
    history = daily_totals.filter("period < 0")
    orders_by_day = dict(history.groupBy("period").agg(F.sum("orders_count")).collect())

    history_days = -min(orders_by_day, default=-1)
    recent_mean, yearly_mean = (
        _winsorized_mean_revenue(min(days, history_days))
        for days in (LEVEL_DAYS, YEAR_DAYS)
    )
    shrinkage = SPARSE_DAYS / (SPARSE_DAYS + F.count_if(F.col("period") >= -LEVEL_DAYS))
    factors = F.lit(
        [
            _seasonal_factor(orders_by_day, days_ahead)
            for days_ahead in range(HORIZON_DAYS)
        ]
    )
    return (
        history.groupBy("product_category")
        .agg((recent_mean + shrinkage * (yearly_mean - recent_mean)).alias("level"))
        .select("*", F.posexplode(factors).alias("period", "factor"))
        .join(daily_totals, ["product_category", "period"], "left")
        .select(
            "product_category",
            F.date_add(F.lit(cutoff), "period").alias("sale_date"),
            F.coalesce("total_revenue", F.lit(0)).alias("actual_revenue"),
            (F.col("level") * F.col("factor")).alias("forecast_revenue"),
        )
    )


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each category's daily revenue for the four weeks from `cutoff`."""
    inputs = MartInputs(Lake(spark, data_dir))
    return forecast_revenue(inputs.sales, inputs.products, cutoff)


def _winsorized_mean_revenue(days: int) -> Column:
    """Return the winsorized mean of the last `days` daily totals; days without sales count as 0."""
    revenue = F.when(F.col("period") >= -days, F.col("total_revenue").cast("double"))
    sorted_totals = F.sort_array(F.collect_list(revenue))
    count = F.count(revenue)
    tail_count = F.least(F.ceil(count * WINSORIZE_FRACTION), F.floor((count - 1) / 2))
    low, high = (
        F.get(sorted_totals, index.cast("int"))
        for index in (tail_count, count - 1 - tail_count)
    )
    winsorized = F.transform(
        sorted_totals, lambda total: F.least(F.greatest(total, low), high)
    )
    return F.aggregate(winsorized, F.lit(0.0), lambda acc, x: acc + x) / days


def _seasonal_factor(orders_by_day: Mapping[int, int], days_ahead: int) -> float:
    """Return the seasonal multiplier for a forecast day, estimated from past daily order counts."""

    def ratio_of_means(days: Iterable[int], baseline_days: Iterable[int]) -> float:
        mean, baseline = (
            fmean(orders_by_day.get(day, 0.0) for day in window)
            for window in (days, baseline_days)
        )
        return max(mean / baseline, 0.0) if baseline > 0 else 1.0

    history_days = -min(orders_by_day, default=0)
    full_week_days = min(history_days, YEAR_DAYS) // 7 * 7
    factor = 1.0
    if full_week_days:
        factor *= ratio_of_means(
            range(-full_week_days + days_ahead % 7, 0, 7), range(-full_week_days, 0)
        )
    if history_days >= YEAR_DAYS + LEVEL_DAYS:
        week_start = days_ahead // 7 * 7 - YEAR_DAYS
        yearly_factor = ratio_of_means(
            range(week_start, week_start + 7),
            range(-YEAR_DAYS - LEVEL_DAYS, -YEAR_DAYS),
        )
        factor *= yearly_factor**YEARLY_DAMPING
    return factor
