"""Product cost estimation and category demand forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    create_map,
    datediff,
    exp,
    explode,
    lit,
    log,
    pmod,
    sequence,
    weekday,
    when,
    xxhash64,
)

from starloom.functions.times import DAY
from starloom.functions.values import finite_or_null, normalized, null_to_zero
from starloom.operators.joins import lookup_join
from starloom.reports.common import with_product_attributes
from starloom.sources.scratch import stored

# Each level fits the residuals of the previous one. Values are (grouping columns, prior), where the prior is the
# product count at which an effect is shrunk by half.
_COST_LEVELS = {
    "overall": ((), 0.0),
    "by_category": (("category",), 1.0),
    "by_brand": (("brand",), 1.0),
}
# Half-life of the exponential smoothing of a category's demand level.
_HALF_LIFE_DAYS = 21
# A 52-week lag preserves both the weekday and the season.
_YEAR_DAYS = 364
# Order line count at which last year's seasonal factor is shrunk halfway toward 1.
_SEASON_PRIOR_LINES = 150


def estimate_costs(
    products: DataFrame, source_products: DataFrame, num_folds: int = 10
) -> DataFrame:
    """Compute an out-of-fold cost estimate for each product from its list price, category and brand.

    Products are hashed into folds, and each fold is estimated from the others. The model is additive in
    log(cost / list price). For products without a list price, a fallback model predicts log(cost) directly.
    """
    list_prices = source_products.groupBy(col("id").alias("product_id")).agg(
        F.max(finite_or_null("retail_price")).alias("retail_price")
    )
    df = stored(
        products.join(list_prices, "product_id", "left").select(
            "product_id",
            "cost",
            "retail_price",
            normalized("category"),
            normalized("brand"),
            pmod(xxhash64("product_id"), lit(num_folds)).cast("int").alias("fold"),
        )
    )
    # The log of a non-positive value is null, so those costs and prices are excluded from training.
    log_cost = log(finite_or_null("cost"))
    log_price = log("retail_price")
    targets = explode(create_map(lit(True), log_cost - log_price, lit(False), log_cost))
    # Replicate each group's totals to all other folds. From here on, "fold" is the fold being predicted.
    group_stats = stored(
        df.select("fold", "category", "brand", targets.alias("is_priced", "target"))
        .where("target IS NOT NULL")
        .groupBy("fold", "is_priced", "category", "brand")
        .agg(F.sum("target").alias("residual"), F.count("*").alias("products"))
        .withColumn(
            "fold", explode(array_remove(lit(list(range(num_folds))), col("fold")))
        )
    )

    df = df.withColumn("is_priced", log_price.isNotNull())
    for name, (columns, prior) in _COST_LEVELS.items():
        keys = ["fold", "is_priced", *columns]
        effects = stored(
            group_stats.groupBy(*keys).agg(
                (F.sum("residual") / (F.sum("products") + prior)).alias(name)
            )
        )
        explained = null_to_zero(name) * col("products")
        group_stats = lookup_join(group_stats, effects, keys).withColumn(
            "residual", col("residual") - explained
        )
        df = lookup_join(df, effects, keys)
    estimate = exp(
        null_to_zero(log_price)
        + col("overall")
        + null_to_zero("by_category")
        + null_to_zero("by_brand")
    )
    return df.select(
        "product_id",
        "cost",
        "retail_price",
        null_to_zero(finite_or_null(estimate)).alias("estimated_cost"),
    )


def forecast_demand(
    lines: DataFrame, products: DataFrame, start: date, end: date
) -> DataFrame:
    """Forecast daily order lines per category from ``start`` to ``end``, using only earlier data.

    The forecast is the product of the category's exponentially smoothed level, a global day-of-week factor, and
    the category's seasonal factor from the same weeks of the previous year.
    """
    categorized = with_product_attributes(
        lines.where(col("created_at") <= end), products, "category"
    )
    daily_demand = stored(
        categorized.where("category IS NOT NULL")
        .groupBy("category", col("created_at").alias("date_actual"))
        .agg(F.count("*").alias("actual_lines"))
    )
    history = daily_demand.where(col("date_actual") < start)
    actual = col("actual_lines")

    # Add-one smoothing keeps the weekday factor defined when there is no history.
    weekday_lines = history.agg(
        *(
            null_to_zero(F.sum(when(weekday("date_actual") == day, actual))) + 1
            for day in range(7)
        )
    )
    weekday_counts = list(weekday_lines.first())
    weekday_factor = lit([7 * count / sum(weekday_counts) for count in weekday_counts])[
        weekday("date_actual")
    ]

    def smoothed_level_before(day: date) -> Column:
        age_days = datediff(lit(day), "date_actual")
        decay = 0.5 ** (1 / _HALF_LIFE_DAYS)
        return F.sum(
            when(
                age_days > 0,
                (1 - decay) * F.pow(decay, age_days - 1) * actual / weekday_factor,
            )
        )

    year = _YEAR_DAYS * DAY
    horizon = (end - start).days + 1
    last_year_demand = null_to_zero(
        F.sum(
            when(
                col("date_actual").between(start - year, end - year),
                actual / weekday_factor,
            )
        )
    )
    seasonal_factor = (last_year_demand + _SEASON_PRIOR_LINES) / (
        smoothed_level_before(start - year) * horizon + _SEASON_PRIOR_LINES
    )
    return (
        history.groupBy("category")
        .agg(
            (smoothed_level_before(start) * coalesce(seasonal_factor, lit(1.0))).alias(
                "level"
            )
        )
        .withColumn("date_actual", explode(sequence(lit(start), lit(end))))
        .join(daily_demand, ["category", "date_actual"], "left")
        .select(
            "category",
            "date_actual",
            null_to_zero(actual).alias("actual_lines"),
            (col("level") * weekday_factor).alias("forecast_lines"),
        )
    )
