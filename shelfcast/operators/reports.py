"""Revenue, lost-sales, promotion and demand reports built from the additive terms in ``totals``.

``ledger``, ``sales`` and ``joined`` are the outputs of ``ledger_terms``, ``sales_terms`` and
``joined_terms``, at daily grain or pre-aggregated. Monetary values stay decimal throughout. Terms are
aggregated before joining dimension tables, so those joins see one row per key regardless of data skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import series_window, weekday_name
from shelfcast.functions.numeric import (
    MONEY,
    percent,
    ratio,
    rounded_percent,
    rounded_ratio,
)
from shelfcast.operators.profiling import demand_measures, aggregate_by_profile
from shelfcast.operators.ranking import with_running_total, get_top_n
from shelfcast.operators.totals import add_up
from shelfcast.settings import GRAIN, SERIES_KEYS

PRODUCT_LABELS = ["product_id", "category", "subcategory", "demand_profile"]


def overall_performance(joined: DataFrame) -> DataFrame:
    return add_up(joined).select(
        _units_sold(), _revenue(), "demand_units", *_loss_columns(), _lost_value()
    )


def store_performance(joined: DataFrame, stores: DataFrame) -> DataFrame:
    return (
        add_up(joined, "store_id")
        .join(stores, "store_id")
        .select(
            "store_id",
            "city",
            "store_type",
            _units_sold(),
            _revenue(),
            *_loss_columns(),
            _lost_value(),
        )
        .orderBy(F.desc("revenue"), "store_id")
    )


def top_products_by_revenue(
    sales: DataFrame, products: DataFrame, top_n: int = 15
) -> DataFrame:
    product_revenue = _aggregate_by_product(sales, products).select(
        *PRODUCT_LABELS, _units_sold(), _revenue()
    )
    return get_top_n(
        product_revenue, [F.desc_nulls_last("revenue"), "product_id"], top_n
    )


def top_products_by_lost_value(
    joined: DataFrame, products: DataFrame, top_n: int = 15
) -> DataFrame:
    measures = ["demand_units", "units_sold", *_loss_columns(), _lost_value()]
    product_losses = _aggregate_by_product(joined, products).select(
        *PRODUCT_LABELS, *measures
    )
    return get_top_n(
        product_losses,
        [F.desc_nulls_last("estimated_lost_sales_value"), "product_id"],
        top_n,
    )


def category_performance(joined: DataFrame, products: DataFrame) -> DataFrame:
    return (
        add_up(_aggregate_by_product(joined, products), "category")
        .select(
            "category",
            "demand_units",
            "units_sold",
            *_loss_columns(),
            _revenue(),
            _lost_value(),
        )
        .orderBy(F.desc("revenue"), "category")
    )


def category_leaders(
    sales: DataFrame, products: DataFrame, max_rank: int = 3
) -> DataFrame:
    """Return the top products by revenue in each category; ties share a dense rank.

    Spark also applies the rank filter before the shuffle, so a skewed category is not a bottleneck.
    """
    return (
        _aggregate_by_product(sales, products)
        .where(F.col("revenue").isNotNull())
        .withColumn(
            "category_rank",
            F.dense_rank().over(
                Window.partitionBy("category").orderBy(F.desc("revenue"))
            ),
        )
        .where(F.col("category_rank") <= max_rank)
        .select("category", "product_id", "subcategory", _revenue(), "category_rank")
    )


def segment_products(
    sales: DataFrame,
    ledger: DataFrame,
    products: DataFrame,
    revenue_shares_pct: tuple[int, int] = (80, 95),
    cv_thresholds: tuple[float, float] = (0.5, 1.0),
) -> DataFrame:
    """Assign ABC (revenue) and XYZ (demand variability) classes to every product sold or stocked.

    In descending revenue order, products are class A until they cover the first share of total positive
    revenue and class B until the second; the rest, including those without positive revenue, are class C.
    Variability is the coefficient of variation of daily demand within each store, combined as a
    demand-weighted average so that differences in store size do not affect it.
    """
    measures = demand_measures()
    std = measures["std_demand"]
    mean = measures["mean_demand"]
    weighted_cv = ratio(F.sum(std), F.sum(F.when(std.isNotNull(), mean))).alias("cv")
    per_product = (
        add_up(sales, "product_id")
        .select("product_id", "revenue")
        .join(
            add_up(ledger, *SERIES_KEYS).groupBy("product_id").agg(weighted_cv),
            "product_id",
            "full",
        )
        .join(products.select("product_id", "category"), "product_id", "left")
    )
    positive_revenue = F.greatest("revenue", F.lit(0))
    ranked = with_running_total(
        per_product,
        [F.desc("revenue"), "product_id"],
        positive_revenue,
        "revenue_so_far",
    )
    total = ranked.agg(F.sum(positive_revenue)).scalar()
    running_total = F.col("revenue_so_far")
    cv = F.col("cv")
    a_limit, b_limit = (total * share for share in revenue_shares_pct)
    scaled_prior_total = (running_total - positive_revenue) * 100
    x_limit, y_limit = cv_thresholds
    return ranked.select(
        "product_id",
        "category",
        _revenue(),
        percent(running_total, total).alias("cumulative_revenue_pct"),
        F.when(scaled_prior_total < a_limit, "A")
        .when(scaled_prior_total < b_limit, "B")
        .otherwise("C")
        .alias("revenue_class"),
        cv.alias("demand_cv"),
        F.when(cv <= x_limit, "X")
        .when(cv <= y_limit, "Y")
        .when(cv.isNotNull(), "Z")
        .alias("variability_class"),
    )


def promotion_comparison(joined: DataFrame) -> DataFrame:
    return add_up(joined, "is_promotion").select(
        F.when(F.col("is_promotion") == 1, "Promotion")
        .otherwise("No Promotion")
        .alias("promotion_status"),
        F.col("days").alias("store_sku_days"),
        _mean("demand_units", "demand_days").alias("avg_daily_demand"),
        _mean("till_units", "till_days").alias("avg_units_sold"),
        _mean("price_total", "priced_days").alias("avg_selling_price"),
        _lost_demand_pct(),
    )


def promotion_lift(joined: DataFrame, products: DataFrame) -> DataFrame:
    """Compare mean demand with and without a promotion per demand profile. The lift is observed, not causal."""
    by_status = (
        _aggregate_by_product(joined, products, "is_promotion")
        .withColumn(
            "status",
            F.when(F.col("is_promotion") == 1, "promoted").otherwise("ordinary"),
        )
        .groupBy("demand_profile")
        .pivot("status", ["promoted", "ordinary"])
        .agg(F.sum("demand_units").alias("units"), F.sum("demand_days").alias("days"))
    )
    # Scale both means to a common denominator to keep the lift exact until it is rounded.
    scaled_promo = F.col("promoted_units").cast("decimal(19,0)") * F.col(
        "ordinary_days"
    )
    scaled_non_promo = F.col("ordinary_units").cast("decimal(19,0)") * F.col(
        "promoted_days"
    )
    return by_status.select(
        "demand_profile",
        _mean("promoted_units", "promoted_days").alias("promotion_demand"),
        _mean("ordinary_units", "ordinary_days").alias("non_promotion_demand"),
        rounded_percent(scaled_promo - scaled_non_promo, scaled_non_promo).alias(
            "observed_demand_lift_pct"
        ),
    ).orderBy(F.desc("observed_demand_lift_pct"), "demand_profile")


def monthly_trend(ledger: DataFrame) -> DataFrame:
    monthly_totals = add_up(ledger, F.trunc("date", "month").alias("month"))
    return monthly_totals.select(
        "month", "demand_units", "units_sold", *_loss_columns()
    ).orderBy("month")


def weekday_pattern(ledger: DataFrame) -> DataFrame:
    weekday_totals = add_up(ledger, F.weekday("date").alias("index"))
    return weekday_totals.select(
        (F.col("index") + 1).alias("weekday_number"),
        F.substring(weekday_name(F.col("index")), 1, 3).alias("weekday"),
        _mean("demand_units", "demand_days").alias("avg_demand"),
        _mean("units_sold", "sold_days").alias("avg_units_sold"),
    ).orderBy("weekday_number")


def profile_behaviour(ledger: DataFrame, products: DataFrame) -> DataFrame:
    measures = demand_measures()
    return (
        aggregate_by_profile(ledger, products)
        .select(
            "demand_profile",
            "products",
            _mean("demand_units", "demand_days").alias("avg_daily_demand"),
            measures["std_demand"].cast("decimal(20,2)").alias("demand_stddev"),
            measures["cv"].cast("decimal(20,3)").alias("coefficient_of_variation"),
            rounded_percent(F.col("zero_days"), F.col("days")).alias("zero_demand_pct"),
        )
        .orderBy(F.desc("coefficient_of_variation"), "demand_profile")
    )


def stockout_hotspots(
    ledger: DataFrame, stores: DataFrame, products: DataFrame, top_n: int = 20
) -> DataFrame:
    series_with_losses = add_up(ledger, *SERIES_KEYS).where(F.col("lost_units") > 0)
    hotspots = (
        series_with_losses.join(stores, "store_id")
        .join(products, "product_id")
        .select(
            *SERIES_KEYS,
            "city",
            "category",
            "subcategory",
            "demand_units",
            "lost_units",
            "stockout_days",
            rounded_percent(F.col("stockout_days"), F.col("days")).alias(
                "stockout_day_pct"
            ),
            _lost_demand_pct(),
        )
    )
    return get_top_n(hotspots, [F.desc("lost_units"), *SERIES_KEYS], top_n)


def loss_terms(raw_inventory: DataFrame) -> DataFrame:
    """Compute only the ``lost_units`` term from raw rows, at a fraction of the cost of full deduplication.

    Days without lost sales do not affect the sum, so they collapse into one row per series before the shuffle.
    """
    loss_date = F.when(F.col("lost_sales") != 0, F.col("date")).alias("date")
    return raw_inventory.select(
        *SERIES_KEYS, loss_date, F.col("lost_sales").alias("lost_units")
    ).distinct()


def get_highest_loss_series(ledger: DataFrame) -> DataFrame:
    """Return the store-product key with the most lost units."""
    return (
        add_up(ledger, *SERIES_KEYS)
        .orderBy(F.desc_nulls_last("lost_units"), *SERIES_KEYS)
        .limit(1)
        .select(*SERIES_KEYS)
    )


def compute_series_trend(
    inventory: DataFrame, series: DataFrame, window_size: int = 7
) -> DataFrame:
    """Return daily demand for the given series, with a display-only moving average that includes the current day."""
    window = series_window().rowsBetween(1 - window_size, 0)
    rolling_avg = rounded_ratio(
        F.sum("demand_units").over(window), F.count("demand_units").over(window)
    )
    series_inventory = inventory.join(series, SERIES_KEYS, "left_semi")
    return series_inventory.select(
        *GRAIN, "demand_units", rolling_avg.alias(f"demand_{window_size}d_rolling_avg")
    )


def _aggregate_by_product(
    terms: DataFrame, products: DataFrame, *group_cols: str
) -> DataFrame:
    return add_up(terms, "product_id", *group_cols).join(products, "product_id")


def _mean(sum_col: str, count_col: str) -> Column:
    return rounded_ratio(F.col(sum_col), F.col(count_col))


def _units_sold() -> Column:
    return F.col("till_units").alias("units_sold")


def _revenue() -> Column:
    return F.col("revenue").cast(MONEY).alias("revenue")


def _lost_value() -> Column:
    return F.col("lost_value").cast(MONEY).alias("estimated_lost_sales_value")


def _lost_demand_pct() -> Column:
    return rounded_percent(F.col("lost_units"), F.col("demand_units")).alias(
        "lost_demand_pct"
    )


def _loss_columns() -> list[Column]:
    return [F.col("lost_units"), _lost_demand_pct()]
