"""DuckDB SQL queries for features, targets, splits and categorical encodings."""

from shelfcast.plans.common_sql import (
    GRAIN,
    HISTORY,
    IN_TEST,
    IN_VALIDATION,
    LEDGER,
    SERIES_WINDOW,
    future_demand_sql,
    with_history,
)
from shelfcast.plans.panel_sql import PANEL

_WITH_CALENDAR = f"""(
    SELECT *, (isodow(date) - 1)::INT AS day_of_week, day(date)::INT AS day_of_month, month(date)::INT AS month,
        quarter(date)::INT AS quarter, week(date)::INT AS week_of_year, dayofyear(date)::INT AS day_of_year,
        (isodow(date) > 5)::INT AS is_weekend, year(date)::INT AS year,
        (date - min(date) OVER ())::INT AS days_since_start
    FROM {PANEL})"""

FEATURE_TABLE = f"""
SELECT *, selling_price::DOUBLE / nullif(base_price, 0) AS price_ratio_to_base,
    if(selling_price > base_price, 0, base_price - selling_price)::DOUBLE AS discount_amount
FROM {with_history(_WITH_CALENDAR)}
"""

_CYCLICAL_COLUMNS = ", ".join(
    f"if(abs({trig_fn}(2 * pi() * {phase})) <= 1e-12, 0, {trig_fn}(2 * pi() * {phase})) AS {name}_{trig_fn}"
    for name, phase in (
        ("dow", "day_of_week / 7"),
        ("month", "(month - 1) / 12"),
        ("doy", "(day_of_year - 1) / 365.25"),
    )
    for trig_fn in ("sin", "cos")
)
CYCLICAL_INTERACTION_FEATURES = f"""
SELECT {GRAIN}, {_CYCLICAL_COLUMNS}, if(demand_profile = 'promotion_sensitive', is_promotion, 0) AS promotion_response,
    (discount_pct * price_elasticity)::DOUBLE AS discount_elasticity,
    (is_promotion * discount_pct * base_daily_demand)::DOUBLE AS promotion_price_effect,
    if(demand_profile = 'trending', days_since_start, 0) AS trend_progress,
    least(greatest(coalesce(demand_rolling_mean_7 / nullif(demand_rolling_mean_28, 0), 1), 0), 5) AS trend_recent_ratio
FROM ({FEATURE_TABLE})
"""


def _mismatch_count_sql(feature: str, expected: str) -> str:
    return f"count(*) FILTER (({feature} IS NULL) <> ({expected} IS NULL) OR abs({feature} - {expected}) > 1e-6)"


def _calendar_mean_sql(window_days: int) -> str:
    frame = f"RANGE BETWEEN INTERVAL {window_days} DAY PRECEDING AND INTERVAL 1 DAY PRECEDING"
    return f"avg(demand_units) OVER ({SERIES_WINDOW} {frame})"


FEATURE_LEAKAGE_AUDIT = f"""
SELECT store_id, product_id, count(*) AS rows_checked, {_mismatch_count_sql("demand_lag_1", "yesterday")} AS lag_mismatches,
    {_mismatch_count_sql("demand_rolling_mean_7", "last_week")} AS mean_mismatches,
    arg_min(demand_lag_1 IS NULL, date) AS first_lag_is_null,
    first_lag_is_null AND lag_mismatches + mean_mismatches = 0 AS passed
FROM (SELECT *, {_calendar_mean_sql(1)} AS yesterday, {_calendar_mean_sql(7)} AS last_week FROM {HISTORY})
GROUP BY store_id, product_id
"""

_HISTORY_FEATURES = [
    *[f"demand_lag_{lag}" for lag in (1, 7, 14, 28)],
    *[
        f"demand_rolling_{stat}_{window_days}"
        for stat in ("mean", "std")
        for window_days in (7, 14, 28)
    ],
    "demand_expanding_mean",
]
FEATURE_MISSINGNESS = f"WITH history AS {HISTORY} " + " UNION ALL ".join(
    f"SELECT '{name}' AS feature, count(*) - count({name}) AS null_count, count(*) AS row_count FROM history"
    for name in _HISTORY_FEATURES
)

PROTECTION_TARGETS = f"""
SELECT *, {future_demand_sql("origin", "origin.protection_period_days")} AS protection_period_demand
FROM (
    SELECT {GRAIN}, lead_time_days, lead_time_days + 7 AS protection_period_days,
        date + protection_period_days AS target_end_date
    FROM {LEDGER} JOIN products USING (product_id) WHERE lead_time_days > 0) origin
"""

_IS_WARMED_UP = "demand_lag_28 IS NOT NULL"
_SPLITS = {
    ("holdout", "test"): "date > (SELECT max(date) FROM inventory) - 90",
    ("two_way", "train"): f"{_IS_WARMED_UP} AND date < DATE '2025-10-03'",
    ("two_way", "test"): f"{_IS_WARMED_UP} AND date >= DATE '2025-10-03'",
    ("three_way", "train"): f"{_IS_WARMED_UP} AND date < DATE '2025-07-05'",
    ("three_way", "validation"): f"{_IS_WARMED_UP} AND {IN_VALIDATION}",
    ("three_way", "test"): f"{_IS_WARMED_UP} AND date >= DATE '2025-10-03'",
    (
        "purged",
        "train",
    ): f"{_IS_WARMED_UP} AND target_end_date < DATE '2025-10-03' AND protection_period_demand IS NOT NULL",
    ("purged", "test"): f"{_IS_WARMED_UP} AND lead_time_days > 0 AND {IN_TEST}",
}
SPLIT_REPORT = (
    f"WITH days AS (FROM {HISTORY} LEFT JOIN ({PROTECTION_TARGETS}) USING ({GRAIN}))"
    + " UNION ALL ".join(f"""
    SELECT '{scheme}' AS scheme, '{split}' AS split, min(date) AS start_date, max(date) AS end_date,
        count(*) AS row_count, count(DISTINCT date) AS day_count,
        count(DISTINCT (store_id, product_id)) AS series_count
    FROM days WHERE {condition}""" for (scheme, split), condition in _SPLITS.items())
)

_LABELS = (
    "category",
    "subcategory",
    "demand_profile",
    "supplier_id",
    "city",
    "store_type",
    "product_id",
    "store_id",
)
_VOCABULARIES = ", ".join(
    f"coalesce(list_sort(list_distinct(list({name}))), []) AS all_{name}"
    for name in _LABELS
)
_CODES = ", ".join(
    f"(coalesce(list_position(all_{name}, {name}), 0) - 1)::INT AS {name}_code"
    for name in _LABELS
)
_POSITIONS = ", ".join(
    " + ".join(
        [
            f"nullif({name}_code, -1)",
            *[f"len(all_{preceding_col})" for preceding_col in _LABELS[:index]],
        ]
    )
    for index, name in enumerate(_LABELS[:6])
)
CATEGORY_ENCODING = f"""
WITH days AS (FROM {HISTORY} LEFT JOIN products USING (product_id) LEFT JOIN stores USING (store_id) WHERE {_IS_WARMED_UP})
SELECT {GRAIN}, {_CODES}, concat_ws(',', {_POSITIONS}) AS one_hot_positions
FROM days, (SELECT {_VOCABULARIES} FROM days WHERE date < DATE '2025-10-03')
"""

MODEL_LABEL_SUPPORT = f"""
WITH training AS (
    SELECT {", ".join(_LABELS[:6])}
    FROM {HISTORY} LEFT JOIN products USING (product_id) LEFT JOIN stores USING (store_id)
    WHERE {_IS_WARMED_UP} AND date < DATE '2025-10-03' AND demand_units >= 0)
SELECT attribute, label, count(*) AS training_rows,
    count(*) BETWEEN 40 AND (SELECT count(*) - 40 FROM training) AS is_input
FROM (UNPIVOT training ON COLUMNS(*) INTO NAME attribute VALUE label) GROUP BY attribute, label
"""

_NUMERIC_INPUTS = [
    *_HISTORY_FEATURES,
    *"is_promotion discount_pct selling_price price_ratio_to_base discount_amount".split(),
    *"unit_cost base_price shelf_life_days lead_time_days base_daily_demand price_elasticity".split(),
    *"size_sqft demand_multiplier".split(),
]
_INPUT_VALUES = " UNION ALL BY NAME ".join(
    [
        f"SELECT period, '{name}' AS feature, {name}::DOUBLE AS number FROM days"
        for name in _NUMERIC_INPUTS
    ]
    + [
        f"SELECT period, '{name}' AS feature, {name} AS label FROM days"
        for name in _LABELS[:6]
    ]
)
FORECAST_INPUT_DRIFT = f"""
WITH days AS MATERIALIZED (
    SELECT *, CASE WHEN date >= DATE '2025-10-03' THEN date_trunc('month', date)::DATE END AS period
    FROM ({FEATURE_TABLE}) WHERE {_IS_WARMED_UP}),
inputs AS ({_INPUT_VALUES}),
ranked AS (
    SELECT feature, number, row_number() OVER (PARTITION BY feature ORDER BY number) AS place,
        count(*) OVER (PARTITION BY feature) AS size
    FROM inputs WHERE period IS NULL AND number IS NOT NULL),
cuts AS (
    SELECT feature, list(number) AS cuts FROM ranked, range(1, 10) tenths(k)
    WHERE place = (k * size + 9) // 10 GROUP BY feature),
binned AS (
    SELECT feature, period, CASE WHEN number IS NULL THEN label
        ELSE coalesce(len([cut FOR cut IN cuts IF number - cut > 1e-6]), 0)::VARCHAR END AS bin, count(*) AS size
    FROM inputs LEFT JOIN cuts USING (feature) GROUP BY ALL),
paired AS (
    SELECT month, feature, bin, coalesce(sum(size) FILTER (period IS NULL), 0) AS trained,
        coalesce(sum(size) FILTER (period = month), 0) AS seen
    FROM binned, (SELECT DISTINCT period AS month FROM days WHERE period IS NOT NULL) GROUP BY ALL),
shares AS (
    SELECT *, greatest(trained / nullif(sum(trained) OVER own, 0), 1e-4) AS p,
        greatest(seen / sum(seen) OVER own, 1e-4) AS q
    FROM paired WINDOW own AS (PARTITION BY month, feature))
SELECT month, feature, train_rows, month_rows, unseen_rows,
    CASE WHEN train_rows > 0 THEN if(total < 1e-9, 0, total) END AS psi, psi > 0.25 AS drifted
FROM (
    SELECT month, feature, sum(trained)::BIGINT AS train_rows, sum(seen)::BIGINT AS month_rows,
        sum(if(trained = 0, seen, 0))::BIGINT AS unseen_rows, sum((q - p) * ln(q / p)) AS total
    FROM shares GROUP BY ALL)
"""
