"""Detect and cap non-promotional demand spikes using median-based statistics that are robust to outliers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import day_number
from shelfcast.settings import SERIES_KEYS

SPIKE_STAT_COLUMNS = ("history_days", "typical_demand", "demand_spread")


@dataclass(frozen=True)
class SpikeRule:
    """A spike exceeds the median of the prior ``window_days`` by over ``spreads`` median absolute deviations (MAD).

    The MAD has a floor of one unit, and the window must contain at least ``min_history_days`` days with
    positive demand and no promotion.
    """

    window_days: int = 56
    min_history_days: int = 14
    spreads: float = 10.0


DEFAULT_SPIKE_RULE = SpikeRule()


def cap_spikes(ledger: DataFrame, rule: SpikeRule = DEFAULT_SPIKE_RULE) -> DataFrame:
    """Add ``is_spike`` and ``cleaned_demand`` to daily ledger rows, and populate ``SPIKE_STAT_COLUMNS`` for spikes.

    ``ledger`` must include ``promotion_id``. Only days with positive demand and no promotion are eligible,
    both as history and as spikes. Spikes are capped at the threshold, rounded down; other days keep their
    recorded demand. There is no look-ahead.
    """
    demand = F.col("demand_units")
    history = F.col("_history")
    median = F.col("typical_demand")
    is_eligible = (demand > 0) & F.col("promotion_id").isNull()
    lookback_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(day_number())
        .rangeBetween(-rule.window_days, -1)
    )
    can_evaluate = is_eligible & (F.size(history) >= rule.min_history_days)
    # Most days are below the lowest possible threshold, so skip computing their deviations.
    is_candidate = demand > median + rule.spreads
    abs_deviations = F.sort_array(F.transform(history, lambda x: F.abs(x - median)))
    threshold = median + rule.spreads * F.greatest("demand_spread", F.lit(1))
    flagged = (
        ledger.withColumn(
            "_history",
            F.collect_list(F.when(is_eligible, demand)).over(lookback_window),
        )
        .withColumn("_history", F.when(can_evaluate, F.sort_array(history)))
        .withColumns(
            {"history_days": F.size(history), "typical_demand": _median(history)}
        )
        .withColumn("_distances", F.when(is_candidate, abs_deviations))
        .withColumn("demand_spread", _median(F.col("_distances")))
        .withColumn("is_spike", (demand > threshold).eqNullSafe(True))
    )
    is_spike = F.col("is_spike")
    cleaned_demand = (
        F.when(is_spike, F.floor(threshold).cast("int"))
        .otherwise(demand)
        .alias("cleaned_demand")
    )
    spike_stats = [
        F.when(is_spike, F.col(name)).alias(name) for name in SPIKE_STAT_COLUMNS
    ]
    return flagged.select(*ledger.columns, is_spike, *spike_stats, cleaned_demand)


def _median(sorted_array: Column) -> Column:
    size = F.size(sorted_array)
    return (
        F.get(sorted_array, F.shiftright(size - 1, 1)).cast("double")
        + F.get(sorted_array, F.shiftright(size, 1))
    ) / 2
