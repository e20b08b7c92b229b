"""Estimate demand censored by stockouts, for retailers that record only sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.models.demand import DEFAULT_BOOSTING, BoostingConfig, DemandModel
from shelfcast.operators.features import build_feature_table
from shelfcast.settings import GRAIN
from shelfcast.sources.scratch import materialize


def estimate_censored_demand(
    inventory: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    boosting: BoostingConfig = DEFAULT_BOOSTING,
) -> DataFrame:
    """Estimate demand and lost units for each stockout day. Expects materialized inputs.

    On days without a stockout, sales equal demand. The demand model is trained on those days, with all
    others excluded from the history, and predicts demand on stockout days. A stockout implies unmet demand,
    so the estimate is at least one unit above sales. Recorded demand and lost sales are never read.
    """
    sold = F.col("units_sold")
    observed_df = inventory.select(
        *GRAIN,
        sold,
        "stockout_flag",
        F.when(_has_stockout_flag(0), sold).alias("demand_units")
    )
    features_df = materialize(build_feature_table(observed_df, sales, products, stores))
    model = DemandModel.fit(features_df, boosting=boosting)
    estimate = F.greatest("prediction", sold.cast("double") + 1)
    return model.predict(features_df.where(_has_stockout_flag(1))).select(
        *GRAIN,
        sold,
        estimate.alias("estimated_demand"),
        (estimate - sold).alias("estimated_lost_units")
    )


def _has_stockout_flag(flag: int) -> Column:
    return (F.col("stockout_flag") == flag) & (F.col("units_sold") >= 0)
