"""Input column definitions and categorical encoding for the demand models."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import day_number
from shelfcast.functions.numeric import sum_or_zero
from shelfcast.operators.encoding import (
    ATTRIBUTE_LABELS,
    IDENTITY_LABELS,
    label_support,
)
from shelfcast.operators.features import (
    HISTORY_FEATURES,
    cyclical_features,
    interaction_features,
)
from shelfcast.operators.keys import join_master, lookup_join
from shelfcast.settings import SERIES_KEYS
from shelfcast.sources.scratch import materialize

# The base model's 41 input features, grouped by domain.
INPUT_GROUPS = {
    "history": HISTORY_FEATURES,
    "calendar": (
        "day_of_month",
        "quarter",
        "week_of_year",
        "is_weekend",
        "days_since_start",
        "dow_sin",
        "dow_cos",
        "month_sin",
        "month_cos",
        "doy_sin",
        "doy_cos",
    ),
    "price": (
        "is_promotion",
        "discount_pct",
        "selling_price",
        "price_ratio_to_base",
        "discount_amount",
    ),
    "product": (
        "category",
        "subcategory",
        "demand_profile",
        "unit_cost",
        "base_price",
        "shelf_life_days",
        "supplier_id",
        "lead_time_days",
        "base_daily_demand",
        "price_elasticity",
    ),
    "store": ("city", "store_type", "size_sqft", "demand_multiplier"),
}
BASE_INPUTS = tuple(name for group in INPUT_GROUPS.values() for name in group)
INTERACTIONS = (
    "promotion_response",
    "discount_elasticity",
    "promotion_price_effect",
    "trend_progress",
    "trend_recent_ratio",
)

LEVEL_INPUT = "demand_rolling_mean_28"
RECENT_LEVEL = (LEVEL_INPUT, "demand_expanding_mean", "base_daily_demand")

PRIOR_ROWS = 40
FOLDS = 5


@dataclass(frozen=True)
class ModelSpec:
    """A named feature set. Each categorical column's encoding is set here and never inferred from its cardinality.

    Demand is modelled relative to the first non-null ``level`` column.
    """

    name: str
    inputs: tuple[str, ...]
    level: tuple[str, ...] = RECENT_LEVEL
    mean_encoded: tuple[str, ...] = IDENTITY_LABELS

    def with_means_for(self, attributes: Sequence[str]) -> "ModelSpec":
        if unknown := sorted(set(attributes) - set(ATTRIBUTE_LABELS)):
            raise ValueError(
                f"{unknown} are not among the attributes {list(ATTRIBUTE_LABELS)}"
            )
        return replace(self, mean_encoded=(*self.mean_encoded, *attributes))

    @property
    def one_hot_labels(self) -> list[str]:
        """The attribute columns to one-hot encode."""
        return [
            name
            for name in self.inputs
            if name in ATTRIBUTE_LABELS and name not in self.mean_encoded
        ]

    @property
    def mean_labels(self) -> list[str]:
        """The columns to target encode: IDs and other potentially high-cardinality columns."""
        return [name for name in self.inputs if name in self.mean_encoded]

    @property
    def labels(self) -> list[str]:
        return self.one_hot_labels + self.mean_labels

    def derived_inputs(self) -> dict[str, Column]:
        """Return expressions for the inputs that are not stored in the feature table."""
        derived = cyclical_features() | interaction_features()
        return {name: column for name, column in derived.items() if name in self.inputs}


BASE_MODEL = ModelSpec("V1 One-Hot", BASE_INPUTS)
EXPERIMENTS = (
    ModelSpec("V2 Identity", (*BASE_INPUTS, *IDENTITY_LABELS)),
    ModelSpec(
        "V3 Identity + Interactions", (*BASE_INPUTS, *IDENTITY_LABELS, *INTERACTIONS)
    ),
)


def compute_training_totals(
    training_df: DataFrame, spec: ModelSpec, target: Column
) -> DataFrame:
    """Aggregate row counts, target sums and date ranges per label combination in one pass before training.

    Only target encoding needs target sums by series and fold, so other specs omit the sum and those grouping keys.
    """
    base_aggs = [
        F.count("*").alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ]
    if not spec.mean_labels:
        return training_df.groupBy(*spec.labels).agg(*base_aggs)
    attributes = [name for name in spec.labels if name not in SERIES_KEYS]
    # Sum as decimal so the result does not depend on row order.
    target_sum = F.sum(target.cast("decimal(24,9)")).alias("target")
    return training_df.groupBy(
        *SERIES_KEYS, *attributes, _assign_fold().alias("fold")
    ).agg(target_sum, *base_aggs)


@dataclass(frozen=True)
class LabelEncoder:
    """Attribute vocabularies and a target encoding table per ID column, fitted on training rows only.

    Training rows use out-of-fold means to prevent target leakage.
    """

    vocabularies: dict[str, list[str]]
    mean_targets: dict[str, DataFrame]

    @classmethod
    def fit(
        cls,
        totals: DataFrame,
        spec: ModelSpec,
        min_leaf_rows: int = 1,
        max_labels: int | None = None,
    ) -> "LabelEncoder":
        """Fit on ``compute_training_totals`` output. The target must be zero-centred, as rare IDs shrink towards 0.

        Only labels that allow a split with ``min_leaf_rows`` rows per leaf are collected to the driver as one-hot
        features; the rest are treated as unseen. Raises ``ValueError`` if more than ``max_labels`` qualify.
        """
        encodings = {
            column: materialize(_compute_target_encodings(totals, column))
            for column in spec.mean_labels
        }
        return cls(
            _build_vocabularies(totals, spec.one_hot_labels, min_leaf_rows, max_labels),
            encodings,
        )

    def encode(self, rows: DataFrame, out_of_fold: bool = False) -> DataFrame:
        """Add ``encoded_name(column)`` for each categorical column.

        Attributes map to their vocabulary index, with one extra index at the end for null or unseen labels.
        Unseen IDs get a target encoding of 0.
        """
        source_df = rows
        fold = _assign_fold() if out_of_fold else F.lit(FOLDS)
        for column, encodings_df in self.mean_targets.items():
            name = encoded_name(column)
            if column in SERIES_KEYS:
                rows = join_master(rows, encodings_df, series=source_df)
            else:
                rows = lookup_join(
                    rows, encodings_df, column, SERIES_KEYS, keys_from=source_df
                )
            rows = rows.withColumn(name, F.zeroifnull(F.col(name)[fold]))
        for indexer in self._indexers:
            rows = indexer.transform(rows)
        return rows

    @cached_property
    def _indexers(self) -> list[StringIndexerModel]:
        return [
            StringIndexerModel.from_labels(
                labels, column, encoded_name(column), handleInvalid="keep"
            )
            for column, labels in self.vocabularies.items()
        ]


def encoded_name(column: str) -> str:
    return f"{column}_encoded"


def _assign_fold() -> Column:
    """Assign whole weeks to folds round-robin, so every fold covers all weekdays and seasons."""
    return F.pmod(F.floor(day_number() / 7), F.lit(FOLDS)).cast("int")


def _build_vocabularies(
    totals: DataFrame,
    columns: Sequence[str],
    min_leaf_rows: int,
    max_labels: int | None,
) -> dict[str, list[str]]:
    if not columns:
        return {}
    splittable_df = (
        label_support(totals, columns, min_leaf_rows)
        .where("can_split")
        .select("column", "label")
    )
    label_rows = sorted(
        (
            splittable_df if max_labels is None else splittable_df.limit(max_labels + 1)
        ).collect()
    )
    if max_labels is not None and len(label_rows) > max_labels:
        label_counts = dict(splittable_df.groupBy("column").count().collect())
        raise ValueError(
            f"over {max_labels} labels are frequent enough to be inputs ({label_counts}); "
            "name the widest attributes in mean_encoded, or raise max_one_hot_labels"
        )
    return {
        column: [row.label for row in label_rows if row.column == column]
        for column in columns
    }


def _compute_target_encodings(totals: DataFrame, column: str) -> DataFrame:
    """Compute an array of smoothed target means per ID: one out-of-fold mean per fold, then the overall mean."""

    def out_of_fold_mean(fold: int) -> Column:
        total, row_count = (
            sum_or_zero(F.when(F.col("fold") != fold, F.col(name)))
            for name in ("target", "rows")
        )
        return total.cast("double") / (row_count + PRIOR_ROWS)

    return totals.groupBy(column).agg(
        F.array(*map(out_of_fold_mean, range(FOLDS + 1))).alias(encoded_name(column))
    )
