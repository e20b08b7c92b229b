"""A global gradient-boosted tree model for all stores and products.

Both the target and the history features are normalized by the series' recent demand level.
Weekday, seasonal and promotion effects are multiplicative, so one split then applies to small and
large stores alike, whereas a model of raw units needs many trees just to learn the levels.
This matters on a cluster, where every level of every tree requires a pass over the data.
"""

import re
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.models.boosting import fit_trees
from shelfcast.models.inputs import (
    BASE_MODEL,
    LEVEL_INPUT,
    LabelEncoder,
    ModelSpec,
    encoded_name,
    compute_training_totals,
)
from shelfcast.models.variants import predict_variants
from shelfcast.operators.features import HISTORY_FEATURES
from shelfcast.operators.frames import alias_columns
from shelfcast.settings import GRAIN
from shelfcast.sources.scratch import temporary

LEVEL_OFFSET = 0.5

# MLlib trees do not accept nulls. A sentinel below any real value lets a split isolate missing values.
MISSING = -1e12


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters of the tree ensemble. Depth 5 allows 32 leaves.

    Early stopping selects the number of trees. A trial fit holds out the last ``stopping_days`` (at most a tenth of
    the training period) and grows up to ``trees`` trees, stopping when the relative improvement in validation error
    falls below ``min_gain``. The final model has that many trees, fitted on all training rows. With 0 days, early
    stopping is disabled and all ``trees`` are grown.

    Attribute categories too rare to fill a leaf are dropped, which does not affect the trees. Each remaining category
    adds a bin to every node's histogram, so exceeding ``max_one_hot_labels`` is an error; ``None`` disables the limit.
    Attributes in ``mean_encoded`` are instead mean-encoded like IDs, using one feature each regardless of cardinality.
    """

    trees: int = 250
    depth: int = 5
    learning_rate: float = 0.08
    min_leaf_rows: int = 40
    stopping_days: int = 56
    min_gain: float = 1e-4
    seed: int = 42
    max_one_hot_labels: int | None = 50_000
    mean_encoded: Sequence[str] = ()

    def learner(self) -> GBTRegressor:
        return GBTRegressor(
            featuresCol="_features",
            labelCol="_label",
            weightCol="_weight",
            predictionCol="_factor",
            maxIter=self.trees,
            maxDepth=self.depth,
            # MLlib fits each tree to twice the residual.
            stepSize=self.learning_rate / 2,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=64,
            validationTol=self.min_gain,
            seed=self.seed,
        )


@dataclass(frozen=True)
class TargetSpec:
    """The target column and, for multi-day totals, the column holding the number of days."""

    column: str
    days_column: str | None = None

    @property
    def scale(self) -> str:
        """SQL expression for the baseline target, assuming demand stays at its recent level."""
        return f"(_level * {self.days_column or 1})"

    @property
    def is_learnable(self) -> Column:
        return F.col(self.column) >= 0


DEFAULT_BOOSTING = BoostingConfig()
# Fewer trees and a higher learning rate, for targets that would otherwise need most of the 250 trees.
FAST_BOOSTING = BoostingConfig(trees=40, learning_rate=0.3, min_gain=1e-3)
DAILY_DEMAND = TargetSpec("demand_units")
PROTECTION_DEMAND = TargetSpec("protection_period_demand", "protection_period_days")


@dataclass(frozen=True)
class DemandModel:
    """A fitted demand model. If the training set was empty, it has no trees and predicts the recent level."""

    spec: ModelSpec
    target: TargetSpec
    encoder: LabelEncoder
    training_rows: int
    trees: GBTRegressionModel | None = None
    training_seconds: float = 0.0

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        spec: ModelSpec = BASE_MODEL,
        target: TargetSpec = DAILY_DEMAND,
        boosting: BoostingConfig = DEFAULT_BOOSTING,
    ) -> "DemandModel":
        """Fit on all rows with a non-negative target. Materialize ``features`` first, as it is read several times."""
        start_time = time.perf_counter()
        spec = spec.with_means_for(boosting.mean_encoded)
        train_df = features.where(target.is_learnable)
        relative_target = F.expr(f"{target.column} / {target.scale}")
        with temporary(
            compute_training_totals(
                _with_level(train_df, spec), spec, relative_target - 1
            )
        ) as totals:
            row_count, min_date, max_date = totals.agg(
                F.sum("rows"), F.min("first_date"), F.max("last_date")
            ).first()
            encoder = LabelEncoder.fit(
                totals, spec, boosting.min_leaf_rows, boosting.max_one_hot_labels
            )
        untrained = cls(spec, target, encoder, row_count or 0)
        if not row_count:
            return untrained

        holdout_days = min(boosting.stopping_days, (max_date - min_date).days // 10)
        # Weighting by level makes a leaf's value its total demand divided by its total level, so high-volume
        # series carry the same weight as they do in the error metrics.
        labeled_df = _with_level(train_df, spec).select(
            "*",
            relative_target.cast("double").alias("_label"),
            F.col("_level").cast("double").alias("_weight"),
            (F.col("date") > max_date - timedelta(days=holdout_days)).alias(
                "_stopping"
            ),
            F.xxhash64(*GRAIN).alias("_row"),
        )

        def encode(df: DataFrame) -> DataFrame:
            return untrained.prepare(df, out_of_fold=True).withColumns(
                untrained._inputs()
            )

        slots = untrained._slots()
        trees = fit_trees(
            boosting.learner(),
            labeled_df,
            encode,
            slots,
            trial=holdout_days > 0 and boosting.trees > 1,
        )
        return replace(
            untrained, trees=trees, training_seconds=time.perf_counter() - start_time
        )

    def predict(self, features: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a finite, non-negative prediction to every row, including rows with nulls or unseen categories."""
        return self.score(self.prepare(features), output_col).select(
            *features.columns, output_col
        )

    def prepare(self, features: DataFrame, out_of_fold: bool = False) -> DataFrame:
        """Add the derived features and encode the categorical ones. This is the first stage of ``predict``."""
        return self.encoder.encode(
            features.withColumns(self.spec.derived_inputs()), out_of_fold
        )

    def score(
        self, prepared_df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Score each prepared row independently, without a shuffle. This is the second stage of ``predict``."""
        with_level_df = _with_level(prepared_df, self.spec)
        if self.trees is None:
            scored_df = with_level_df.withColumn("_factor", F.lit(1.0))
        else:
            scored_df = self.trees.transform(self._with_vector(with_level_df))
        return scored_df.selectExpr(
            *prepared_df.columns, f"{self._prediction_sql()} AS {output_col}"
        )

    def score_variants(
        self, prepared_df: DataFrame, variants: Sequence[Mapping[str, str]]
    ) -> DataFrame:
        """Add a ``predictions`` array with the ``score`` of the original row, followed by that of each variant.

        A variant maps columns of ``prepared_df`` to the columns or fields that replace them.
        """
        overrides = [
            {**v, "_level": f"({_substitute_identifiers(_level_sql(self.spec), v)})"}
            for v in ({}, *variants)
        ]
        if self.trees is None:
            factors = F.lit([1.0] * len(overrides))
        else:
            inputs = [
                [_substitute_identifiers(sql, v) for sql in self._input_sql().values()]
                for v in overrides
            ]
            factors = predict_variants(
                prepared_df.sparkSession,
                self.trees,
                list(self._slots().values()),
                inputs,
            )
        exprs = [
            _substitute_identifiers(
                self._prediction_sql(), v | {"_factor": f"_factors[{n}]"}
            )
            for n, v in enumerate(overrides)
        ]
        scored_df = prepared_df.withColumn("_factors", factors)
        return scored_df.selectExpr(
            *prepared_df.columns, f"array({', '.join(exprs)}) AS predictions"
        )

    def inputs_in_use(self) -> set[str]:
        """Return the features that can affect a prediction: those that define the level or are used in a split."""
        slot_names = [
            name
            for name in self.spec.inputs
            for _ in self.encoder.vocabularies.get(name, [name])
        ]
        used_slots = (
            self.trees.featureImportances.toArray().nonzero()[0] if self.trees else []
        )
        return {*self.spec.level, *(slot_names[slot] for slot in used_slots)}

    def _slots(self) -> dict[str, int | None]:
        """Map each feature to its number of categories, or to ``None`` if it is numeric."""
        return dict.fromkeys(self.spec.inputs) | {
            name: len(vocab) for name, vocab in self.encoder.vocabularies.items()
        }

    def _inputs(self) -> dict[str, Column]:
        return {name: F.expr(sql) for name, sql in self._input_sql().items()}

    def _input_sql(self) -> dict[str, str]:
        """Return the SQL expression for each feature passed to the trees: a numeric value or a category index."""
        exprs = {
            name: f"{name} / _level" for name in HISTORY_FEATURES if name != LEVEL_INPUT
        }
        exprs |= {name: encoded_name(name) for name in self.spec.labels}
        return {
            name: f"coalesce(double({exprs.get(name, name)}), {MISSING})"
            for name in self.spec.inputs
        }

    def _prediction_sql(self) -> str:
        """Return the SQL expression that converts the predicted ``_factor`` back to demand units."""
        has_history = LEVEL_INPUT in self.spec.level
        no_prior_demand = (
            f"demand_expanding_mean = 0 AND {LEVEL_INPUT} = 0"
            if has_history
            else "false"
        )
        return f"if({no_prior_demand}, 0, greatest(_factor * {self.target.scale}, 0))"

    def _with_vector(self, with_level_df: DataFrame) -> DataFrame:
        """Assemble ``_features``, with one slot per numeric feature and per known category, in spec order."""
        inputs = self._inputs()
        vocabularies = self.encoder.vocabularies
        numeric_cols = [name for name in self.spec.inputs if name not in vocabularies]
        one_hot_cols = [name for name in vocabularies if vocabularies[name]]
        df = with_level_df.select(
            "*",
            *[inputs[name].alias(f"_in_{name}") for name in numeric_cols],
            *[
                _as_categorical(
                    encoded_name(name), f"_code_{name}", len(vocabularies[name]) + 1
                )
                for name in one_hot_cols
            ],
        )
        if one_hot_cols:
            # The encoder reads the sizes from column metadata and drops the last index, used for unknown categories.
            index_cols, vector_cols = (
                [f"{prefix}_{name}" for name in one_hot_cols]
                for prefix in ("_code", "_in")
            )
            df = (
                OneHotEncoder(inputCols=index_cols, outputCols=vector_cols)
                .fit(df)
                .transform(df)
            )
        input_cols = [
            f"_in_{name}"
            for name in self.spec.inputs
            if name in numeric_cols + one_hot_cols
        ]
        return VectorAssembler(inputCols=input_cols, outputCol="_features").transform(
            df
        )


def _as_categorical(column: str, alias: str, num_categories: int) -> Column:
    return F.col(column).alias(
        alias, metadata={"ml_attr": {"type": "nominal", "num_vals": num_categories}}
    )


def _with_level(features: DataFrame, spec: ModelSpec) -> DataFrame:
    return features.withColumn("_level", F.expr(_level_sql(spec)))


def _level_sql(spec: ModelSpec) -> str:
    """Return the SQL expression for recent daily demand, or its first non-null fallback, offset to stay positive."""
    return f"greatest(coalesce({', '.join(spec.level)}), 0) + {LEVEL_OFFSET}"


def _substitute_identifiers(sql: str, replacements: Mapping[str, str]) -> str:
    return re.sub(r"\w+", lambda match: replacements.get(match[0], match[0]), sql)
