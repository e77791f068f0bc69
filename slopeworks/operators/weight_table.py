"""A linear model with its weights in a DataFrame, for vectors of any width.

Only features that have a weight take up a row, so a billion-dimensional feature space adds no cost.
For scoring, a small table is broadcast and a larger one is joined to the exploded vector entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopeworks.functions.arrow import sparse_entries, scatter_add
from slopeworks.functions.numbers import double_sql, is_finite
from slopeworks.model import INTERCEPT_INDEX, MAX_BROADCAST_WIDTH, LinearModel
from slopeworks.operators.joins import find_hot_keys, join_salted, with_salt
from slopeworks.session import cached, get_shuffle_partitions
from slopeworks.sources.folders import Folder, checkpointed
from slopeworks.sources.tables import create_literal_df

TERMS_SCHEMA = "feature_index bigint, weight double"
ROW_ID = "slopeworks_row"

_METADATA_FILE = "_model.json"


@dataclass(frozen=True)
class WeightTable:
    """A table of ``feature_index`` and ``weight``, plus an intercept. Missing weights default to 0.

    ``store`` materializes a DataFrame to storage that survives executor loss.
    """

    weights: DataFrame
    intercept: float
    width: int
    store: Callable[[DataFrame], DataFrame] = checkpointed

    @classmethod
    def zeros(cls, spark: SparkSession, width: int) -> WeightTable:
        return cls(create_literal_df(spark, [], TERMS_SCHEMA), 0.0, width)

    @classmethod
    def of(cls, spark: SparkSession, model: LinearModel) -> WeightTable:
        """Create a weight table from an in-memory model."""
        return cls.of_features(spark, model, np.arange(model.width), model.width)

    @classmethod
    def of_features(
        cls, spark: SparkSession, model: LinearModel, features: np.ndarray, width: int
    ) -> WeightTable:
        """Create a weight table from a model that covers a subset of a wider feature space."""
        terms = pa.table(
            {"feature_index": features.astype(np.int64), "weight": model.weights}
        )
        return cls(spark.createDataFrame(terms), float(model.intercept), width)

    @classmethod
    def of_entries(cls, entries: DataFrame, width: int) -> WeightTable:
        """Build a model from per-weight records, with the intercept at ``feature_index`` -1.

        Each index is deduplicated to the finite weight with the highest ``entry_id``.
        """
        in_range = F.col("feature_index").between(INTERCEPT_INDEX, width - 1)
        by_index = entries.where(is_finite("weight") & in_range).groupBy(
            "feature_index"
        )
        latest_df = by_index.agg(F.expr("max_by(weight, entry_id) AS weight"))
        return cls._of_terms(checkpointed(latest_df), width)

    @classmethod
    def load(cls, folder: Folder) -> WeightTable:
        """Load a model written by :meth:`save`, for scoring or to resume training."""
        return cls._of_terms(
            folder.read(TERMS_SCHEMA), folder.read_json(_METADATA_FILE)["width"]
        )

    @classmethod
    def _of_terms(cls, terms: DataFrame, width: int) -> WeightTable:
        intercept = terms.where(f"feature_index = {INTERCEPT_INDEX}").first()
        return cls(
            terms.where("feature_index >= 0"),
            intercept.weight if intercept else 0.0,
            width,
        )

    def terms(self) -> DataFrame:
        """Return the weights, plus the intercept at index -1."""
        intercept = [(INTERCEPT_INDEX, self.intercept)]
        return self.weights.union(
            create_literal_df(self.weights.sparkSession, intercept, TERMS_SCHEMA)
        )

    def save(self, folder: Folder) -> WeightTable:
        """Write the :meth:`terms` as a new Parquet table and return the reloaded model."""
        with folder.require_new().publishing() as staging_folder:
            staging_folder.write(self.terms())
            staging_folder.write_json(_METADATA_FILE, {"width": self.width})
        return self.load(folder)

    def moved(
        self,
        gradient: WeightTable,
        learning_rate: float,
        update: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> WeightTable:
        """Return the model after one gradient step, materialized with ``gradient.store``.

        ``update`` is applied to one batch of weights at a time.
        """

        @F.arrow_udf("double")
        def apply_update(weights: pa.Array, gradients: pa.Array) -> pa.Array:
            return pa.array(
                update(
                    *(array.fill_null(0.0).to_numpy() for array in (weights, gradients))
                )
            )

        gradients = gradient.weights.withColumnRenamed("weight", "slope")
        weights = self.weights.join(gradients, "feature_index", "full").select(
            "feature_index", apply_update("weight", "slope").alias("weight")
        )
        intercept = self.intercept - learning_rate * gradient.intercept
        return WeightTable(gradient.store(weights), intercept, self.width)

    def scored(self, df: DataFrame, vectors: Column) -> DataFrame:
        """Add a ``score`` column for valid sparse vectors. A null vector scores as the intercept."""
        if self.weights.count() > MAX_BROADCAST_WIDTH:
            joined_df = EntryJoin.of(df, vectors, checkpointed).with_weights(self)
            return joined_df.select(*df.drop("score").columns, "score")
        # Append a sentinel above every feature index to keep searchsorted results in bounds.
        terms = self.weights.toArrow().sort_by("feature_index")
        broadcast_terms = df.sparkSession.sparkContext.broadcast(
            (
                np.append(terms["feature_index"], self.width),
                np.append(terms["weight"], 0.0),
            )
        )

        @F.arrow_udf("double")
        def dot(sparse: pa.Array) -> pa.Array:
            (model_indices, weights), (row_indices, indices, values) = (
                broadcast_terms.value,
                sparse_entries(sparse),
            )
            positions = np.searchsorted(model_indices, indices)
            products = np.where(
                model_indices[positions] == indices, weights[positions] * values, 0.0
            )
            return pa.array(scatter_add(row_indices, products, len(sparse)))

        return df.withColumn("score", dot(vectors) + self.intercept)


@dataclass(frozen=True)
class EntryJoin:
    """``rows`` with unique IDs and their exploded vector ``entries``, salted on ``hot`` features."""

    rows: DataFrame
    entries: DataFrame
    hot: Sequence[int]

    @classmethod
    def of(
        cls, df: DataFrame, vectors: Column, store: Callable[[DataFrame], DataFrame]
    ) -> EntryJoin:
        """Build the join inputs, materializing the rows so their IDs are stable across retries."""
        rows_with_id = store(df.withColumn(ROW_ID, F.monotonically_increasing_id()))
        pairs = rows_with_id.select(ROW_ID, vectors.alias("vector")).selectExpr(
            ROW_ID,
            "posexplode(arrays_zip(vector.indices, vector.values)) AS (place, pair)",
        )
        entries = pairs.selectExpr(
            ROW_ID,
            "place",
            "bigint(pair.indices) AS feature_index",
            "pair.values AS value",
        )
        hot_keys = find_hot_keys(entries, "feature_index")
        return cls(
            rows_with_id,
            with_salt(entries, "feature_index", ROW_ID, hot_keys),
            hot_keys,
        )

    @contextmanager
    def in_place(self) -> Iterator[EntryJoin]:
        """Cache both sides partitioned and sorted by join key, so joins do not reshuffle them."""

        def partition_and_cache(df: DataFrame, *keys: str):
            num_partitions = get_shuffle_partitions(df.sparkSession)
            return cached(
                df.repartition(num_partitions, *keys).sortWithinPartitions(*keys),
                merge=False,
            )

        with (
            partition_and_cache(self.rows, ROW_ID) as rows,
            partition_and_cache(self.entries, "feature_index", "salt") as entries,
        ):
            # Spark only knows a cached table's partitioning once it has been materialized.
            rows.count()
            entries.count()
            yield EntryJoin(rows, entries, self.hot)

    def with_weights(self, model: WeightTable) -> DataFrame:
        """Return the rows with their ``score`` and the ``weights`` of their vector entries."""
        weighted_entries = join_salted(
            self.entries, model.weights, "feature_index", self.hot
        )
        scores_df = weighted_entries.groupBy(ROW_ID).agg(
            F.expr("sum(value * weight) AS score"),
            F.expr(
                "sort_array(collect_list(struct(place, coalesce(weight, 0D) w))).w AS weights"
            ),
        )
        joined_df = self.rows.drop("score", "weights").join(scores_df, ROW_ID, "left")
        score = F.expr(f"coalesce(score, 0D) + {double_sql(model.intercept)}")
        return joined_df.withColumns(
            {"score": score, "weights": F.expr("coalesce(weights, array())")}
        )
