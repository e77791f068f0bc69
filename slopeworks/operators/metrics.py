"""Model evaluation metrics. Each takes a DataFrame with a ``score`` and a finite ``label``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopeworks.functions.losses import LOGISTIC
from slopeworks.functions.numbers import double_sql, with_optimizer_barrier, is_finite
from slopeworks.operators.examples import NoExamplesError
from slopeworks.operators.ordering import with_prefix_sums

ERROR = "(score - label)"
SQUARED_LOSS = f"{ERROR} * {ERROR} / 2"

# Order-preserving log-scale bins, 128 per power of two. Doubles span 2,098 powers of two, so there
# are at most 540,000 bins for any data, and a few thousand in practice.
_SCORE_BIN = "if(score = 0, 0D, sign(score) * rint((log2(abs(score)) + 1100) * 128))"


def holdout_loss(df: DataFrame, divisor: float | None = None) -> DataFrame:
    """Return ``test_rows`` and the total squared loss divided by ``divisor`` or the row count."""
    divisor_sql = "count(*)" if divisor is None else double_sql(divisor)
    return df.selectExpr(
        "count(*) AS test_rows", f"sum({SQUARED_LOSS}) / {divisor_sql} AS holdout_loss"
    )


def error_metrics(df: DataFrame, group_col: str) -> DataFrame:
    """Compute ``bias``, ``mae``, ``rmse`` and ``r2`` (null if all labels are equal) per group."""
    mse = f"avg({ERROR} * {ERROR})"
    return df.groupBy(group_col).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"avg({ERROR}) AS bias"),
        F.expr(f"avg(abs({ERROR})) AS mae"),
        F.expr(f"sqrt({mse}) AS rmse"),
        F.expr(
            f"if(min(label) < max(label), 1 - try_divide({mse}, var_pop(label)), NULL) AS r2"
        ),
    )


def error_quantiles(
    df: DataFrame,
    group_col: str,
    quantiles: Mapping[str, float],
    relative_error: float = 0.002,
) -> DataFrame:
    """Estimate named absolute error quantiles per group, within ``relative_error`` in rank."""
    probabilities_sql = ", ".join(map(double_sql, quantiles.values()))
    percentiles_sql = f"percentile_approx(error, array({probabilities_sql}), {int(1 / relative_error)})"
    errors_df = df.selectExpr(group_col, f"abs({ERROR}) AS error")
    quantiles_df = errors_df.groupBy(group_col).agg(
        F.expr("count(*) AS row_count"), F.expr(f"{percentiles_sql} AS found")
    )
    return quantiles_df.selectExpr(
        group_col,
        "row_count",
        *(f"found[{i}] AS {name}" for i, name in enumerate(quantiles)),
    )


def filter_high_loss_rows(df: DataFrame, factor: float) -> DataFrame:
    """Keep rows whose squared loss exceeds ``factor`` times the mean, and add ``loss_ratio``."""
    (mean_loss,) = df.selectExpr(f"avg({SQUARED_LOSS})").first()
    mean_loss = double_sql(mean_loss or float("inf"))
    barrier_df = df.withColumn("score", with_optimizer_barrier(F.col("score")))
    outliers_df = barrier_df.where(
        f"{SQUARED_LOSS} > {double_sql(factor)} * {mean_loss}"
    )
    return outliers_df.withColumn("loss_ratio", F.expr(f"{SQUARED_LOSS} / {mean_loss}"))


def calibration(df: DataFrame, tiebreak: str, bands: int = 10) -> DataFrame:
    """Compare scores with labels in quantile bands, numbered from 1 by score, then ``tiebreak``.

    The bands are exact without a global sort. The first pass builds a fine-grained score histogram.
    The second aggregates each bin that lies within one band into a single row, so only the rows of
    the few bins that span a band boundary are sorted. Rows with duplicate sort keys are also
    aggregated, then allocated proportionally to the bands they span.
    """
    binned_df = df.selectExpr(f"{_SCORE_BIN} AS bin", "score", "label", tiebreak)
    histogram = binned_df.groupBy("bin").count().toArrow().sort_by("bin")
    counts = histogram["count"].to_numpy()
    bin_ends = counts.cumsum()
    total_rows = max(int(counts.sum()), 1)
    spans_boundary = (bin_ends - counts) * bands // total_rows != (
        bin_ends - 1
    ) * bands // total_rows
    boundary_bins_sql = (
        ", ".join(map(double_sql, histogram["bin"].to_numpy()[spans_boundary]))
        or "NULL"
    )

    aggregated_df = binned_df.groupBy(
        "bin",
        F.expr(f"if(bin IN ({boundary_bins_sql}), score, NULL) AS cut_score"),
        F.expr(f"if(bin IN ({boundary_bins_sql}), {tiebreak}, NULL) AS cut_id"),
    ).agg(
        F.expr("count(*) AS size"),
        F.expr("min(score) AS min_score"),
        F.expr("max(score) AS max_score"),
        F.expr("avg(score) AS mean_score"),
        F.expr("avg(label) AS mean_label"),
        F.expr(f"avg({SQUARED_LOSS}) AS mean_loss"),
    )
    ranked_df, _ = with_prefix_sums(
        aggregated_df, ["bin", "cut_score", "cut_id"], first="size"
    )

    def band_index_sql(position: str) -> str:
        return f"int(({position}) * {bands} div {total_rows})"

    def band_start_sql(band: str) -> str:
        return f"(({band}) * {total_rows}L + {bands - 1}) div {bands}"

    allocations_df = ranked_df.selectExpr(
        "*",
        f"explode(sequence({band_index_sql('first')}, {band_index_sql('first + size - 1')})) AS k",
    ).selectExpr(
        "*",
        "k + 1 AS band",
        f"least(first + size, {band_start_sql('k + 1')}) - greatest(first, {band_start_sql('k')}) AS share",
    )
    return (
        allocations_df.where("share > 0")
        .groupBy("band")
        .agg(
            F.expr("sum(share) AS row_count"),
            F.expr("min(min_score) AS min_score"),
            F.expr("max(max_score) AS max_score"),
            *(
                F.expr(f"sum(share * {mean_col}) / sum(share) AS {mean_col}")
                for mean_col in ("mean_score", "mean_label", "mean_loss")
            ),
        )
    )


def classifier_metrics(df: DataFrame) -> DataFrame:
    """Compute the confusion matrix, ``log_loss`` and exact ``auc``; values above 0 are positive.

    The area under the ROC curve is the fraction of positive-negative pairs in which the positive
    scores higher, with ties counting half. It is computed from a cumulative count of negatives by
    score, which avoids a cross join. It is null if either class is missing.
    """
    class_counts_df = df.groupBy("score").agg(
        F.expr("count_if(label > 0) AS positives"),
        F.expr("count_if(label <= 0) AS negatives"),
    )
    cumulative_df, totals = with_prefix_sums(
        class_counts_df,
        ["score"],
        lower_negatives="negatives",
        lower_positives="positives",
    )
    if not any(totals.values()):
        raise NoExamplesError("test")
    score = F.col("score")
    return cumulative_df.withColumns(
        {
            "positive_loss": LOGISTIC.value(score, F.lit(1.0)),
            "negative_loss": LOGISTIC.value(score, F.lit(-1.0)),
        }
    ).selectExpr(
        "sum(if(score > 0, positives, 0)) AS true_positives",
        "sum(if(score > 0, negatives, 0)) AS false_positives",
        "sum(if(score > 0, 0, positives)) AS false_negatives",
        "sum(if(score > 0, 0, negatives)) AS true_negatives",
        "sum(positives * positive_loss + negatives * negative_loss)"
        " / sum(positives + negatives) AS log_loss",
        "try_divide(sum(positives * (lower_negatives + negatives / 2)),"
        " double(sum(positives)) * sum(negatives)) AS auc",
    )


def conformal_radius(scored_df: DataFrame, percent: int) -> float:
    """Compute the conformal prediction radius for ``percent`` coverage from scored holdout rows.

    Of ``n`` absolute errors, this is exactly the one at rank ``ceil(percent * (n + 1) / 100)``.
    """
    error_counts_df = scored_df.groupBy(F.expr(f"abs({ERROR})").alias("error")).count()
    ranked_df, totals = with_prefix_sums(error_counts_df, ["error"], smaller="count")
    rank = -(-percent * (totals["smaller"] + 1) // 100)
    if rank > totals["smaller"]:
        raise ValueError(
            f"{totals['smaller']} rows are too few for an interval of {percent}%"
        )
    return (
        ranked_df.where(f"smaller < {rank} AND smaller + count >= {rank}").first().error
    )


def with_intervals(scored_df: DataFrame, radius: float) -> DataFrame:
    """Add prediction interval bounds and a ``covered`` flag, which is null for non-finite labels."""
    return scored_df.withColumns(
        {
            "lower_bound": F.col("score") - radius,
            "upper_bound": F.col("score") + radius,
            "covered": F.when(is_finite("label"), F.expr(f"abs({ERROR})") <= radius),
        }
    )
