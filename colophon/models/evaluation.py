"""Metrics for classifier performance, training label quality and feature distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colophon.functions.expressions import quote_literal, sketch_merge_key
from colophon.models.linear import LinearModel
from colophon.operators.classify import RESEARCH_THRESHOLD, is_research, apply_overrides
from colophon.operators.features import FEATURES
from colophon.operators.index_works import LINE_VERSION
from colophon.operators.joins import lookup
from colophon.operators.newest import get_latest_records
from colophon.sources.workspace import materialize

COUNT_FEATURES = tuple(name for name in FEATURES if not name.startswith("has_"))
# Inclusive lower bound of each drift bin except the first, which holds all values up to 0.
DRIFT_BIN_STARTS = (1, 2, 4, 8, 16, 32)
# This size keeps the normalised rank error below 0.0004 with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8_192


def confusion_by_threshold(
    labelled: DataFrame, thresholds_pct: Sequence[int] = range(10, 100, 10)
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 for scored works with a ``verdict``.

    Returns one row per threshold, with and without overrides, even if no work is labelled.
    """
    threshold_structs = (
        f"""named_struct(
            'with_overrides', {score == "proba"}, 'threshold_pct', {pct},
            'true_pos', count_if(verdict AND {score} >= {pct / 100}D),
            'false_pos', count_if(NOT verdict AND {score} >= {pct / 100}D))"""
        for score in ("proba", "model_proba")
        for pct in thresholds_pct
    )
    counts = labelled.selectExpr(
        f"array({', '.join(threshold_structs)}) AS settings",
        "count_if(verdict) AS positives",
        "count_if(NOT verdict) AS negatives",
    )
    return counts.selectExpr("inline(settings)", "positives", "negatives").selectExpr(
        "with_overrides",
        "threshold_pct",
        "true_pos",
        "false_pos",
        "positives - true_pos AS false_neg",
        "negatives - false_pos AS true_neg",
        "try_divide(true_pos, true_pos + false_pos) AS precision_score",
        "try_divide(true_pos, positives) AS recall_score",
        "try_divide(2 * true_pos, true_pos + false_pos + positives) AS f1_score",
    )


def calibration(labelled: DataFrame) -> DataFrame:
    """Compare mean predicted probability with the observed research rate in ten equal-width ``model_proba`` bins."""
    decile = F.expr("int(least(floor(model_proba * 10), 9)) + 1").alias("decile")
    return (
        labelled.filter("verdict IS NOT NULL")
        .groupBy(decile)
        .agg(
            F.expr("count(*) AS works"),
            F.expr("avg(model_proba) AS mean_proba"),
            F.expr("avg(int(verdict)) AS research_share"),
            F.expr("avg(pow(model_proba - int(verdict), 2)) AS brier_score"),
        )
    )


def agreement_by_curator(labels: DataFrame) -> DataFrame:
    """Compute inter-annotator agreement per curator, using each curator's latest label for each work.

    Labels are compared with per-work totals to avoid a pairwise self-join.
    """
    valid_labels = labels.filter(
        "work_id IS NOT NULL AND curator IS NOT NULL AND is_research IS NOT NULL"
    )
    latest_labels = materialize(
        get_latest_records(
            valid_labels, ["work_id", "curator"], ["labeled_at", "label_id"]
        )
    )
    totals = latest_labels.groupBy("work_id").agg(
        F.count("*").alias("given"), F.count_if("is_research").alias("research")
    )
    by_curator = (
        lookup(latest_labels, totals, ["work_id"])
        .groupBy("curator")
        .agg(
            F.expr("count(*) AS works"),
            F.expr("sum(given - 1) AS other_verdicts"),
            F.expr("sum(IF(is_research, research, given - research) - 1) AS agreeing"),
        )
    )
    return by_curator.withColumn(
        "agreement", F.try_divide("agreeing", "other_verdicts")
    )


def label_flips(scored_versions: DataFrame) -> DataFrame:
    """Count works whose first and last eligible versions have different labels, by latest ``publication_year``.

    Labels can change even with a fixed model, as citations accumulate and metadata is backfilled.
    """
    version = f"struct({', '.join(LINE_VERSION)})"
    works = (
        scored_versions.filter("work_id IS NOT NULL")
        .groupBy("work_id")
        .agg(
            F.expr(f"max_by(publication_year, {version}) AS publication_year"),
            F.expr(f"min_by(is_research, {version}) AS at_first"),
            F.expr(f"max_by(is_research, {version}) AS at_last"),
            F.expr("min(updated_date) < max(updated_date) AS revised"),
        )
    )
    return works.groupBy("publication_year").agg(
        F.expr("count(*) AS works"),
        F.expr("count_if(revised) AS revised_works"),
        F.expr("count_if(at_last AND NOT at_first) AS to_research"),
        F.expr("count_if(at_first AND NOT at_last) AS to_editorial"),
    )


def label_changes(scored: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
    """Rescore the works with each model and count the label changes per model and ``publication_year``."""
    map_args = (
        arg
        for name, model in models.items()
        for arg in (F.lit(name), apply_overrides(model.proba()))
    )
    rescored = scored.select(
        "*",
        F.explode(F.create_map(*map_args).cast("map<string, double>")).alias(
            "model_name", "new_proba"
        ),
    ).withColumn("new_label", is_research(F.col("new_proba")))
    return rescored.groupBy("model_name", "publication_year").agg(
        F.expr("count(*) AS works"),
        F.expr("count_if(new_label) AS research_works"),
        F.expr("count_if(new_label AND NOT is_research) AS to_research"),
        F.expr("count_if(is_research AND NOT new_label) AS to_editorial"),
        F.expr("avg(abs(new_proba - proba)) AS mean_abs_change"),
    )


def override_effects(scored: DataFrame) -> DataFrame:
    """Count matched works and reversed research labels per override rule and issue name.

    Requires the ``issue`` and ``source_id`` columns.
    """
    overridden = scored.filter("override_rule IS NOT NULL")
    return overridden.groupBy(
        "override_rule", F.lower("issue").alias("issue_text")
    ).agg(
        F.expr("count(*) AS works"),
        F.expr("count(DISTINCT source_id) AS journals"),
        F.count_if(F.col("model_proba") >= RESEARCH_THRESHOLD).alias("reversed_works"),
        F.expr("avg(model_proba) AS mean_model_proba"),
    )


def monthly_drift(inputs: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) for each month's partitions against all months.

    Add-one smoothing keeps the contribution of empty bins finite.
    """
    num_bins = len(DRIFT_BIN_STARTS) + 1
    bin_index = " + ".join(f"int(value >= {start})" for start in DRIFT_BIN_STARTS)
    values = inputs.withColumn(
        "updated_month", F.date_format("updated_date", "yyyy-MM")
    ).unpivot("updated_month", list(FEATURES), "feature", "value")
    histograms = (
        values.withColumn("bin", F.expr(bin_index))
        .groupBy("updated_month", "feature")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr(
                f"array({', '.join(f'count_if(bin = {i})' for i in range(num_bins))}) AS histogram"
            ),
        )
    )
    bin_counts = histograms.select("*", F.posexplode("histogram").alias("bin", "lines"))
    all_months = Window.partitionBy("feature", "bin")
    proportions = bin_counts.withColumns(
        {
            "p": (F.col("lines") + 1) / (F.col("line_count") + num_bins),
            "q": (F.sum("lines").over(all_months) + 1)
            / (F.sum("line_count").over(all_months) + num_bins),
        }
    )
    return proportions.groupBy("updated_month", "feature", "line_count").agg(
        F.expr("sum((p - q) * ln(p / q)) AS drift")
    )


def feature_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the count features by predicted class, using mergeable KLL sketches.

    The sketches store 64-bit integers exactly, so every reported value occurs in the data.
    """
    sketches = ", ".join(
        f"{quote_literal(name)}, kll_sketch_agg_bigint({name}, {_QUANTILE_SKETCH_SIZE})"
        for name in COUNT_FEATURES
    )
    partial_sketches = scored.groupBy("is_research", sketch_merge_key()).agg(
        F.expr("count(*) AS works"), F.expr(f"map({sketches}) AS sketches")
    )
    merged = (
        partial_sketches.selectExpr(
            "is_research", "works", "explode(sketches) AS (feature, sketch)"
        )
        .groupBy("is_research", "feature")
        .agg(
            F.sum("works").alias("works"),
            F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    values = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([pct / 100 for pct in percentiles])
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), values)
    ).alias("percentile", "feature_value")
    return merged.select("*", by_percentile).select(
        "is_research", "feature", "percentile", "works", "feature_value"
    )
