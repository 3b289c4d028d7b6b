"""Classify works as research or editorial using a model probability, two override rules and a threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.text import DOI_RESOLVER, doi_key
from colophon.models.adapters import SuppliedModel, as_model
from colophon.operators.features import FEATURE_ATTRIBUTES, FEATURES, with_features
from colophon.operators.index_works import (
    ELIGIBILITY_ATTRIBUTES,
    LINE_VERSION,
    filter_dated_lines,
    is_eligible,
    parse_lines,
)
from colophon.operators.newest import get_latest_records

# Minimum probability for a work to be classified as research.
RESEARCH_THRESHOLD = 0.5
# Issue name substrings that mark a work as editorial, mapped to the override rule name.
ISSUE_OVERRIDES = {"sup": "supplement", "meet": "meeting"}

_ATTRIBUTES = (
    "work_id",
    "doi",
    "is_paratext",
    "issue",
    *ELIGIBILITY_ATTRIBUTES,
    *FEATURE_ATTRIBUTES,
)


def override_rule(is_paratext: Column, issue: Column) -> Column:
    """Return the name of the first rule that forces an editorial label, or null if none matches."""
    rule = F.when(is_paratext, "paratext")
    for substring, rule_name in ISSUE_OVERRIDES.items():
        rule = rule.when(F.contains(F.lower(issue), F.lit(substring)), rule_name)
    return rule


def is_research(proba: Column) -> Column:
    """Check whether ``proba`` meets the threshold. False for null and for NaN, which Spark sorts above all numbers."""
    return F.coalesce(F.nanvl(proba, F.lit(0.0)) >= RESEARCH_THRESHOLD, F.lit(False))


def apply_overrides(model_proba: Column) -> Column:
    """Return 0 for works with an ``override_rule``, otherwise ``model_proba``."""
    return F.nvl2(F.col("override_rule"), F.lit(0.0), model_proba)


def classify(works: DataFrame, model: SuppliedModel) -> DataFrame:
    """Add ``model_proba``, ``proba`` and ``is_research`` to works with features and ``override_rule``."""
    proba = apply_overrides(F.col("model_proba"))
    return (
        as_model(model)
        .score(works)
        .withColumns({"proba": proba, "is_research": is_research(proba)})
    )


def build_model_inputs(
    lines: DataFrame, attributes: Sequence[str] = (), resolver: str = DOI_RESOLVER
) -> DataFrame:
    """Parse lines from dated folders into the classifier's input columns, plus any extra ``attributes``.

    The input columns are ``work_id``, ``doi``, ``eligible``, ``override_rule`` and the features. Raw text
    is kept only for malformed lines, in ``malformed_text``.
    """
    parsed = with_features(
        parse_lines(filter_dated_lines(lines), [*_ATTRIBUTES, *attributes], resolver)
    )
    return parsed.select(
        *(name for name in lines.columns if name != "line_text"),
        *dict.fromkeys(["work_id", "doi", *FEATURES, *attributes]),
        is_eligible().alias("eligible"),
        override_rule(F.col("is_paratext"), F.col("issue")).alias("override_rule"),
        F.expr("IF(line_kind = 'malformed', line_text, NULL) AS malformed_text"),
    )


def get_malformed_lines(inputs: DataFrame) -> DataFrame:
    """Return the malformed rows from ``build_model_inputs`` to quarantine, with their source folder and file."""
    malformed = inputs.filter("malformed_text IS NOT NULL")
    source_columns = [
        name
        for name in ("folder", "updated_date", "file_name")
        if name in inputs.columns
    ]
    return malformed.selectExpr(*source_columns, "malformed_text AS line_text")


def get_rejected_input(inputs: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """Union malformed lines with entirely rejected files, each with its rejection ``reason``."""
    lines = get_malformed_lines(inputs).withColumn("reason", F.lit("malformed line"))
    return lines.unionByName(rejected_files, allowMissingColumns=True)


def current_inputs(inputs: DataFrame) -> DataFrame:
    """Deduplicate the output of ``build_model_inputs`` to the latest version of each work.

    Ineligible versions are included so that a work that becomes ineligible does not keep a stale label.
    """
    versions = inputs.filter("work_id IS NOT NULL").drop(
        "folder", "file_name", "malformed_text"
    )
    return get_latest_records(versions, ["work_id"], LINE_VERSION)


def score_current_works(
    lines: DataFrame,
    model: SuppliedModel,
    attributes: Sequence[str] = (),
    resolver: str = DOI_RESOLVER,
) -> DataFrame:
    """Classify each work whose latest version is eligible, keeping the requested ``attributes``."""
    return classify(
        current_inputs(build_model_inputs(lines, attributes, resolver)).filter(
            "eligible"
        ),
        model,
    )


def labels_by_doi(scored: DataFrame) -> DataFrame:
    """Return one label per lower-cased DOI, taken from the lowest ``work_id`` among its ``match_count`` works."""
    label = F.min_by(F.struct("work_id", "is_research", "proba"), "work_id")
    by_doi = (
        scored.withColumn("doi", doi_key(F.col("doi")))
        .filter("doi IS NOT NULL")
        .groupBy("doi")
    )
    return by_doi.agg(F.count("*").alias("match_count"), label.alias("label")).select(
        "doi", "match_count", "label.*"
    )
