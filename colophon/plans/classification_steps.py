"""Individual classification steps, returning inputs alongside outputs to trace how a label was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.functions import pages
from colophon.functions.text import strip_doi_prefix as stripped
from colophon.models.linear import BASELINE_MODEL
from colophon.operators.classify import classify
from colophon.operators.features import FEATURE_ATTRIBUTES, FEATURES
from colophon.operators.index_works import (
    ELIGIBILITY_ATTRIBUTES,
    get_eligible_lines,
    parse_lines,
)
from colophon.plans.dataset import DOI_RESOLVER, Dataset
from colophon.sources.folders import read_index_dump


def scan_jsonl_gz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dump's gzip files into one row per line, telling works from blank and malformed lines."""

    def parse_work_ids(lines: DataFrame) -> DataFrame:
        return parse_lines(lines, ["work_id"]).drop("line_id", "line_text")

    dataset = Dataset(spark, data_dir)
    lines = read_index_dump(
        spark,
        dataset.land_index_dump(),
        None,
        parse_work_ids,
        dataset.workspace.table("quarantine"),
    )
    return lines.select("updated_date", "line_kind", "work_id")


def scan_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and characters per date partition, skipping files in the dump's root."""

    def compute_line_lengths(lines: DataFrame) -> DataFrame:
        return lines.withColumn("length", F.length("line_text")).drop(
            "line_id", "line_text"
        )

    lines = read_index_dump(
        spark,
        Dataset(spark, data_dir).land_index_dump(),
        reduce_lines=compute_line_lengths,
    )
    return lines.groupBy("updated_date").agg(
        F.count("*").alias("line_count"), F.sum("length").alias("characters")
    )


def filter_json_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that parse as a single JSON object and therefore represent a work."""
    return _read_work_lines(spark, data_dir, "work_id")


def extract_source_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each work's source type, or null if its location or source is missing."""
    return _read_work_lines(spark, data_dir, "source_type")


def filter_journal_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible lines with the three attributes that determine eligibility."""
    return _read_eligible_lines(spark, data_dir, *ELIGIBILITY_ATTRIBUTES)


def project_work_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fifteen attributes needed to classify an eligible line."""
    attributes = (
        "authorships" if name == "author_entries" else name
        for name in FEATURE_ATTRIBUTES
    )
    return _read_eligible_lines(
        spark, data_dir, "work_id", "doi", "is_paratext", "issue", *attributes
    )


def strip_doi_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's DOI before and after stripping the resolver URL prefix."""
    works = parse_lines(
        Dataset(spark, data_dir).index_lines(), ["doi"], resolver=""
    ).filter("line_kind = 'work'")
    return works.select(
        "line_id",
        F.col("doi").alias("raw_doi"),
        stripped(F.col("doi"), DOI_RESOLVER).alias("doi"),
    )


def page_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each eligible line's page range from its first and last page."""
    works = _read_eligible_lines(spark, data_dir, "first_page", "last_page")
    return works.withColumn(
        "page_range", pages.page_range(F.col("first_page"), F.col("last_page"))
    )


def clean_page_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each page range to the digits and hyphens used to compute its page count."""
    cleaned_range = pages.clean_page_range(F.col("page_range"))
    return page_range(spark, data_dir).select(
        "line_id", "page_range", cleaned_range.alias("cleaned_range")
    )


def page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each eligible line's page count from its first and last page."""
    return _compute_features(spark, data_dir, ["first_page", "last_page"], "page_count")


def author_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the authors for each eligible line."""
    return _compute_features(spark, data_dir, [], "author_count")


def reference_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the referenced works for each eligible line."""
    return _compute_features(spark, data_dir, [], "references_count")


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license, funder, abstract, open access and paratext flags for each eligible line."""
    flags = _compute_features(
        spark,
        data_dir,
        ["is_paratext"],
        "has_license",
        "has_funder",
        "has_abstract",
        "has_oa_url",
    )
    return flags.fillna(False, "is_paratext")


def title_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each eligible line's title."""
    return _compute_features(spark, data_dir, ["title"], "title_word_length")


def institution_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible line's raw institution count and the feature derived from it."""
    return _compute_features(
        spark, data_dir, ["institutions_distinct_count"], "inst_count"
    )


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each eligible line's features into an array in model input order."""
    return (
        Dataset(spark, data_dir)
        .eligible_inputs()
        .select("line_id", F.array(*FEATURES).alias("features"))
    )


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline model's research probability for each eligible line, before any override."""
    return _score_eligible_lines(spark, data_dir).select("line_id", "model_proba")


def supplement_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible lines whose probability is set to 0 because the issue name indicates a supplement or meeting."""
    scored = _score_eligible_lines(spark, data_dir, "issue").filter(
        "override_rule != 'paratext'"
    )
    return scored.select("line_id", "issue", "override_rule", "model_proba", "proba")


def paratext_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible lines whose probability is set to 0 because they are paratext (covers, contents, etc.)."""
    return (
        _score_eligible_lines(spark, data_dir)
        .filter("override_rule = 'paratext'")
        .select("line_id", "model_proba", "proba")
    )


def research_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible line's final probability and predicted label."""
    return _score_eligible_lines(spark, data_dir).select(
        "line_id", "proba", "is_research"
    )


def _read_work_lines(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    parsed = parse_lines(Dataset(spark, data_dir).index_lines(), attributes)
    return parsed.filter("line_kind = 'work'").select("line_id", *attributes)


def _read_eligible_lines(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    return get_eligible_lines(
        Dataset(spark, data_dir).index_lines(), attributes, DOI_RESOLVER
    ).select("line_id", *attributes)


def _compute_features(
    spark: SparkSession, data_dir: str, attributes: list[str], *features: str
) -> DataFrame:
    return (
        Dataset(spark, data_dir)
        .eligible_inputs(*attributes)
        .select("line_id", *attributes, *features)
    )


def _score_eligible_lines(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    return classify(
        Dataset(spark, data_dir).eligible_inputs(*attributes), BASELINE_MODEL
    )
