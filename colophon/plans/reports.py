"""Reports on publishers, journals, funders, countries and authors."""

from pyspark.sql import DataFrame, SparkSession

from colophon.analytics import combined, publishers, research_output
from colophon.plans.dataset import OPEN_LICENSE_HOST, Dataset
from colophon.sources.tables import replace_table


def classified_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of all registry works joined to their research labels from the index."""
    data = Dataset(spark, data_dir)
    works = _get_labelled_works(data, "type", "member", "issued").selectExpr(
        "doi",
        "type AS registry_type",
        "member",
        "issued",
        "match_count",
        "work_id",
        "is_research",
        "proba",
    )
    return replace_table(works, data.workspace.table("classified_works"))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare registry and index coverage by DOI prefix, and report publication year mismatches."""
    data = Dataset(spark, data_dir)
    return combined.compute_doi_overlap(
        data.registry_works("issued"), data.index_works("doi", "publication_year")
    )


def research_share_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank publishers by their output of research articles, as opposed to editorial content."""
    return combined.rank_publishers(
        _get_labelled_works(
            Dataset(spark, data_dir), *combined.PUBLISHER_RANKING_FIELDS
        )
    )


def funder_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate works, research articles, citations and awards by funder."""
    return combined.aggregate_funder_metrics(
        _get_labelled_works(Dataset(spark, data_dir), *combined.FUNDER_FIELDS)
    )


def publisher_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-publisher metadata completeness for abstracts, references, licenses, funders and author details."""
    return publishers.compute_metadata_completeness(
        Dataset(spark, data_dir).registry_works(*publishers.COMPLETENESS_FIELDS)
    )


def open_license_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute immediate and delayed open-access uptake by publisher and year."""
    works = Dataset(spark, data_dir).registry_works(*publishers.LICENSE_FIELDS)
    return publishers.compute_license_uptake(works, OPEN_LICENSE_HOST)


def publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from acceptance to first publication for each publisher."""
    return publishers.compute_acceptance_delays(
        Dataset(spark, data_dir).registry_works(*publishers.DELAY_FIELDS)
    )


def author_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten authors, affiliations and organisation identifiers into one table."""
    return publishers.flatten_affiliations(
        Dataset(spark, data_dir).registry_works(*publishers.AFFILIATION_FIELDS)
    )


def journal_issn_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group print, electronic and successive ISSNs into journals."""
    return publishers.group_issns(
        Dataset(spark, data_dir).registry_works(*publishers.ISSN_FIELDS)
    )


def research_share_by_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of works classified as research by journal and year."""
    scored = Dataset(spark, data_dir).scored_works("source_id", "publication_year")
    return research_output.compute_journal_research_shares(scored)


def open_access_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open-access share of research articles by country and year."""
    scored = Dataset(spark, data_dir).scored_works(
        "author_institutions", "publication_year", "is_oa"
    )
    return research_output.compute_open_access_by_country(scored)


def field_normalized_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each research article's citation count against research in the same field and year."""
    scored = Dataset(spark, data_dir).scored_works(
        "field_name", "publication_year", "cited_by_count"
    )
    return research_output.normalize_citation_counts(scored)


def author_h_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's publication count and h-index, with and without editorial content."""
    return research_output.compute_h_indexes(
        Dataset(spark, data_dir).scored_works("author_ids", "cited_by_count")
    )


def institution_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the institution co-authorship network from research articles."""
    scored = Dataset(spark, data_dir).scored_works(
        "author_institutions", "publication_year"
    )
    return research_output.build_collaboration_network(scored)


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches of research authors per journal and year, and use them to estimate distinct author counts."""
    data = Dataset(spark, data_dir)
    sketches = research_output.build_author_sketches(
        data.scored_works("source_id", "publication_year", "author_ids")
    )
    return research_output.estimate_distinct_authors(
        replace_table(sketches, data.workspace.table("author_sketches"))
    )


def _get_labelled_works(data: Dataset, *fields: str) -> DataFrame:
    return combined.join_work_labels(data.registry_works(*fields), data.scored_works())
