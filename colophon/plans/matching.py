"""Record linkage plans for records with no shared identifier."""

from pyspark.sql import DataFrame, SparkSession

from colophon.matching import affiliations, authors, references, titles
from colophon.plans.dataset import Dataset


def match_structured_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve missing reference DOIs by matching on journal, volume, first page and year."""
    return references.match_by_location(
        Dataset(spark, data_dir).registry_works(*references.STRUCTURED_FIELDS)
    )


def match_unstructured_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match free-text references without a DOI to registry works."""
    return references.match_by_text(
        Dataset(spark, data_dir).registry_works(*references.UNSTRUCTURED_FIELDS)
    )


def match_works_without_doi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match index works without a DOI to registry works by title and year."""
    dataset = Dataset(spark, data_dir)
    index_works = dataset.index_works("doi", "title", "publication_year")
    return titles.match_by_title(index_works, dataset.registry_works("title", "issued"))


def disambiguate_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster registry author mentions into persons by identifier, name, affiliation and co-authors."""
    return authors.author_persons(
        Dataset(spark, data_dir).registry_works(*authors.AUTHOR_FIELDS)
    )


def match_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve free-text affiliations to organisation IDs by matching against names deposited with an ID."""
    return affiliations.match_organisations(
        Dataset(spark, data_dir).registry_works(*affiliations.AFFILIATION_FIELDS)
    )


def match_backfile_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the backfile's free-text references to backfile and registry works."""
    dataset = Dataset(spark, data_dir)
    backfile = dataset.backfile_works(*references.UNSTRUCTURED_FIELDS)
    registry_works = dataset.registry_works(*references.UNSTRUCTURED_FIELDS).select(
        backfile.drop("reference").columns
    )
    return references.match_by_text(
        backfile.unionByName(registry_works, allowMissingColumns=True)
    )


def disambiguate_backfile_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster backfile author mentions into persons, distinguishing authors who share a name."""
    return authors.author_persons(
        Dataset(spark, data_dir).backfile_works(*authors.AUTHOR_FIELDS)
    )
