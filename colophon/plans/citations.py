"""Citation analysis plans for the registry's reference lists and the index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.analytics import index_citations, registry_citations
from colophon.models.linear import BASELINE_MODEL
from colophon.operators.classify import classify
from colophon.operators.registry_works import parse_works
from colophon.plans.dataset import Dataset
from colophon.schemas import works_schema
from colophon.sources.tables import replace_table


def citation_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the latest snapshot's DOI-to-DOI citations against its works and write them to a table."""
    dataset = Dataset(spark, data_dir)
    links = registry_citations.resolve_citations(
        dataset.registry_works(*registry_citations.CITATION_FIELDS)
    )
    return replace_table(links, dataset.workspace.table("citation_links"))


def citations_after_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the citations each retracted work received after its retraction."""
    works = Dataset(spark, data_dir).registry_works(
        *registry_citations.RETRACTION_FIELDS
    )
    return registry_citations.count_retracted_work_citations(works)


def approx_most_cited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which DOIs account for at least 0.1% of the latest snapshot's references."""
    works = parse_works(
        Dataset(spark, data_dir).latest_shards(), works_schema("reference.doi")
    )
    return registry_citations.find_most_cited_dois(works)


def journal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each journal's two-year citation rate, counting only research articles as citable."""
    works = Dataset(spark, data_dir).current_inputs(
        "source_id", "publication_year", "referenced_works"
    )
    scored = classify(works, BASELINE_MODEL).withColumn(
        "citable", F.expr("eligible AND is_research")
    )
    return index_citations.compute_two_year_impact(scored)


def citation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the citation graph of research articles."""
    return index_citations.compute_research_pagerank(
        Dataset(spark, data_dir).scored_works("referenced_works")
    )


def citation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the citation graph to identify isolated groups of works."""
    return index_citations.find_citation_components(
        Dataset(spark, data_dir).index_works("referenced_works")
    )


def retraction_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find works that cite a retracted work directly or transitively, with their shortest-path distance."""
    works = Dataset(spark, data_dir).index_works("referenced_works", "is_retracted")
    return index_citations.compute_retraction_distances(works)


def merge_citation_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write registry and index citations to one DOI-to-DOI table, flagging which sources contain each."""
    dataset = Dataset(spark, data_dir)
    works = dataset.registry_works("reference.doi")
    index_works = dataset.index_works("doi", "referenced_works")
    return replace_table(
        registry_citations.merge_citations(works, index_works),
        dataset.workspace.table("citations"),
    )


def co_cited_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-cited articles for each research article, as related reading."""
    scored = classify(
        Dataset(spark, data_dir).current_inputs("referenced_works"), BASELINE_MODEL
    )
    return index_citations.find_top_co_cited(
        scored.withColumn("is_article", F.expr("eligible AND is_research"))
    )
