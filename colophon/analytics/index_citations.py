"""Citation graph analytics for the index. Each function takes current works with their ``referenced_works``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colophon.functions.text import doi_key
from colophon.operators.components import connected_components
from colophon.operators.graph import nearest_targets, page_rank
from colophon.operators.joins import lookup
from colophon.sources.workspace import materialize

_ARTICLES_PER_BLOCK = 64


def build_citation_graph(works: DataFrame) -> DataFrame:
    """Return the distinct edges from a citing ``source`` to a cited ``target``, where both are stored works."""
    edges = works.selectExpr(
        "work_id AS source", "explode(array_distinct(referenced_works)) AS target"
    )
    resolved_edges = lookup(
        edges.filter("source != target"),
        works.selectExpr("work_id AS target"),
        ["target"],
        "left_semi",
    )
    return resolved_edges.select("source", "target")


def compute_two_year_impact(works: DataFrame) -> DataFrame:
    """Compute impact per journal and year from that year's citations to its research of the previous two years.

    ``works`` must contain all works, with ``source_id``, ``publication_year`` and a ``citable`` flag.
    """
    works = materialize(
        works.select(
            "work_id", "source_id", "publication_year", "citable", "referenced_works"
        )
    )
    citable_works = works.filter("citable AND source_id IS NOT NULL").selectExpr(
        "work_id",
        "source_id",
        "explode(array(publication_year + 1, publication_year + 2)) AS impact_year",
    )
    references = works.selectExpr(
        "explode(array_distinct(referenced_works)) AS work_id",
        "publication_year AS impact_year",
        "source_id AS citing_source",
    )
    group_keys = ["source_id", "impact_year"]
    citation_counts = (
        lookup(references, citable_works, ["work_id", "impact_year"])
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS citations"),
            F.expr("count_if(citing_source = source_id) AS journal_self_citations"),
        )
    )
    citable_counts = citable_works.groupBy(*group_keys).agg(
        F.count("*").alias("citable_works")
    )
    counts = citable_counts.join(citation_counts, group_keys, "left").fillna(
        0, ["citations", "journal_self_citations"]
    )
    return counts.withColumn("impact", F.expr("citations / citable_works"))


def compute_research_pagerank(
    scored_works: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank of each research work, using only citations between research works."""
    works = materialize(
        scored_works.filter("is_research").select("work_id", "referenced_works")
    )
    ranks = page_rank(
        works.selectExpr("work_id AS node"), build_citation_graph(works), iterations
    )
    return ranks.withColumnRenamed("node", "work_id")


def find_citation_components(works: DataFrame) -> DataFrame:
    """Return the ID (minimum ``work_id``) and size of each work's connected component in the citation graph."""
    works = materialize(works.select("work_id", "referenced_works"))
    components = connected_components(build_citation_graph(works)).withColumnRenamed(
        "node", "work_id"
    )
    work_components = works.join(components, "work_id", "left")
    work_components = materialize(
        work_components.selectExpr(
            "work_id", "coalesce(component, work_id) AS component"
        )
    )
    component_stats = work_components.groupBy("component").agg(
        F.min("work_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup(work_components, component_stats, ["component"]).drop("component")


def compute_retraction_distances(works: DataFrame) -> DataFrame:
    """Return each work's nearest retracted work and its distance in the citation graph.

    Only includes works that are flagged ``is_retracted`` or have a citation path to such a work.
    """
    works = materialize(works.select("work_id", "is_retracted", "referenced_works"))
    distances = nearest_targets(
        build_citation_graph(works),
        works.filter("is_retracted").selectExpr("work_id AS node"),
    )
    return distances.selectExpr(
        "node AS work_id", "distance", "nearest AS nearest_retracted"
    )


def get_doi_citations(works: DataFrame) -> DataFrame:
    """Return citations between stored works as ``citing_doi`` and ``cited_doi``, excluding null or equal DOIs."""
    works_with_doi = works.withColumn("doi", doi_key(F.col("doi"))).filter(
        "doi IS NOT NULL"
    )
    references = works_with_doi.selectExpr(
        "doi AS citing_doi", "explode(array_distinct(referenced_works)) AS work_id"
    )
    citations = lookup(
        references,
        works_with_doi.selectExpr("work_id", "doi AS cited_doi"),
        ["work_id"],
    )
    return citations.filter("citing_doi != cited_doi").drop("work_id")


def find_top_co_cited(works: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` co-cited articles for each work flagged ``is_article``.

    ``similarity`` is the cosine similarity of the two articles' sets of citing works.
    Ties are broken by the lowest ID.
    """
    works = materialize(works.select("work_id", "is_article", "referenced_works"))
    # Count pairs by a numeric surrogate key, which is a fifth of the size of a work ID and has the same sort order.
    article_keys = materialize(
        works.filter("is_article").select("work_id").orderBy("work_id")
    )
    article_keys = materialize(
        article_keys.withColumn("article", F.monotonically_increasing_id())
    )
    references = works.selectExpr(
        "work_id AS citer", "explode(array_distinct(referenced_works)) AS work_id"
    )
    citations = materialize(
        lookup(references.filter("citer != work_id"), article_keys, ["work_id"])
    )
    citation_counts = materialize(
        citations.groupBy("article", "work_id").agg(F.count("*").alias("citers"))
    )

    pairs = _count_co_citations(citations).selectExpr(
        "inline(array(struct(a AS article, b AS related), struct(b AS article, a AS related)))",
        "co_citations",
    )
    # Each task keeps only its local top N per article, so an article co-cited with all others does not cause skew.
    rank = F.row_number().over(
        Window.partitionBy("article").orderBy(F.desc("co_citations"), "related")
    )
    top_pairs = materialize(
        pairs.withColumn("related_rank", rank).filter(F.col("related_rank") <= limit)
    )
    enriched_pairs = lookup(
        top_pairs,
        citation_counts.toDF("related", "related_id", "related_citers"),
        ["related"],
    )
    enriched_pairs = enriched_pairs.join(citation_counts, "article")
    similarity_sql = "co_citations / sqrt(citers * related_citers) AS similarity"
    return enriched_pairs.selectExpr(
        "work_id", "related_rank", "related_id", "co_citations", similarity_sql
    )


def _count_co_citations(citations: DataFrame) -> DataFrame:
    """Count the works that cite both articles of each pair ``a < b``.

    Long reference lists are split into blocks to distribute pair generation across tasks.
    """
    block_size = _ARTICLES_PER_BLOCK
    reference_lists = citations.groupBy("citer").agg(
        F.sort_array(F.collect_list("article")).alias("cited")
    )
    blocks_sql = f"transform(sequence(1, size(cited), {block_size}), start -> slice(cited, start, {block_size}))"
    block_pairs = (
        reference_lists.filter("size(cited) > 1")
        .selectExpr(f"{blocks_sql} AS blocks")
        .selectExpr("blocks", "posexplode(blocks) AS (at, block_a)")
        .selectExpr(
            "block_a", "explode(slice(blocks, at + 1, size(blocks))) AS block_b"
        )
        .groupBy("block_a", "block_b")
        .count()
    )
    pairs = (
        block_pairs.withColumn("a", F.explode("block_a"))
        .withColumn("b", F.explode("block_b"))
        .filter("a < b")
    )
    return pairs.groupBy("a", "b").agg(F.sum("count").alias("co_citations"))
