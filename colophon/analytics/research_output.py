"""Bibliometric indicators that exclude editorial content.

Each function takes scored index works, one row per work, and documents the additional attributes it reads.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colophon.operators.joins import lookup
from colophon.sources.workspace import materialize

# A HyperLogLog sketch with 2^14 registers uses at most 16 KB and has a standard error of 0.8%.
AUTHOR_SKETCH_BITS = 14
_INSTITUTIONS_PER_BLOCK = 64


def compute_journal_research_shares(scored_works: DataFrame) -> DataFrame:
    """Compute the share of journal output that is research, per ``source_id`` and ``publication_year``."""
    return scored_works.groupBy("source_id", "publication_year").agg(
        F.expr("count(*) AS works"),
        F.expr("count_if(is_research) AS research_works"),
        F.expr("count(override_rule) AS overridden_works"),
        F.expr("count_if(is_research) / count(*) AS research_share"),
        F.expr("avg(proba) AS mean_proba"),
    )


def compute_open_access_by_country(scored_works: DataFrame) -> DataFrame:
    """Compute the open access (``is_oa``) share of research works per country and ``publication_year``.

    A work counts once for each country in its ``author_institutions``. ``fractional_works`` uses
    fractional counting, splitting each work equally between its countries.
    """
    works = scored_works.filter("is_research").withColumn(
        "countries", _distinct_institution_values("country_code")
    )
    work_countries = works.withColumn("country_code", F.explode_outer("countries"))
    return work_countries.groupBy("country_code", "publication_year").agg(
        F.expr("count(*) AS works"),
        F.expr("count_if(is_oa) AS open_works"),
        F.expr("count_if(is_oa) / count(*) AS open_share"),
        F.expr("sum(1 / greatest(array_size(countries), 1)) AS fractional_works"),
    )


def normalize_citation_counts(scored_works: DataFrame) -> DataFrame:
    """Normalise each research work's ``cited_by_count`` within its ``field_name`` and ``publication_year``.

    Ranks are computed from a histogram of citation counts to avoid sorting a large field in a single task.
    """
    peer_keys = ["field_name", "publication_year"]
    research_works = scored_works.filter("is_research AND field_name IS NOT NULL")
    works = materialize(
        research_works.selectExpr(
            "work_id", *peer_keys, "coalesce(cited_by_count, 0) AS citations"
        )
    )
    peer_window = Window.partitionBy(*peer_keys)
    ranks = (
        works.groupBy(*peer_keys, "citations")
        .agg(F.count("*").alias("tied"))
        .withColumns(
            {
                "peers": F.sum("tied").over(peer_window),
                "peer_citations": F.sum(F.expr("tied * double(citations)")).over(
                    peer_window
                ),
                "at_most": F.sum("tied").over(peer_window.orderBy("citations")),
            }
        )
    )
    return lookup(works, ranks, [*peer_keys, "citations"]).selectExpr(
        "work_id",
        *peer_keys,
        "citations",
        "peers",
        "try_divide(citations, peer_citations / peers) AS normalized_citations",
        "(at_most - tied) / peers AS share_below",
        "citations > 0 AND 10 * (peers - at_most) < peers AS top_decile",
    )


def compute_h_indexes(scored_works: DataFrame) -> DataFrame:
    """Compute the work count and h-index per author in ``author_ids``, for all works and for research works.

    If n works each have at least c citations, the h-index is at least min(n, c), so it can be
    computed from a histogram of the author's ``cited_by_count`` values.
    """
    authorships = scored_works.selectExpr(
        "explode(array_distinct(array_compact(author_ids))) AS author_id",
        "coalesce(cited_by_count, 0) AS citations",
        "is_research",
    )
    histogram = authorships.groupBy("author_id", "citations").agg(
        F.count("*").alias("works"), F.count_if("is_research").alias("research_works")
    )
    author_window = Window.partitionBy("author_id").orderBy(F.desc("citations"))
    cumulative_counts = histogram.withColumns(
        {name: F.sum(name).over(author_window) for name in ("works", "research_works")}
    )
    return cumulative_counts.groupBy("author_id").agg(
        F.expr("max(works) AS works"),
        F.expr("max(least(works, citations)) AS h_index"),
        F.expr("max(research_works) AS research_works"),
        F.expr("max(least(research_works, citations)) AS research_h_index"),
    )


def build_collaboration_network(scored_works: DataFrame) -> DataFrame:
    """Return institution pairs that co-authored research works, using ``author_institutions`` and ``publication_year``.

    Every pair is part of the output, so none can be pruned. Each work's institutions are split into blocks,
    and identical block pairs are pre-aggregated across works before being exploded. This combines recurring
    teams and distributes a large consortium's pairs across tasks.
    """
    block_size = _INSTITUTIONS_PER_BLOCK
    teams = scored_works.filter("is_research").select(
        "publication_year",
        F.sort_array(_distinct_institution_values("id")).alias("team"),
    )
    blocks_sql = f"transform(sequence(1, size(team), {block_size}), start -> slice(team, start, {block_size}))"
    block_pairs = (
        teams.filter("array_size(team) > 1")
        .selectExpr(
            "publication_year",
            "1 / (size(team) - 1) AS strength",
            f"{blocks_sql} AS blocks",
        )
        .selectExpr("*", "posexplode(blocks) AS (at, block_a)")
        .selectExpr("*", "explode(slice(blocks, at + 1, size(blocks))) AS block_b")
        .groupBy("block_a", "block_b")
        .agg(
            F.expr("count(*) AS works"),
            F.expr("sum(strength) AS strength"),
            F.expr("min(publication_year) AS first_year"),
            F.expr("max(publication_year) AS last_year"),
        )
    )
    pairs = (
        block_pairs.withColumn("institution_a", F.explode("block_a"))
        .withColumn("institution_b", F.explode("block_b"))
        .filter("institution_a < institution_b")
    )
    return pairs.groupBy("institution_a", "institution_b").agg(
        F.expr("sum(works) AS joint_works"),
        F.expr("sum(strength) AS link_strength"),
        F.expr("min(first_year) AS first_year"),
        F.expr("max(last_year) AS last_year"),
    )


def build_author_sketches(scored_works: DataFrame) -> DataFrame:
    """Count research works and build an HLL sketch of their ``author_ids`` per ``source_id`` and ``publication_year``."""
    authorships = scored_works.filter(
        "is_research AND source_id IS NOT NULL"
    ).selectExpr(
        "source_id",
        "publication_year",
        "posexplode_outer(array_compact(author_ids)) AS (at, author_id)",
    )
    # HLL sketches ignore empty strings, so prefix every ID with a character.
    return authorships.groupBy("source_id", "publication_year").agg(
        F.expr("count_if(coalesce(at, 0) = 0) AS works"),
        F.hll_sketch_agg(F.expr("'#' || author_id"), AUTHOR_SKETCH_BITS).alias(
            "sketch"
        ),
    )


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per journal and year from sketches, adding an all-years rollup with a null year."""
    all_years = sketches.groupBy("source_id").agg(
        F.sum("works").alias("works"), F.hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(all_years, allowMissingColumns=True).select(
        "source_id",
        "publication_year",
        "works",
        F.hll_sketch_estimate("sketch").alias("authors"),
    )


def _distinct_institution_values(field: str) -> Column:
    """Return the distinct non-null values of ``field`` across all of a work's author institutions."""
    return F.expr(
        f"array_distinct(array_compact(flatten(array_compact(author_institutions)).{field}))"
    )
