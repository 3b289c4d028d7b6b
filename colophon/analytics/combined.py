"""Reports that join registry works and index works on DOI.

Both sides are reduced to one row per DOI first, so duplicate DOIs cause neither join fan-out nor skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colophon.analytics.publishers import JOURNAL_ARTICLE
from colophon.functions.text import doi_key
from colophon.operators.classify import labels_by_doi
from colophon.operators.index_works import FIRST_ELIGIBLE_YEAR
from colophon.sources.workspace import materialize


def join_work_labels(works: DataFrame, scored_works: DataFrame) -> DataFrame:
    """Left join the ``work_id``, ``is_research`` and ``proba`` of the matching index work to each registry work."""
    return works.join(labels_by_doi(scored_works), "doi", "left").fillna(
        0, "match_count"
    )


def compute_doi_overlap(works: DataFrame, index_works: DataFrame) -> DataFrame:
    """Count DOIs per prefix: in both sources, in only one, and with conflicting ``issued`` and ``publication_year``."""
    index_years = index_works.groupBy(doi_key(F.col("doi")).alias("doi")).agg(
        F.min("publication_year").alias("first_year"),
        F.max("publication_year").alias("last_year"),
    )
    dois = works.selectExpr("doi", "year(issued) AS year", "true AS in_registry").join(
        index_years.filter("doi IS NOT NULL").withColumn("in_index", F.lit(True)),
        "doi",
        "full",
    )
    return dois.groupBy(F.substring_index("doi", "/", 1).alias("doi_prefix")).agg(
        F.expr("count_if(in_registry AND in_index) AS in_both"),
        F.expr("count_if(in_index IS NULL) AS registry_only"),
        F.expr("count_if(in_registry IS NULL) AS index_only"),
        F.expr("count_if(year != first_year OR year != last_year) AS year_conflicts"),
    )


PUBLISHER_RANKING_FIELDS = ("type", "member", "issued", "publisher")


def rank_publishers(labelled_works: DataFrame) -> DataFrame:
    """Rank publishers by research article count since 2014, using each publisher's most frequent name."""
    articles = labelled_works.filter(
        (F.col("type") == JOURNAL_ARTICLE)
        & F.isnotnull("member")
        & (F.year("issued") >= FIRST_ELIGIBLE_YEAR)
    )
    counts_by_name = articles.groupBy("member", "publisher").agg(
        F.expr("count(*) AS articles"),
        F.expr("count(work_id) AS classified"),
        F.expr("count_if(is_research) AS research"),
    )
    member_stats = materialize(
        counts_by_name.groupBy("member").agg(
            F.expr(
                "min_by(publisher, (-articles, publisher)) FILTER (WHERE publisher IS NOT NULL) AS publisher"
            ),
            F.expr("sum(articles) AS articles"),
            F.expr("sum(classified) AS classified"),
            F.expr("sum(research) AS research_articles"),
            F.expr("try_divide(sum(research), sum(classified)) AS research_share"),
        )
    )
    # With n articles there are at most sqrt(2n) + 1 distinct counts (a few megabytes for 10^10
    # articles), so the histogram is small enough to rank in a single partition and broadcast.
    histogram = member_stats.groupBy("research_articles").count()
    higher_ranked_count = F.sum("count").over(
        Window.orderBy(F.desc("research_articles"))
    ) - F.col("count")
    ranks = histogram.select(
        "research_articles", (higher_ranked_count + 1).alias("research_rank")
    )
    return member_stats.join(F.broadcast(ranks), "research_articles").select(
        *member_stats.columns, "research_rank"
    )


FUNDER_FIELDS = ("funder.doi", "funder.award", "is_referenced_by_count")


def aggregate_funder_metrics(labelled_works: DataFrame) -> DataFrame:
    """Count works, research works, citations and distinct awards per funder DOI."""
    funder_entries = labelled_works.withColumn(
        "funder_dois", F.transform("funder.doi", doi_key)
    ).selectExpr("*", "posexplode(funder.award) AS (entry_at, entry_awards)")
    awards = funder_entries.selectExpr(
        "funder_dois[entry_at] AS funder_doi",
        "array_position(funder_dois, funder_dois[entry_at]) = entry_at + 1 AS is_first_entry",
        "is_research",
        "is_referenced_by_count",
        "posexplode_outer(entry_awards) AS (award_at, award)",
    )
    # To avoid double counting, flag one row per work and funder: the first award of the funder's first entry.
    flagged_awards = awards.filter("funder_doi IS NOT NULL").withColumn(
        "credited", F.expr("is_first_entry AND coalesce(award_at, 0) = 0")
    )
    return flagged_awards.groupBy("funder_doi").agg(
        F.expr("count_if(credited) AS works"),
        F.expr("count_if(credited AND is_research) AS research_works"),
        F.expr(
            "coalesce(sum(IF(credited, is_referenced_by_count, 0)), 0) AS citations"
        ),
        F.expr("count(DISTINCT nullif(upper(trim(award)), '')) AS awards"),
    )
