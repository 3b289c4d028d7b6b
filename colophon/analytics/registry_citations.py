"""Citations between DOIs, from the reference lists that publishers deposit."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.analytics.index_citations import get_doi_citations
from colophon.functions.expressions import sketch_merge_key, value_counts
from colophon.functions.text import doi_key
from colophon.operators.joins import lookup
from colophon.sources.workspace import materialize

CITATION_FIELDS = ("issued", "member", "reference.doi")


def resolve_citations(works: DataFrame) -> DataFrame:
    """Return one row per citing and cited DOI, with citation lag and a same-member flag if the cited work is known."""
    works = materialize(
        works.select(
            "doi", "issued", "member", value_counts(_cited_dois()).alias("cited")
        )
    )
    citations = works.selectExpr(
        "doi AS citing_doi",
        "issued",
        "member",
        "inline(cited) AS (cited_doi, mentions)",
    )
    targets = works.selectExpr(
        "doi AS cited_doi",
        "issued AS cited_issued",
        "member AS cited_member",
        "true AS known",
    )
    return lookup(
        citations.filter("cited_doi != citing_doi"), targets, ["cited_doi"], "left"
    ).selectExpr(
        "citing_doi",
        "cited_doi",
        "mentions",
        "known IS NOT NULL AS resolved",
        "datediff(issued, cited_issued) AS lag_days",
        "member = cited_member AS same_member",
    )


def merge_citations(works: DataFrame, index_works: DataFrame) -> DataFrame:
    """Merge DOI citations from both sources, flagging each as ``in_registry``, ``in_index`` or both.

    A citation is ``comparable`` if both DOIs exist in both sources, so its absence from one is a real coverage gap.
    """
    works = materialize(works.select("doi", _cited_dois().alias("cited")))
    index_works = materialize(index_works.select("work_id", "doi", "referenced_works"))
    registry_citations = works.selectExpr(
        "doi AS citing_doi", "explode(cited) AS cited_doi"
    ).filter("cited_doi != citing_doi")
    citations = registry_citations.withColumn("deposited", F.lit(True)).union(
        get_doi_citations(index_works).select("*", F.lit(False))
    )
    source_flags = F.expr("bool_or(deposited) AS in_registry"), F.expr(
        "bool_or(NOT deposited) AS in_index"
    )
    citations = materialize(
        citations.groupBy("citing_doi", "cited_doi").agg(*source_flags)
    )

    shared_dois = materialize(
        works.select("doi").intersect(index_works.select(doi_key(F.col("doi"))))
    )
    flagged_citations = lookup(
        citations,
        shared_dois.selectExpr("doi AS cited_doi", "true AS cited_shared"),
        ["cited_doi"],
        "left",
    )
    flagged_citations = flagged_citations.join(
        shared_dois.selectExpr("doi AS citing_doi", "true AS citing_shared"),
        "citing_doi",
        "left",
    )
    return flagged_citations.selectExpr(
        *citations.columns,
        "coalesce(citing_shared AND cited_shared, false) AS comparable",
    )


RETRACTION_FIELDS = (
    "issued",
    "reference.doi",
    "update_to.doi",
    "update_to.type",
    "update_to.updated",
)


def count_retracted_work_citations(works: DataFrame) -> DataFrame:
    """Count the works citing each retracted DOI, in total and after its retraction.

    Also returns the notice count and retraction date. Citations from the work itself or its notices are excluded.
    """
    retractions_sql = """transform(
        filter(update_to, u -> lower(u.type) = 'retraction' AND u.doi != ''),
        u -> named_struct('retracted_doi', lower(u.doi), 'updated', u.updated))"""
    works = materialize(
        works.select(
            "doi",
            "issued",
            _cited_dois().alias("cited"),
            F.expr(retractions_sql).alias("retractions"),
        )
    )
    retracted_works = materialize(
        works.selectExpr("doi", "inline(retractions)")
        .groupBy("retracted_doi")
        .agg(
            F.expr("count(DISTINCT doi) AS notices"),
            F.expr("min(updated) AS retracted_on"),
        )
    )
    excluded_dois_sql = (
        "concat(array(doi), coalesce(retractions.retracted_doi, array()))"
    )
    citations = works.selectExpr(
        "issued", f"explode(array_except(cited, {excluded_dois_sql})) AS retracted_doi"
    )
    counts = (
        lookup(citations, retracted_works, ["retracted_doi"])
        .groupBy("retracted_doi")
        .agg(
            F.expr("count(*) AS citing_works"),
            F.expr("count_if(issued > retracted_on) AS citing_after"),
        )
    )
    return retracted_works.join(counts, "retracted_doi", "left").fillna(
        0, ["citing_works", "citing_after"]
    )


def find_most_cited_dois(works: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the DOIs that account for at least ``min_share`` of all ``reference.doi`` entries, in a single pass.

    Uses a fixed-size frequent-items sketch instead of exact counts per DOI. The error is below an
    eighth of ``min_share``, so DOIs with less than half that share are never reported.
    """
    max_items_tracked = math.ceil(24 / min_share)
    top_k = math.ceil(2 / min_share)
    references = works.select(
        F.explode(_cited_dois()).alias("cited_doi"), sketch_merge_key()
    )
    partial_sketches = references.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(cited_doi, {max_items_tracked}) AS sketch"),
        F.expr("count(*) AS entries"),
    )
    # Group by a constant so that empty input produces no rows; Spark cannot combine zero sketches.
    summary = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS frequent"
        ),
        F.expr("sum(entries) AS total_mentions"),
    )
    frequent_dois = summary.selectExpr(
        "inline(frequent) AS (cited_doi, mentions)", "total_mentions"
    )
    return frequent_dois.filter(
        F.col("mentions") >= F.col("total_mentions") * (0.75 * min_share)
    )


def _cited_dois() -> Column:
    return F.array_compact(F.transform("reference.doi", doi_key))
