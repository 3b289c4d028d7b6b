"""Reports on the content and completeness of the metadata that publishers deposit in the registry.

Each function takes typed works; the constant above it lists the fields that it reads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from colophon.functions.expressions import (
    quote_identifier,
    quote_literal,
    quote_literals,
)
from colophon.operators.components import connected_components
from colophon.operators.joins import lookup
from colophon.schemas import field_paths
from colophon.sources.workspace import materialize

JOURNAL_ARTICLE = "journal-article"
# Content versions for which an open license applies to the published article itself.
OPEN_CONTENT_VERSIONS = ("vor", "unspecified")


def compute_fill_rates(works: DataFrame, schema: StructType) -> DataFrame:
    """Compute the fill rate of every schema field, including nested fields. Null, '' and [] count as missing."""
    count_exprs = (
        f"{quote_literal('.'.join(field.name for field in path))}, count_if({_is_filled_sql('', path)})"
        for path in field_paths(schema)
    )
    totals = works.selectExpr(
        "count(*) AS works", f"map({', '.join(count_exprs)}) AS filled"
    )
    return totals.selectExpr(
        "works", "explode(filled) AS (field_path, filled_works)"
    ).selectExpr(
        "field_path", "filled_works", "try_divide(filled_works, works) AS fill_rate"
    )


def _is_filled_sql(prefix: str, path: tuple[StructField, ...]) -> str:
    field, subpath = path[0], path[1:]
    field_sql = prefix + quote_identifier(field.name)
    if isinstance(field.dataType, ArrayType):
        return (
            f"exists({field_sql}, x -> {_is_filled_sql('x.', subpath)})"
            if subpath
            else f"array_size({field_sql}) > 0"
        )
    if subpath:
        return _is_filled_sql(f"{field_sql}.", subpath)
    return (
        f"{field_sql} != ''"
        if isinstance(field.dataType, StringType)
        else f"{field_sql} IS NOT NULL"
    )


COMPLETENESS_FIELDS = (
    "member",
    "type",
    "abstract",
    "reference.#",
    "license.#",
    "funder.#",
    "author.orcid",
    "author.affiliation.#",
)


def compute_metadata_completeness(works: DataFrame) -> DataFrame:
    """Compute the share of works with each kind of optional metadata, per publisher and work type."""
    presence_conditions = {
        "abstract": "abstract",
        "reference": "array_size(reference) > 0",
        "license": "array_size(license) > 0",
        "funder": "array_size(funder) > 0",
        "orcid": "exists(author, a -> a.orcid != '')",
        "affiliation": "exists(author, a -> array_size(a.affiliation) > 0)",
    }
    share_exprs = (
        F.expr(f"count_if({condition}) / count(*) AS {name}_share")
        for name, condition in presence_conditions.items()
    )
    return works.groupBy("member", F.col("type").alias("work_type")).agg(
        F.count("*").alias("works"), *share_exprs
    )


LICENSE_FIELDS = (
    "member",
    "type",
    "issued",
    "license.url",
    "license.content_version",
    "license.delay_in_days",
)


def compute_license_uptake(works: DataFrame, open_url_substring: str) -> DataFrame:
    """Count articles per publisher and year that are open access immediately, after a delay, or with an unknown delay.

    A license is open if its lower-cased URL contains ``open_url_substring``.
    """
    is_open = f"contains(lower(l.url), {quote_literal(open_url_substring)}) AND l.content_version IN ({quote_literals(OPEN_CONTENT_VERSIONS)})"
    articles = works.filter(
        (F.col("type") == JOURNAL_ARTICLE) & F.isnotnull("issued")
    ).selectExpr(
        "member",
        "year(issued) AS issued_year",
        f"filter(license, l -> {is_open}).delay_in_days AS delays",
    )
    counts = articles.groupBy("member", "issued_year").agg(
        F.expr("count(*) AS articles"),
        F.expr("count_if(array_min(delays) <= 0) AS immediate_open"),
        F.expr("count_if(array_min(delays) > 0) AS delayed_open"),
        F.expr(
            "count_if(array_size(delays) > 0 AND array_min(delays) IS NULL) AS unknown_delay"
        ),
    )
    return counts.withColumn("immediate_share", F.expr("immediate_open / articles"))


DELAY_FIELDS = ("member", "accepted", "published_online", "published_print")


def compute_acceptance_delays(works: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of days from acceptance to publication, per publisher.

    ``percentile`` stores one count per distinct delay, so memory use does not scale with a publisher's
    number of works. Negative delays are data errors: they are counted but excluded from the percentiles.
    """
    delays = works.selectExpr(
        "member",
        "datediff(least(published_online, published_print), accepted) AS delay",
    )
    by_member = delays.filter("member IS NOT NULL AND delay IS NOT NULL").groupBy(
        "member"
    )
    return by_member.agg(
        F.expr("count_if(delay >= 0) AS works"),
        F.expr("count_if(delay < 0) AS negative_delays"),
        F.expr("percentile(IF(delay >= 0, delay, NULL), array(0.5, 0.9)) AS days"),
    ).selectExpr(
        "member",
        "works",
        "negative_delays",
        "days[0] AS median_days",
        "days[1] AS p90_days",
    )


AFFILIATION_FIELDS = (
    "author.family",
    "author.given",
    "author.orcid",
    "author.affiliation.name",
    "author.affiliation.id.id",
    "author.affiliation.id.id_type",
)


def flatten_affiliations(works: DataFrame) -> DataFrame:
    """Explode works into one row per author, affiliation and organisation identifier.

    Missing affiliations or identifiers produce nulls.
    """
    return (
        works.selectExpr("doi", "posexplode(author) AS (author_at, person)")
        .selectExpr(
            "*", "posexplode_outer(person.affiliation) AS (affiliation_at, place)"
        )
        .selectExpr("*", "posexplode_outer(place.id) AS (id_at, org)")
        .selectExpr(
            "doi",
            "author_at + 1 AS author_no",
            "affiliation_at + 1 AS affiliation_no",
            "id_at + 1 AS id_no",
            "person.family",
            "person.given",
            "person.orcid",
            "place.name AS affiliation_name",
            "org.id AS org_id",
            "org.id_type AS org_id_type",
        )
    )


ISSN_FIELDS = ("issn",)


def group_issns(works: DataFrame) -> DataFrame:
    """Group ISSNs into journals using connected components, linking ISSNs that appear on the same work."""
    issns_sql = "sort_array(array_distinct(array_remove(transform(split(upper(issn), ','), x -> trim(x)), '')))"
    # A journal's works repeat the same few ISSN sets, so deduplicate them before building the graph.
    issn_sets = works.selectExpr(f"{issns_sql} AS issns").groupBy("issns").count()
    edges = materialize(
        issn_sets.selectExpr(
            "get(issns, 0) AS first_issn", "explode(issns) AS issn", "count"
        )
    )
    components = connected_components(
        edges.selectExpr("first_issn AS source", "issn AS target")
    )
    issn_counts = edges.groupBy("issn").agg(
        F.expr("sum(count) AS issn_works"),
        F.expr("sum(IF(issn = first_issn, count, 0)) AS works_led"),
    )
    issn_components = issn_counts.join(
        components.withColumnRenamed("node", "issn"), "issn", "left"
    )
    issn_components = materialize(
        issn_components.withColumn("component", F.coalesce("component", "issn"))
    )
    journals = issn_components.groupBy("component").agg(
        F.expr("min(issn) AS journal_issn"),
        F.expr("count(*) AS issn_count"),
        F.expr("sum(works_led) AS journal_works"),
    )
    return lookup(issn_components, journals, ["component"]).select(
        "issn", "journal_issn", "issn_count", "issn_works", "journal_works"
    )
