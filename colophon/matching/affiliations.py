"""Match free-text affiliations to organisation ids that other works deposited under the same name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.functions.text import words
from colophon.operators.joins import lookup
from colophon.sources.workspace import materialize

AFFILIATION_FIELDS = ("author.affiliation.name", "author.affiliation.id")


def match_organisations(works: DataFrame) -> DataFrame:
    """Resolve each author affiliation to an ``org_id`` and report the id's ``origin``.

    The origin is 'deposited' if the affiliation already has an id; its name then becomes a known name for that id.
    Other affiliations are resolved by the longest known names they contain as consecutive words. The origin is
    'matched' if those names map to one id, 'ambiguous' if they map to several, and 'unmatched' otherwise.
    """
    affiliations = materialize(_explode_affiliations(works))
    known_names = affiliations.filter(
        "deposited IS NOT NULL AND size(name) > 0"
    ).groupBy("name")
    known_names = materialize(
        known_names.agg(
            F.min("deposited").alias("least"), F.max("deposited").alias("greatest")
        )
    )
    unresolved = (
        affiliations.filter("deposited IS NULL AND size(name) > 0")
        .select("name")
        .distinct()
    )

    # Only look up n-grams whose first word and length match those of a known name.
    lengths = known_names.groupBy(F.col("name")[0].alias("word")).agg(
        F.collect_set(F.size("name")).alias("lengths")
    )
    starts = lookup(
        materialize(unresolved).selectExpr("name", "posexplode(name) AS (at, word)"),
        lengths,
        ["word"],
    )
    ngrams = starts.withColumn("length", F.explode("lengths")).filter(
        "at + length <= size(name)"
    )
    ngrams = materialize(
        ngrams.selectExpr("name", "length", "slice(name, at + 1, length) AS run")
    )
    longest_matches = (
        lookup(ngrams, known_names.withColumnRenamed("name", "run"), ["run"])
        .groupBy("name")
        .agg(
            F.expr("min(struct(-length, least)).least AS least"),
            F.expr("max(struct(length, greatest)).greatest AS greatest"),
        )
    )
    origin = """CASE WHEN deposited IS NOT NULL THEN 'deposited' WHEN least = greatest THEN 'matched'
        WHEN least < greatest THEN 'ambiguous' ELSE 'unmatched' END"""
    org_id = "coalesce(deposited, IF(least = greatest, least, NULL))"
    matched = lookup(affiliations, longest_matches, ["name"], "left")
    return matched.selectExpr(
        "doi",
        "author_no",
        "affiliation_no",
        f"{org_id} AS org_id",
        f"{origin} AS origin",
    )


def _explode_affiliations(works: DataFrame) -> DataFrame:
    authors = works.selectExpr(
        "doi", "posexplode(author.affiliation) AS (author_at, affiliations)"
    )
    return authors.selectExpr(
        "doi", "author_at", "posexplode(affiliations) AS (at, affiliation)"
    ).select(
        "doi",
        F.expr("author_at + 1 AS author_no"),
        F.expr("at + 1 AS affiliation_no"),
        words(F.col("affiliation.name")).alias("name"),
        F.expr(
            "get(filter(affiliation.id, entry -> entry.id != '' AND entry.id_type = 'ORG'), 0).id AS deposited"
        ),
    )
