"""Matching index works without a DOI to registry works, by title and year."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.text import words
from colophon.operators.joins import find_hot_keys, join_many, lookup
from colophon.sources.workspace import materialize

MIN_TITLE_WORDS = 4
MIN_SIMILARITY = Fraction(4, 5)
# At this title length, single tokens become selective enough as signatures and token pairs too numerous.
_LONG_TITLE_WORDS = 40


def match_by_title(index_works: DataFrame, registry_works: DataFrame) -> DataFrame:
    """Return all ``work_id`` and ``doi`` pairs at most a year apart with a title similarity of at least 0.8.

    ``index_works`` has ``doi``, ``title`` and ``publication_year``; ``registry_works`` has ``title`` and
    ``issued``. ``similarity`` is the Jaccard index of the two token sets. The join is exact: no pair is missed.
    Titles are deduplicated by token set and year before comparison.
    """
    index_titles = index_works.filter("coalesce(doi, '') = ''").selectExpr(
        "true AS wanted", "work_id AS id", "publication_year AS year", "title"
    )
    registry_titles = registry_works.selectExpr("false", "doi", "year(issued)", "title")
    works = index_titles.union(registry_titles).withColumn(
        "title", F.sort_array(F.array_distinct(words(F.col("title"))))
    )
    works = works.filter(
        F.isnotnull("year") & (F.array_size("title") >= MIN_TITLE_WORDS)
    )
    works = materialize(
        works.withColumn(
            "title_id", F.expr("unhex(sha2(to_json(struct(wanted, year, title)), 256))")
        )
    )

    titles = materialize(works.select("title_id", "wanted", "year", "title").distinct())
    pairs = materialize(_find_similar_titles(titles))
    left = join_many(
        works.filter("wanted").selectExpr("id AS work_id", "title_id AS wanted_id"),
        pairs,
        ["wanted_id"],
    )
    right = works.filter("NOT wanted").selectExpr("id AS doi", "title_id AS offered_id")
    return join_many(left, right, ["offered_id"]).select("work_id", "doi", "similarity")


def _find_similar_titles(titles: DataFrame) -> DataFrame:
    """Find title pairs that share a signature and reach ``MIN_SIMILARITY``.

    Returns ``wanted_id`` (the index title), ``offered_id`` (the registry title) and ``similarity``.
    """
    signatures = _build_prefix_signatures(titles)
    probes = signatures.filter("wanted").selectExpr(
        "title_id AS wanted_id",
        "size AS wanted_size",
        "signature",
        "explode(sequence(year - 1, year + 1)) AS year",
    )
    postings = signatures.filter("NOT wanted").selectExpr(
        "title_id AS offered_id", "size", "signature", "year"
    )
    length_filter = _is_similar(
        F.least("size", "wanted_size"), F.greatest("size", "wanted_size")
    )
    hits = join_many(postings, probes, ["signature", "year"]).filter(length_filter)
    candidates = materialize(hits.select("wanted_id", "offered_id").distinct())

    pairs = candidates
    for side in ("wanted", "offered"):
        side_titles = titles.filter(F.col("wanted") == (side == "wanted")).select(
            "title_id", "title"
        )
        hot_keys = find_hot_keys(candidates, [f"{side}_id"])
        pairs = lookup(
            pairs, side_titles.toDF(f"{side}_id", side), hot_keys.keys, hot=hot_keys
        )
    overlap = F.size(F.array_intersect("wanted", "offered"))
    union_size = F.size("wanted") + F.size("offered") - overlap
    matches = pairs.filter(_is_similar(overlap, union_size))
    return matches.select(
        "wanted_id", "offered_id", (overlap / union_size).alias("similarity")
    )


def _build_prefix_signatures(titles: DataFrame) -> DataFrame:
    """Emit a signature per pair of a title's rarest tokens: the 2-prefix filter of Wang, Li and Feng, 2012.

    A title of n tokens has at most n / 5 that a similar title lacks, so their two rarest shared tokens
    are among its n / 5 + 2 rarest. Frequent tokens therefore seldom appear in a signature.
    Pairs of long titles are joined on single-token signatures instead.
    """
    tokens = titles.selectExpr("title_id", "wanted", "year", "explode(title) AS word")
    with_frequency = lookup(tokens, tokens.groupBy("word").count(), ["word"])
    by_rarity = with_frequency.groupBy("title_id", "wanted", "year").agg(
        F.expr("count(*) AS size"),
        F.expr("sort_array(collect_list((count, word))).word AS rarest"),
    )
    max_distance = 1 - MIN_SIMILARITY
    prefix = F.expr(
        f"slice(rarest, 1, int(size * {max_distance.numerator} div {max_distance.denominator}) + 2)"
    )
    pairs = "flatten(transform(rarest, (a, i) -> transform(slice(rarest, i + 2, size(rarest)), b -> xxhash64(a, b))))"
    signatures = f"""concat(
        IF(size < {math.ceil(_LONG_TITLE_WORDS / MIN_SIMILARITY)}, {pairs}, array()),
        IF(size >= {_LONG_TITLE_WORDS}, transform(rarest, a -> xxhash64(a)), array()))"""
    return materialize(by_rarity.withColumn("rarest", prefix)).selectExpr(
        "*", f"explode({signatures}) AS signature"
    )


def _is_similar(numerator: Column, denominator: Column) -> Column:
    return (
        numerator * MIN_SIMILARITY.denominator >= denominator * MIN_SIMILARITY.numerator
    )
