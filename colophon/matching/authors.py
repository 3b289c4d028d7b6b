"""Author name disambiguation: cluster the author mentions in registry works by person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.functions.expressions import let_sql, quote_literal
from colophon.functions.text import normalize_text_sql
from colophon.operators.components import connected_components
from colophon.operators.joins import join_many, lookup
from colophon.sources.workspace import materialize

AUTHOR_FIELDS = (
    "author.family",
    "author.given",
    "author.name",
    "author.orcid",
    "author.affiliation",
)
# A byline's signature is its bottom-k names by hash, regardless of author order. Only large teams are truncated.
SIGNATURE_NAMES = 64
_TRACED = ("mention", "orcid_key", "first_name")
_ORCID = "(?:[0-9]{4}-){3}[0-9]{3}[0-9X]"
# Keywords that identify the organisation in an address such as "School of Moss, North University, Tarn".
_ORGANISATION = "univers|institu|college|hospital|clinic|centre|center|academ|laborator"


def author_persons(works: DataFrame) -> DataFrame:
    """Assign a ``person_id`` to each mention (``doi``, ``author_no``) and count that person's ``mentions``.

    Mentions with the same ORCID are the same person. Mentions are also linked if they share a family name
    and first initial, plus either an organisation or a co-author at any position in both bylines.
    Groups with the same evidence but conflicting first names or ORCIDs are split on those fields.
    Links are transitive, but different ORCIDs are never merged. Mentions are linked through evidence
    keys, with no pairwise comparison. Large teams are first linked by byline signature; the rest of
    the byline is used only for names that are still split across several persons.

    A name match alone never merges two affiliated persons. An unaffiliated person is merged with someone of
    the same full name only if all affiliated mentions of that name resolved to one person or, when there
    are none, if the family name is so rare that it occurs with no other first name.

    ``person_id`` is the ORCID if known, otherwise the person's minimum ``doi#author_no``.
    """
    mentions = materialize(_extract_mentions(works))
    orcid_edges = mentions.filter("orcid_key IS NOT NULL").select(
        "mention", "orcid_key"
    )
    evidence = mentions.selectExpr(*_TRACED, "explode(evidence) AS evidence")
    edges = (
        _link_by_evidence(evidence.union(_canonical_organisation_names(mentions)))
        .union(orcid_edges)
        .distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", "mention")

    clustered = mentions.drop("evidence", "organisations").join(
        components, "mention", "left"
    )
    clustered = materialize(
        clustered.withColumn("component", F.coalesce("component", "mention"))
    )
    clustered = _assign_unaffiliated_mentions(_merge_by_co_author(clustered))
    person_ids = clustered.groupBy("component").agg(
        F.expr(
            "IF(min(orcid_key) = max(orcid_key), min(orcid_key), min(mention)) AS chain_id"
        )
    )
    persons = lookup(clustered, person_ids, ["component"]).withColumn(
        "person_id", F.coalesce("orcid_key", "chain_id")
    )
    persons = materialize(
        persons.select("doi", "author_no", "given", "family", "orcid", "person_id")
    )
    mention_counts = persons.groupBy("person_id").agg(F.count("*").alias("mentions"))
    return lookup(persons, mention_counts, ["person_id"]).select(
        *persons.columns, "mentions"
    )


def _link_by_evidence(evidence: DataFrame) -> DataFrame:
    """Build edges between mentions that share an evidence key, splitting conflicting groups into consistent ones."""
    group_keys = "array(array(evidence), array(evidence, first_name), array(evidence, first_name, orcid_key))"
    evidence = evidence.withColumn("part", F.explode(F.expr(group_keys))).drop(
        "evidence"
    )
    is_consistent = " AND ".join(
        f"min({column}) <=> max({column})" for column in ("orcid_key", "first_name")
    )
    groups = evidence.groupBy("part").agg(
        F.min("mention").alias("target"),
        F.expr(f"count(*) > 1 AND {is_consistent} AS links"),
    )
    return lookup(evidence, groups.filter("links"), ["part"]).selectExpr(
        "mention AS source", "target"
    )


def _merge_by_co_author(clustered: DataFrame) -> DataFrame:
    """Merge components that share a name and a co-author who was omitted from a byline signature."""
    named_mentions = clustered.filter("short_name IS NOT NULL")
    name_flags = named_mentions.groupBy("short_name").agg(
        F.expr(
            "bool_or(in_large_team) AND min(component) != max(component) AS unsettled"
        ),
        F.expr("NOT bool_and(in_signature) AND min(doi) != max(doi) AS left_out"),
    )
    candidates = materialize(
        lookup(
            named_mentions, name_flags.filter("unsettled OR left_out"), ["short_name"]
        )
    )
    co_authors = candidates.filter("left_out").selectExpr(
        "doi", "short_name AS co_author"
    )
    if co_authors.isEmpty():
        return clustered
    # Key by component instead of mention, so evidence repeated across a team's bylines is deduplicated.
    evidence = (
        _with_co_authors(candidates.filter("unsettled"), co_authors)
        .filter("short_name != co_author")
        .selectExpr(
            "component AS mention",
            "orcid_key",
            "first_name",
            "short_name || '|with ' || co_author AS evidence",
        )
    )
    merges = connected_components(
        _link_by_evidence(materialize(evidence.distinct()))
    ).toDF("component", "merged")
    merged = lookup(clustered, merges, ["component"], "left")
    return materialize(
        merged.withColumn("component", F.coalesce("merged", "component")).drop("merged")
    )


def _with_co_authors(mentions: DataFrame, co_authors: DataFrame) -> DataFrame:
    """Join each mention to at least the ``co_authors`` it shares with a same-name mention in another component.

    A byline longer than those of all such mentions combined is not expanded. Instead, it is probed for their
    co-authors with a semi join.
    """
    with_sizes = lookup(
        mentions, co_authors.groupBy("doi").agg(F.count("*").alias("byline")), ["doi"]
    )
    totals = (
        with_sizes.groupBy("short_name", "component")
        .agg(F.sum("byline").alias("load"))
        .groupBy("short_name")
    )
    stats = totals.agg(
        F.expr("max_by(component, (load, component)) AS main"),
        F.expr("sum(load) - max(load) AS others"),
    )
    with_sizes = materialize(lookup(with_sizes, stats, ["short_name"]))
    should_probe = F.expr("component = main AND byline > others")
    expanded = materialize(
        join_many(with_sizes.filter(~should_probe), co_authors, ["doi"])
    )
    probe_keys = (
        expanded.filter("component != main")
        .select("short_name", "co_author")
        .distinct()
    )
    probed = join_many(
        with_sizes.filter(should_probe), probe_keys, ["short_name"]
    ).join(co_authors, co_authors.columns, "semi")
    return expanded.unionByName(probed)


def _canonical_organisation_names(mentions: DataFrame) -> DataFrame:
    """Build extra evidence for mentions with an organisation id, using that id's most frequently deposited name."""
    orgs = mentions.selectExpr(*_TRACED, "short_name", "inline(organisations)")
    orgs = orgs.withColumn("id", F.explode("ids")).filter("id != ''")
    name_variants = (
        orgs.select("id", F.explode("names").alias("name"))
        .filter("name IS NOT NULL")
        .groupBy("id", "name")
    )
    canonical_names = (
        name_variants.count()
        .groupBy("id")
        .agg(F.expr("max_by(name, (count, name)) AS name"))
    )
    enriched = lookup(
        orgs.drop("names", "ids").filter("short_name IS NOT NULL"),
        canonical_names,
        ["id"],
    )
    return enriched.selectExpr(*_TRACED, "short_name || '|at ' || name AS evidence")


def _assign_unaffiliated_mentions(clustered: DataFrame) -> DataFrame:
    components_by_name = (
        clustered.filter("full_name IS NOT NULL")
        .groupBy("full_name", "family_name")
        .agg(
            F.expr("min(component) FILTER (WHERE affiliated) AS least"),
            F.expr("max(component) FILTER (WHERE affiliated) AS greatest"),
            F.expr("min(component) AS anyone"),
        )
    )
    is_rare = "count(*) OVER (PARTITION BY family_name) = 1"
    target_sql = f"CASE WHEN least = greatest THEN least WHEN least IS NULL AND {is_rare} THEN anyone END"
    target_components = components_by_name.selectExpr(
        "full_name", f"{target_sql} AS home"
    )
    reassignments = (
        lookup(clustered, target_components, ["full_name"], "left")
        .groupBy("component")
        .agg(
            F.expr(
                "IF(NOT bool_or(affiliated) AND min(home) = max(home), min(home), NULL) AS home"
            )
        )
    )
    reassigned = lookup(
        clustered, reassignments.filter("home IS NOT NULL"), ["component"], "left"
    )
    return materialize(
        reassigned.withColumn("component", F.coalesce("home", "component")).drop("home")
    )


def _extract_mentions(works: DataFrame) -> DataFrame:
    """Return one row per author mention, with an array of ``evidence`` keys for linking it to other mentions."""
    org_struct_sql = f"named_struct('names', {_organisation_names_sql('a.name')}, 'ids', coalesce(a.id.id, array()))"
    organisations = F.expr(
        f"coalesce(transform(person.affiliation, a -> {org_struct_sql}), array())"
    )
    context_sql = """concat(
        transform(array_except(signature, array(short_name)), name -> 'with ' || name),
        transform(flatten(organisations.names), name -> 'at ' || name),
        transform(flatten(organisations.ids), id -> 'in ' || nullif(id, '')),
        array(IF(person.family IS NULL, 'as a group', NULL)))"""
    return (
        _explode_bylines(works)
        .withColumn("organisations", organisations)
        .selectExpr(
            "doi",
            "author_no",
            "short_name",
            "in_large_team",
            "array_contains(signature, short_name) AS in_signature",
            "organisations",
            "person.given",
            "person.family",
            "person.orcid",
            "concat(doi, '#', author_no) AS mention",
            f"regexp_substr({normalize_text_sql('person.given')}, '^[^ ]{{2,}}') AS first_name",
            f"{normalize_text_sql('person.family')} AS family_name",
            "family_name || '|' || first_name AS full_name",
            "coalesce(exists(person.affiliation, a -> a.name != '' OR array_size(a.id) > 0), false) AS affiliated",
            f"coalesce(regexp_substr(upper(person.orcid), '{_ORCID}'), nullif(trim(person.orcid), '')) AS orcid_key",
            f"array_distinct(array_compact(transform({context_sql}, item -> short_name || '|' || item))) AS evidence",
        )
    )


def _explode_bylines(works: DataFrame) -> DataFrame:
    """Explode each byline into one row per ``person``, with their ``short_name`` and the byline's ``signature``."""
    short_name = f"{normalize_text_sql('coalesce(a.family, a.name)')} || coalesce(' ' || left({normalize_text_sql('a.given')}, 1), '')"
    sorted_by_hash = "sort_array(transform(array_distinct(array_compact(names)), n -> struct(xxhash64(n), n AS name)))"
    bylines = works.selectExpr(
        "doi", "author", f"transform(author, a -> {short_name}) AS names"
    )
    entries = "transform(author, (a, i) -> named_struct('author_no', i + 1, 'person', a, 'short_name', names[i]))"
    with_signature = bylines.selectExpr(
        "*", f"slice({sorted_by_hash}.name, 1, {SIGNATURE_NAMES}) AS signature"
    )
    in_large_team = f"size(names) > {SIGNATURE_NAMES} AS in_large_team"
    return with_signature.selectExpr(
        "doi", "signature", in_large_team, f"inline({entries})"
    )


def _organisation_names_sql(address: str) -> str:
    """Build SQL that extracts organisation names from a comma-separated address, falling back to the full address."""
    parts = f"transform(split({address}, ','), part -> {normalize_text_sql('part')})"
    org_parts = f"filter({parts}, part -> part RLIKE {quote_literal(_ORGANISATION)})"
    return let_sql(
        "named",
        org_parts,
        f"IF(size(named) > 0, named, array({normalize_text_sql(address)}))",
    )
