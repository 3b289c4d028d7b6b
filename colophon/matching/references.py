"""Record linkage of references without a DOI to the works they cite."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colophon.functions.expressions import quote_literals
from colophon.functions.text import normalize_text_sql
from colophon.operators.joins import join_many, lookup, hint_shuffle_join
from colophon.sources.workspace import materialize, materialize_with

# Field weights. Each field scores its weight times the fraction of its tokens found in the reference.
EVIDENCE = {
    "title": 5.0,
    "author": 2.0,
    "journal": 1.5,
    "volume": 1.0,
    "first_page": 1.5,
    "year": 1.0,
}
MIN_POINTS = 5
# Stop words, exempt from the one-point penalty for each reference token that the work does not match.
_FILLER_WORDS = ("and", "et", "al", "in", "vol", "no", "pp")
# Tokens that distinguish a notice or sequel from the original work, and the penalty for a mismatch on them.
_MARKER_WORDS = (
    "comment",
    "reply",
    "correction",
    "corrigendum",
    "erratum",
    "retraction",
    "ii",
    "iii",
)
_MARKER_PENALTY = 6
# The first pass uses a reference's rarest blocking keys of each kind, skipping any with more than _FEW_WORKS works.
# If its other keys exceed _CROWD hits, it may use a prefix filter instead. These affect performance, never results.
_CLUES_PER_KIND = 3
_FEW_WORKS = 32
_CROWD = 256
# Prefix length used to compare a word with its abbreviations when computing the score upper bound.
_STEM_LETTERS = 3

_REFERENCE_KEY = ["citing_doi", "reference_no"]

STRUCTURED_FIELDS = (
    "container_title",
    "volume",
    "page",
    "issued",
    "reference.doi",
    "reference.journal_title",
    "reference.volume",
    "reference.first_page",
    "reference.year",
)


def match_by_location(works: DataFrame) -> DataFrame:
    """Match structured references to works on journal, volume, first page and year.

    ``candidates`` counts the works at that location; ``matched_doi`` is set if there is exactly one.
    Works are aggregated by location before the join, so duplicate locations cause no fan-out.
    """
    works = materialize(works)
    locations = works.selectExpr(
        "doi",
        _location_key_sql(
            "container_title",
            "volume",
            "substring_index(page, '-', 1)",
            "string(year(issued))",
        ),
    )
    candidates = (
        locations.filter(_is_complete_sql("location"))
        .groupBy("location")
        .agg(F.count("*").alias("candidates"), F.min("doi").alias("doi"))
    )
    references = _references_without_doi(works).selectExpr(
        "citing_doi",
        "reference_no",
        _location_key_sql(
            "entry.journal_title",
            "entry.volume",
            "entry.first_page",
            "left(entry.year, 4)",
        ),
    )
    return lookup(
        references.filter(_is_complete_sql("location")),
        candidates,
        ["location"],
        "left",
    ).selectExpr(
        "citing_doi",
        "reference_no",
        "coalesce(candidates, 0) AS candidates",
        "IF(candidates = 1, doi, NULL) AS matched_doi",
    )


UNSTRUCTURED_FIELDS = (
    "title",
    "container_title",
    "volume",
    "page",
    "issued",
    "author.family",
    "reference.doi",
    "reference.unstructured",
)


def match_by_text(works: DataFrame) -> DataFrame:
    """Match free-text references in any citation style, returning one row each with ``matched_doi`` and ``score``.

    A blocking key (``clue``) is a title n-gram, alone or with the year or volume; or the first author's surname
    with the volume and either the year or first page. Every work is indexed under all its keys, regardless of
    frequency. A reference's candidates are all works that share a key with it. The top candidate by ``EVIDENCE``
    is accepted if it reaches ``MIN_POINTS`` without a tie. ``score`` is its fraction of the maximum points.

    The first pass uses the rarest keys to set a score threshold (``bar``). The second pass uses the remaining
    keys and scores each candidate unless its upper bound is below that threshold. For frequent keys, a prefix
    filter on the reference's rarest tokens finds the same candidates without scanning the whole block.
    Both sides of every join grow with the input, so neither is broadcast.
    """
    works = materialize(works)
    targets = materialize(
        _tokenize_citable_fields(works).withColumn("work_bits", _work_bitmaps())
    )
    texts = _references_without_doi(works).filter("trim(entry.unstructured) != ''")
    texts = texts.select(*_REFERENCE_KEY, _tokenize("entry.unstructured").alias("text"))
    texts = materialize(texts.withColumn("text_no", F.monotonically_increasing_id()))

    phrases = materialize(_work_phrases(targets))
    index = _build_blocking_keys(phrases)
    text_keys = _build_blocking_keys(materialize(_text_phrases(texts, phrases)))
    matched_keys = lookup(
        text_keys, hint_shuffle_join(index.groupBy("clue").count()), ["clue"]
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy(*_REFERENCE_KEY, "kind").orderBy("count", "clue")
    )
    is_rarest = (rarity_rank <= _CLUES_PER_KIND) & (F.col("count") <= _FEW_WORKS)
    keys = materialize(
        matched_keys.select(
            *_REFERENCE_KEY, "clue", "count", is_rarest.alias("is_rarest")
        )
    )

    def score_candidates(hits: DataFrame) -> DataFrame:
        candidates = materialize(hits.select(*_REFERENCE_KEY, "doi").distinct())
        pairs = hint_shuffle_join(texts).join(
            lookup(candidates, hint_shuffle_join(targets), ["doi"]),
            _REFERENCE_KEY,
            "left",
        )
        return pairs.withColumn("points", _evidence_score())

    first_pass = score_candidates(
        join_many(
            keys.filter("is_rarest"),
            hint_shuffle_join(index.select("clue", "doi")),
            ["clue"],
        )
    )
    first_pass = materialize(
        first_pass.select(
            *_REFERENCE_KEY, "doi", "points", _text_bitmaps().alias("text_bits")
        )
    )
    thresholds = first_pass.groupBy(*_REFERENCE_KEY, "text_bits").agg(
        F.expr(f"greatest(max(points), {MIN_POINTS}) AS bar")
    )
    remaining_keys = materialize(
        keys.filter("NOT is_rarest").join(hint_shuffle_join(thresholds), _REFERENCE_KEY)
    )
    second_pass = score_candidates(
        _find_candidates(remaining_keys, texts, targets, index)
    )

    columns = [*_REFERENCE_KEY, "doi", "points"]
    scored_pairs = (
        first_pass.select(columns)
        .union(second_pass.select(columns))
        .filter("doi IS NOT NULL")
    )
    best_matches = scored_pairs.groupBy(*_REFERENCE_KEY).agg(
        F.expr("max(points) AS points"),
        F.expr("min_by(doi, (-points, doi)) AS doi"),
        F.expr("min_by(doi, (-points, doi)) != max_by(doi, (points, doi)) AS tied"),
    )
    is_accepted = f"points >= {MIN_POINTS} AND NOT tied"
    return texts.join(
        hint_shuffle_join(best_matches), _REFERENCE_KEY, "left"
    ).selectExpr(
        *_REFERENCE_KEY,
        f"IF({is_accepted}, doi, NULL) AS matched_doi",
        f"IF({is_accepted}, points / {sum(EVIDENCE.values())}D, NULL) AS score",
    )


def _find_candidates(
    keys: DataFrame, texts: DataFrame, targets: DataFrame, index: DataFrame
) -> DataFrame:
    """Pair each reference with the works that share a blocking key and could reach its score threshold (``bar``).

    Each reference is joined on either blocking keys or tokens, whichever is cheaper.
    """

    def join_and_prune(
        probes: DataFrame, postings: DataFrame, join_key: str
    ) -> DataFrame:
        hits = join_many(probes, hint_shuffle_join(postings), [join_key])
        return hits.filter(_evidence_score_upper_bound() >= F.col("bar")).select(
            *_REFERENCE_KEY, "doi"
        )

    fanouts = keys.groupBy(*_REFERENCE_KEY, "text_bits", "bar").agg(
        F.sum("count").alias("load")
    )
    high_fanout, count = materialize_with(
        fanouts.filter(F.col("load") > _CROWD), F.count("*")
    )
    if not count:
        return join_and_prune(keys, index, "clue")
    postings = _work_words(targets)
    variants = materialize(_word_variants(postings))
    words = materialize(
        _prefix_filter_words(
            high_fanout.join(hint_shuffle_join(texts), _REFERENCE_KEY), variants
        )
    )
    probes = materialize(
        join_many(words, hint_shuffle_join(variants.drop("count")), ["word"]).drop(
            "word"
        )
    )
    word_hits = materialize(
        join_and_prune(probes, postings, "full_word").distinct()
    ).join(hint_shuffle_join(keys), _REFERENCE_KEY)
    word_candidates = lookup(
        word_hits,
        hint_shuffle_join(index.select("clue", "doi")),
        ["clue", "doi"],
        "left_semi",
    )
    key_candidates = join_and_prune(
        materialize(keys.join(hint_shuffle_join(words), _REFERENCE_KEY, "left_anti")),
        index,
        "clue",
    )
    return key_candidates.union(word_candidates.select(key_candidates.columns))


def _work_words(targets: DataFrame) -> DataFrame:
    """Return one row per work and ``full_word``. ``may_be_cut`` flags title and journal words, which may be abbreviated."""
    words = (
        f"explode(array_distinct(concat({', '.join(EVIDENCE)}, details))) AS full_word"
    )
    can_abbreviate = "array_contains(title, full_word) OR array_contains(journal, full_word) AS may_be_cut"
    return targets.selectExpr("*", words).selectExpr(
        "doi", "work_bits", "full_word", can_abbreviate
    )


def _word_variants(postings: DataFrame) -> DataFrame:
    """Return each ``word`` that can match a ``full_word``, with the full word's document frequency as ``count``.

    Prefixes are generated once per distinct word rather than once per work that contains it.
    """
    vocabulary = postings.groupBy("full_word").agg(
        F.count("*").alias("count"), F.max("may_be_cut").alias("may_be_cut")
    )
    lengths = "explode(sequence(IF(may_be_cut, 1, length(full_word)), length(full_word))) AS letters"
    return vocabulary.selectExpr("*", lengths).selectExpr(
        "left(full_word, letters) AS word", "full_word", "count"
    )


def _prefix_filter_words(texts: DataFrame, variants: DataFrame) -> DataFrame:
    """Select enough of each reference's rarest tokens that a work missing all of them cannot reach ``bar``.

    References are omitted if they have too few tokens, or if the tokens' fan-out is no lower than that of
    their blocking keys (``load``).
    """
    penalty_tokens = f"filter(array_except(text, array({quote_literals(_FILLER_WORDS)})), t -> t RLIKE '^(?![0-9]{{4}}.)(..|[0-9])')"
    prefix_size = f"floor({sum(EVIDENCE.values())} - bar + 1e-5) + 1 AS needed"
    words = texts.selectExpr(
        *_REFERENCE_KEY,
        "text_bits",
        "bar",
        "load",
        prefix_size,
        f"explode({penalty_tokens}) AS word",
    )
    frequencies = variants.groupBy("word").agg(F.sum("count").alias("count"))
    with_frequency = lookup(
        materialize(words), hint_shuffle_join(frequencies), ["word"], "left"
    ).fillna(0, "count")
    window = Window.partitionBy(*_REFERENCE_KEY)
    rarest = with_frequency.withColumn(
        "rarity", F.row_number().over(window.orderBy("count", "word"))
    ).filter("rarity <= needed")
    is_cheaper = (F.count("*").over(window) == F.col("needed")) & (
        F.sum("count").over(window) < F.col("load")
    )
    return (
        rarest.withColumn("cheaper", is_cheaper)
        .filter("cheaper")
        .select(*_REFERENCE_KEY, "text_bits", "bar", "word")
    )


def _tokenize_citable_fields(works: DataFrame) -> DataFrame:
    """Tokenize each field of a work that may appear in a reference."""
    return works.select(
        "doi",
        _tokenize("string(year(issued))").alias("year"),
        _tokenize("title").alias("title"),
        _tokenize("container_title").alias("journal"),
        _tokenize("get(author.family, 0)").alias("author"),
        _tokenize("volume").alias("volume"),
        F.slice(_tokenize("page"), 1, 1).alias("first_page"),
        _tokenize("concat_ws(' ', page, author.family)").alias("details"),
    )


def _work_phrases(targets: DataFrame) -> DataFrame:
    """Return the blocking key components, hashed ``phrases`` and their ``qualifiers``, per work and ``kind``."""
    surname = "array_compact(array(try_element_at(author, -1)))"
    title_ngrams = f"IF(size(title) < 3, array(array_join(title, ' ')), array_distinct({_ngrams_sql('title', 3)}))"
    volume_page = "array(get(volume, 0) || ' ' || get(first_page, 0))"
    by_kind = targets.selectExpr(
        "*",
        _qualifiers_sql(
            "year", "slice(volume, 1, 1)", volume_page, stands_alone="size(title) >= 3"
        ),
    )
    phrases = f"transform(IF(kind = 'title', {title_ngrams}, {surname}), phrase -> xxhash64(phrase)) AS phrases"
    return by_kind.selectExpr("doi", "work_bits", "kind", phrases, "qualifiers")


def _text_phrases(texts: DataFrame, work_phrases: DataFrame) -> DataFrame:
    """Extract possible blocking key components from reference text, as ``_work_phrases`` does for works.

    Most n-grams match no work, so they are filtered out before the cross product with the text's numeric tokens.
    """
    ngrams = f"explode(array_distinct(concat(text, {_ngrams_sql('text', 2)}, {_ngrams_sql('text', 3)}))) AS phrase"
    phrases = texts.selectExpr("text_no", ngrams).withColumn(
        "phrase", F.xxhash64("phrase")
    )
    indexed_phrases = work_phrases.select(
        "kind", F.explode("phrases").alias("phrase")
    ).distinct()
    matched = lookup(phrases, hint_shuffle_join(indexed_phrases), ["phrase"])
    matched = matched.groupBy("text_no", "kind").agg(
        F.collect_list("phrase").alias("phrases")
    )

    years = "array_distinct(array_compact(transform(numbers, w -> regexp_substr(w, '^[12][0-9]{3}(?=[a-z]?$)'))))"
    numbers = "array_distinct(filter(text, w -> w RLIKE '[0-9]')) AS numbers"
    volume_pages = (
        f"filter({_ngrams_sql('text', 2)}, pair -> pair RLIKE '[0-9].* .*[0-9]')"
    )
    qualifiers = _qualifiers_sql(years, "numbers", volume_pages, stands_alone="true")
    by_kind = texts.selectExpr("*", numbers).selectExpr(
        "text_no", *_REFERENCE_KEY, qualifiers
    )
    return matched.join(hint_shuffle_join(by_kind), ["text_no", "kind"]).drop("text_no")


def _qualifiers_sql(year: str, volume: str, place: str, stands_alone: str) -> str:
    """Build SQL that emits each phrase ``kind`` with the ``qualifiers`` that complete its blocking keys.

    Where ``stands_alone`` holds, titles also get an empty qualifier, making the phrase a key on its own.
    """
    qualifiers_by_kind = {
        "title": f"concat({year}, {volume}, array(IF({stands_alone}, '', NULL)))",
        "author": f"concat({_cross_product_sql(year, volume)}, {place})",
    }
    entries = ", ".join(
        f"'{kind}', array_distinct(array_compact({values}))"
        for kind, values in qualifiers_by_kind.items()
    )
    return f"explode(map({entries})) AS (kind, qualifiers)"


def _build_blocking_keys(rows: DataFrame) -> DataFrame:
    """Hash each combination of a row's ``phrases`` and ``qualifiers`` into a blocking key (``clue``)."""
    pairs = rows.withColumn("phrases", F.explode("phrases")).withColumn(
        "qualifiers", F.explode("qualifiers")
    )
    return pairs.withColumn("clue", F.xxhash64("kind", "phrases", "qualifiers")).drop(
        "phrases", "qualifiers"
    )


def _references_without_doi(works: DataFrame) -> DataFrame:
    entries = works.selectExpr(
        "doi AS citing_doi", "posexplode(reference) AS (at, entry)"
    )
    return entries.filter("coalesce(entry.doi, '') = ''").selectExpr(
        "citing_doi", "at + 1 AS reference_no", "entry"
    )


def _location_key_sql(journal: str, volume: str, first_page: str, year: str) -> str:
    return f"array(lower(trim({journal})), lower(trim({volume})), lower(trim({first_page})), {year}) AS location"


def _is_complete_sql(location: str) -> str:
    return f"size(array_compact({location})) = size({location})"


def _tokenize(text: str) -> Column:
    return F.expr(f"coalesce(split({normalize_text_sql(text)}, ' '), array())")


def _ngrams_sql(tokens: str, n: int) -> str:
    ngram = " || ' ' || ".join(f"get({tokens}, i + {offset})" for offset in range(n))
    return f"array_compact(transform({tokens}, (word, i) -> {ngram}))"


def _cross_product_sql(left: str, right: str) -> str:
    return f"flatten(transform({left}, one -> transform({right}, other -> one || ':' || other)))"


def _work_words_sql() -> str:
    return f"concat({', '.join(EVIDENCE)}, details, array({quote_literals(_FILLER_WORDS)}))"


def _bits(words: str, hash_input: str = "w") -> str:
    """Build SQL that hashes each word ``w`` into a 64-bit bitmap.

    A bit set in only one of two bitmaps proves that its set has a word the other lacks.
    """
    return f"aggregate({words}, 0L, (bits, w) -> bits | shiftleft(1L, pmod(hash({hash_input}), 64)))"


def _stem_bitmap_sql(words: str) -> str:
    return _bits(
        f"filter({words}, w -> length(w) >= {_STEM_LETTERS})",
        f"left(w, {_STEM_LETTERS})",
    )


def _work_bitmaps() -> Column:
    title_fields = (
        f"{_bits('title')} AS title, size(array_distinct(title)) AS title_words"
    )
    return F.expr(
        f"struct({title_fields}, {_stem_bitmap_sql(_work_words_sql())} AS stems)"
    )


def _text_bitmaps() -> Column:
    return F.expr(
        f"struct({_bits('text')} AS words, {_stem_bitmap_sql('text')} AS stems)"
    )


def _evidence_score_upper_bound() -> Column:
    """Return an upper bound on ``_evidence_score``: the maximum minus the cost of mismatches the bitmaps prove."""
    missing_title_ratio = "bit_count(work_bits.title & ~text_bits.words) / greatest(work_bits.title_words, 1)"
    unmatched_count = "bit_count(text_bits.stems & ~work_bits.stems)"
    return F.round(
        F.expr(
            f"{sum(EVIDENCE.values())}D - {EVIDENCE['title']}D * {missing_title_ratio} - {unmatched_count}"
        ),
        6,
    )


def _evidence_score() -> Column:
    """Score a work against a reference as weighted token overlap minus mismatch penalties.

    Tolerates abbreviated journal names, titles truncated mid-word and years with a letter suffix.
    """
    matched = {field: f"array_intersect({field}, text)" for field in EVIDENCE}
    matches_word_or_prefix = (
        "exists(text, t -> t = w OR (length(t) >= 3 AND startswith(w, t)))"
    )
    matched["journal"] = (
        f"filter(array_distinct(journal), w -> {matches_word_or_prefix})"
    )
    matched["year"] = (
        "filter(year, y -> exists(text, t -> startswith(t, y) AND length(t) <= 5))"
    )
    # A first page equal to the volume must appear in the text twice.
    matched["first_page"] = (
        "filter(first_page, p -> size(filter(text, t -> t = p)) > int(array_contains(volume, p)))"
    )
    field_scores = (
        f"{weight}D * size({matched[field]}) / greatest(size(array_distinct({field})), 1)"
        for field, weight in EVIDENCE.items()
    )
    work_tokens = _work_words_sql()
    is_variant = "exists(concat(title, journal), w -> startswith(w, t)) OR array_contains(year, left(t, 4))"
    unmatched = f"filter(array_except(text, {work_tokens}), t -> t RLIKE '..|[0-9]' AND NOT ({is_variant}))"
    markers = (
        f"array_intersect(array({quote_literals(_MARKER_WORDS)}), {words})"
        for words in ("text", "title || journal")
    )
    penalty = f"IF({' = '.join(markers)}, 0, {_MARKER_PENALTY})"
    return F.round(
        F.expr(f"{' + '.join(field_scores)} - size({unmatched}) - {penalty}"), 6
    )
