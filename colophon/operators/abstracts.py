"""Reconstruct plain-text abstracts from their inverted indexes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.expressions import evaluate_once
from colophon.operators.index_works import LINE_VERSION, filter_dated_lines, parse_lines
from colophon.operators.newest import get_latest_records

_ATTRIBUTES = ("work_id", "title", "language")


def parse_abstract_words(inverted_index: Column) -> Column:
    """Parse a JSON inverted index ``{word: [positions]}`` into words sorted by position, then by code point.

    A word appears once per distinct non-null position. Gaps between positions are ignored.
    """

    def expand_occurrences(entry: Column) -> Column:
        positions = F.array_distinct(
            F.array_compact(F.coalesce(entry["value"], F.array()))
        )
        return F.transform(
            positions,
            lambda position: F.struct(
                position.alias("position"), entry["key"].alias("word")
            ),
        )

    entries = F.map_entries(F.from_json(inverted_index, "map<string, array<bigint>>"))
    return F.sort_array(F.flatten(F.transform(entries, expand_occurrences)))["word"]


def extract_abstracts(lines: DataFrame) -> DataFrame:
    """Parse each ``line_text`` into ``work_id``, ``title``, ``language``, ``abstract_text`` and ``word_count``."""
    parsed = parse_lines(
        filter_dated_lines(lines), [*_ATTRIBUTES, "abstract_inverted_index"]
    )
    with_words = parsed.withColumn(
        "words", evaluate_once(parse_abstract_words(F.col("abstract_inverted_index")))
    )
    abstract_columns = {
        "abstract_text": F.array_join("words", " "),
        "word_count": F.array_size("words").cast("long"),
    }
    return with_words.withColumns(abstract_columns).drop(
        "line_text", "line_kind", "abstract_inverted_index", "words"
    )


def get_current_abstracts(versions: DataFrame) -> DataFrame:
    """Return the abstract of each work's latest version from the output of ``extract_abstracts``.

    Works whose latest abstract is missing or empty are dropped, with no fallback to an older version.
    """
    columns = (*_ATTRIBUTES, "abstract_text", "word_count")
    latest = get_latest_records(
        versions.filter("work_id IS NOT NULL").select(*LINE_VERSION, *columns),
        ["work_id"],
        LINE_VERSION,
    )
    return latest.filter("word_count > 0").select(*columns)
