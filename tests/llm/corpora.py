"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.llm.texts import Texts

Rows = list[tuple[int | None, str | None]]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators also use, for testing collisions with input columns.
CLASHING_COLUMNS = (
    "row key place address bucket node digest bands component content members hash score lang_pred matches "
    "secrets token_ids decoded kept keep_id text_hash held_out spans count response_id _ __"
).split()


def make_documents_df(
    spark: SparkSession, rows: Rows, partitions: int = 3
) -> DataFrame:
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": make_string_array(r[1] for r in rows),
        }
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})


def make_string_array(values: Iterable[str | None]) -> pa.Array:
    return pa.array(list(values), pa.string())


def texts(values: Iterable[str | None]) -> Texts:
    return Texts.of(make_string_array(values))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def make_random_text(
    rng: random.Random, num_words: int, vocabulary: int = 5_000
) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with words replaced, deleted or inserted at random positions."""
    tokens = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        edit_type = rng.randrange(3)
        tokens[pos : pos + (edit_type > 0)] = (
            [f"x{rng.randrange(10**9)}"] if edit_type < 2 else []
        )
    return " ".join(tokens)


def make_edge_case_rows() -> Rows:
    """Return rows covering nulls, empty text, unusual characters, extreme and duplicate IDs, and duplicate rows."""
    rng = random.Random(0)
    first_text = make_random_text(rng, 60)
    second_text = make_random_text(rng, 45)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "a"),
        (5, "A"),
        (6, "É é \x00 😀 İ \x1c"),
        (7, first_text),
        (7, first_text),
        (7, second_text),
        (8, first_text.upper()),
        (9, first_text.replace(" ", " \n ")),
        (None, second_text),
        (None, None),
        (-(2**63), second_text + " tail"),
        (2**62, "head " + first_text),
    ]
