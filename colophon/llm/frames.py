"""DataFrame helpers shared by the document operators."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colophon.llm.arrays import slices
from colophon.llm.texts import Texts
from colophon.operators.joins import find_hot_keys, lookup

# Intermediate arrays are many times larger than the input text; this chunk size keeps them in the CPU cache.
CHUNK_BYTES = 1 << 18


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_bytes(column_name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col(column_name).cast("string"), F.lit(""))
        .cast("binary")
        .alias(column_name)
    )


def text_hash() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return F.xxhash64(text_bytes()).alias("text_hash")


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definitions, so executors don't need this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def split_batches(
    batches: Iterable[pa.RecordBatch], column_name: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``max_bytes`` in the given column, or a single oversized row."""
    for batch in batches:
        for row_slice in slices(
            pc.binary_length(batch[column_name]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def map_texts(
    func: Callable[[Texts], pa.Array],
    result_type: str,
    max_bytes: int = CHUNK_BYTES,
    text: Column | None = None,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, in chunks of at most ``max_bytes`` or a single oversized text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices(pc.binary_length(batch).to_numpy(), max_bytes):
                yield func(Texts.of(batch[row_slice]))

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate the call in each filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(
        text_bytes() if text is None else text
    )


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same name."""
    temp_name = "_" * (max(map(len, df.columns)) + 1)
    temp_df = df.withColumn(temp_name, struct_column)
    return temp_df.withColumns(
        {
            name: temp_df[temp_name][name]
            for name in temp_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def select_one_row_per_key(
    docs: DataFrame, all_keys: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Return one full row of ``docs`` for each (``doc_id``, ``text_hash``) pair in ``selected_keys``.

    ``all_keys`` holds these two columns for every row of ``docs``. It is used to detect hot keys,
    which must be spread across several tasks, without rescanning the texts.
    """
    join_key = F.concat_ws(":", "doc_id", "text_hash").alias("key")
    keyed_docs = docs.select(
        F.concat_ws(":", document_id(), text_hash()).alias("key"),
        F.struct("*").alias("row"),
    )
    matched = lookup(
        keyed_docs,
        selected_keys.select(join_key).distinct(),
        ["key"],
        hot=find_hot_keys(all_keys.select(join_key), ["key"]),
    )
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(tiebreaker, F.col("row.text").isNull())
    )
    # An inner join lets the window reuse its partitioning; a semi-join would be pushed below the key projection.
    return matched.withColumn("place", row_number).filter("place = 1").select("row.*")
