"""Helpers for running vectorised code on size-bounded Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sitetally.llm.buffers import flatten, iter_row_slices

MIB = 1 << 20
CHUNK_BYTES = 4 * MIB
# A batch includes the row that crosses this limit, so leave headroom for it to fit in two chunks.
BATCH_BYTES = 15 * MIB // 2
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class WorkerSingleton[T]:
    """Caches ``factory(*parts)`` per Python worker. ``parts`` must be plain, size-bounded data."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *parts: object
    ) -> None:
        self._build = factory
        self._box = spark.sparkContext.broadcast({"parts": parts})

    def get(self) -> T:
        cache = self._box.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["parts"])
        return cache["built"]


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def chunk_text_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that the last column holds about ``size`` bytes."""
    for batch in batches:
        for row_slice in iter_row_slices(flatten(batch.columns[-1])[1], size):
            yield batch[row_slice]
        pa.default_memory_pool().release_unused()


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow``, setting a batch byte limit unless the session already configures one.

    With Spark's default, every task would hold several copies of up to 64 MiB of text.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    carry: Sequence[str],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to the bytes of ``column``; return the ``carry`` columns and the results.

    ``func`` receives nulls as empty bytes, and returns one array or list per column of the schema
    ``result_ddl``. A result column replaces a passthrough column of the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    carry_cols = [
        quote_identifier(name)
        for name in carry
        if name.lower() not in result_schema.names
    ]
    content = coalesce(col(column).cast("binary"), lit(b""))
    schema = StructType(df.select(*carry_cols).schema.fields + result_schema.fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, chunk_bytes):
            results = [
                (
                    values.cast(dtype)
                    if isinstance(values, pa.Array)
                    else pa.array(values, dtype)
                )
                for values, dtype in zip(
                    func(chunk.columns[-1]), arrow_types, strict=True
                )
            ]
            yield pa.record_batch([*chunk.columns[:-1], *results], names=schema.names)

    inputs = df.select(*carry_cols, content).toDF(
        *(f"c{n}" for n in range(len(carry_cols) + 1))
    )
    return map_batches(inputs, process_batches, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], np.ndarray],
    output_cols: Sequence[str],
) -> DataFrame:
    """Group by the integer column ``key`` and apply ``func``, which returns rows of integers.

    Groups must be of bounded size. They are sliced from sorted batches, since ``applyInArrow``
    costs one Python round trip per group, and most groups here have only two or three rows.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _iter_complete_groups(batches, key):
            if results := [func(group) for group in groups]:
                columns = np.ascontiguousarray(np.concatenate(results).T, np.int64)
                yield pa.record_batch(list(columns), names=list(output_cols))

    sorted_df = df.repartition(key).sortWithinPartitions(key)
    return map_batches(
        sorted_df, process_batches, ", ".join(f"{name} long" for name in output_cols)
    )


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[list[pa.RecordBatch]]:
    partial_group: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*partial_group, batch])
        starts = [0, *np.flatnonzero(np.diff(batch[key].to_numpy())) + 1]
        yield [batch[start:end] for start, end in pairwise(starts)]
        partial_group = [batch[starts[-1] :]]
    yield partial_group
