"""Deterministic sampling of whole rows, with row and byte limits, for fitting small models."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length, xxhash64


def bounded_sample(
    df: DataFrame, column: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows in hash order, within ``max_bytes`` of ``column``.

    Only hashes and sizes are sorted, so text is shuffled only for the sampled rows.
    """
    row_hash = xxhash64(*df.columns)
    sizes = df.select(
        row_hash.alias("lot"), coalesce(octet_length(column), lit(0))
    ).distinct()
    hashes = []
    for hash_value, size in sizes.orderBy("lot").limit(max_rows).collect():
        if size <= max_bytes:
            max_bytes -= size
            hashes.append(hash_value)
    sample_keys = df.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(hashes, pa.int64())})
    )
    return df.join(
        broadcast(sample_keys), row_hash == sample_keys["lot"], "left_semi"
    ).distinct()
