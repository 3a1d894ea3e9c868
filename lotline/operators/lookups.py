"""Join a large table to a lookup table that is usually, but not always, small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lotline.operators.joins import splittable_join
from lotline.scratch import spool

BROADCAST_BYTES = 16 << 20


class Lookup:
    """A lookup table materialised to shared storage, with its size estimated during the write.

    A lookup of up to `BROADCAST_BYTES` in memory is broadcast to avoid shuffling the other table.
    A larger one uses a skew-tolerant shuffle join. Both strategies return the same rows.
    """

    def __init__(self, side: DataFrame):
        observation = Observation()
        row_bytes = _estimate_size_bytes(F.struct(*side.columns), side.schema)
        self.rows, self.count = spool(
            side.observe(observation, F.sum(row_bytes).alias("bytes"))
        )
        self.is_small = not self.count or observation.get["bytes"] <= BROADCAST_BYTES

    def joined_to(
        self, table: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `table` to this lookup, with `table` as the left side."""
        if self.is_small:
            return table.join(F.broadcast(self.rows), list(keys), how)
        return splittable_join(table, self.rows, keys, how)


def lookup_join(
    table: DataFrame, side: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `table` to a single-use `Lookup` built from `side`."""
    return Lookup(side).joined_to(table, keys, how)


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a Spark row: an 8-byte slot plus any variable-length data."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, item: acc + _estimate_size_bytes(item, data_type.elementType),
        )
        return slot_bytes + F.coalesce(array_bytes, F.lit(0))
    if isinstance(data_type, (StringType, BinaryType)):
        return slot_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    return slot_bytes
