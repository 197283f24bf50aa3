"""Kafka's default partitioner for keyed records, implemented as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32-bit MurmurHash2 multiplier and the seed used by Kafka.
_MULTIPLIER, _SEED = 0x5BD1E995, 0x9747B28C


def producer_partition(key: str | Column, num_partitions: int) -> Column:
    """Return the partition Kafka's default partitioner assigns to a string key; null for null."""
    return (
        _murmur2(F.encode(key, "UTF-8")).bitwiseAND(2**31 - 1) % num_partitions
    ).cast("int")


def _murmur2(data: Column) -> Column:
    length = F.length(data)

    def multiply32(value: Column) -> Column:
        return (value * _MULTIPLIER).bitwiseAND(2**32 - 1)

    def xorshift(value: Column, bits: int) -> Column:
        return value.bitwiseXOR(F.shiftright(value, bits))

    def mix_block(state: Column, offset: Column) -> Column:
        reversed_bytes = F.concat(
            *[F.substr(data, offset + n, F.lit(1)) for n in (4, 3, 2, 1)]
        )
        word = F.conv(F.hex(reversed_bytes), 16, 10).cast("long")
        mixed = multiply32(xorshift(multiply32(word), 24))
        return (
            F.when(offset + 4 <= length, multiply32(state).bitwiseXOR(mixed))
            .when(offset < length, multiply32(state.bitwiseXOR(word)))
            .otherwise(state)
        )

    offsets = F.sequence(F.lit(0), length, F.lit(4))
    initial = length.cast("long").bitwiseXOR(_SEED)
    return F.aggregate(
        offsets, initial, mix_block, lambda h: xorshift(multiply32(xorshift(h, 13)), 15)
    )
