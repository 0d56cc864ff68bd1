"""Assign shards with jump consistent hashing, using only Spark SQL.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). A key seeds an
increasing sequence of shard numbers and is assigned to the last one below the shard count, so no
hash ring or lookup table is needed. When shards are added, a row either keeps its shard or moves to
a new one. Going from ``n`` to ``n + 1`` shards moves about one row in ``n + 1``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.documents import doc_id, text_or_empty
from blotter.operators.ordering import add_row_numbers
from blotter.scratch import materialize
from blotter.sources.tables import table_writer

# The multiplier of the paper's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757

# A key makes ln(num_shards) jumps on average. With 2**31 shards, the probability of exceeding this
# limit is 1e-50.
_MAX_JUMPS = 128


def _next_random(state: Column) -> Column:
    """Compute ``state * _MULTIPLIER + 1`` mod 2**64 in 22-bit limbs to avoid ANSI overflow errors."""
    positions, mask = range(3), (1 << 22) - 1
    limbs = [
        F.shiftrightunsigned(state, 22 * pos).bitwiseAND(mask) for pos in positions
    ]
    multiplier_limbs = [(_MULTIPLIER >> 22 * pos) & mask for pos in positions]
    result, carry = F.lit(0), F.lit(1)
    for pos in positions:
        total = sum(
            (limbs[i] * multiplier_limbs[pos - i] for i in range(pos + 1)), carry
        )
        result = result.bitwiseOR(F.shiftleft(total.bitwiseAND(mask), 22 * pos))
        carry = F.shiftright(total, 22)
    return result


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard number from 0 to ``num_shards - 1``."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError(f"shards must be a positive 32-bit number, not {num_shards}")

    def make_state(shard: Column, target: Column, rng_state: Column) -> Column:
        shard_fields = [
            shard.cast("long").alias("shard"),
            target.cast("long").alias("target"),
        ]
        return F.struct(*shard_fields, rng_state.alias("random"))

    def jump(acc: Column, _: Column) -> Column:
        scale = float(1 << 31) / (F.shiftrightunsigned(acc.random, 33) + 1)
        next_state = make_state(
            acc.target, (acc.target + 1) * scale, _next_random(acc.random)
        )
        return F.when(acc.target < num_shards, next_state).otherwise(acc)

    initial_state = make_state(F.lit(-1), F.lit(0), _next_random(key.cast("long")))
    jumps = F.sequence(F.lit(1), F.lit(min(num_shards, _MAX_JUMPS)))
    return F.aggregate(jumps, initial_state, jump, lambda acc: acc.shard.cast("int"))


def assign_shard(key: Column, num_shards: int) -> Column:
    """Map a key of any type to a shard. All null keys map to the same shard."""
    return jump_hash(F.xxhash64(key), num_shards)


def plan_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Build the shard manifest: ``doc_id, text_bytes, text_crc32, shard, slot``.

    ``slot`` is the zero-based row number within a shard, by ascending id with nulls first. Rows
    with the same id get consecutive slots in the same shard. The sort is distributed rather than
    run as a single task per shard.
    """
    content = text_or_empty().cast("binary")
    assignments = docs.select(
        doc_id(),
        F.length(content).cast("long").alias("text_bytes"),
        F.crc32(content).alias("text_crc32"),
        assign_shard(doc_id(), num_shards).alias("shard"),
    )
    return add_row_numbers(
        materialize(assignments), ["shard"], ["doc_id", "text_crc32"], "slot", start=0
    )


def find_reassigned_docs(
    docs: DataFrame, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the documents that move to a new shard when the count grows to ``new_num_shards``."""
    return docs.filter(assign_shard(doc_id(), new_num_shards) >= num_shards)


def write_shards(
    docs: DataFrame, path: str, num_shards: int, column: str = "shard"
) -> None:
    """Write the documents to a new Parquet table with one ``<column>=<n>`` partition per shard.

    An existing column of that name, for example from an earlier sharding run, is replaced.
    """
    table_writer(
        docs.withColumn(column, assign_shard(doc_id(), num_shards)), [column]
    ).save(path)
