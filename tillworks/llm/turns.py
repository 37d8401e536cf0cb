"""Key salting for skewed groups, so that each task processes a bounded part of any group."""

from __future__ import annotations

from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillworks.scratch import materialize


def compute_salt_counts(df: DataFrame, key: str, per_turn: int) -> DataFrame:
    """Materialize the salt count (``turns``) per ``key``, for about ``per_turn`` rows per salt."""
    return materialize(df.groupBy(key).agg(ceil(count("*") / per_turn).alias("turns")))


def with_salt(
    df: DataFrame, salt_counts: DataFrame, key: str, hash_col: str
) -> DataFrame:
    """Add the key's salt count (``turns``) and a salt (``turn``) hashed from ``hash_col``."""
    return df.join(salt_counts, key).withColumn(
        "turn", pmod(xxhash64(hash_col), "turns")
    )


def salted_cogroup(
    left: DataFrame, right: DataFrame, key: str, hash_col: str, per_turn: int
) -> PandasCogroupedOps:
    """Cogroup on ``key`` and salt, salting ``left`` and replicating ``right`` once per salt.

    ``left`` is read twice. Rows of ``right`` with no matching key in ``left`` are dropped.
    """
    salt_counts = compute_salt_counts(left, key, per_turn)
    all_salts = explode(sequence(lit(0), col("turns") - 1))
    salted = with_salt(left, salt_counts, key, hash_col).drop("turns")
    replicated = (
        right.join(salt_counts, key).withColumn("turn", all_salts).drop("turns")
    )
    return salted.groupBy(key, "turn").cogroup(replicated.groupBy(key, "turn"))
