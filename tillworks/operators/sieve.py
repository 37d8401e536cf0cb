"""Bitmap pre-filtering to avoid shuffling rows that cannot have a duplicate or a join match.

Often only a small share of a large table's keys are duplicated or looked up, yet too many to
broadcast. Each of those keys sets one bit in a bitmap of at most 8 MB, like a single-hash Bloom
filter. A row whose bit is unset has none of those keys and skips the shuffle. All other rows go
through the exact window or join. False positives add shuffled rows but never change the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, getbit, shiftright, shiftrightunsigned, xxhash64

from tillworks.functions.text import quoted
from tillworks.operators.frames import keep_first
from tillworks.scratch import ZSTD_WRITE_OPTIONS, materialize

WORDS = 2**20
# Up to this size, shuffling a source is cheaper than scanning it again.
SMALL_BYTES = 8 * 2**20

# Values of these types that compare equal also have equal hashes.
_HASHED_TYPES = {"string", "int", "bigint", "date", "timestamp", "timestamp_ntz"}


def is_large(rows: DataFrame) -> bool:
    """Return whether any source of ``rows`` exceeds ``SMALL_BYTES`` or has an unknown size."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return any(int(str(size)) > SMALL_BYTES for size in sizes)


def split(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that cannot match ``keys`` and those that might."""
    if not _should_prefilter(rows, keys):
        return rows.limit(0), rows
    is_candidate = _might_contain(
        keys.columns, keys.select(_hash_key(keys.columns).alias("digest"))
    )
    return rows.filter(~is_candidate), rows.filter(is_candidate)


def deduplicate_selectively(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    keys: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate like ``keep_first``, but sort and shuffle only the possible duplicates.

    The other rows keep their order, so they compress and aggregate as well as their source does.
    ``keys`` is an optional cheaper source of keys. It must contain every occurrence of each
    duplicate key; extra keys are harmless.
    """
    keys = rows.select(*map(quoted, key)) if keys is None else keys
    if not _should_prefilter(rows, keys):
        return keep_first(rows, key, order)
    is_candidate = _might_contain(key, _repeated_digests(keys, key))
    return rows.filter(~is_candidate).union(
        keep_first(rows.filter(is_candidate), key, order)
    )


def deduplicate_valid(
    raw: DataFrame,
    key: Mapping[str, Column],
    order: Sequence[str],
    validate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate ``validate(raw)`` like ``deduplicate_selectively``.

    ``key`` maps each key column to its expression over the raw rows. Rows are split before
    validation, because Spark would otherwise inline the validation into the split predicate.
    """
    key_cols = list(key)
    keys = raw.select([expr.alias(name) for name, expr in key.items()])
    if not _should_prefilter(keys, keys):
        return keep_first(validate(raw), key_cols, order)
    is_candidate = _might_contain(list(key.values()), _repeated_digests(keys, key_cols))
    return validate(raw.filter(~is_candidate)).union(
        keep_first(validate(raw.filter(is_candidate)), key_cols, order)
    )


def find_duplicate_candidates(keys: DataFrame) -> DataFrame:
    """Materialize the possible duplicate keys so that several deduplications share one scan."""
    if not _should_prefilter(keys, keys):
        return keys
    is_candidate = _might_contain(keys.columns, _repeated_digests(keys, keys.columns))
    return materialize(keys.filter(is_candidate), ZSTD_WRITE_OPTIONS)


def _repeated_digests(keys: DataFrame, key: Sequence[str]) -> DataFrame:
    return keys.groupBy(_hash_key(key).alias("digest")).count().filter("count > 1")


def _should_prefilter(rows: DataFrame, keys: DataFrame) -> bool:
    dtypes = dict(rows.dtypes)
    compatible = all(
        dtype in _HASHED_TYPES and dtype == dtypes.get(name)
        for name, dtype in keys.dtypes
    )
    return compatible and is_large(rows)


def _hash_key(key: Sequence[Column | str]) -> Column:
    """Hash a key to 40 bits, which shuffles less data than 64 bits and still rarely collides."""
    key_cols = [quoted(col) if isinstance(col, str) else col for col in key]
    return shiftrightunsigned(xxhash64(*key_cols), 24)


def _might_contain(key: Sequence[Column | str], digests: DataFrame) -> Column:
    """Test whether a row's key hash is in ``digests``. Allows false positives; never null."""
    gap_sql = "word.place - if(i = 0, 0, words[i - 1].place + 1)"
    padded_words_sql = f"transform(words, (word, i) -> array_repeat(0L, {gap_sql}) || array(word.bits))"
    bitmap = (
        digests.groupBy(F.expr(f"int(shiftright(digest, 6) % {WORDS})").alias("place"))
        .agg(F.expr("bit_or(shiftleft(1L, int(digest % 64))) AS bits"))
        .agg(F.expr("sort_array(collect_list(struct(place, bits))) AS words"))
        .selectExpr(f"flatten({padded_words_sql}) AS bitmap")
        .scalar()
    )
    digest = _hash_key(key)
    word = get(bitmap, (shiftright(digest, 6) % WORDS).cast("int"))
    return getbit(word, (digest % 64).cast("int")).eqNullSafe(1)
