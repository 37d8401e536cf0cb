"""Aggregate and join on integer keys, shuffling each task's rows as arrays.

A corpus has too many n-grams to shuffle each as a row. Instead, each *block* (a single row with a
bounded amount of data) deduplicates its keys, then emits one message per *shard* containing that
shard's keys as arrays. Keys are hash-partitioned on the full key, so even a key that appears on
every line of the corpus costs only one array element per block. If there are enough blocks for
this to overload a task, the messages of skewed shards are salted.

Messages and responses are shuffled in ``packed`` form. Materialized tables use plain arrays so
that SQL can read them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline

from tillworks.llm.batches import (
    PACKED_TYPE,
    flatten_lists,
    lists,
    make_single_row_batch,
    packed,
    packed_sizes,
    iter_single_row_batches,
    unpack_column,
)
from tillworks.llm.inputs import WIDE_ROW_WRITE_OPTIONS
from tillworks.llm.turns import salted_cogroup, compute_salt_counts, with_salt
from tillworks.scratch import materialize

Arrays = dict[str, np.ndarray]
Block = pa.RecordBatch | pa.Table

MESSAGES_PER_TURN = 1 << 17

# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort, using a much faster plain sort if value and index fit in 63 bits."""
    index_bits = len(values).bit_length()
    if int(values.view(np.uint64).max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(values, kind="stable")
    sort_keys = values << index_bits | np.arange(len(values))
    sort_keys.sort()
    return sort_keys & ((1 << index_bits) - 1)


def distinct(keys: Arrays) -> tuple[Arrays, np.ndarray]:
    """Return the sorted distinct keys of 64-bit integer columns and their inverse indices."""
    last_column, *other_columns = reversed(keys.values())
    order = _stable_argsort(last_column)
    for column in other_columns:
        order = order[_stable_argsort(column[order])]
    sorted_keys = {name: column[order] for name, column in keys.items()}
    is_new = np.zeros(len(order), bool)
    is_new[:1] = True
    for column in sorted_keys.values():
        is_new[1:] |= column[1:] != column[:-1]
    group_starts = np.flatnonzero(is_new)
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_new) - 1
    return {name: column[group_starts] for name, column in sorted_keys.items()}, inverse


def _sum_by_index(values: np.ndarray, place: np.ndarray) -> np.ndarray:
    return np.bincount(place, values).astype(
        np.float64 if values.dtype.kind == "f" else np.int64
    )


class Routing:
    """A block's distinct keys sorted by shard. ``place`` maps each input key to its sorted index."""

    def __init__(self, keys: Arrays, shards: int) -> None:
        keys, inverse = distinct(keys)
        hashes = np.uint64(0)
        for column in keys.values():
            hashes = (
                hashes ^ (hashes >> np.uint64(32)) ^ column.view(np.uint64)
            ) * _HASH_MULTIPLIER
        shard_ids = ((hashes >> np.uint64(24)) % np.uint64(shards)).astype(
            np.min_scalar_type(shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        sorted_positions = np.empty_like(order)
        sorted_positions[order] = np.arange(len(order))
        self.place = sorted_positions[inverse]
        self._keys = {name: column[order] for name, column in keys.items()}
        self._shards, self._sizes = np.unique(shard_ids[order], return_counts=True)

    def messages(self, block: Block, values: Arrays | None = None) -> pa.RecordBatch:
        """Return one row per non-empty shard, with ``values`` summed per key."""
        sums = {
            name: _sum_by_index(column, self.place)
            for name, column in (values or {}).items()
        }
        return pa.record_batch(
            {
                "block": pa.repeat(block["block"][0], len(self._shards)),
                "shard": self._shards.astype(np.int64),
                **{
                    name: lists(data, self._sizes)
                    for name, data in (self._keys | sums).items()
                },
            }
        )


def _array_fields_ddl(types: Mapping[str, str]) -> str:
    return ", ".join(
        f"{name} array<{element_type}>" for name, element_type in types.items()
    )


def _message_schema(names: Sequence[str]) -> str:
    return ", ".join(
        ["block long", "shard long", *(f"{name} {PACKED_TYPE}" for name in names)]
    )


def _pack_messages(messages: pa.RecordBatch) -> pa.RecordBatch:
    block, shard, *payload = messages.columns
    return pa.record_batch([block, shard, *map(packed, payload)], messages.column_names)


def build_messages(
    blocks: DataFrame,
    extract_columns: Callable[[Block], Arrays],
    keys: Sequence[str],
    value_cols: Sequence[str],
    shards: int,
) -> DataFrame:
    """Build per-shard messages from each block's extracted columns, summing ``value_cols`` by key."""

    def generate_messages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_single_row_batches(batches):
            columns = extract_columns(block)
            routing = Routing({name: columns[name] for name in keys}, shards)
            yield _pack_messages(
                routing.messages(block, {name: columns[name] for name in value_cols})
            )

    return blocks.mapInArrow(generate_messages, _message_schema([*keys, *value_cols]))


def _sum_by_key(
    messages: pa.Table, keys: Sequence[str], sum_cols: Sequence[str]
) -> tuple[Arrays, Arrays]:
    """Sum by key in block order so that floating-point results are identical across task retries."""
    messages = messages.sort_by("block")
    unique_keys, inverse = distinct(
        {name: unpack_column(messages[name]) for name in keys}
    )
    return unique_keys, {
        name: _sum_by_index(unpack_column(messages[name]), inverse) for name in sum_cols
    }


def _with_subtotals(
    messages: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Pre-aggregate the messages of each skewed shard into one message per salt."""

    def partial_aggregate(group: pa.Table) -> pa.Table:
        unique_keys, sums = _sum_by_key(group, keys, sum_cols)
        salt, shard = (group[name][0].as_py() for name in ("turn", "shard"))
        return pa.table(
            _pack_messages(
                make_single_row_batch(block=salt, shard=shard, **unique_keys, **sums)
            )
        )

    skewed_shards = compute_salt_counts(messages, "shard", MESSAGES_PER_TURN).filter(
        "turns > 1"
    )
    salted = with_salt(messages, skewed_shards, "shard", "block")
    subtotals = salted.groupBy("shard", "turn").applyInArrow(
        partial_aggregate, messages.schema
    )
    return subtotals.unionByName(messages.join(skewed_shards, "shard", "anti"))


@dataclass(frozen=True)
class ShardedTable:
    """A materialized table with one row per ``shard``, storing its keys and values as arrays."""

    rows: DataFrame
    keys: Sequence[str]
    shards: int

    @classmethod
    def summing(
        cls,
        messages: DataFrame,
        num_blocks: int,
        keys: Sequence[str],
        shards: int,
        value_types: Mapping[str, str],
        finalize: Callable[[int, Arrays], Arrays] | None = None,
    ) -> ShardedTable:
        """Sum messages by key, optionally ``finalize`` each shard's sums, and materialize them.

        ``value_types`` maps the output value columns to their element types. ``num_blocks`` is also
        the maximum number of messages that one shard can receive.
        """
        sum_cols = [
            name for name in messages.columns if name not in ("block", "shard", *keys)
        ]

        def aggregate_shard(group: pa.Table) -> pa.Table:
            shard, (unique_keys, sums) = group["shard"][0].as_py(), _sum_by_key(
                group, keys, sum_cols
            )
            return pa.table(
                make_single_row_batch(
                    shard=shard,
                    **unique_keys,
                    **(finalize(shard, sums) if finalize else sums),
                )
            )

        if num_blocks > MESSAGES_PER_TURN:
            messages = _with_subtotals(materialize(messages), keys, sum_cols)
        schema = f"shard long, {_array_fields_ddl({**dict.fromkeys(keys, 'long'), **value_types})}"
        aggregated = messages.groupBy("shard").applyInArrow(aggregate_shard, schema)
        return cls(materialize(aggregated, WIDE_ROW_WRITE_OPTIONS), keys, shards)

    def entries(self) -> DataFrame:
        """Explode the table into one row per key."""
        return self.rows.select(inline(arrays_zip(*self.rows.drop("shard").columns)))

    def answers(
        self, blocks: DataFrame, extract_keys: Callable[[Block], Arrays]
    ) -> DataFrame:
        """Look up the keys of each materialized block, returning zeros for missing keys.

        Use ``align_responses`` to align the responses with the requested keys.
        """
        keys = self.keys
        value_cols = self.rows.drop("shard", *self.keys).columns

        def lookup(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
            all_keys = {
                key: np.concatenate(
                    [flatten_lists(shard[key]), unpack_column(shard_requests[key])]
                )
                for key in keys
            }
            inverse = distinct(all_keys)[1]
            sizes = packed_sizes(shard_requests[keys[0]])
            responses = shard_requests.select(["block", "shard"])
            for name in value_cols:
                stored = flatten_lists(shard[name])
                values_by_index = np.zeros(len(inverse), stored.dtype)
                values_by_index[inverse[: len(stored)]] = stored
                results = lists(values_by_index[inverse[len(stored) :]], sizes)
                responses = responses.append_column(name, packed(results))
            return responses

        requests = build_messages(blocks, extract_keys, keys, [], self.shards)
        if blocks.count() > MESSAGES_PER_TURN:
            requests = materialize(requests)
            cogrouped = salted_cogroup(
                requests, self.rows, "shard", "block", MESSAGES_PER_TURN
            )
        else:
            cogrouped = requests.groupBy("shard").cogroup(self.rows.groupBy("shard"))
        return cogrouped.applyInArrow(lookup, _message_schema(value_cols))


def align_responses(
    responses: pa.Table, keys: Arrays, shards: int, value_cols: Sequence[str]
) -> Arrays:
    """Align a block's lookup responses with the order of its requested ``keys``."""
    responses, positions = responses.sort_by("shard"), Routing(keys, shards).place
    return {name: unpack_column(responses[name])[positions] for name in value_cols}
