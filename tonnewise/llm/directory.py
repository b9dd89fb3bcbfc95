"""Distributed lookup of the keys shared between blocks.

Duplicate detection needs a key for nearly every word in the corpus. At one Spark row per key, the keys would be several
times larger than the text. Instead, each block deduplicates its keys and shuffles them as packed *requests*, one per
hash bucket, and only shared keys receive a response.

In a large corpus, there are more buckets than keys per block, and a hot key can be sent by more blocks than one task
can handle. Requests are then routed through *relays*, as in a tree aggregation: a relay receives one key range from a
group of senders, forwards each distinct key once and passes the responses back. This bounds both the shuffle rows per
task and the values it sees per key, at the cost of one more hop each time the corpus grows by a factor of ``FAN_OUT``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tonnewise.llm.arrays import assign_hash_buckets, ranges, find_run_bounds
from tonnewise.llm.blocks import Blocks, round_up_block_count
from tonnewise.llm.texts import TextBuffer

# Target number of keys that a bucket or relay sorts at a time.
KEYS_PER_BUCKET = 1 << 19

# Approximate maximum number of requests sent by a block or relay.
FAN_OUT = 1 << 14

NO_RESPONSE = -1

REQUEST_SCHEMA = "block int, sender int, first bigint, keys binary, values binary"
RESPONSE_SCHEMA = "block int, places binary, answers binary"

type Offer = Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]]


@dataclass(frozen=True)
class ShuffleHop:
    """One shuffle on the route to the buckets. Senders and receivers are numbered by group, then by key range.

    Attributes:
        sender_ranges: number of equal key ranges on the sending side. All keys of a sender fall in one range.
        ranges: number of equal key ranges on the receiving side. All keys of a receiver fall in one range.
        teams: number of receivers per range, each serving a different group of senders. The final hop has one group.
        key_bytes: number of low-order bytes sent per key.
    """

    sender_ranges: int
    ranges: int
    teams: int
    key_bytes: int

    def receivers(self, sender: int, keys: np.ndarray) -> np.ndarray:
        """Return the receiver id for each of a sender's keys. Sorted keys yield sorted receiver ids."""
        group_id = sender // self.sender_ranges % self.teams
        return (group_id * self.ranges + assign_hash_buckets(keys, self.ranges)).astype(
            np.int32
        )


def plan_shuffle_hops(buckets: int, key_bytes: int) -> list[ShuffleHop]:
    """Plan the fewest hops to reach the buckets, with similar fan-out per hop. Relays need full keys for routing."""
    num_hops = next(hops for hops in count(1) if FAN_OUT**hops >= buckets)
    fan_out = ceil(buckets ** (1 / num_hops))
    relay_hops = [
        ShuffleHop(fan_out ** (hop - 1), fan_out**hop, ceil(buckets / fan_out**hop), 8)
        for hop in range(1, num_hops)
    ]
    return [*relay_hops, ShuffleHop(fan_out ** (num_hops - 1), buckets, 1, key_bytes)]


@dataclass(frozen=True)
class SharedKeyExchange:
    """A request-response exchange in which blocks send their keys and receive responses for the shared ones.

    Attributes:
        offer: returns a block's sorted, distinct 64-bit hash keys and one value per key. If the values are None,
            each key's value is the block id.
        combine: takes the received values, grouped by key, and the group bounds. Returns the value that a relay
            forwards for each key.
        answer: takes the same arguments plus the upstream response that the relay received for each key. Returns a
            response below 2**32 for each value. Both upstream and returned responses may be ``NO_RESPONSE``. Buckets
            are the final hop, so their upstream responses are always ``NO_RESPONSE``.
        value_type: dtype of the values.
        key_bytes: number of low-order bytes that distinguish keys within a bucket; the high bits select the bucket.
            Bucket size stays constant as the corpus grows, so truncation causes a collision with a per-key
            probability of ``KEYS_PER_BUCKET / 256**key_bytes``.
    """

    offer: Offer
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
    answer: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    value_type: type
    key_bytes: int

    def consult(self, blocks: Blocks, expected_keys: float) -> DataFrame:
        """Run the exchange and return the packed responses for each block. Decode them with ``answers``."""
        num_buckets = round_up_block_count(blocks.rows, expected_keys / KEYS_PER_BUCKET)
        return self._ask(
            blocks, self.offer, *plan_shuffle_hops(num_buckets, self.key_bytes)
        )

    def _ask(
        self,
        senders: Blocks,
        extract_keys: Offer,
        hop: ShuffleHop,
        *remaining_hops: ShuffleHop,
    ) -> DataFrame:
        receivers = Blocks.addressed(
            senders.each(partial(self._send, extract_keys, hop), REQUEST_SCHEMA)
        )
        if not remaining_hops:
            return receivers.each(partial(self._reply, hop), RESPONSE_SCHEMA)
        responses_df = self._ask(receivers, partial(self._relay, hop), *remaining_hops)
        return receivers.each_with(
            responses_df, partial(self._reply, hop), RESPONSE_SCHEMA
        )

    def _send(self, extract_keys: Offer, hop: ShuffleHop, rows: pa.Table) -> pa.Table:
        (keys, values), sender = extract_keys(rows), rows["block"][0]
        receivers = hop.receivers(sender.as_py(), keys)
        bounds = find_run_bounds(receivers)
        null_values = pa.nulls(len(bounds) - 1, pa.binary())
        return pa.table(
            {
                "block": receivers[bounds[:-1]],
                "sender": pa.repeat(sender, len(bounds) - 1),
                "first": bounds[:-1],
                "keys": _pack_records(
                    keys.view(np.uint8).reshape(-1, 8)[:, : hop.key_bytes], bounds
                ),
                "values": (
                    null_values
                    if values is None
                    else _pack_records(values.astype(self.value_type)[:, None], bounds)
                ),
            }
        )

    def _opened(
        self, hop: ShuffleHop, requests: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack requests into their keys and values, in the order received, and the key count of each request."""
        key_buffer = TextBuffer.of(requests["keys"])
        counts = np.diff(key_buffer.bounds) // hop.key_bytes
        keys = np.zeros(counts.sum(), np.uint64)
        keys.view(np.uint8).reshape(-1, 8)[:, : hop.key_bytes] = (
            key_buffer.data.reshape(-1, hop.key_bytes)
        )
        if requests["values"].null_count:
            return keys, np.repeat(requests["sender"].to_numpy(), counts), counts
        return (
            keys,
            TextBuffer.of(requests["values"]).data.view(self.value_type),
            counts,
        )

    def _relay(
        self, hop: ShuffleHop, requests: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, values, _ = self._opened(hop, requests)
        order = np.argsort(keys)
        group_bounds = find_run_bounds(keys[order])
        return keys[order[group_bounds[:-1]]], self.combine(values[order], group_bounds)

    def _reply(
        self,
        hop: ShuffleHop,
        requests: pa.Table,
        upstream_table: pa.Table | None = None,
    ) -> pa.Table:
        keys, values, counts = self._opened(hop, requests)
        order = np.argsort(keys)
        group_bounds = find_run_bounds(keys[order])
        upstream_responses = np.full(len(group_bounds) - 1, NO_RESPONSE)
        if upstream_table is not None:
            upstream_positions, responses = answers(upstream_table)
            upstream_responses[upstream_positions] = responses

        responses = np.empty(len(keys), np.int64)
        responses[order] = self.answer(values[order], group_bounds, upstream_responses)
        response_indices = np.flatnonzero(responses != NO_RESPONSE)
        senders = np.repeat(requests["sender"].to_numpy(), counts)[response_indices]
        key_positions = ranges(requests["first"].to_numpy(), counts)[response_indices]
        bounds = find_run_bounds(senders)
        return pa.table(
            {
                "block": senders[bounds[:-1]],
                "places": _pack_records(
                    key_positions.astype(np.uint32)[:, None], bounds
                ),
                "answers": _pack_records(
                    responses[response_indices].astype(np.uint32)[:, None], bounds
                ),
            }
        )


def answers(responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a block's responses into positions in the key array it sent and the corresponding response values."""
    return TextBuffer.of(responses["places"]).data.view(np.uint32), TextBuffer.of(
        responses["answers"]
    ).data.view(np.uint32)


def _pack_records(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the rows of a matrix into one binary value per segment."""
    record_bytes = records.shape[1] * records.itemsize
    return TextBuffer(records.ravel().view(np.uint8), bounds * record_bytes).to_arrow()
