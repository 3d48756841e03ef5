"""All-to-all request/response exchange between blocks and shards, batched at any corpus size.

Requests for the same receiver are packed into one row as arrays, since one row per word would be
many times larger than the corpus. A block has a limited number of words, however, so with millions
of shards this would degrade to one row per word. Each sender's fan-out is therefore bounded.

Blocks, relays and shards share one id space. Each hop routes a request on one more digit of its
target shard id, most significant first. Relays merge incoming requests, so a hot key present in
every block reaches its shard once per relay. Responses follow the reverse route. At the default
block size, one hop supports 200 GB of text and two hops support 6 PB.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lessonledger.llm.arrays import unpack_column, pack_binary_column, find_run_offsets
from lessonledger.llm.blocks import get_block_id, group_by_index, repartition_by_index

ShardRequests = dict[str, np.ndarray]
MergedRequests = tuple[ShardRequests, Callable[[np.ndarray], np.ndarray]]

# Fan-out is limited to one receiver per this many block bytes (about 32 words).
_BLOCK_BYTES_PER_ROW = 192
_RESPONSES_SCHEMA = "shard int, block bigint, answers binary"


class Exchange(ABC):
    """Routes requests between ``shards`` shards and the same number of ``block_bytes``-sized blocks.

    Requests hold one array per entry in ``fields``, plus a ``shards`` array of target shard ids.
    In each row, ``block`` is the hop's sender and ``shard`` is its receiver.
    """

    fields: dict[str, type]
    answer_type: type

    def __init__(self, shards: int, block_bytes: int):
        max_fan_out = max(block_bytes // _BLOCK_BYTES_PER_ROW, 2)
        num_hops = next(hops for hops in count(1) if max_fan_out**hops >= shards)
        self.shards = shards
        self._radix = math.ceil(shards ** (1 / num_hops))
        self._first_digit = self._radix ** (num_hops - 1)

    @abstractmethod
    def merge(self, requests: ShardRequests) -> MergedRequests:
        """Merge a relay's incoming requests.

        Return the requests to forward, sorted by shard, and a function that maps their responses
        back to the original requests.
        """

    @abstractmethod
    def settle(self, requests: ShardRequests) -> np.ndarray:
        """Compute a shard's response to each of its requests."""

    @property
    def schema(self) -> str:
        """The DDL schema of the rows returned by :meth:`ask`."""
        payload = ", ".join(
            f"{name} binary" for name in ("shards", *self.fields, "answers")
        )
        return f"shard bigint, block bigint, {payload}"

    def ask(self, docs: pa.Table, requests: ShardRequests) -> pa.Table:
        """Pack a block's requests into rows. The requests must be sorted by shard."""
        return self._rows(get_block_id(docs), self._first_digit, requests)

    def remember(
        self, docs: pa.Table, rows: pa.Table, responses: np.ndarray
    ) -> pa.Table:
        """Append a self-addressed row that returns locally computed responses to the block."""
        block_ids = [get_block_id(docs)]
        loopback_row = pa.table(
            {
                "shard": block_ids,
                "block": block_ids,
                "answers": pack_binary_column(responses, [0, len(responses)]),
            }
        )
        return pa.concat_tables([rows, loopback_row], promote_options="default")

    def answer(self, rows: DataFrame) -> DataFrame:
        """Route all request rows to their shards and the responses back to their blocks."""
        return self._answer(rows, self._first_digit)

    def read(self, responses: pa.Table) -> np.ndarray:
        """Unpack one sender's responses, in request order unless it used :meth:`remember`."""
        return unpack_column(responses.sort_by("shard")["answers"], self.answer_type)[0]

    def _answer(self, rows: DataFrame, place_value: int) -> DataFrame:
        if place_value == 1:
            shard_groups = group_by_index(rows, "shard")
            return shard_groups.applyInArrow(
                lambda group: self._reply(group, self.settle), _RESPONSES_SCHEMA
            )
        next_place_value = place_value // self._radix

        def forward_requests(relay_rows: pa.Table) -> pa.Table:
            merged, _ = self.merge(
                self._questions(_get_pending_requests(relay_rows))[0]
            )
            return self._rows(relay_rows["shard"][0].as_py(), next_place_value, merged)

        def return_responses(relay_rows: pa.Table, responses: pa.Table) -> pa.Table:
            return self._reply(
                relay_rows,
                lambda requests: self.merge(requests)[1](self.read(responses)),
            )

        relays = repartition_by_index(rows, "shard")
        responses = self._answer(
            relays.groupBy("shard").applyInArrow(forward_requests, self.schema),
            next_place_value,
        )
        relay_groups = relays.toDF(*relays.columns).groupBy("shard")
        return relay_groups.cogroup(group_by_index(responses, "block")).applyInArrow(
            return_responses, _RESPONSES_SCHEMA
        )

    def _rows(self, sender: int, place_value: int, requests: ShardRequests) -> pa.Table:
        shards = requests["shards"].astype(np.uint32)
        offsets = find_run_offsets(shards // place_value)
        receivers = (
            shards[offsets[:-1]].astype(np.int64) // place_value * place_value
            + sender % place_value
        )
        null_column = pa.nulls(len(receivers), pa.binary())
        payload = {
            name: pack_binary_column(requests[name].astype(dtype, copy=False), offsets)
            for name, dtype in self.fields.items()
        }
        return pa.table(
            {
                "shard": receivers,
                "block": np.full(len(receivers), sender),
                "shards": (
                    pack_binary_column(shards, offsets)
                    if place_value > 1
                    else null_column
                ),
                **payload,
                "answers": null_column,
            }
        )

    def _questions(self, rows: pa.Table) -> tuple[ShardRequests, np.ndarray]:
        """Unpack rows into concatenated request arrays and per-row offsets."""
        requests = {"shards": unpack_column(rows["shards"], np.uint32)[0]}
        for name, dtype in self.fields.items():
            requests[name], offsets = unpack_column(rows[name], dtype)
        return requests, offsets

    def _reply(
        self, rows: pa.Table, handler: Callable[[ShardRequests], np.ndarray]
    ) -> pa.Table:
        pending = _get_pending_requests(rows)
        requests, offsets = self._questions(pending)
        resolved = rows.select(["shard", "block", "answers"]).filter(
            rows["answers"].is_valid()
        )
        response_columns = [
            pending["shard"],
            pending["block"],
            pack_binary_column(handler(requests), offsets),
        ]
        return pa.concat_tables([pa.table(response_columns, resolved.schema), resolved])


def _get_pending_requests(rows: pa.Table) -> pa.Table:
    """Return rows awaiting a response, sorted by sender so the order is independent of the shuffle."""
    return rows.filter(rows["answers"].is_null()).sort_by("block")
