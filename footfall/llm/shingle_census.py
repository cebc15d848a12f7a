"""Compute shingle document frequencies across a corpus to find each document's rarest shingles.

One row per shingle would shuffle several times the corpus size. Instead, each batch of documents sends every hash
*bucket* one request with six bytes per distinct shingle: 32 bits of its hash, plus the batch row index of the document
containing it (its *owner*), or the document count if there are several. This pre-aggregation keeps frequent shingles
from skewing buckets. Responses include only shingles that occur in more than one document.

The bucket count grows with the corpus, until a batch has only one or two shingles per bucket. Messages are then routed
through *relays*, each serving a subset of the batches and a contiguous range of buckets. With b buckets, each task's
fan-out is at most about sqrt(b), and messages still hold hundreds of shingles at 100 TB. The result is unchanged.

Shingles are identified by *token*: the bucket id plus 32 hash bits. A few in ten thousand collide, which inflates their
frequency. Collisions can add false positives to a join's candidates but never cause false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.batches import (
    iter_bounded_batches,
    to_binary_array,
    lengths_to_offsets,
    to_single_row_list,
    concat_ranges,
    get_bytes_and_offsets,
    run_start_mask,
)
from footfall.llm.shingles import compute_shingle_sets
from footfall.llm.text import total_text_bytes
from footfall.tasks import register_pickle_by_value

TEXT_BYTES_PER_BUCKET = 8 << 20
MAX_DIRECT_BUCKETS = 1 << 16

# When this flag is set, the remaining owner bits hold the number of documents in the batch that contain the shingle.
MULTIPLE_OWNERS = 0x8000

# Per-shingle message fields. "holders" is the document frequency. "addresses" is used only for relaying, and holds
# either the next hop or the original sender.
PACKED_DTYPES = {
    "tokens": np.uint32,
    "owners": np.uint16,
    "holders": np.float32,
    "addresses": np.int64,
}
Shingles = dict[str, np.ndarray]

# Each batch also sends itself a *roster* message: its document metadata, plus the tokens and owners of the shingles
# shared within the batch.
MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "batch": pa.int64(),
        **dict.fromkeys(PACKED_DTYPES, pa.binary()),
        "roster": pa.list_(
            pa.struct(
                {"doc_id": pa.int64(), "digest": pa.binary(), "n_shingles": pa.int64()}
            )
        ),
    }
)
PREFIX_SCHEMA = (
    "doc_id bigint, digest binary, n_shingles bigint, prefix array<bigint>, head bigint"
)


def compute_rare_prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Compute ``n_shingles`` and a ``prefix`` of the rarest tokens for each (``doc_id``, ``digest``, ``text``) row.

    With tokens in ascending frequency order, the first shingle shared by two sets with a similarity of at least
    ``percent`` falls within the prefix of the larger set and the first ``head`` tokens of the smaller. Shingles unique
    to one row sort first and are omitted, so most documents have an empty prefix.
    """
    n_buckets = total_text_bytes(docs) // TEXT_BYTES_PER_BUCKET + 1
    relayed = n_buckets > MAX_DIRECT_BUCKETS

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_id, batch in enumerate(
            iter_bounded_batches(batches), TaskContext.get().partitionId() << 32
        ):
            yield from _build_count_requests(batch, batch_id, size, n_buckets, relayed)

    def build_batch_prefixes(messages: pa.Table) -> pa.Table:
        return _build_prefixes(messages, percent)

    # Sort so that a retried task produces the same batches as the original attempt.
    requests = docs.sortWithinPartitions("digest", "doc_id").mapInArrow(
        build_requests, from_arrow_schema(MESSAGE_SCHEMA)
    )
    responses = _group_by_receiver(requests, "batch", "bucket", relayed).applyInArrow(
        _build_count_responses, requests.schema
    )
    return _group_by_receiver(responses, "bucket", "batch", relayed).applyInArrow(
        build_batch_prefixes, PREFIX_SCHEMA
    )


def _group_by_receiver(
    messages: DataFrame, sender_col: str, receiver_col: str, relayed: bool
) -> GroupedData:
    """Group messages by receiver, first routing them through relays if ``relayed`` is set."""

    def relay(received: pa.Table) -> pa.Table:
        return _relay_requests(received, sender_col, receiver_col)

    if relayed:
        messages = messages.groupBy(receiver_col).applyInArrow(relay, messages.schema)
    return messages.groupBy(receiver_col)


def _build_count_requests(
    batch: pa.RecordBatch, batch_id: int, size: int, n_buckets: int, relayed: bool
) -> Iterator[pa.RecordBatch]:
    rows, hashes = compute_shingle_sets(batch["text"], size)
    sizes = np.bincount(rows, minlength=len(batch))
    order = np.argsort(hashes)
    rows = rows[order].astype(np.uint16)
    hashes = hashes[order]
    tokens = ((hashes >> 32) * n_buckets >> 32 << 32 | hashes & 0xFFFFFFFF).astype(
        np.int64
    )
    run_starts = np.flatnonzero(run_start_mask(hashes))
    counts = np.diff(run_starts, append=len(hashes))

    is_shared = np.repeat(counts > 1, counts)
    documents = batch.select(["doc_id", "digest"]).append_column(
        "n_shingles", pa.array(sizes)
    )
    yield _build_message_batch(
        bucket=[hash((batch_id,)) % n_buckets],
        batch=[batch_id],
        tokens=[tokens[is_shared].tobytes()],
        owners=[rows[is_shared].tobytes()],
        roster=to_single_row_list(documents.to_struct_array()),
    )
    tokens = tokens[run_starts]
    owners = np.where(counts > 1, MULTIPLE_OWNERS | counts, rows[run_starts])
    receivers = tokens >> 32
    shingles = {"tokens": tokens, "owners": owners}
    if relayed:
        buckets_per_relay, shingles["addresses"] = isqrt(n_buckets), receivers
        receivers = (
            receivers
            - receivers % buckets_per_relay
            + hash((batch_id,)) % buckets_per_relay
        )
    offsets = _cuts(receivers)
    yield _build_message_batch(
        bucket=receivers[offsets[:-1]],
        batch=np.full(len(offsets) - 1, batch_id),
        **_pack_columns(shingles, offsets),
    )


def _relay_requests(messages: pa.Table, sender_col: str, receiver_col: str) -> pa.Table:
    """Forward each shingle to its address with the relay as sender, keeping the original sender as the reply address."""
    rosters, received = _split_roster_messages(messages)
    shingles, offsets = _unpack_columns(received)
    order = np.argsort(shingles["addresses"], kind="stable")
    receivers = shingles["addresses"][order]
    shingles["addresses"] = np.repeat(received[sender_col].to_numpy(), np.diff(offsets))
    offsets = _cuts(receivers)
    routing = {
        receiver_col: receivers[offsets[:-1]],
        sender_col: np.full(len(offsets) - 1, messages[receiver_col][0].as_py()),
    }
    return pa.concat_tables(
        [
            rosters,
            pa.table(
                _build_message_batch(
                    **routing, **_pack_columns(shingles, offsets, order)
                )
            ),
        ]
    )


def _build_count_responses(messages: pa.Table) -> pa.Table:
    """Respond to each request with its shared tokens and their document frequencies (``holders``). Rosters pass through."""
    rosters, requests = _split_roster_messages(messages)
    shingles, offsets = _unpack_columns(requests)
    codes = np.unique(shingles["tokens"], return_inverse=True)[1]
    owners = shingles["owners"]
    doc_freqs = np.bincount(
        codes, np.where(owners & MULTIPLE_OWNERS, owners ^ MULTIPLE_OWNERS, 1)
    ).astype(np.float32)[codes]
    shared_indices = np.flatnonzero(doc_freqs > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    responses = _build_message_batch(
        bucket=requests["bucket"].combine_chunks(),
        batch=requests["batch"].combine_chunks(),
        **_pack_columns(shingles | {"holders": doc_freqs}, offsets, shared_indices),
    )
    return pa.concat_tables([rosters, pa.table(responses.filter(np.diff(offsets) > 0))])


def _build_prefixes(messages: pa.Table, percent: int) -> pa.Table:
    """Build the prefixes for one batch from its roster and the bucket responses."""
    roster, responses = _split_roster_messages(messages)
    documents = pa.Table.from_struct_array(roster["roster"][0].values)
    shingles, offsets = _unpack_columns(responses)
    buckets = shingles.get(
        "addresses", np.repeat(responses["bucket"].to_numpy(), np.diff(offsets))
    )
    tokens = buckets << 32 | shingles["tokens"]
    owners = shingles["owners"]
    doc_freqs = shingles["holders"]

    token_order = np.argsort(tokens)
    multi_owner_indices = token_order[
        np.searchsorted(
            tokens, _unpack_column(roster, "tokens", np.int64)[0], sorter=token_order
        )
    ]
    indices = np.concatenate(
        [
            single_owner_indices := np.flatnonzero(owners < MULTIPLE_OWNERS),
            multi_owner_indices,
        ]
    )
    owners = np.concatenate(
        [owners[single_owner_indices], _unpack_column(roster, "owners", np.uint16)[0]]
    )
    tokens = tokens[indices[np.lexsort((tokens[indices], doc_freqs[indices], owners))]]

    sizes = documents["n_shingles"].to_numpy()
    n_shared = np.bincount(owners, minlength=len(documents))
    min_overlap = -(-percent * sizes // 100)
    min_overlap_with_larger = -(-2 * percent * sizes // (100 + percent))
    lengths = np.clip(n_shared - min_overlap + 1, 0, n_shared)
    prefixes = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths),
        tokens[concat_ranges(lengths_to_offsets(n_shared)[:-1], lengths)],
    )
    return documents.append_column("prefix", prefixes).append_column(
        "head", pa.array(n_shared - min_overlap_with_larger + 1)
    )


def _split_roster_messages(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    return messages.filter(pc.is_valid(messages["roster"])), messages.filter(
        pc.is_null(messages["roster"])
    )


def _cuts(receivers: np.ndarray) -> np.ndarray:
    """Return the message boundary offsets for shingles sorted by receiver."""
    return np.append(np.flatnonzero(run_start_mask(receivers)), len(receivers))


def _pack_columns(
    shingles: Shingles, offsets: np.ndarray, indices: np.ndarray | slice = slice(None)
) -> dict[str, pa.Array]:
    return {
        name: to_binary_array(values[indices].astype(PACKED_DTYPES[name]), offsets)
        for name, values in shingles.items()
    }


def _unpack_columns(messages: pa.Table) -> tuple[Shingles, np.ndarray]:
    """Unpack the populated ``PACKED_DTYPES`` columns and return them with the message boundary offsets."""
    unpacked = {
        name: _unpack_column(messages, name, dtype)
        for name, dtype in PACKED_DTYPES.items()
        if not messages[name].null_count
    }
    return {name: values for name, (values, _) in unpacked.items()}, unpacked["tokens"][
        1
    ]


def _unpack_column(
    messages: pa.Table, column: str, kind: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column as dtype ``kind`` and return its values with the message boundary offsets."""
    data, offsets = get_bytes_and_offsets(messages[column].combine_chunks())
    return data.view(kind), offsets // np.dtype(kind).itemsize


def _build_message_batch(**columns) -> pa.RecordBatch:
    nulls = pa.nulls(len(columns["batch"]))
    return pa.record_batch(
        {name: columns.get(name, nulls) for name in MESSAGE_SCHEMA.names}
    ).cast(MESSAGE_SCHEMA)


register_pickle_by_value(__name__)
