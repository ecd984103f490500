"""Find each document's rarest shingles using exact corpus-wide counts.

One row per (shingle, document) pair would be many times the size of the text. Instead, each batch
of documents sends one packed message to each shingle bucket, with one entry per distinct shingle.
The bucket sums the counts and responds only for shingles that also occur in another set of similar
size: sets of very different sizes are never similar, however many passages they share. Even a
shingle that occurs in a third of all documents costs its bucket only one entry per batch.

Shingles are counted by a key made of their bucket and 32 bits of their hash. A key collision
inflates the counts, which can add a candidate pair but never causes a false negative.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from edulake.llm.arrays import (
    WIDE_BATCH_BYTES,
    Ragged,
    bounded_slices,
    run_starts,
    spans,
)
from edulake.llm.words import mix64, shingle_sets
from edulake.session import get_shuffle_partitions

_BUCKETS_PER_TASK = 4
# Each bucket is counted in memory, so limit it to the shingles of roughly this much text.
_TEXT_BYTES_PER_BUCKET = 32 << 20
# Maximum distance between the size bands of two similar sets.
_MAX_BAND_DISTANCE = 2

# ``holders`` are the row indices, within the batch, of the documents containing a shingle. If there
# are several, the entry stores a sentinel and the indices go in the batch manifest: the only message
# with ``documents`` set. Count requests also include the size ``bands`` of those documents.
_PACKED_DTYPES = {
    "keys": np.uint32,
    "counts": np.uint32,
    "holders": np.uint16,
    "bands": np.uint8,
    "documents": np.uint8,
}
_MESSAGE_SCHEMA = (
    f"bucket long, batch long, {', '.join(f'{name} binary' for name in _PACKED_DTYPES)}"
)
_MULTIPLE_HOLDERS = np.uint16(0xFFFF)
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("size", "<i8"), ("digest", "<u8", 2)])

_PROFILE_SCHEMA = "doc_id long, size long, digest binary, unshared long, prefix array<long>, postings double"


def shingle_profiles(
    docs: DataFrame, shingle_size: int, threshold: Fraction, subset_size: int
) -> DataFrame:
    """Return a shingle profile for each row of ``docs`` (``doc_id``, ``text``), for prefix filtering.

    ``size`` is the number of distinct shingles, ``digest`` is a hash of the set, and ``unshared`` is
    the number of shingles found in no other set of similar size. With each set sorted by ascending
    frequency, two sets whose similarity reaches ``threshold`` share ``subset_size`` shingles (or all
    their common ones) among their first ``size - ceil(threshold * size) + subset_size``. ``prefix``
    holds those keys, excluding unshared shingles, and ``postings`` is the sum of their counts. The
    prefix is empty if the document shares too few shingles to be similar to any other.
    """
    num_buckets = bucket_count(docs)
    return (
        # Sort so that a retried task produces the same batches.
        docs.sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            lambda batches: _emit_count_requests(
                batches, shingle_size, threshold, num_buckets
            ),
            _MESSAGE_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda messages: _build_count_responses(messages), _MESSAGE_SCHEMA
        )
        .groupBy("batch")
        .applyInArrow(
            lambda messages: _build_profiles(messages, threshold, subset_size),
            _PROFILE_SCHEMA,
        )
    )


def bucket_count(docs: DataFrame) -> int:
    """Return a bucket count that keeps all tasks busy and bounds bucket size even with few shuffle partitions."""
    (text_bytes,) = docs.agg(F.sum(octet_length("text"))).first()
    return max(
        _BUCKETS_PER_TASK * get_shuffle_partitions(docs.sparkSession),
        (text_bytes or 0) // _TEXT_BYTES_PER_BUCKET,
    )


def _size_bands(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    band_width = max(-log(threshold) / _MAX_BAND_DISTANCE, 0.05) * (1 + 1e-9)
    return np.minimum(np.log(np.maximum(sizes, 1)) / band_width, 255).astype(np.uint8)


def _emit_count_requests(
    batches: Iterator[pa.RecordBatch],
    shingle_size: int,
    threshold: Fraction,
    num_buckets: int,
) -> Iterator[pa.RecordBatch]:
    sub_batches = (
        batch[chunk]
        for batch in batches
        for chunk in bounded_slices(batch["text"], WIDE_BATCH_BYTES)
    )
    for batch_id, batch in enumerate(
        sub_batches, start=TaskContext.get().partitionId() << 32
    ):
        sets = shingle_sets(batch["text"], shingle_size)
        documents = np.empty(len(batch), _DOCUMENT_DTYPE)
        documents["id"], documents["size"] = batch["doc_id"].to_numpy(), sets.sizes
        documents["digest"] = np.stack(
            [sets.reduce(np.add, sets.values), sets.reduce(np.add, mix64(sets.values))],
            1,
        )

        keys = sets.values % np.uint64(num_buckets << 32)
        order = np.argsort(keys)
        keys = keys[order]
        doc_indices = sets.owners.astype(np.uint16)[order]
        key_starts = np.flatnonzero(run_starts(keys))
        keys = keys[key_starts]
        counts = np.diff(key_starts, append=len(order)).astype(np.uint32)
        is_repeated = counts > 1

        bucket_ids = (keys >> 32).view(np.int64)
        offsets = np.append(np.flatnonzero(run_starts(bucket_ids)), len(keys))
        yield _pack_messages(
            bucket_ids[offsets[:-1]],
            np.full(len(offsets) - 1, batch_id),
            offsets,
            keys=keys.astype(np.uint32),
            counts=counts,
            holders=np.where(is_repeated, _MULTIPLE_HOLDERS, doc_indices[key_starts]),
            bands=_size_bands(sets.sizes, threshold)[doc_indices[key_starts]],
        )
        # The manifest gets its own bucket so that it passes through the counting step unchanged.
        manifest = {
            "counts": counts[is_repeated],
            "holders": doc_indices[np.repeat(is_repeated, counts)],
            "documents": documents,
        }
        yield _pack_messages([-1 - batch_id], [batch_id], None, **manifest)


def _build_count_responses(messages: pa.Table) -> pa.Table:
    if messages["documents"].null_count == 0:
        return messages
    keys, offsets = _unpack_field(messages, "keys")
    counts, doc_indices, bands = (
        _unpack_field(messages, name).values for name in ("counts", "holders", "bands")
    )
    sort_keys = keys.astype(np.int64) << 16 | bands
    order = np.argsort(sort_keys)
    key_groups = Ragged(
        order, np.append(np.flatnonzero(run_starts(keys[order])), len(order))
    )
    key_totals = np.minimum(
        key_groups.reduce(np.add, counts[order], np.int64), np.iinfo(np.uint32).max
    )

    # A multi-document entry does not record every set size, so assume it can match any other entry.
    has_candidate = np.repeat(key_totals > key_groups.sizes, key_groups.sizes)
    is_near_next = np.diff(sort_keys[order]) <= _MAX_BAND_DISTANCE
    has_candidate[:-1] |= is_near_next
    has_candidate[1:] |= is_near_next
    totals = np.empty_like(counts)
    totals[order] = np.repeat(key_totals, key_groups.sizes) * has_candidate

    shared = np.flatnonzero(totals)
    routing = (
        messages["bucket"].to_numpy(),
        messages["batch"].to_numpy(),
        np.searchsorted(shared, offsets),
    )
    return pa.table(
        _pack_messages(
            *routing,
            keys=keys[shared],
            counts=totals[shared],
            holders=doc_indices[shared],
        )
    )


def _build_profiles(
    messages: pa.Table, threshold: Fraction, subset_size: int
) -> pa.Table:
    messages = messages.take(pc.sort_indices(messages["bucket"]))
    manifest, responses = messages[:1], messages[1:]
    documents = _unpack_field(manifest, "documents").values.view(_DOCUMENT_DTYPE)
    manifest_counts, manifest_doc_indices = (
        _unpack_field(manifest, name).values for name in ("counts", "holders")
    )

    short_keys = _unpack_field(responses, "keys")
    totals, doc_indices = (
        _unpack_field(responses, name).values for name in ("counts", "holders")
    )
    keys = (
        np.repeat(responses["bucket"].to_numpy(), short_keys.sizes) << 32
        | short_keys.values
    )
    repeats = np.ones(len(keys), np.int64)
    repeats[doc_indices == _MULTIPLE_HOLDERS] = manifest_counts
    keys, totals, doc_indices = (
        np.repeat(values, repeats) for values in (keys, totals, doc_indices)
    )
    doc_indices[doc_indices == _MULTIPLE_HOLDERS] = manifest_doc_indices

    sizes = documents["size"].copy()
    shared_counts = np.bincount(doc_indices, minlength=len(documents))
    overlap_slack = shared_counts + (
        -sizes * threshold.numerator // threshold.denominator
    )
    can_match = overlap_slack >= 0
    eligible = np.flatnonzero(can_match[doc_indices])
    rarest_first = Ragged.of_sizes(
        eligible[np.lexsort((totals[eligible], doc_indices[eligible]))],
        shared_counts * can_match,
    )
    prefix_lengths = np.minimum(overlap_slack + subset_size, shared_counts) * can_match
    prefix_indices = rarest_first.values[
        spans(rarest_first.bounds[:-1], prefix_lengths)
    ]
    prefixes = Ragged.of_sizes(keys[prefix_indices], prefix_lengths)
    return pa.table(
        {
            "doc_id": documents["id"].copy(),
            "size": sizes,
            "digest": Ragged.of_sizes(
                documents["digest"].ravel(), np.full(len(documents), 2)
            ).to_binary(),
            "unshared": sizes - shared_counts,
            "prefix": prefixes.to_lists(),
            "postings": prefixes.reduce(np.add, totals[prefix_indices], np.float64),
        }
    )


def _pack_messages(
    bucket_ids, batch_ids, offsets: np.ndarray | None, **fields: np.ndarray
) -> pa.RecordBatch:
    """Pack arrays into messages split at ``offsets``, or into a single message if ``offsets`` is None."""
    packed = dict.fromkeys(_PACKED_DTYPES, pa.nulls(len(bucket_ids), pa.binary()))
    for name, values in fields.items():
        packed[name] = Ragged(
            values, np.array([0, len(values)]) if offsets is None else offsets
        ).to_binary()
    return pa.record_batch({"bucket": bucket_ids, "batch": batch_ids, **packed})


def _unpack_field(messages: pa.Table, name: str) -> Ragged:
    data = Ragged.of_bytes(messages[name].combine_chunks())
    dtype = np.dtype(_PACKED_DTYPES[name])
    return Ragged(data.values.view(dtype), data.bounds // dtype.itemsize)
