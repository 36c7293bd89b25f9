"""Distributed lookup of corpus-wide counts for each document's fingerprints.

One Spark row per fingerprint would cost about 30 bytes and a microsecond. Instead, the corpus is
partitioned into *shards* of a few megabytes and the fingerprints into *buckets*, and each
shard-bucket pair exchanges one packed request row and one packed response row:

1. Each shard pre-aggregates its fingerprints and sends each distinct one with its count. A bucket
   therefore receives even a hot key at most once per shard.
2. Each bucket indexes the *entries* it receives and counts the *probes* that match each one.
3. Counts are returned in request order, so no positions are shuffled in either direction. The
   shard recomputes its fingerprints to map the counts back to them.

As the corpus grows, the number of shards and buckets increases while their size stays bounded.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from gustline.llm.arrays import run_start_mask, pack_binary_column, unpack_binary_column

SHARD_BYTES = 4 << 20
MIN_SHARD_BYTES = 64 << 10
FINGERPRINTS_PER_BUCKET = 1 << 20

# Requests with `asks` set contain entries. Entries that are not also probes have a count of zero.
REQUESTS_SCHEMA = (
    "shard int, bucket int, asks boolean, fingerprints binary, counts binary"
)
RESPONSES_SCHEMA = "shard int, bucket int, topic string, counts binary"


def choose_shard_count(spark: SparkSession, n_bytes: int, shard_bytes: int) -> int:
    """Return a shard count that bounds shard size and uses all cores. It never affects results."""
    parallelism = min(
        2 * spark.sparkContext.defaultParallelism, n_bytes // MIN_SHARD_BYTES
    )
    return max(1, parallelism, math.ceil(n_bytes / shard_bytes))


def cogroup_by_shard(
    shards: DataFrame,
    side_input: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema,
) -> DataFrame:
    """Cogroup `shards` and `side_input` on `shard` and apply `func` to each pair of groups."""
    return (
        shards.groupBy("shard")
        .cogroup(side_input.groupBy("shard"))
        .applyInArrow(func, schema)
    )


@dataclass(frozen=True)
class FingerprintLookup:
    """A single request-response exchange of fingerprint counts.

    Fingerprints are one uint64 array, or two if `n_hashes` is 2. The high 32 bits of the first hash
    select the bucket and are not sent. With one hash, collisions therefore inflate about 1 in 4,000
    counts, which is acceptable for filtering. With two, the probability of a wrong count is 2**-76.
    """

    topic: str
    expected_probes: int
    n_hashes: int = 1

    @property
    def n_buckets(self) -> int:
        min_buckets = min(16, self.expected_probes >> 14)
        return max(
            1, min_buckets, math.ceil(self.expected_probes / FINGERPRINTS_PER_BUCKET)
        )

    def request(
        self,
        shard: pa.Table,
        entries: np.ndarray,
        probes: np.ndarray | None = None,
        holders: np.ndarray | None = None,
    ) -> pa.Table:
        """Build a shard's requests for the number of probes matching each entry.

        By default the entries are also the probes. If `holders` gives each entry's owner, equal
        entries count as one when they share an owner and as two otherwise.
        """
        index = _Index.of(*np.atleast_2d(entries))
        if probes is not None:
            probe_index = _Index.of(*np.atleast_2d(probes))
            entry_requests = self._pack(
                shard, index, np.zeros_like(index.sizes), asks=True
            )
            return pa.concat_tables(
                [
                    entry_requests,
                    self._pack(shard, probe_index, probe_index.sizes, asks=False),
                ]
            )
        if holders is None:
            return self._pack(shard, index, index.sizes, asks=True)
        has_multiple_owners = index.reduce(np.minimum, holders) < index.reduce(
            np.maximum, holders
        )
        return self._pack(shard, index, 1 + has_multiple_owners, asks=True)

    def replies(self, requests: DataFrame) -> DataFrame:
        return requests.groupBy("bucket").applyInArrow(
            lambda bucket: self._reply(bucket), RESPONSES_SCHEMA
        )

    def counts(self, responses: pa.Table, entries: np.ndarray) -> np.ndarray:
        """Return the count of each entry the shard requested. `entries` may be in any order."""
        topic_responses = responses.filter(
            pc.equal(responses["topic"], self.topic)
        ).sort_by("bucket")
        return _Index.of(*np.atleast_2d(entries)).spread(
            unpack_binary_column(topic_responses["counts"], np.uint32)[0]
        )

    def _pack(
        self, shard: pa.Table, index: "_Index", counts: np.ndarray, asks: bool
    ) -> pa.Table:
        first_hash, *other_hashes = index.keys
        buckets = (first_hash >> 32) * self.n_buckets >> 32
        starts = np.flatnonzero(run_start_mask(buckets))
        offsets = np.append(starts, len(buckets))
        hash_halves = [column.view(np.uint32).reshape(-1, 2) for column in other_hashes]
        payload = np.column_stack([first_hash.astype(np.uint32), *hash_halves])
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(starts)),
                "bucket": buckets[starts].astype(np.int32),
                "asks": np.full(len(starts), asks),
                "fingerprints": pack_binary_column(offsets, payload),
                "counts": pack_binary_column(offsets, counts.astype(np.uint32)),
            }
        )

    def _reply(self, requests: pa.Table) -> pa.Table:
        payload_dtype = np.dtype([("low", "<u4"), ("second", "<u8")][: self.n_hashes])
        fingerprints, offsets = unpack_binary_column(
            requests["fingerprints"], payload_dtype
        )
        index = _Index.of(
            *(fingerprints[name].copy() for name in reversed(payload_dtype.names))
        )
        totals = index.reduce(
            np.add, unpack_binary_column(requests["counts"], np.uint32)[0]
        )
        counts = index.spread(np.minimum(totals, 0xFFFFFFFF).astype(np.uint32))
        responses = {
            "shard": requests["shard"],
            "bucket": requests["bucket"],
            "topic": pa.repeat(self.topic, len(requests)),
            "counts": pack_binary_column(offsets, counts),
        }
        return pa.table(responses).filter(requests["asks"])


@dataclass(frozen=True)
class _Index:
    """Sort-based index that groups equal fingerprints.

    `keys` holds the distinct fingerprints, `order` the sort permutation, and `starts` the offset of
    each key's group in sorted order.
    """

    keys: list[np.ndarray]
    order: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, first: np.ndarray, *others: np.ndarray) -> "_Index":
        # Sorting on one column is several times faster than on two, and almost always sufficient.
        order = np.argsort(first)
        sorted_columns = [column[order] for column in (first, *others)]
        if others and np.any(
            run_start_mask(*sorted_columns) != run_start_mask(sorted_columns[0])
        ):
            order = np.lexsort([*others, first])
            sorted_columns = [column[order] for column in (first, *others)]
        starts = np.flatnonzero(run_start_mask(*sorted_columns))
        return cls([column[starts] for column in sorted_columns], order, starts)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.order))

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-fingerprint `values` by key using `ufunc`."""
        return ufunc.reduceat(values[self.order], self.starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand per-key `values` to one value per fingerprint, in input order."""
        result = np.empty(len(self.order), values.dtype)
        result[self.order] = np.repeat(values, self.sizes)
        return result
