"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002), bucketed by Golay-code keys.

Each fingerprint is split into three segments. Two fingerprints within Hamming distance 2 share one segment, and their
next segments are close enough to decode to a common codeword. A bucket key therefore combines one exact segment with
the index of a codeword near the next segment. This gives about sixteen keys per fingerprint and no false negatives.
Candidates in a bucket are verified by exact Hamming distance, and emitted as a spanning forest instead of all pairs.

Fingerprints are deduplicated first, but a large cluster of near-duplicates can still produce an oversized bucket.
Its members are re-bucketed with a few hexadecimal digits masked out, which puts a fixed bound on the bucket size.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from matinee.arguments import require_positive
from matinee.functions import arrays
from matinee.functions.names import quoted, unique_column_name
from matinee.llm.batches import to_byte_buffer, apply_kernel, sanitize_text
from matinee.llm.golay import with_golay_keys
from matinee.llm.groups import connected_components, with_group_aggregates
from matinee.llm.words import Words
from matinee.operators.skew import lookup
from matinee.runtime import materialize, measured, written

# Bit offset and length of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
HEX_DIGITS = 16
MAX_DISTANCE = 3
HASH_SEED = 42


@dataclass(frozen=True)
class SimHash:
    """Links documents whose 64-bit fingerprints are within the given Hamming ``distance`` (at most three).

    Attributes:
        shingle_words: number of words per shingle. A shorter text is treated as a single shingle.
        crowd: bucket size above which a bucket is split. Affects only how work is partitioned, not the result.
    """

    shingle_words: int = 5
    distance: int = 2
    crowd: int = 256

    def __post_init__(self) -> None:
        require_positive(shingle_words=self.shingle_words, crowd=self.crowd)
        if not 0 <= self.distance <= MAX_DISTANCE:
            raise ValueError(
                f"distance must lie between 0 and {MAX_DISTANCE}, not {self.distance}"
            )

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add a ``fingerprint`` column with the SimHash of the full text as sixteen hexadecimal digits.

        Each bit is a majority vote over the XXH64 hashes (seed 42) of all shingles, including duplicates; ties give 0.
        ASCII letters are lowercased. Null texts and texts with no words have a fingerprint of zero.
        """
        bits = apply_kernel(self._fingerprints, "long", sanitize_text())
        return docs.withColumn(
            "fingerprint", F.lpad(F.lower(F.hex(bits)), HEX_DIGITS, "0")
        )

    def group(self, df: DataFrame) -> DataFrame:
        """Cluster by ``fingerprint``, adding ``component_id`` (the connected component's minimum doc_id) and ``kept``.

        The input is written once and then joined, so drop unneeded columns first. ``kept`` is true where doc_id equals
        ``component_id``, including on duplicates of that row. Rows with a null id are linked as usual, but never
        supply the component id. Null fingerprints match nothing.
        """
        key_col = unique_column_name("bits", df)
        component_col = unique_column_name("component", df)
        keyed = written(
            df.withColumn(key_col, F.conv("fingerprint", 16, -10).cast("long")),
            "fingerprints",
        )
        nodes = keyed.groupBy(F.col(key_col).alias("node")).agg(
            F.count("*").alias("count"), F.min("doc_id").alias("id")
        )
        nodes, metrics = measured(nodes, busiest=F.max("count"))
        components = connected_components(
            self.links(nodes.select("node").dropna())
        ).join(nodes.drop("count"), "node")
        min_ids = with_group_aggregates(
            components, "component", smallest=F.min("id")
        ).select("node", "smallest")
        labels = (
            nodes.join(min_ids, "node", "left")
            .select("node", F.coalesce("smallest", "id"))
            .toDF(key_col, component_col)
        )
        counts = nodes.withColumnRenamed("node", key_col)
        joined = lookup(
            keyed, labels, key_col, "left", metrics["busiest"] or 0, counts=counts
        )
        component_id = F.coalesce(component_col, "doc_id")
        new_columns = {
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("doc_id")),
        }
        return (
            joined.select(*map(quoted, df.columns), component_col)
            .withColumns(new_columns)
            .drop(component_col)
        )

    def label(self, docs: DataFrame) -> DataFrame:
        """Apply ``fingerprint`` and then ``group``. Documents with no words form a single component."""
        return self.group(self.fingerprint(docs))

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges spanning the exact components of the Hamming-distance graph of distinct 64-bit ``node`` values."""
        candidates = materialize(
            with_group_aggregates(self.keys(fingerprints), "key", min_count=2)
        )
        oversized = (
            candidates.where(F.col("count") > self.crowd).select("node").distinct()
        )
        members = F.sort_array(F.collect_list("node")).alias("members")
        small_buckets = (
            candidates.where(F.col("count") <= self.crowd).groupBy("key").agg(members)
        )
        split_buckets = (
            self._split(oversized)
            .groupBy("mask", "rest")
            .agg(members)
            .where("size(members) > 1")
        )
        buckets = (
            small_buckets.select("members")
            .union(split_buckets.select("members"))
            .distinct()
        )
        with_roots = buckets.withColumn(
            "roots", apply_kernel(self._roots, "array<long>", F.col("members"))
        )
        return with_roots.select(F.inline(F.arrays_zip("members", "roots"))).where(
            "members != roots"
        )

    def keys(self, fingerprints: DataFrame) -> DataFrame:
        """Return one row per ``node`` and bucket ``key``.

        At distance 3, all segments may differ, but two consecutive segments always differ by at most two bits each.
        Both parts of the key are therefore codeword indices at that distance.
        """
        segments = [
            F.shiftrightunsigned("node", offset).bitwiseAND(2**length - 1)
            for offset, length in SEGMENTS
        ]
        pairs = [
            F.struct(
                F.lit(rotation).cast("long").alias("turn"),
                segment.alias("lead"),
                next_segment.alias("following"),
            )
            for rotation, (segment, next_segment) in enumerate(
                zip(segments, [*segments[1:], segments[0]])
            )
        ]
        parts = with_golay_keys(
            fingerprints.select("node", F.inline(F.array(*pairs))),
            F.col("following"),
            "index",
        )
        if self.distance >= len(SEGMENTS):
            parts = with_golay_keys(parts, F.col("lead"), "near_lead").withColumn(
                "lead", F.col("near_lead")
            )
        return parts.select(
            "node",
            (F.shiftleft("turn", 48) + F.shiftleft("lead", 16) + F.col("index")).alias(
                "key"
            ),
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        """Compute each text's SimHash, normalizing whitespace so that shingles can be hashed as slices of the text."""
        words = Words.split(*to_byte_buffer(pc.ascii_lower(texts)))
        (data, offsets), sizes = words.spaced(), np.minimum(
            words.counts, self.shingle_words
        )
        counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
        starts = arrays.concat_ranges(arrays.start_offsets(words.counts), counts)
        spans = map(
            slice,
            memoryview(offsets[starts]),
            memoryview(offsets[starts + np.repeat(sizes, counts)] - 1),
        )
        hashes = map(
            xxh64_intdigest, map(data.tobytes().__getitem__, spans), repeat(HASH_SEED)
        )
        return majority_bits(
            arrays.to_list_array(counts, np.fromiter(hashes, np.uint64, len(starts)))
        )

    def _split(self, fingerprints: DataFrame) -> DataFrame:
        """Mask each combination of ``distance`` hex digits. At most 16 ** ``distance`` nodes share a masked value."""
        cleared = [
            sum(15 << 4 * digit for digit in digits)
            for digits in combinations(range(HEX_DIGITS), self.distance)
        ]
        masks = ", ".join(
            f"{mask}L" for mask in (~np.array(cleared, np.uint64)).view(np.int64)
        )
        with_masks = fingerprints.selectExpr("node", f"explode(array({masks})) AS mask")
        return with_masks.selectExpr("*", "node & mask AS rest")

    def _roots(self, buckets: pa.Array) -> pa.ListArray:
        """Map each member to the first member of its connected component within the bucket, using exact distances."""
        members = arrays.flat(buckets)
        sizes = arrays.list_lengths(buckets)
        roots = np.empty_like(members)
        for _, indices in arrays.batch_by_length(
            arrays.start_offsets(sizes), sizes, HEX_DIGITS
        ):
            bits = members[indices].view(np.uint64)
            size = indices.shape[1]
            adjacency = (
                np.bitwise_count(bits[:, :, None] ^ bits[:, None]) <= self.distance
            )
            prev_labels = None
            labels = adjacency.argmax(axis=2)
            while not np.array_equal(prev_labels, labels):
                prev_labels = labels
                labels = np.where(adjacency, labels[:, None], size).min(axis=2)
                labels = np.take_along_axis(labels, labels, axis=1)
            roots[indices] = np.take_along_axis(members[indices], labels, axis=1)
        return arrays.to_list_array(sizes, roots)


def majority_bits(hashes: pa.Array) -> pa.Array:
    """Return the bitwise majority of each list of 64-bit hashes. Ties give 0."""
    counts = arrays.list_lengths(hashes).astype(np.int64)
    non_empty = counts > 0
    starts = arrays.start_offsets(counts)
    byte_planes = np.ascontiguousarray(
        arrays.flat(hashes).view(np.uint8).reshape(-1, 8).T
    )
    result = np.zeros((len(counts), 8), np.uint8)
    for bit in range(8):
        votes = np.add.reduceat(
            byte_planes >> bit & 1, starts[non_empty], axis=1, dtype=np.int32
        )
        result[non_empty] |= (votes > counts[non_empty] // 2).T.astype(np.uint8) << bit
    return pa.array(result.view(np.int64).ravel())
