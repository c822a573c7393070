"""Near-duplicate detection using MinHash LSH with tensored banding, verified on full shingle sets.

Standard banding needs independent minhashes for each of its L tables. Here each text gets only about sqrt(2 L) *half
keys* of four minhashes, and every pair of them forms the key of one table (Andoni and Indyk, 2006).

Buckets are never expanded into pairs. Each bucket has one member as its *pivot*, and a pivot's *candidate group* is
the union of its buckets. Every text is first compared with a single pivot, which resolves nearly all duplicate clusters
in linear time. Groups that still span several connected components are then compared exactly, in tiles of bounded size
that return spanning forests.

Pages generated from the same template produce many large, overlapping groups. These are merged into one ``family``, so
that each pair of such texts is compared once rather than once per group. Hashes are only used to generate candidates:
every edge is verified on the words of the shingles.
"""

from __future__ import annotations

import itertools
from collections import Counter
from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.arguments import require_positive, require_fraction
from matinee.functions.arrays import (
    chunk_slices,
    flat,
    list_lengths,
    to_list_array,
    owners,
    start_offsets,
)
from matinee.functions.hashing import hash_bucket, explode_buckets
from matinee.functions.names import unique_column_name
from matinee.llm.batches import (
    to_byte_buffer,
    apply_kernel,
    to_struct_array,
    sanitize_text,
)
from matinee.llm.copies import DistinctTexts
from matinee.llm.groups import connected_components, with_group_aggregates
from matinee.llm.words import GOLDEN, Words, mix64, sums_per_text
from matinee.operators.skew import lookup
from matinee.runtime import (
    TaskSizes,
    counted,
    materialize,
    get_work_accumulator,
    written,
)

HALF_WIDTH = 4
# Approximate cap on the number of texts in one block of a tile, regardless of their length.
TEXTS_PER_BLOCK = 1024
# Candidate groups with more members than this are flagged as large (is_crowded).
LARGE_GROUP_SIZE = 32
# Number of shingle columns per matrix multiplication.
PRODUCT_WIDTH = 1024

Numbers = TypeVar("Numbers", Column, np.ndarray)


@dataclass(frozen=True)
class NearDuplicates:
    """Matches documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lower-cased. A text with fewer than ``shingle_words`` words is a single shingle, and a text with
    no words never matches. There are no false positives. The false negative probability is at most ``miss`` for a pair
    exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss: float = 1e-5

    def __post_init__(self) -> None:
        require_positive(shingle_words=self.shingle_words)
        require_fraction(threshold=self.threshold, miss=self.miss)

    @property
    def n_halves(self) -> int:
        """The minimum number of half keys for a pair at the threshold to share two with probability >= 1 - ``miss``."""
        p_match = self.threshold**HALF_WIDTH
        return next(
            m
            for m in itertools.count(2)
            if (1 - p_match) ** (m - 1) * (1 - p_match + m * p_match) <= self.miss
        )

    def label(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles``, ``component_id`` (the smallest doc_id in the connected component) and ``kept``.

        A document is kept if its id equals ``component_id``. Rows with a null id are matched as usual but never supply
        the component id; they are kept only if every id in their component is null.
        """
        texts, components = self._components(docs)
        annotations = texts.table.join(
            components.select("text_id", "component_id"), "text_id", "left"
        ).select(
            "text_key",
            "n_shingles",
            F.coalesce("component_id", "first_id").alias("component_id"),
        )

        def build_label_columns(text: Column) -> dict[str, Column]:
            component = F.when(text.n_shingles > 0, text.component_id).otherwise(
                F.col("doc_id")
            )
            is_canonical = component.eqNullSafe(F.col("doc_id"))
            return {
                "n_shingles": text.n_shingles,
                "component_id": component,
                "kept": is_canonical,
            }

        return texts.annotate(annotations, build_label_columns)

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the row with the smallest id per component. Ties are broken arbitrarily."""
        texts, components = self._components(docs)
        duplicates = (
            texts.table.join(components, "text_id", "left")
            .where("component IS NOT NULL OR count > 1 AND n_shingles > 0")
            .selectExpr(
                "text_key",
                "coalesce(component, text_id) AS group",
                "coalesce(component_id, first_id) AS id",
            )
        )
        key = unique_column_name("copy_of", docs)
        tagged = texts.annotate(duplicates, lambda group: {key: group})
        is_canonical = F.col(key).isNotNull() & F.col(key).id.eqNullSafe(
            F.col("doc_id")
        )
        return (
            tagged.where(F.col(key).isNull())
            .union(tagged.where(is_canonical).dropDuplicates([key]))
            .drop(key)
        )

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return the 64-bit hashes of each text's distinct shingles."""
        words = _split_words(texts)
        hashes, counts = words.grams(self.shingle_words)
        is_first = _first_occurrence_mask(
            pd.factorize(words.numbered_grams(self.shingle_words)[0])[0], owners(counts)
        )
        return to_list_array(
            sums_per_text(is_first, counts), hashes[is_first].view(np.int64)
        )

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's ``n_shingles`` and half keys. Keys are seeded by position, so equal keys share one."""
        shingle_sets = self.shingles(texts)
        counts = list_lengths(shingle_sets).astype(np.int64)
        values = flat(shingle_sets).astype(np.uint32)
        starts = start_offsets(counts)[counts > 0]
        seeds = mix64(
            np.arange(1, self.n_halves * HALF_WIDTH + 1, dtype=np.uint64) * GOLDEN
        )
        half_keys = np.zeros((self.n_halves, len(starts)), np.uint64)
        for i, seed in enumerate(seeds):
            permuted = values * (seed.astype(np.uint32) | 1) + (seed >> 32).astype(
                np.uint32
            )
            key_idx = i // HALF_WIDTH
            half_keys[key_idx] = mix64(
                half_keys[key_idx] + seed + np.minimum.reduceat(permuted, starts)
            )
        keys = to_list_array(
            (counts > 0) * self.n_halves, half_keys.T.ravel().view(np.int64)
        )
        return to_struct_array(n_shingles=counts, halves=keys)

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as collision-free integer codes, and the number of codes per text."""
        shingle_ids, counts = _split_words(texts).numbered_grams(self.shingle_words)
        codes = pd.factorize(shingle_ids)[0]
        is_first = _first_occurrence_mask(codes, owners(counts))
        return codes[is_first], sums_per_text(is_first, counts)

    def _are_linked(self, pairs: pa.Array) -> pa.Array:
        """Check whether each newline-separated pair of texts meets the similarity threshold."""
        codes, sizes = self._sets(pc.split_pattern(pairs, "\n").flatten())
        totals = sizes.reshape(-1, 2).sum(axis=1)
        union_sizes = sums_per_text(
            _first_occurrence_mask(codes, owners(totals)), totals
        )
        return pa.array(self._reaches(totals - union_sizes, union_sizes))

    def _reaches(self, intersection: Numbers, union: Numbers) -> Numbers:
        """Check whether ``intersection / union`` is at least the threshold, using exact arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * threshold.denominator >= union * threshold.numerator

    def _components(self, docs: DataFrame) -> tuple[DistinctTexts, DataFrame]:
        """Return the distinct texts, and the ``component`` and ``component_id`` of each matched ``text_id``."""
        texts = DistinctTexts.of(
            docs,
            apply_kernel(
                self.sketches, "n_shingles long, halves array<long>", sanitize_text()
            ),
        )
        groups, n_members = counted(_build_candidate_groups(texts.table))
        fetched = texts.fetch(groups.select("text_id").distinct())
        lines = materialize(
            fetched.select(
                "text_id", F.replace("text", F.lit("\n"), F.lit(" ")).alias("text")
            )
        )
        components = connected_components(
            self._links_to_pivots(groups, lines, n_members)
        )
        members = groups.drop("buckets").join(
            components.withColumnRenamed("node", "text_id"), "text_id", "left"
        )
        members, n_unresolved = counted(
            _filter_unresolved_groups(
                members.withColumn("component", F.coalesce("component", "text_id"))
            )
        )
        if n_unresolved:
            members, n_unresolved = counted(
                _filter_unresolved_groups(
                    members.join(self._linkable(members, lines), "text_id")
                )
            )
        if n_unresolved:
            components = connected_components(
                components.union(
                    self._links_in_tiles(_merge_candidate_groups(members), lines)
                )
            )
        matched = components.toDF("text_id", "component").join(
            texts.table.select("text_id", "first_id"), "text_id"
        )
        labelled = with_group_aggregates(
            matched, "component", component_id=F.min("first_id")
        )
        return texts, labelled.select("text_id", "component", "component_id")

    def _links_to_pivots(
        self, groups: DataFrame, lines: DataFrame, n_members: int
    ) -> DataFrame:
        """Return the verified edges between each text and the pivot it shares the most buckets with."""
        best_pivot = F.max_by("pivot", F.struct("buckets", -F.col("pivot"))).alias(
            "pivot"
        )
        pairs = groups.where("pivot != text_id").groupBy("text_id").agg(best_pivot)
        joined = lookup(
            pairs.join(lines, "text_id"),
            lines.toDF("pivot", "other"),
            "pivot",
            "inner",
            n_members,
            pairs,
        )
        is_match = apply_kernel(
            self._are_linked, "boolean", F.concat_ws("\n", "text", "other")
        )
        return (
            joined.withColumn("linked", is_match)
            .where("linked")
            .select("text_id", "pivot")
        )

    def _linkable(self, members: DataFrame, lines: DataFrame) -> DataFrame:
        """Return the ``text_id`` and ``size`` of members that share enough shingles with other components to match.

        No other member can gain an edge. This prunes, in linear time, the many texts that only share a passage.
        """
        texts = members.select("text_id", "component").distinct().join(lines, "text_id")
        sets = materialize(
            texts.withColumn(
                "set", apply_kernel(self.shingles, "array<long>", F.col("text"))
            ).drop("text")
        )
        with_size = sets.withColumn("size", F.size("set").cast("long"))
        exploded = with_size.select(
            "text_id", "component", "size", F.explode("set").alias("key")
        )
        flagged = with_group_aggregates(
            exploded, "key", min_count=2, mixed=F.min("component") < F.max("component")
        )
        overlap_counts = flagged.where("mixed").groupBy("text_id", "size").count()
        return overlap_counts.where(self._reaches(F.col("count"), F.col("size"))).drop(
            "count"
        )

    def _links_in_tiles(self, members: DataFrame, lines: DataFrame) -> DataFrame:
        """Return enough verified edges to recover the connected components within each candidate group.

        A group's largest component is its core. Core and non-core members are hashed into separate blocks, and each
        non-core block is compared with every block. Pairs of core blocks are skipped, as they are already connected.
        """
        capacity = max(1, TaskSizes.of(lines.sparkSession).tile_entries // 8)
        metrics = get_work_accumulator(lines.sparkSession)
        load = F.sum(
            F.least(F.col("size") / capacity + 1 / TEXTS_PER_BLOCK, F.lit(1))
        ).alias("load")
        layouts = (
            members.groupBy("pivot", "component")
            .agg(load)
            .groupBy("pivot")
            .agg(
                F.max_by("component", "load").alias("core"),
                F.ceil(F.max("load")).alias("core_blocks"),
                F.ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
            )
        )
        in_core = F.col("component") == F.col("core")
        n_noncore = F.col("stray_blocks")
        n_core = F.col("core_blocks")
        block = F.when(in_core, n_noncore + hash_bucket(n_core, "text_id")).otherwise(
            hash_bucket(n_noncore, "text_id")
        )
        tiled = (
            lookup(members, materialize(layouts), "pivot")
            .join(lines, "text_id")
            .withColumn("block", block)
            .withColumn(
                "partner",
                explode_buckets(
                    F.when(in_core, n_noncore).otherwise(n_noncore + n_core)
                ),
            )
            .selectExpr(
                "pivot",
                "least(block, partner) AS low",
                "greatest(block, partner) AS high",
                "block <= partner AS asks",
                "component",
                "text",
            )
        )

        def find_edges(tile: pa.Table) -> pa.Table:
            metrics.add(Counter(tile_bytes=tile.nbytes))
            (codes, sizes), is_query = (
                self._sets(tile["text"].combine_chunks()),
                tile["asks"].to_numpy(),
            )
            overlaps = _count_shared_shingles(codes, sizes, is_query)
            is_match = self._reaches(overlaps, sizes[is_query, None] + sizes - overlaps)
            return _spanning_forest(is_match, is_query, tile["component"].to_numpy())

        return tiled.groupBy("pivot", "low", "high").applyInArrow(
            find_edges, "node long, component long"
        )


def _build_candidate_groups(texts: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with every ``text_id`` in its group, itself included, and count their shared ``buckets``."""
    half_keys = texts.select("text_id", F.explode("halves").alias("half"))
    # A table key can only collide if both of its half keys do, so skip building the other keys.
    shared = with_group_aggregates(half_keys, "half", min_count=2).groupBy("text_id")
    per_text = materialize(
        shared.agg(F.sort_array(F.collect_list("half")).alias("halves")).where(
            "size(halves) > 1"
        )
    )
    keys = (
        per_text.selectExpr("text_id", "halves", "posexplode(halves) AS (at, first)")
        .selectExpr(
            "text_id", "first", "explode(slice(halves, at + 2, size(halves))) AS second"
        )
        .select("text_id", F.xxhash64("first", "second").alias("key"))
    )
    buckets = with_group_aggregates(keys, "key", min_count=2, pivot=F.min("text_id"))
    return buckets.groupBy("pivot", "text_id").agg(F.count("*").alias("buckets"))


def _filter_unresolved_groups(members: DataFrame) -> DataFrame:
    """Keep the members of groups that span multiple components, and flag large groups as ``is_crowded``."""
    flagged = with_group_aggregates(
        written(members, "circles"),
        "pivot",
        mixed=F.min("component") < F.max("component"),
    )
    return (
        flagged.where("mixed")
        .withColumn("is_crowded", F.col("count") > LARGE_GROUP_SIZE)
        .drop("mixed", "count")
    )


def _merge_candidate_groups(members: DataFrame) -> DataFrame:
    """Merge each group fully covered by large groups into the one with the smallest pivot. No pair is lost."""
    min_pivots = (
        members.where("is_crowded")
        .groupBy("text_id")
        .agg(F.min("pivot").alias("first"))
    )
    merged_pivot = F.when(F.count("first") == F.count("*"), F.min("first"))
    merged = with_group_aggregates(
        members.join(min_pivots, "text_id", "left"), "pivot", family=merged_pivot
    )
    return materialize(
        merged.selectExpr(
            "coalesce(family, pivot) AS pivot", "text_id", "component", "size"
        ).distinct()
    )


def _split_words(texts: pa.Array) -> Words:
    return Words.split(*to_byte_buffer(pc.ascii_lower(texts)))


def _first_occurrence_mask(codes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each code in its group. Codes must be small integers, and groups contiguous."""
    packed = np.sort(codes << 32 | np.arange(len(codes)))
    positions = packed & (2**32 - 1)
    is_first = np.ones(len(codes), bool)
    is_first[positions[1:]] = (np.diff(packed >> 32) != 0) | (
        np.diff(groups[positions]) != 0
    )
    return is_first


def _count_shared_shingles(
    codes: np.ndarray, sizes: np.ndarray, is_query: np.ndarray
) -> np.ndarray:
    """Count the shingles that each set selected by ``is_query`` shares with every other set."""
    set_ids = owners(sizes)
    is_shared = (np.bincount(codes) > 1) & (np.bincount(codes, is_query[set_ids]) > 0)
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    set_ids = set_ids[is_shared[codes]]
    overlaps = np.zeros((is_query.sum(), len(sizes)), np.int64)
    for chunk in chunk_slices(is_shared.sum(), PRODUCT_WIDTH):
        in_chunk = (columns >= chunk.start) & (columns < chunk.stop)
        rows, row_idx = np.unique(set_ids[in_chunk], return_inverse=True)
        incidence = np.zeros((len(rows), chunk.stop - chunk.start), np.float32)
        incidence[row_idx, columns[in_chunk] - chunk.start] = 1
        query_idx = (np.cumsum(is_query) - 1)[rows[is_query[rows]]]
        overlaps[np.ix_(query_idx, rows)] += (
            incidence[is_query[rows]] @ incidence.T
        ).astype(np.int64)
    return overlaps


def _spanning_forest(
    is_match: np.ndarray, is_query: np.ndarray, components: np.ndarray
) -> pa.Table:
    """Reduce the matching text pairs to at most one edge per component, preserving connectivity."""
    codes, node_ids = pd.factorize(components)
    left, right = np.nonzero(is_match)
    adjacency = np.zeros((len(node_ids), len(node_ids)), bool)
    adjacency[codes[is_query][left], codes[right]] = True
    adjacency |= adjacency.T
    roots = np.full(len(node_ids), -1)
    for root in range(len(node_ids)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    is_child = node_ids != node_ids[roots]
    return pa.table(
        {"node": node_ids[is_child], "component": node_ids[roots][is_child]}
    )
