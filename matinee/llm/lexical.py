"""Ranked reverse lexical search: index the queries (items) and stream the corpus through the index.

There are far fewer items than documents, so an inverted index over the items' terms is broadcast, and corpus text and
postings are never shuffled. Each document's term counts are scored against the index and update a bounded heap per
item. Tasks return only their heaps, which are then merged. Items exceeding the broadcast limit are processed in blocks.

BM25 scores are computed in integer arithmetic, so they do not depend on summation order.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.arguments import require_positive
from matinee.functions import arrays
from matinee.functions.hashing import hash_bucket
from matinee.functions.ranking import top_n
from matinee.llm.batches import (
    BATCH_BYTES,
    to_byte_buffer,
    apply_kernel,
    from_byte_buffer,
    to_struct_array,
    sanitize_text,
)
from matinee.llm.words import Words, ascii_lower, between
from matinee.runtime import TaskSizes, measured, written

# A term is a run of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Each posting counts as one narrow row toward the broadcast limit, plus one more per ROW_BYTES bytes of its term.
ROW_BYTES = 32
# Size limit (documents x postings) for one scoring batch.
MATCH_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class LexicalSearch:
    """Ranks documents for items by BM25, with ``k1`` given in tenths and ``b`` in percent.

    Given N documents that have terms and L terms in total, a term with document frequency df has IDF weight
    floor(1000 ln((2 N + 2) / (2 df + 1))). A document of n terms has length norm m = 100 - b + (b n N) div L. Each
    distinct item term with term frequency tf contributes its weight times (10^9 tf) div (1000 tf + k1 m).
    """

    depth: int = 10
    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self) -> None:
        require_positive(depth=self.depth, k1_tenths=self.k1_tenths)
        if not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"b_percent must lie between 0 and 100, not {self.b_percent}"
            )

    def search(self, items_df: DataFrame, docs_df: DataFrame) -> DataFrame:
        """Return ``rank``, ``doc_id`` and ``score`` of the top ``depth`` documents scoring above 0 per ``item_id``.

        Both inputs need a ``text`` column, read in full and ASCII-lowercased; extra columns are ignored. Ties go to
        the smaller id. Text that is null or has no terms matches nothing, and an empty input returns no rows.
        Documents are not deduplicated, and those with a null id only contribute to corpus statistics. Rows of
        ``items_df`` that share an id, including null, are merged into one item with the union of their terms.
        """
        partial_dfs = [self._heaps(block_df, docs_df) for block_df in _blocks(items_df)]
        ranked_df = top_n(
            reduce(DataFrame.union, partial_dfs),
            ["item_id"],
            [F.desc("score"), "doc_id"],
            self.depth,
        )
        return ranked_df.select("item_id", "rank", "doc_id", "score")

    def _heaps(self, block_df: DataFrame, docs_df: DataFrame) -> DataFrame:
        """Return each task's top hits for one block of postings. Texts are tokenised once and term counts persisted."""
        sc = docs_df.sparkSession.sparkContext
        postings = block_df.toArrow().sort_by("term")
        terms, items = (
            postings[name].combine_chunks().dictionary_encode("encode")
            for name in ("term", "item_id")
        )
        vocabulary_bc = sc.broadcast(terms.dictionary.cast(pa.large_binary()))
        schema = "length long, terms array<int>, counts array<int>"
        bag_of_words = apply_kernel(
            lambda texts: term_counts(texts, vocabulary_bc.value),
            schema,
            sanitize_text(),
            BATCH_BYTES // 2,
        )
        term_counts_df, stats = measured(
            docs_df.select(
                F.col("doc_id").cast("long"), bag_of_words.alias("bag")
            ).select("doc_id", "bag.*"),
            lambda df: written(df, "term-counts"),
            documents=F.count_if(F.col("length") > 0),
            terms=F.sum("length"),
        )
        index_bc = sc.broadcast(
            {
                "item_ids": items.dictionary,
                "lengths": np.bincount(terms.indices.to_numpy()),
                "postings": items.indices.to_numpy(),
                "weights": _idf_weights(
                    term_counts_df, stats["documents"], len(terms.dictionary)
                ),
            }
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(**index_bc.value)
            heaps = BoundedHeaps(len(index.item_ids), self.depth)
            for batch in batches:
                for chunk in arrays.chunk_slices(
                    batch.num_rows, MATCH_BATCH_SIZE // len(index.postings)
                ):
                    heaps.offer(
                        batch["doc_id"][chunk].to_numpy(), index.scores(batch[chunk])
                    )
            yield heaps.as_batch(index.item_ids)

        relative_length_sql = f"CAST(length AS decimal(19)) * {self.b_percent * stats['documents']} div {stats['terms'] or 1}"
        damping = self.k1_tenths * (100 - self.b_percent + F.expr(relative_length_sql))
        matched_df = term_counts_df.where(
            "doc_id IS NOT NULL AND size(terms) > 0"
        ).withColumn("damping", damping)
        return matched_df.mapInArrow(
            score_partition,
            f"item_id {dict(block_df.dtypes)['item_id']}, doc_id long, score long",
        )


@dataclass(frozen=True)
class ItemIndex:
    """Inverted index of per-term weights, posting list lengths and flat ``postings`` (indices into ``item_ids``)."""

    item_ids: pa.Array
    weights: np.ndarray
    lengths: np.ndarray
    postings: np.ndarray

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        """Compute a (documents, items) score matrix from the ``terms``, ``counts`` and ``damping`` (k1 m) columns."""
        terms = arrays.flat(batch["terms"])
        counts = arrays.flat(batch["counts"]).astype(np.int64)
        doc_indices = arrays.owners(arrays.list_lengths(batch["terms"]))
        lengths = self.lengths[terms]
        term_scores = self.weights[terms] * (
            10**9 * counts // (1000 * counts + batch["damping"].to_numpy()[doc_indices])
        )
        items = self.postings[
            arrays.concat_ranges(arrays.start_offsets(self.lengths)[terms], lengths)
        ]
        scores = np.zeros((batch.num_rows, len(self.item_ids)), np.int64)
        np.add.at(
            scores.ravel(),
            np.repeat(doc_indices * scores.shape[1], lengths) + items,
            np.repeat(term_scores, lengths),
        )
        return scores


class BoundedHeaps:
    """One min-heap per item, holding its top ``depth`` documents seen so far."""

    def __init__(self, n_items: int, depth: int):
        self.depth = depth
        self.heaps = [[] for _ in range(n_items)]
        self.worst_score = np.zeros(n_items, np.int64)
        self.worst_id = np.full(n_items, np.iinfo(np.int64).min)

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the heaps from a (documents, items) score matrix, pruning non-competitive documents first."""
        is_candidate = (scores > self.worst_score) | (scores == self.worst_score) & (
            doc_ids[:, None] < self.worst_id
        )
        overfull_items = np.flatnonzero(is_candidate.sum(axis=0) > self.depth)
        if len(overfull_items):
            is_candidate[:, overfull_items] &= (
                scores[:, overfull_items]
                >= np.partition(scores[:, overfull_items], -self.depth, 0)[-self.depth]
            )
        rows, items = np.nonzero(is_candidate)
        for item, score, doc_id in zip(
            items.tolist(), scores[rows, items].tolist(), doc_ids[rows].tolist()
        ):
            heap = self.heaps[item]
            (heapq.heappush if len(heap) < self.depth else heapq.heappushpop)(
                heap, (score, -doc_id)
            )
            if len(heap) == self.depth:
                self.worst_score[item], self.worst_id[item] = heap[0][0], -heap[0][1]

    def as_batch(self, item_ids: pa.Array) -> pa.RecordBatch:
        entries = [
            (item, -negated_id, score)
            for item, heap in enumerate(self.heaps)
            for score, negated_id in heap
        ]
        items, doc_ids, scores = np.array(entries, np.int64).reshape(-1, 3).T
        return pa.record_batch(
            [item_ids.take(items), doc_ids, scores], ["item_id", "doc_id", "score"]
        )


def term_counts(texts: pa.Array, vocabulary: pa.Array) -> pa.StructArray:
    """Return each text's ``length`` in terms, its known ``terms`` as ``vocabulary`` indices, and their ``counts``."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    is_term_byte = (data >= 128) | between(data, "a", "z") | between(data, "0", "9")
    words = Words.split(data, offsets, ~is_term_byte)
    tokens = from_byte_buffer(
        data[is_term_byte], np.append(0, np.cumsum(words.lengths))
    )
    term_ids = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()
    packed_keys, counts = np.unique(
        (arrays.owners(words.counts) << 32 | term_ids)[term_ids >= 0],
        return_counts=True,
    )
    sizes = np.bincount(packed_keys >> 32, minlength=len(texts))
    terms, counts = (
        arrays.to_list_array(sizes, values.astype(np.int32))
        for values in (packed_keys, counts)
    )
    return to_struct_array(length=words.counts, terms=terms, counts=counts)


def _blocks(items_df: DataFrame) -> list[DataFrame]:
    """Split distinct (``item_id``, ``term``) pairs into blocks that exceed the broadcast limit by at most one item."""
    broadcast_limit = max(1, TaskSizes.of(items_df.sparkSession).broadcast_rows)
    terms = F.explode(
        F.array_distinct(
            F.regexp_extract_all(ascii_lower(sanitize_text()), F.lit(TERM_PATTERN), 0)
        )
    ).alias("term")
    estimated_rows = F.sum(1 + F.octet_length("term") / ROW_BYTES)
    postings_df, stats = measured(
        items_df.select("item_id", terms).distinct(), load=estimated_rows
    )
    item_sizes_df = postings_df.groupBy("item_id").agg(estimated_rows.alias("load"))

    def exceeds_limit(n_buckets: int) -> bool:
        block_sizes_df = item_sizes_df.groupBy(hash_bucket(n_buckets, "item_id")).agg(
            F.expr("sum(load) - max(load) AS others")
        )
        return not block_sizes_df.where(F.col("others") > broadcast_limit).isEmpty()

    n_blocks = math.ceil((stats["load"] or 1) / broadcast_limit)
    while n_blocks > 1 and exceeds_limit(n_blocks):
        n_blocks = math.ceil(1.25 * n_blocks)
    return [
        postings_df.where(hash_bucket(n_blocks, "item_id") == block_id)
        for block_id in range(n_blocks)
    ]


def _idf_weights(
    term_counts_df: DataFrame, n_documents: int, n_terms: int
) -> np.ndarray:
    """Compute the IDF weight of each term in a block from its document frequency in the whole corpus."""
    doc_freq_df = (
        term_counts_df.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    idf = F.floor(1000 * F.log((2 * n_documents + 2) / (2 * F.col("count") + 1)))
    idf_table = doc_freq_df.select("term", idf.alias("weight")).toArrow()
    weights = np.zeros(n_terms, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights
