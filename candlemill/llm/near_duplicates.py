"""Near-duplicate document detection, using BagMinHash over multisets (bags) of word shingles.

Documents with identical bags are deduplicated first. LSH banding of the signatures then puts similar
documents into the same bucket. Near duplicates share many buckets, so buckets with the same most
central member, their pivot, are merged into a candidate group. Groups are resolved in two passes,
neither of which materialises candidate pairs:

1. Each member is compared with the pivot, which merges any number of near duplicates in linear time.
2. Members outside the largest class are compared with the whole group, so no match is missed.
   Those with too many unique shingles are pruned first, as most pages from one template are.

Both passes work on tiles of bounded size. Matches are verified by the exact weighted Jaccard
similarity of the bags, and only edges that connect two different classes are kept.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from candlemill.functions.formulas import with_derived_columns, aggregate_by
from candlemill.llm.bag_minhash import compute_signatures
from candlemill.llm.batches import (
    Batches,
    to_bytes_list,
    to_binary_array,
    rebatch_by_size,
    flat,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_bounds,
    rebatch_by_group,
    split_words,
)
from candlemill.llm.corpus import (
    restore_document_schema,
    pack_other_columns,
    select_texts,
)
from candlemill.llm.scratch import scratch
from candlemill.operators.components import connected_components
from candlemill.operators.lookup import join_lookup
from candlemill.sources.workspace import checkpoint_result, stage_as_parquet

_SIGNATURE_SCHEMA = "doc_id long, bag_high long, bag_low long, weight long, sketch binary, buckets array<long>"

_SIGNATURE_BATCH_BYTES = 256 << 10
_TILE_BATCH_BYTES = 1 << 20
_PREFILTER_STDDEVS = 4.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle length and LSH parameters for near-duplicate detection.

    With these defaults, the false negative rate is 1 in 15,000 for a pair exactly at the threshold,
    and 1 in 3 million for a pair at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching signature slots for a pair to get an exact comparison."""
        expected = self.slots * self.threshold
        return expected - _PREFILTER_STDDEVS * math.sqrt(
            expected * (1 - self.threshold)
        )


def find_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_side: int = 128,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its near-duplicate component.

    Words are compared after lowercasing A-Z. A text shorter than a shingle is one shingle, and all
    texts without words form one class. Rows that share an id are treated as one document.
    """
    texts = select_texts(docs)
    bag_key = ["bag_high", "bag_low"]
    with scratch(docs.sparkSession) as materialise:
        signatures = materialise(
            texts.mapInArrow(
                partial(_compute_signature_batches, similarity), _SIGNATURE_SCHEMA
            )
        )
        dedup_aggs = {
            name: f"min({name})" for name in ("doc_id", "weight", "sketch", "buckets")
        }
        distinct_bags = materialise(aggregate_by(signatures, bag_key, **dedup_aggs))
        groups = _build_candidate_groups(distinct_bags)
        sketches = distinct_bags.select("doc_id", "weight", "sketch").join(
            groups, "doc_id", "semi"
        )
        candidates = materialise(texts.join(sketches.hint("shuffle_hash"), "doc_id"))

        edges = _links(_build_pivot_tiles(groups, tile_side), candidates, similarity)
        components = connected_components(edges)
        unresolved = _find_unresolved_members(
            groups, components, candidates, similarity
        )
        tiles = _prefilter_tiles(
            _outsider_tiles(unresolved, tile_side), candidates, similarity
        )
        components = connected_components(
            _links(tiles, candidates, similarity).union(components)
        )

        doc_nodes = signatures.select("doc_id", *bag_key).join(
            distinct_bags.selectExpr("doc_id node", *bag_key), bag_key
        )
        classes = doc_nodes.join(components, "node", "left")
        return stage_as_parquet(
            classes.selectExpr("doc_id", "coalesce(root, node) AS class_id")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per class from ``find_duplicate_classes``: the document with the smallest id."""
    canonical_ids = (
        find_duplicate_classes(docs, similarity)
        .filter("doc_id = class_id")
        .select("doc_id")
    )
    rows = select_texts(docs, pack_other_columns(docs)).join(
        canonical_ids.hint("shuffle_hash"), "doc_id", "semi"
    )
    rows = with_derived_columns(
        rows, copy="row_number() OVER (PARTITION BY doc_id ORDER BY text)"
    )
    return restore_document_schema(
        with_derived_columns(rows.filter("copy = 1"), new_text="text"), docs
    )


def _build_shingle_bags(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, their counts, and the number of hashes per text."""
    words, offsets = split_words(texts)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, to_bytes_list(words.dictionary)), np.uint64
    )
    # Zero-pad each text so that one shorter than a shingle still produces a full shingle.
    padded = np.insert(
        word_hashes[words.indices.to_numpy()], np.repeat(offsets[1:], length), 0
    )
    shingles = np.zeros(len(padded) - length + 1, np.uint64)
    for shift in range(length):
        shingles = mix64(shingles + padded[shift : shift + len(shingles)])
    shingle_counts = np.maximum(np.diff(offsets) - length + 1, 1)
    starts = offsets[:-1] + length * np.arange(len(texts))
    sorted_shingles = np.concatenate(
        [
            np.sort(shingles[start : start + n])
            for start, n in zip(starts, shingle_counts)
        ]
    )
    bounds = run_bounds(parent_indices(shingle_counts), sorted_shingles)
    sizes = np.diff(np.searchsorted(bounds, lengths_to_offsets(shingle_counts)))
    return sorted_shingles[bounds[:-1]], np.diff(bounds), sizes


def _compute_signature_batches(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", _SIGNATURE_BATCH_BYTES):
        elements, weights, sizes = _build_shingle_bags(
            batch["text"], similarity.shingle_words
        )
        encoded_bags = to_binary_array(
            mix64(elements) + weights.view(np.uint64), lengths_to_offsets(sizes)
        )
        bag_hashes = np.frombuffer(
            b"".join(map(xxh3_128_digest, to_bytes_list(encoded_bags))), np.int64
        )
        slots = mix64(
            compute_signatures(elements, weights, sizes, similarity.slots).view(
                np.uint64
            )
        )
        buckets = slots.reshape(-1, similarity.band_slots).sum(axis=1).view(np.int64)
        row_offsets = np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "bag_high": bag_hashes[::2],
                "bag_low": bag_hashes[1::2],
                "weight": np.add.reduceat(weights, lengths_to_offsets(sizes)[:-1]),
                "sketch": to_binary_array(
                    slots.astype(np.uint8).ravel(), row_offsets * similarity.slots
                ),
                "buckets": pa.ListArray.from_arrays(
                    row_offsets * similarity.bands, buckets
                ),
            }
        )


def _build_candidate_groups(distinct_bags: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with every document in the buckets where it is the most central member.

    Centrality is measured by ``reach``, the total size of a document's shared buckets.
    """
    banded = distinct_bags.selectExpr("doc_id", "explode(buckets) AS bucket")
    bucket_sizes = checkpoint_result(
        aggregate_by(banded, ["bucket"], size="count(*)").filter("size > 1")
    )
    centrality = F.sum("size").over(Window.partitionBy("doc_id"))
    members = checkpoint_result(
        banded.join(bucket_sizes.hint("shuffle_hash"), "bucket").withColumn(
            "reach", centrality
        )
    )
    pivots = checkpoint_result(
        aggregate_by(members, ["bucket"], centre="max(struct(reach, doc_id))")
    )
    columns = ("centre.doc_id AS pivot", "centre.reach", "doc_id")
    return checkpoint_result(
        members.join(pivots, "bucket").selectExpr(*columns).distinct()
    )


def _build_pivot_tiles(groups: DataFrame, side: int) -> DataFrame:
    """Build tiles that each compare a pivot with one block of its candidate group."""
    tiles = groups.filter("doc_id != pivot").selectExpr(
        f"xxhash64(pivot, pmod(hash(doc_id), ceil(reach / {side}))) AS tile",
        "stack(2, pivot, true, doc_id, false) AS (doc_id, probes)",
    )
    return with_derived_columns(tiles.distinct(), class_id="doc_id")


def _find_unresolved_members(
    groups: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the members, with their ``class_id``, that may still match another class in their group.

    A shingle unique to one member adds to every union with that member but to no intersection,
    which gives an upper bound on its similarity.
    """
    members = groups.filter("doc_id != pivot").join(
        components, expr("doc_id = node"), "left"
    )
    members = checkpoint_result(
        members.selectExpr("pivot", "doc_id", "coalesce(root, doc_id) AS class_id")
    )
    group_flags = aggregate_by(
        members, ["pivot"], is_mixed="min(class_id) < max(class_id)"
    )
    members = join_lookup(
        members, group_flags.filter("is_mixed"), ["pivot"], spread_by="doc_id"
    )

    texts = candidates.select("doc_id", "text").join(members, "doc_id", "semi")
    shingles = texts.mapInArrow(
        partial(_count_shingle_documents, similarity.shingle_words),
        "shingle long, holders long, doc_id long, weight long, occurrences long",
    )
    doc_aggs = {name: f"max({name})" for name in ("doc_id", "weight", "occurrences")}
    unique_shingles = aggregate_by(
        shingles, ["shingle"], holders="sum(holders)", **doc_aggs
    ).filter("holders = 1")
    unique_counts = unique_shingles.select(*doc_aggs).union(
        candidates.selectExpr("doc_id", "weight", "0L")
    )
    weights = aggregate_by(unique_counts, ["doc_id", "weight"], own="sum(occurrences)")

    members = checkpoint_result(members.join(weights, "doc_id"))
    min_unique_weights = aggregate_by(members, ["pivot"], least_own="min(own)")
    max_similarity = expr("(weight - own) / (weight + least_own)")
    members_with_bounds = join_lookup(
        members, min_unique_weights, ["pivot"], spread_by="doc_id"
    )
    return members_with_bounds.filter(max_similarity >= similarity.threshold)


def _count_shingle_documents(
    shingle_words: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle's document frequency within a batch, and one document that contains it."""
    for batch in rebatch_by_size(batches, "text", _TILE_BATCH_BYTES):
        elements, weights, sizes = _build_shingle_bags(batch["text"], shingle_words)
        shingles, first_indices, doc_counts = np.unique(
            elements, return_index=True, return_counts=True
        )
        rows = parent_indices(sizes)[first_indices]
        yield pa.record_batch(
            {
                "shingle": shingles.view(np.int64),
                "holders": doc_counts,
                "doc_id": batch["doc_id"].take(rows),
                "weight": np.add.reduceat(weights, lengths_to_offsets(sizes)[:-1])[
                    rows
                ],
                "occurrences": weights[first_indices],
            }
        )


def _outsider_tiles(members: DataFrame, side: int) -> DataFrame:
    """Build tiles comparing each block outside a group's largest class with itself and later blocks."""
    block_layouts = aggregate_by(
        members.groupBy("pivot", "class_id").count(),
        ["pivot"],
        main_class="max(struct(count, class_id)).class_id",
        outer_blocks=f"ceil((sum(count) - max(count)) / {side})",
        inner_blocks=f"ceil(max(count) / {side})",
    )
    members_with_blocks = with_derived_columns(
        join_lookup(
            members,
            block_layouts.filter("outer_blocks > 0"),
            ["pivot"],
            spread_by="doc_id",
        ),
        block="IF(class_id = main_class, outer_blocks + pmod(hash(doc_id), inner_blocks), "
        "pmod(hash(doc_id), outer_blocks))",
    )
    probe_tiles_expr = """transform(sequence(block, outer_blocks + inner_blocks - 1),
        later -> named_struct('tile', xxhash64(pivot, block, later), 'probes', true))"""
    target_tiles_expr = """transform(sequence(0L, least(block, outer_blocks - 1)),
        earlier -> named_struct('tile', xxhash64(pivot, earlier, block), 'probes', false))"""
    tiles_expr = f"IF(class_id = main_class, {target_tiles_expr}, {probe_tiles_expr} || {target_tiles_expr})"
    return members_with_blocks.selectExpr("doc_id", "class_id", f"inline({tiles_expr})")


def _prefilter_tiles(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter tile rows by sketch similarity, so that only the texts of likely matches are shuffled."""
    with_sketches = _colocate_tile_rows(tiles, candidates.select("doc_id", "sketch"))
    return with_sketches.mapInArrow(
        partial(_prefilter_batches, similarity), with_sketches.drop("sketch").schema
    )


def _links(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between the classes of the near duplicates in each tile."""
    with_texts = _colocate_tile_rows(tiles, candidates.select("doc_id", "text"))
    return with_texts.mapInArrow(
        partial(_verify_candidates, similarity), "node long, other long"
    )


def _colocate_tile_rows(tiles: DataFrame, payloads: DataFrame) -> DataFrame:
    rows = tiles.join(payloads, "doc_id").repartition("tile")
    return rows.sortWithinPartitions("tile", "probes", "doc_id")


def _iter_tile_sides(batch: pa.RecordBatch) -> Iterator[tuple[slice, slice]]:
    """Yield the slices of target rows and probe rows for each tile in a batch."""
    is_probe = batch["probes"].to_numpy(zero_copy_only=False)
    for start, end in pairwise(run_bounds(batch["tile"].to_numpy())):
        probe_start = end - np.count_nonzero(is_probe[start:end])
        yield slice(start, probe_start), slice(probe_start, end)


def _prefilter_batches(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose sketch is similar to one from a different class on the tile's other side."""
    for batch in rebatch_by_group(batches, "tile"):
        sketches = flat(batch["sketch"])[0].reshape(len(batch), -1)
        classes = batch["class_id"].to_numpy()
        keep_mask = np.zeros(len(batch), bool)
        for targets, probes in _iter_tile_sides(batch):
            slot_matches = sketches[probes, None] == sketches[targets]
            is_candidate = (
                slot_matches.sum(axis=2, dtype=np.uint16) >= similarity.least_agreement
            )
            is_candidate &= classes[probes, None] != classes[targets]
            keep_mask[targets], keep_mask[probes] = is_candidate.any(
                axis=0
            ), is_candidate.any(axis=1)
        yield batch.drop_columns("sketch").filter(keep_mask)


def _verify_candidates(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(
        rebatch_by_size(batches, "text", _TILE_BATCH_BYTES), "tile"
    ):
        element_ids, offsets = _encode_bags_as_sets(batch, similarity.shingle_words)
        sizes = np.diff(offsets)
        classes = batch["class_id"].to_numpy().copy()
        in_probe = np.zeros(len(element_ids), bool)
        edges = []
        for targets, probes in _iter_tile_sides(batch):
            tile_classes = classes[targets.start : probes.stop]
            target_elements = element_ids[
                offsets[targets.start] : offsets[targets.stop]
            ]
            target_starts = offsets[targets] - offsets[targets.start]
            for row in range(probes.start, probes.stop):
                probe_elements = element_ids[offsets[row] : offsets[row + 1]]
                in_probe[probe_elements] = True
                intersection_sizes = np.add.reduceat(
                    in_probe[target_elements], target_starts, dtype=np.int64
                )
                in_probe[probe_elements] = False
                is_match = (
                    intersection_sizes
                    / (sizes[row] + sizes[targets] - intersection_sizes)
                    >= similarity.threshold
                )
                for other_class in set(classes[targets][is_match]) - {classes[row]}:
                    edges.append((classes[row], other_class))
                    tile_classes[tile_classes == other_class] = classes[row]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"]
        )


def _encode_bags_as_sets(
    batch: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text's bag as a set of dense integer ids, one per occurrence of a shingle."""
    occurrence_hashes, total_weights = [], []
    for chunk in rebatch_by_size([batch], "text", _SIGNATURE_BATCH_BYTES):
        elements, weights, sizes = _build_shingle_bags(chunk["text"], shingle_words)
        occurrence_hashes.append(
            np.repeat(elements, weights) + concat_ranges(0, weights).view(np.uint64)
        )
        total_weights.append(np.add.reduceat(weights, lengths_to_offsets(sizes)[:-1]))
    element_ids = (
        pa.array(np.concatenate(occurrence_hashes)).dictionary_encode().indices
    )
    return element_ids.to_numpy(), lengths_to_offsets(np.concatenate(total_weights))
