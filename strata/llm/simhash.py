"""Near-duplicate detection with SimHash, using BK-trees to search fingerprints by Hamming distance.

Identical fingerprints are deduplicated first. Fingerprints within ``max_distance`` match on at least one of
``max_distance + 1`` bands of bits, so each is assigned to one *cell* (hash bucket) per band. Oversized cells are
split the same way on the bits that still vary among their members. Cells are grouped into shards, and a fingerprint
probes only its own shards' trees. The trees are broadcast if their measured size allows; otherwise a plain join is used.

Rows with a null ``doc_id`` are dropped, extra columns never cause name conflicts, and empty input gives empty output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.errors import ConfigurationError
from strata.llm import bk_tree
from strata.llm.arrays import RaggedArray
from strata.llm.corpus import (
    TEXT_KEY,
    nest_metadata,
    lowercase_words,
    text_version,
    select_texts,
    unnest_metadata,
)
from strata.llm.expressions import let
from strata.llm.tasks import Columns, map_blocks, map_partitions
from strata.operators.components import find_connected_components
from strata.operators.frames import union_all
from strata.operators.skew import lookup, with_group_stats
from strata.runtime.scratch import StagingArea, stage
from strata.runtime.session import get_shuffle_partitions
from strata.runtime.sizing import fits_broadcast

TREE_SIZE = 4096

_HASHES_PER_BLOCK = 1 << 18
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)
_SINGLE_BIT_MASKS = (np.int64(1) << np.arange(bk_tree.BITS)).tolist()


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``version`` and the 64-bit SimHash ``fingerprint`` for each row.

    Shingles are space-joined word n-grams with A-Z lowercased, weighted by frequency. A text with fewer than
    ``shingle_words`` words is a single shingle. A bit is set if it is set in more than half of the shingles'
    XXH64 hashes (seed 42), so ties give 0. Empty, blank or null text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ConfigurationError("a shingle needs at least one word")

    def hash_shingles(words: Column) -> Column:
        start_words = F.slice(
            words, 1, F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        return F.transform(
            start_words,
            lambda _, i: F.xxhash64(
                F.array_join(F.slice(words, i + 1, shingle_words), " ")
            ),
        )

    def fingerprint_block(block: pa.RecordBatch) -> Columns:
        return (
            block["doc_id"],
            block["version"],
            _majority_bits(RaggedArray.of_lists(block["hashes"])),
        )

    hashes_df = select_texts(docs).select(
        "doc_id", text_version(), let(lowercase_words(), hash_shingles).alias("hashes")
    )
    return map_blocks(
        hashes_df,
        fingerprint_block,
        "doc_id long, version int, fingerprint long",
        "hashes",
        _HASHES_PER_BLOCK,
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return the output of :func:`compute_fingerprints` with a ``component_id`` column.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component. Fingerprints are connected if
    their Hamming distance is at most ``max_distance``; fingerprint 0 gets no special treatment. Duplicate rows
    produce duplicate results. ``tree_size`` bounds task memory and does not affect the result.
    """
    return with_components(
        compute_fingerprints(docs, shingle_words), max_distance, tree_size
    )


def with_components(
    fingerprints_df: DataFrame, max_distance: int = 2, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Like :func:`find_near_duplicates`, for existing :func:`compute_fingerprints` output (e.g. from several crawls)."""
    if not 0 <= max_distance < bk_tree.BITS or tree_size < 1:
        raise ConfigurationError(
            "the distance must be from 0 to 63 bits, and a tree needs a node"
        )
    staged_df = stage(fingerprints_df)
    with StagingArea() as staging:
        distinct_df = staging.stage(
            staged_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        trees_df = staging.stage(
            _build_shard_trees(
                _assign_cells(distinct_df, max_distance + 1, tree_size, staging),
                tree_size,
            )
        )
        roots_df = find_connected_components(_find_edges(trees_df, max_distance)).toDF(
            "fingerprint", "root"
        )
        labelled_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        components_df = with_group_stats(
            labelled_df, "root", keys_like=roots_df, component_id=F.min("first_id")
        )
        components_df = stage(components_df.select("fingerprint", "component_id"))
    return lookup(staged_df, components_df, "fingerprint", row_key="doc_id")


def deduplicate_documents(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_near_duplicates` component, dropping duplicate rows."""
    canonical_df = find_near_duplicates(docs, shingle_words, max_distance).where(
        "doc_id = component_id"
    )
    retained_df = (
        nest_metadata(docs)
        .select("*", text_version())
        .join(canonical_df, TEXT_KEY, "left_semi")
    )
    row_number = F.row_number().over(Window.partitionBy(*TEXT_KEY).orderBy(F.lit(0)))
    return unnest_metadata(retained_df.withColumn("copy", row_number).where("copy = 1"))


def _majority_bits(hashes: RaggedArray) -> np.ndarray:
    """Return the bitwise majority of each row's hashes, counting bits as byte histograms times a bit lookup table."""
    hash_bytes = hashes.values.view(np.uint8).reshape(-1, 8)
    bin_offsets = hashes.owners * 256
    histograms = (
        np.bincount(bin_offsets + column, minlength=len(hashes) * 256).reshape(-1, 256)
        for column in hash_bytes.T
    )
    bit_counts = np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
    return (
        np.packbits(2 * bit_counts > hashes.lengths[:, None], axis=1)
        .view(np.int64)
        .ravel()
    )


def _assign_cells(
    distinct_df: DataFrame, num_bands: int, tree_size: int, staging: StagingArea
) -> DataFrame:
    """Assign each ``fingerprint`` to cells so that any two differing in under ``num_bands`` bits share a ``cell``.

    A fingerprint probes half of its cell's trees on average, so a cell is split once that exceeds ``num_bands``,
    unless the bands would have too few distinct values to help. Each iteration leaves fewer varying bits.
    """
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    should_split = (F.col("size") > 2 * num_bands * tree_size) & (
        F.bit_count("varying") > num_bands * math.log2(num_bands)
    )
    initial_masks = F.lit(
        [sum(_SINGLE_BIT_MASKS[band::num_bands]) for band in range(num_bands)]
    ).cast("array<long>")
    cells_df = _split_cells_by_mask(
        distinct_df.withColumns({"cell": F.lit(0), "masks": initial_masks})
    )
    final_dfs = []
    while True:
        oversized_df = (
            cells_df.groupBy("cell")
            .agg(F.count("*").alias("size"), varying_bits)
            .where(should_split)
        )
        oversized_df = staging.stage(
            oversized_df.select(
                "cell", _round_robin_masks(F.col("varying"), num_bands).alias("masks")
            )
        )
        if oversized_df.isEmpty():
            return union_all([*final_dfs, cells_df])
        with_masks_df = staging.stage(
            lookup(cells_df, oversized_df, "cell", row_key="fingerprint")
        )
        final_dfs.append(with_masks_df.where("masks IS NULL").drop("masks"))
        cells_df = _split_cells_by_mask(with_masks_df)


def _split_cells_by_mask(cells_df: DataFrame) -> DataFrame:
    """Assign each fingerprint to one new cell per entry in ``masks``, keyed by parent cell, mask and masked bits."""
    cell = F.xxhash64(
        "cell", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    ).alias("cell")
    return cells_df.withColumn("mask", F.explode("masks")).select(cell, "fingerprint")


def _round_robin_masks(bits: Column, num_bands: int) -> Column:
    """Distribute the set bits round-robin across ``num_bands`` masks."""
    set_bits = F.filter(F.lit(_SINGLE_BIT_MASKS), lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, i: i % num_bands == band)
        return F.aggregate(
            band_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.lit(list(range(num_bands))), build_mask)


def _build_shard_trees(cells_df: DataFrame, tree_size: int) -> DataFrame:
    """Build one BK-tree per ``shard`` and ``part``, splitting large shards into parts of up to about ``tree_size``."""
    num_shards = max(1, math.ceil(2 * cells_df.count() / tree_size))
    sharded_df = cells_df.select(
        F.pmod("cell", F.lit(num_shards)).alias("shard"), "fingerprint"
    )
    sized_df = with_group_stats(sharded_df, "shard", size=F.count("*"))
    grouped = sized_df.groupBy(
        "shard",
        F.pmod(F.hash("fingerprint"), F.ceil(F.col("size") / tree_size)).alias("part"),
    )

    def build_trees(block: pa.RecordBatch) -> Columns:
        nodes = RaggedArray.of_lists(block["nodes"])
        parents = np.concatenate(
            [bk_tree.build(nodes[row]) for row in range(len(nodes))]
        )
        return *block.columns, nodes.holding(parents).as_lists()

    schema = "shard long, part long, nodes array<long>, parents array<int>"
    return map_blocks(
        grouped.agg(F.collect_set("fingerprint").alias("nodes")),
        build_trees,
        schema,
        sized_by="nodes",
    )


def _find_edges(trees_df: DataFrame, max_distance: int) -> DataFrame:
    """Probe each part against its own and earlier trees in its shard, returning spanning forest edges for the matches."""

    def probe_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            nodes, parents, probes = (
                RaggedArray.of_lists(batch[name])
                for name in ("nodes", "parents", "probes")
            )
            for row in range(len(batch)):
                matches = bk_tree.search(
                    nodes[row], parents[row], probes[row], max_distance
                )
                yield _spanning_forest_edges(probes[row], nodes[row], matches)

    num_partitions = get_shuffle_partitions(trees_df.sparkSession)
    probes_df = trees_df.selectExpr(
        "shard", "explode(sequence(0, part)) AS part", "nodes AS probes"
    )
    probes_df = probes_df.repartition(num_partitions, "shard", "part")
    joined_df = probes_df.join(
        F.broadcast(trees_df) if fits_broadcast(trees_df) else trees_df,
        ["shard", "part"],
    )
    return map_partitions(joined_df, probe_trees, "high long, low long").distinct()


def _spanning_forest_edges(
    probes: np.ndarray,
    nodes: np.ndarray,
    matches: Iterator[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Link each matched fingerprint to the smallest one in its connected component, using union-find."""
    fingerprints, vertex_ids = np.unique(
        np.concatenate([probes, nodes]), return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    for probe_indices, node_indices in matches:
        edges = vertex_ids[np.stack([probe_indices, len(probes) + node_indices])]
        while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    non_root = roots != np.arange(len(fingerprints))
    return fingerprints[non_root], fingerprints[roots[non_root]]
