"""Exact Jaccard similarity self-join on word shingles, using signature trees.

Text is split on ASCII whitespace, and A to Z are lowercased. Each document is represented by its set of distinct
shingles. A document shorter than the shingle size forms a single shingle; one with no words has an empty set and
matches nothing. Shingles are compared by 64-bit hash. No stage introduces false negatives:

1. Prefix filtering finds each document's rarest shingles and prunes documents that share too few. Identical texts are
   deduplicated.
2. Similar sets must share one of their rarest shingles, so they have at least one *block* in common.
3. Blocks are split into *tiles* of bounded size. A signature tree is built for each tile and joined with itself and
   with the trees of the block's other tiles.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from footfall.frames import broadcast_if_small
from footfall.llm.components import connected_components
from footfall.llm.lookups import lookup_join
from footfall.llm.shingle_census import compute_rare_prefixes
from footfall.llm.shingles import compute_shingles
from footfall.llm.signature_tree import label_components, find_similar_sets
from footfall.llm.text import digest, select_id_and_text, text_or_empty
from footfall.tasks import register_pickle_by_value
from footfall.workspace import materialize

SHINGLE_SIZE = 5
SIMILARITY_THRESHOLD_PERCENT = 75

TILE_SETS = 1024
SHINGLES_PER_TILE = 400_000

# Bit flags for a set's kind within a block. Two sets that share a flag need not be compared.
GUEST, SETTLED, KINDS = 1, 2, 4


class _Candidates(NamedTuple):
    members: DataFrame  # doc_id, digest, n_shingles: every row of the corpus
    texts: DataFrame  # set_id, digest, n_shingles, first: distinct texts that may have an exact or near duplicate
    blocks: DataFrame  # block, set_id, load, kind
    sets: DataFrame  # set_id, shingles: texts assigned to at least one block


def find_near_duplicate_groups(
    docs: DataFrame,
    size: int = SHINGLE_SIZE,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents are connected if their Jaccard similarity is at least ``percent``. Null and empty texts form singleton
    groups. Duplicate rows are preserved, and ``component_id`` is null only if every id in the group is null.
    """
    return _assign_components(docs, size, percent).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    size: int = SHINGLE_SIZE,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest id per group from ``find_near_duplicate_groups``.

    Documents with no words are always kept.
    """
    grouped_docs = _assign_components(docs, size, percent).filter("keeper IS NOT NULL")
    row_counts = grouped_docs.groupBy(
        _document_sort_key(col("digest")).alias("identity"), "keeper"
    ).count()
    duplicates = materialize(row_counts.filter("identity != keeper OR count > 1"))

    doc_key = _document_sort_key(digest(text_or_empty()))
    unique_docs = lookup_join(docs, doc_key, duplicates.select("identity"), "left_anti")
    duplicated_canonical_keys = duplicates.filter("identity = keeper").select(
        "identity"
    )
    if not duplicated_canonical_keys.count():
        return unique_docs
    return unique_docs.union(
        lookup_join(
            docs, doc_key, duplicated_canonical_keys, "left_semi"
        ).dropDuplicates(["doc_id", "text"])
    )


def find_similar_pairs(
    docs: DataFrame,
    size: int = SHINGLE_SIZE,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return ``left_id``, ``right_id``, shingle ``overlap`` and ``similarity`` for each similar pair of distinct texts.

    Each text is identified by its smallest document id. A group of n near duplicates can produce n * (n - 1) / 2
    pairs; use ``find_near_duplicate_groups`` if you only need the groups.
    """
    _, texts, blocks, sets = _generate_candidates(docs, size, percent)
    tile_pairs = _build_tile_pairs(blocks)
    pairs = _walk_trees(tile_pairs, sets, percent, spanning=False).distinct()
    for side in ("left", "right"):
        pairs = pairs.join(
            texts.selectExpr(
                f"set_id AS {side}", f"struct(first, n_shingles) AS {side}_text"
            ),
            side,
        )
    return pairs.select(
        least("left_text", "right_text").first.doc_id.alias("left_id"),
        greatest("left_text", "right_text").first.doc_id.alias("right_id"),
        "overlap",
        expr(
            "overlap / (left_text.n_shingles + right_text.n_shingles - overlap)"
        ).alias("similarity"),
    )


def _document_sort_key(text_digest: Column) -> Column:
    """Build a key that identifies a document and sorts by id, nulls last."""
    doc_id = col("doc_id").cast("bigint")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_digest.alias("digest"),
    )


def _assign_components(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Label every row with its ``component_id``, and candidates with their group's canonical document (``keeper``)."""
    members, texts, blocks, sets = _generate_candidates(docs, size, percent)
    roots = texts.join(
        _find_components(sets, blocks, percent), col("set_id") == col("node"), "left"
    )
    roots = materialize(
        roots.select("digest", "first", coalesce("root", "set_id").alias("root"))
    )
    canonical_docs = materialize(
        roots.groupBy("root").agg(F.min("first").alias("keeper"))
    )
    labels = materialize(roots.join(canonical_docs, "root").select("digest", "keeper"))
    labelled = members.join(broadcast_if_small(labels), "digest", "left")
    return labelled.withColumn("component_id", coalesce("keeper.doc_id", "doc_id"))


def _generate_candidates(docs: DataFrame, size: int, percent: int) -> _Candidates:
    if size < 1 or not 0 < percent <= 100:
        raise ValueError(
            f"Shingles need a word or more and a similarity up to 100 percent, not {size} and {percent}"
        )
    docs = select_id_and_text(docs).withColumn("digest", digest(col("text")))
    members = materialize(compute_rare_prefixes(docs, size, percent))
    texts = (
        members.filter(F.size("prefix") > 0)
        .groupBy("digest", "n_shingles", "head")
        .agg(
            F.min(_document_sort_key(col("digest"))).alias("first"),
            first("prefix").alias("prefix"),
        )
    )
    texts = materialize(
        texts.sortWithinPartitions("digest").withColumn(
            "set_id", monotonically_increasing_id()
        )
    )
    blocks = materialize(_assign_blocks(texts))
    # Fetch each text from its first document only, to avoid sending all its exact duplicates to one task.
    candidate_keys = materialize(
        texts.join(blocks, "set_id", "left_semi").select("first", "set_id")
    )
    candidate_texts = lookup_join(
        docs, _document_sort_key(col("digest")), candidate_keys, "inner"
    ).select("set_id", "text")
    sets = materialize(
        compute_shingles(candidate_texts.dropDuplicates(["set_id"]), size)
    )
    return _Candidates(members.drop("prefix", "head"), texts, blocks, sets)


def _assign_blocks(texts: DataFrame) -> DataFrame:
    """Assign sets to blocks so every similar pair shares at least one. ``load`` is the fraction of a tile a set uses.

    A token's block is the smallest ``set_id`` with that token in its prefix head, so the many tokens shared by near
    duplicates map to a single block. A set is flagged ``GUEST`` if its head contains none of the block's tokens, which
    means it cannot be the smaller set of a pair found in that block.
    """
    load = least(
        greatest(col("n_shingles") / SHINGLES_PER_TILE, lit(1 / TILE_SETS)), lit(1.0)
    )
    tokens = texts.withColumn("load", load.cast("decimal(12,9)"))
    tokens = tokens.select(
        "set_id", "load", "head", posexplode("prefix").alias("place", "token")
    )
    block_id = expr("min(IF(place < head, set_id, NULL))")
    token_blocks = tokens.groupBy("token").agg(
        block_id.alias("block"), F.count("*").alias("n")
    )
    # Materialize so that adaptive query execution can split join partitions skewed by very frequent tokens.
    token_blocks = materialize(
        token_blocks.filter("n > 1 AND block IS NOT NULL").drop("n")
    )
    kind = expr(f"min(IF(place < head, 0, {GUEST})) AS kind")
    return (
        tokens.join(token_blocks, "token").groupBy("block", "set_id", "load").agg(kind)
    )


def _find_components(sets: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Find the similarity graph's connected components without comparing all tile pairs of large duplicate groups.

    The first pass finds edges within each tile. In a large block each set is hashed to two tiles, which connects the
    tiles. Sets in their block's largest component are then flagged ``SETTLED``, as edges between them are redundant.
    """
    tile_counts = materialize(
        blocks.groupBy("block").agg(_tile_count(col("load")).alias("tiles"))
    )
    tile_ids = array_distinct(
        array(*[pmod(xxhash64(lit(seed), "set_id"), "tiles") for seed in range(2)])
    )
    tiles = blocks.join(tile_counts, "block").select(
        "block", "set_id", explode(tile_ids).alias("tile")
    )
    edges = _walk_trees(
        tiles.withColumn("other", col("tile")), sets, percent, spanning=True
    )
    components = connected_components(edges)

    large_blocks = tile_counts.filter("tiles > 1")
    if not large_blocks.count():
        return components
    large_block_sets = blocks.join(large_blocks, "block", "left_semi").join(
        components, col("set_id") == col("node"), "left"
    )
    large_block_sets = materialize(
        large_block_sets.select(
            *blocks.columns, coalesce("root", "set_id").alias("root")
        )
    )
    largest_components = (
        large_block_sets.groupBy("block", "root")
        .count()
        .groupBy("block")
        .agg(expr("max(struct(count, root)).root AS main"))
    )
    large_block_sets = large_block_sets.join(
        materialize(largest_components), "block"
    ).withColumn("kind", expr(f"kind + IF(root = main, {SETTLED}, 0)"))
    remaining_edges = _walk_trees(
        _build_tile_pairs(large_block_sets), sets, percent, spanning=True
    )
    return connected_components(components.toDF("left", "right").union(remaining_edges))


def _build_tile_pairs(blocks: DataFrame) -> DataFrame:
    """Return each set with its ``tile`` and every ``other`` tile to compare against. A tile holds sets of one kind."""
    counts_by_kind = array(
        *[_tile_count(expr(f"IF(kind = {kind}, load, 0)")) for kind in range(KINDS)]
    )
    tile_counts = materialize(
        blocks.groupBy("block").agg(counts_by_kind.alias("tiles"))
    )

    def get_candidate_tiles(kind: int) -> Column:
        count = col("tiles")[kind]
        tiles = sequence(lit(kind), KINDS * count - 1, lit(KINDS))
        return when((col("kind").bitwiseAND(kind) == 0) & (count > 0), tiles).otherwise(
            array()
        )

    candidate_tiles = map(get_candidate_tiles, range(KINDS))
    tile = expr(f"kind + {KINDS} * pmod(xxhash64(set_id), tiles[kind]) AS tile")
    return blocks.join(tile_counts, "block").select(
        "block", "set_id", tile, explode(concat(*candidate_tiles)).alias("other")
    )


def _tile_count(load: Column) -> Column:
    return ceil(F.sum(load)).cast("bigint")


def _walk_trees(
    tile_pairs: DataFrame, sets: DataFrame, percent: int, spanning: bool
) -> DataFrame:
    """Return the similarity edges for each tile pair. With ``spanning``, emit only enough to preserve connectivity."""

    def join_tile_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("set_id")
        ids, tile, other = (
            table[name].to_numpy() for name in ("set_id", "tile", "other")
        )
        sizes = pc.list_value_length(table["shingles"]).to_numpy().astype(np.int64)
        left_mask = None if tile[0] == other[0] else tile < other
        edges = find_similar_sets(
            pc.list_flatten(table["shingles"]).to_numpy(), sizes, percent, left_mask
        )
        if not spanning:
            left, right = np.sort([ids[edges.left], ids[edges.right]], axis=0)
            return pa.table({"left": left, "right": right, "overlap": edges.overlap})
        roots = ids[label_components(len(ids), edges)]
        return pa.table({"left": roots[roots != ids], "right": ids[roots != ids]})

    schema = "left bigint, right bigint" + ("" if spanning else ", overlap bigint")
    tasks = tile_pairs.withColumns(
        {"low": least("tile", "other"), "high": greatest("tile", "other")}
    )
    return (
        tasks.join(sets, "set_id")
        .groupBy("block", "low", "high")
        .applyInArrow(join_tile_pair, schema)
    )


register_pickle_by_value(__name__)
