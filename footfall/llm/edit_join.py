"""Find lines within a small edit distance of an earlier line, using only built-in Spark functions.

Implements a partition-based edit similarity join (Li, Deng, Wang and Feng, *Pass-Join*, 2011). Each line is indexed by
``max_edits + 1`` disjoint segments, so ``max_edits`` edits leave at least one intact. Other lines probe only the few
substrings that could match that segment given their length, and each candidate is verified by banded edit distance.

Templated lines can cause heavy skew on a single key. Most of them match in the key's first *tile* (a hash bucket of
its indexed lines). For the others, the common text is stripped and the remainder is partitioned again, as long as
that is cost-effective.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    left,
    lit,
    pmod,
    posexplode,
    reverse,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from footfall.frames import broadcast_if_small, union_by_name
from footfall.llm.edit_distance import (
    banded_distance,
    common_prefix_length,
    bigram_parity_signature,
)
from footfall.llm.lookups import lookup_join
from footfall.llm.text import projection_barrier
from footfall.workspace import materialize, scratch_table

# Lines in the same length bucket share a segment width, which grows by this step from one bucket to the next.
SEGMENT_STEP, REST_STEP = 8, 2
TILE_LINES = 256

# Split a skewed key again only if that shortens the texts and increases comparisons by at most this factor.
MAX_WORK_GROWTH = 1.2


def segment_keys(
    line: Column, length: Column, max_edits: int, min_chars: int
) -> Column:
    """Return a line's probe keys, starting with its own ``max_edits + 1`` segments, or null if it is too short."""
    return when(
        length >= min_chars,
        _build_probe_keys(line, length, max_edits, min_chars, SEGMENT_STEP).key,
    )


def find_near_duplicate_lines(
    distinct_lines: DataFrame, lines: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return the ``digest`` and ``first`` position of each distinct line within ``max_edits`` of an earlier line.

    ``distinct_lines`` holds those two columns and each line's ``keys``. Only lines that share a key are fetched from
    ``lines`` (``place``, ``digest``, ``line``). The result may contain duplicates.
    """
    entries = distinct_lines.select(
        "digest", "first", posexplode("keys").alias("lookup", "key")
    )
    shared_keys = _find_shared_keys(
        entries.withColumns(
            {"indexed": col("lookup") <= max_edits, "probing": lit(True)}
        )
    )
    candidate_positions = materialize(
        entries.join(shared_keys, "key", "left_semi")
        .select(col("first").alias("place"))
        .distinct()
    )

    texts = lookup_join(
        lines, col("place"), candidate_positions, "left_semi"
    ).dropDuplicates(["digest"])
    filter_columns = projection_barrier(
        F.length("line").alias("length"),
        bigram_parity_signature(col("line")).alias("pairs"),
    )
    texts = texts.select("digest", col("place").alias("first"), "line", filter_columns)
    probe_keys = _build_probe_keys(
        col("line"), col("length"), max_edits, min_chars, SEGMENT_STEP
    )
    entries = texts.select("*", inline(probe_keys), lit(True).alias("probing"))
    with scratch_table(
        lookup_join(entries, col("key"), shared_keys, "inner")
    ) as candidates:
        return _verify_candidates(candidates.withColumn("rest", col("line")), max_edits)


def _build_probe_keys(
    text: Column, length: Column, max_edits: int, min_chars: int, step: int
) -> Column:
    """Return the ``key``, ``start`` and ``width`` of each substring to probe, with the ``indexed`` segments first.

    At least one segment i is unchanged, with at most i edits before it and ``max_edits - i`` after it. The first half
    of the segments is therefore anchored to the start of the text and the rest to the end, which bounds each segment's
    shift by the number of segments on that side. Near a length bucket boundary, the adjacent bucket is also probed.
    """
    num_segments = max_edits + 1
    max_shifts = [min(segment, max_edits - segment) for segment in range(num_segments)]
    probe_specs = [
        (shift, segment)
        for segment in range(num_segments)
        for shift in range(-max_shifts[segment], max_shifts[segment] + 1)
    ]
    probe_specs.sort(key=lambda spec: spec[0] != 0)

    def segment_width(size: Column) -> Column:
        return (
            greatest(size - size % (step * num_segments), lit(min_chars)) / num_segments
        ).cast("int")

    def build_probe(
        shift: int, segment: int, width: Column, is_own_bucket: bool
    ) -> Column:
        start = shift + (
            segment * width
            if 2 * segment <= max_edits
            else length - (num_segments - segment) * width
        )
        key = xxhash64(lit(segment), text.substr(start + 1, width))
        indexed = lit(is_own_bucket and not shift)
        return struct(
            key.alias("key"),
            start.alias("start"),
            width.alias("width"),
            indexed.alias("indexed"),
        )

    own_width = segment_width(length)
    min_width = segment_width(length - max_edits)
    max_width = segment_width(length + max_edits)
    adjacent_probes = when(
        min_width != max_width,
        array(
            *[
                build_probe(*spec, min_width + max_width - own_width, False)
                for spec in probe_specs
            ]
        ),
    )
    return concat(
        array(*[build_probe(*spec, own_width, True) for spec in probe_specs]),
        adjacent_probes.otherwise(array()),
    )


def _find_shared_keys(entries: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Return the keys that yield candidate pairs, with their counts of ``probes`` and indexed ``members``."""
    key_counts = entries.groupBy("key", *extra_group_columns).agg(
        count_if("probing").alias("probes"),
        count_if("indexed").alias("members"),
        count("*").alias("entries"),
    )
    return broadcast_if_small(
        materialize(
            key_counts.filter("entries > 1 AND probes > 0 AND members > 0").drop(
                "entries"
            )
        )
    )


def _verify_candidates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the probe lines that match an earlier line under any of their keys."""
    results = []
    comparisons = col("probes").cast("double") * col("members")
    while True:
        results.append(materialize(_matched(candidates, max_edits, first_tile=True)))
        skewed = candidates.filter(col("members") > TILE_LINES)
        if not skewed.count():
            return union_by_name(results)
        matched = results[-1].select("digest", lit(True).alias("matched")).distinct()
        skewed = skewed.join(matched, "digest", "left").withColumn(
            "probing", expr("probing AND matched IS NULL")
        )
        skewed = materialize(skewed.drop("matched"))

        max_comparisons = when(
            col("width") > 0, MAX_WORK_GROWTH * comparisons
        ).otherwise(0.0)
        split_entries = _split_skewed_keys(
            skewed.withColumn("work", max_comparisons).drop("probes", "members"),
            max_edits,
        )
        shared_keys = _find_shared_keys(split_entries, "parent", "work")
        split_costs = shared_keys.groupBy(col("parent").alias("key"), "work").agg(
            F.sum(comparisons).alias("left")
        )
        over_budget_keys = broadcast_if_small(
            materialize(split_costs.filter("left > work").select("key"))
        )
        results.append(
            materialize(
                _matched(
                    skewed.join(over_budget_keys, "key", "left_semi"),
                    max_edits,
                    first_tile=False,
                )
            )
        )
        split_entries = split_entries.join(
            over_budget_keys.toDF("parent"), "parent", "left_anti"
        ).join(shared_keys, ["key", "parent", "work"])
        candidates = materialize(split_entries.drop("parent", "work"))


def _split_skewed_keys(skewed: DataFrame, max_edits: int) -> DataFrame:
    """Derive sub-keys from each ``rest`` after stripping its key's segment and the key's common prefix and suffix.

    If two lines are within the edit threshold when aligned on that segment, so are their remainders.
    """
    without_segment = concat(
        left("rest", "start"), substr("rest", col("start") + col("width") + 1)
    )
    remainders = (
        skewed.withColumn("rest", without_segment)
        .drop("start", "width")
        .withColumnRenamed("key", "parent")
    )
    # The common prefix of the lexicographic min and max is shared by every string in the group.
    prefix_len, suffix_len = (
        common_prefix_length(F.min(text), F.max(text))
        for text in (col("rest"), reverse("rest"))
    )
    trim_len = least(prefix_len + suffix_len, F.min(F.length("rest")))
    affix_lengths = remainders.groupBy("parent").agg(
        prefix_len.alias("head"), trim_len.alias("ends")
    )
    trimmed = expr("substr(rest, head + 1, length(rest) - ends)")
    remainders = (
        remainders.join(broadcast_if_small(materialize(affix_lengths)), "parent")
        .withColumn("rest", trimmed)
        .drop("head", "ends")
    )
    probe_keys = _build_probe_keys(
        col("rest"), F.length("rest"), max_edits, 0, REST_STEP
    )
    entries = remainders.withColumnRenamed("indexed", "was_indexed").select(
        "*", inline(probe_keys)
    )
    entries = entries.withColumns(
        {"key": xxhash64("parent", "key"), "indexed": expr("indexed AND was_indexed")}
    )
    return entries.filter("indexed OR probing").drop("was_indexed")


def _matched(entries: DataFrame, max_edits: int, first_tile: bool) -> DataFrame:
    """Return the probe lines that match an earlier line, searching either each key's first tile or its other tiles.

    Both sides of the join are salted: a key's indexed lines are hashed into tiles and its probe lines into lanes, so a
    task gets at most about ``TILE_LINES`` of each. The semi join stops at a line's first match and never emits pairs.
    """
    num_tiles, num_lanes = (
        ceil(col(count_column) / TILE_LINES) for count_column in ("members", "probes")
    )
    columns = ["key", "tile", "lane", "digest", "first", "length", "pairs", "line"]
    tiles_to_probe = (
        array(lit(0).cast("bigint")) if first_tile else sequence(lit(1), num_tiles - 1)
    )
    probes = entries.filter("probing").withColumn(
        "lane", pmod(xxhash64("digest"), num_lanes)
    )
    probes = probes.withColumn("tile", explode(tiles_to_probe)).select(columns)
    index = entries.filter("indexed").withColumn(
        "tile", pmod(xxhash64("digest"), num_tiles)
    )
    index = index.filter((col("tile") == 0) == first_tile)
    index = index.withColumn("lane", explode(sequence(lit(0), num_lanes - 1)))
    index = index.select([col(name).alias(f"other_{name}") for name in columns])

    length_diff = F.abs(col("length") - col("other_length"))
    conditions = [
        *[col(name) == col(f"other_{name}") for name in ("key", "tile", "lane")],
        length_diff <= max_edits,
        bit_count(col("pairs").bitwiseXOR(col("other_pairs")))
        <= 4 * max_edits - length_diff,
        col("other_first") < col("first"),
        banded_distance(col("line"), col("other_line"), max_edits) <= max_edits,
    ]
    return probes.join(index, conditions, "left_semi").select("digest", "first")
