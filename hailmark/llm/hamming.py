"""All-pairs search for 64-bit codes within a Hamming distance, using multi-index hashing.

Based on Norouzi, Punjani and Fleet 2012, "Fast Search in Hamming Space with Multi-Index Hashing".
By the pigeonhole principle, two nearby codes are within a smaller radius in at least one segment.
Each segment has a hash table, and each code probes it for every value in a small Hamming ball
around its segment value. Candidates are then verified against the full Hamming distance.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_count, col, explode, expr, lit, sequence

from hailmark.llm.frames import store

BITS = 64

# Maximum number of codes compared per probe. Larger buckets are split on additional bits.
MAX_BUCKET_SIZE = 256
SPLIT_BITS = 8

# Within a segment's hash table, a bucket holds the codes for which `code & mask == key`.
_BUCKET_KEYS = ["segment", "mask", "key"]


def find_near_pairs(
    codes: DataFrame,
    max_distance: int,
    num_segments: int | None = None,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all unique (`code`, `neighbour`) pairs of distinct codes within `max_distance` bits.

    `codes` must be materialized and have a unique `code` column. `num_segments` defaults to the
    fewest that keep each search radius at most one bit. Near-duplicates cause skewed buckets, which
    are split repeatedly until they are small. This avoids quadratic cost without missing any pairs.
    """
    num_segments = num_segments or max_distance // 2 + 1
    if not (
        0 <= max_distance < BITS
        and 1 <= num_segments <= max_distance + 1
        and max_bucket >= 1
    ):
        raise ValueError(
            "need 0 <= max_distance < 64, segments up to one more, max_bucket >= 1"
        )
    boundaries = [BITS * segment // num_segments for segment in range(num_segments + 1)]
    segment_bits = [list(range(low, high)) for low, high in pairwise(boundaries)]
    unused_bits = [
        [bit for bit in range(BITS) if bit not in bits] for bits in segment_bits
    ]
    # Codes that exceed the radius in every segment differ in at least max_distance + 1 bits.
    radii = [
        (max_distance - segment) // num_segments for segment in range(num_segments)
    ]

    segment = explode(sequence(lit(0), lit(num_segments - 1))).alias("segment")
    entries = codes.select("code", segment, lit(0).cast("long").alias("mask"))
    entries = entries.withColumn("value", col("code"))
    probes = _refine_bucket_keys(entries, segment_bits, radii, max_distance)
    entries = _refine_bucket_keys(entries, segment_bits, [0] * num_segments, 0)
    matches = []
    while not (
        oversized_buckets := _find_oversized_buckets(entries, max_bucket)
    ).isEmpty():
        to_match = [
            side.join(oversized_buckets, _BUCKET_KEYS, "left_anti")
            for side in (probes, entries)
        ]
        to_split = [
            store(side.join(oversized_buckets, _BUCKET_KEYS, "left_semi"))
            for side in (probes, entries)
        ]
        matches.append(_find_verified_matches(*to_match, max_distance))
        split_bits = [remaining[:SPLIT_BITS] for remaining in unused_bits]
        unused_bits = [remaining[SPLIT_BITS:] for remaining in unused_bits]
        probes = _refine_bucket_keys(
            to_split[0], split_bits, [max_distance] * num_segments, max_distance
        )
        entries = _refine_bucket_keys(to_split[1], split_bits, [0] * num_segments, 0)
    matches.append(_find_verified_matches(probes, entries, max_distance))
    return reduce(DataFrame.union, matches).distinct()


def _find_oversized_buckets(entries: DataFrame, max_bucket: int) -> DataFrame:
    return store(
        entries.groupBy(_BUCKET_KEYS)
        .count()
        .filter(col("count") > max_bucket)
        .drop("count")
    )


def _refine_bucket_keys(
    df: DataFrame, segment_bits: list[list[int]], radii: list[int], max_distance: int
) -> DataFrame:
    """Extend each bucket key with `segment_bits`, with a row per `value` in their Hamming ball."""
    masks = _long_array_literal([_to_bitmask(bits) for bits in segment_bits])
    flip_masks = array(
        [
            _long_array_literal(_hamming_ball(bits, radius))
            for bits, radius in zip(segment_bits, radii)
        ]
    )
    return (
        df.withColumn("flips", explode(flip_masks[col("segment")]))
        .withColumn("value", col("value").bitwiseXOR(col("flips")))
        .filter(_hamming_distance("code", "value") <= max_distance)
        .withColumn("mask", col("mask").bitwiseOR(masks[col("segment")]))
        .withColumn("key", col("value").bitwiseAND(col("mask")))
        .drop("flips")
    )


def _find_verified_matches(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    neighbours = entries.select(*_BUCKET_KEYS, col("code").alias("neighbour"))
    candidates = probes.join(neighbours, _BUCKET_KEYS).filter(
        col("code") < col("neighbour")
    )
    return candidates.filter(
        _hamming_distance("code", "neighbour") <= max_distance
    ).select("code", "neighbour")


def _hamming_distance(left: str, right: str) -> Column:
    return bit_count(col(left).bitwiseXOR(col(right)))


def _hamming_ball(bits: list[int], radius: int) -> list[int]:
    return [
        _to_bitmask(flips)
        for distance in range(radius + 1)
        for flips in combinations(bits, distance)
    ]


def _to_bitmask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit integer with the given bit positions set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _long_array_literal(values: list[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")
