"""Near-duplicate detection using SimHash fingerprints and exact, tiled Hamming distance comparison.

Distinct fingerprints are sorted by popcount and split into tiles. Two tiles are compared all-pairs using XOR and
popcount, unless their popcount ranges are further apart than the radius. Each tile pair is a separate row, so the
work stays balanced however the fingerprints cluster.

To limit the number of pairs on a large corpus, tiles are built within cells, which act as blocking keys. Fingerprints
within the radius agree on at least one of `radius + 1` disjoint bit bands, so they always share a cell and no match
is missed.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
)

from tallyforge.llm.components import find_connected_components, compute_spanning_edges
from tallyforge.llm.rows import ROW_ID_COLUMNS, fetch_rows, build_row_index
from tallyforge.llm.texts import chunked_udf, sanitize_text
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import with_row_number
from tallyforge.runtime import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
RADIUS = 2
TILE_SIZE = 512
TILES_PER_CELL = 16

_SHINGLE_BATCH_SIZE = 2**16
_EDGE_BATCH_SIZE = 2**18


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a non-null text's SimHash as a bigint: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than `shingle_words` words is treated
    as one shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [
            _fingerprint(encoded, shingle_words)
            for encoded in texts.cast(pa.large_binary()).to_pylist()
        ]

    return chunked_udf(compute_fingerprints, "bigint")(text)


def build_tiles(fingerprints_df: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Materialize tiles with `cell`, `tile`, a popcount range (`fewest`, `most`) and up to `tile_size` `members`."""
    band_width = BITS // (radius + 1)
    cell_bits = min(
        band_width,
        (fingerprints_df.count() // (tile_size * TILES_PER_CELL)).bit_length(),
    )
    cells = [
        shiftrightunsigned("fingerprint", band * band_width).bitwiseAND(
            2**cell_bits - 1
        )
        + (band << cell_bits)
        for band in range(radius + 1 if cell_bits else 1)
    ]
    cells_df = fingerprints_df.withColumns(
        {"ones": bit_count("fingerprint"), "cell": explode(array(*cells))}
    )
    ranked_df = with_row_number(cells_df, "place", ["ones", "fingerprint"], by=["cell"])
    tiles_df = ranked_df.groupBy(
        "cell", expr(f"(place - 1) div {tile_size}").alias("tile")
    ).agg(
        F.min("ones").alias("fewest"),
        F.max("ones").alias("most"),
        collect_list("fingerprint").alias("members"),
    )
    return materialize(tiles_df)


def build_tile_pairs(tiles_df: DataFrame, radius: int) -> DataFrame:
    """Pair each tile (`members`) with itself and later tiles in its cell (`others`) within `radius` in popcount."""
    # Tiles are numbered by ascending popcount, so a tile's candidates form a contiguous range starting at itself.
    last_tiles_df = tiles_df.groupBy("cell", col("fewest").alias("ones")).agg(
        F.max("tile").alias("last")
    )
    in_range_df = (
        tiles_df.drop("members")
        .join(last_tiles_df, "cell")
        .where(col("ones") <= col("most") + radius)
    )
    upper_bounds_df = in_range_df.groupBy("cell", "tile").agg(
        F.max("last").alias("last")
    )
    left_df = tiles_df.join(upper_bounds_df, ["cell", "tile"]).select(
        "cell", explode(sequence("tile", "last")).alias("tile"), "members"
    )
    right_df = tiles_df.select("cell", "tile", col("members").alias("others"))
    return left_df.join(right_df.hint("merge"), ["cell", "tile"]).select(
        "members", "others"
    )


def _compare_tiles(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges with the same connectivity as all pairs within `radius`, without emitting every pair."""
    edges, buffer_size = [], 0
    for batch in batches:
        for members, others in zip(batch["members"], batch["others"], strict=True):
            left = members.values.to_numpy()
            right = others.values.to_numpy()
            distances = np.bitwise_count(
                left.view(np.uint64)[:, None] ^ right.view(np.uint64)
            )
            rows, columns = np.divmod(
                np.flatnonzero((distances > 0) & (distances <= radius)), len(right)
            )
            edges.append(np.stack([left[rows], right[columns]]))
            buffer_size += len(rows) + 1
            if buffer_size >= _EDGE_BATCH_SIZE:
                yield pa.record_batch(
                    list(compute_spanning_edges(*np.hstack(edges))), ["high", "low"]
                )
                edges, buffer_size = [], 0
    if edges:
        yield pa.record_batch(
            list(compute_spanning_edges(*np.hstack(edges))), ["high", "low"]
        )


def cluster_fingerprints(
    fingerprints_df: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Map each distinct `fingerprint` to its `root`, the minimum of its connected component. Edges connect
    fingerprints within Hamming distance `radius`. Roots themselves are omitted."""
    distinct_df = materialize(fingerprints_df.select("fingerprint").distinct())
    pairs_df = build_tile_pairs(build_tiles(distinct_df, radius, tile_size), radius)
    edges_df = pairs_df.mapInArrow(
        partial(_compare_tiles, radius), "high bigint, low bigint"
    )
    return find_connected_components(edges_df).withColumnRenamed("node", "fingerprint")


def _mark_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    index_df = build_row_index(
        documents,
        doc_id=col("doc_id"),
        fingerprint=fingerprint(sanitize_text(), shingle_words),
    )
    joined_df = lookup_join(
        index_df,
        cluster_fingerprints(index_df, radius, tile_size),
        "fingerprint",
        "row_key",
    )
    clustered_df = joined_df.withColumn("root", coalesce("root", "fingerprint"))
    sort_key = struct(
        col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", "copy"
    )
    groups_df = clustered_df.groupBy("root").agg(
        F.min(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    canonical_key = coalesce("keeper", sort_key)
    return lookup_join(
        clustered_df,
        materialize(groups_df.where(col("group_size") > 1)),
        "root",
        "row_key",
    ).select(
        "doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_key == sort_key).alias("kept"),
        *ROW_ID_COLUMNS,
    )


def find_near_duplicates(documents: DataFrame, **settings: int) -> DataFrame:
    """Return one row per document with `doc_id`, `fingerprint`, `component_id`, `group_size` and `kept`.

    Documents are connected if their fingerprints, over shingles of `shingle_words` words, differ in at most `radius`
    bits. `component_id` is the minimum id in the document's connected component, and is null only if all its ids are.
    Exactly one row with that id is kept, even among duplicate rows. Null, empty and blank texts have fingerprint 0
    and are matched like any other. `tile_size` does not affect the result.
    """
    return _mark_near_duplicates(documents, **settings).drop(*ROW_ID_COLUMNS)


def drop_near_duplicates(documents: DataFrame, **settings: int) -> DataFrame:
    """Return the original rows that `find_near_duplicates` marks as `kept`."""
    return fetch_rows(
        documents, _mark_near_duplicates(documents, **settings).where("kept")
    )
