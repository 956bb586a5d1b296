"""Partition pairwise comparisons within arbitrarily large groups into bounded-size tiles."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfil.llm.support.tables import join_group_summary
from fulfil.sources.storage import Location


def assign_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    rows_per_block: int,
    scratch: Location,
) -> DataFrame:
    """Replicate each row to the tiles needed for its pairwise comparisons.

    Two rows are compared in exactly one tile if they are in the same group and at least one is a
    ``probe``. Probe and non-probe rows are hashed into separate blocks of about ``rows_per_block``.
    A tile contains either one block (``side`` 0) or two blocks (``side`` 0 and 1).
    """
    is_probe = F.col("probe")
    block_counts = df.groupBy(*group_cols).agg(
        F.ceil(F.count_if(is_probe) / rows_per_block).alias("probe_blocks"),
        F.ceil(F.count_if(~is_probe) / rows_per_block).alias("other_blocks"),
        F.count("*").alias("members"),
    )
    n_probe = F.col("probe_blocks")
    n_other = F.col("other_blocks")
    key_hash = F.xxhash64(key)
    block_id = F.when(is_probe, F.pmod(key_hash, n_probe)).otherwise(
        n_probe + F.pmod(key_hash, n_other)
    )
    partner_ids = F.sequence(
        F.lit(0), F.when(is_probe, n_probe + n_other).otherwise(n_probe) - 1
    )
    candidate_groups = block_counts.filter((n_probe > 0) & (F.col("members") > 1))
    joined_df = join_group_summary(df, candidate_groups, group_cols, scratch)
    block_pair = F.least(block_id, F.col("partner")), F.greatest(
        block_id, F.col("partner")
    )
    return joined_df.withColumn("partner", F.explode(partner_ids)).select(
        F.concat_ws("/", *group_cols, *block_pair).alias("tile"),
        (block_id > F.col("partner")).cast("int").alias("side"),
        *df.drop("probe").columns,
    )


def partition_by_tile(df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort rows as ``iter_tiles`` expects."""
    return df.repartition("tile").sortWithinPartitions("tile", "side", key)


def iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, int]]:
    """Yield each tile with the row index where side 1 starts, or 0 for a single-block tile.

    Two-block tiles with an empty block have no pairs to compare and are skipped.
    """
    for tile in _iter_groups(batches):
        *_, left_block, right_block = tile["tile"][0].as_py().split("/")
        split_index = int(np.searchsorted(tile["side"].to_numpy(), 1))
        if left_block == right_block:
            yield tile, 0
        elif 0 < split_index < len(tile):
            yield tile, split_index


def _iter_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    current_key, chunks = None, []
    for batch in filter(len, batches):
        keys = batch["tile"].to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        ):
            if chunks and keys[start] != current_key:
                yield pa.Table.from_batches(chunks)
                chunks = []
            current_key = keys[start]
            chunks.append(batch[start:stop])
    if chunks:
        yield pa.Table.from_batches(chunks)
