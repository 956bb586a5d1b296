"""Range-partition a sort order into similarly sized slices to mitigate data skew.

A window or a replay over one hot key would run in a single task. Assigning rows to slices lets
each slice be processed independently, with a small summary carried from one to the next. The
range boundaries are sampled, but they only affect how work is split, never the result. They are
literals in the plan, so a retried task sees the same slices.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

SLICE = "_slice"

# Session config key for the minimum number of rows that justifies a separate slice.
MIN_ROWS_SETTING = "spark.fulfil.minSliceRows"
_DEFAULT_MIN_ROWS = "10000"

# Slices are hashed to shuffle partitions; using several per partition evens out hash collisions.
_SLICES_PER_PARTITION = 4
MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 32


def get_min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_ROWS_SETTING, _DEFAULT_MIN_ROWS))


def _sample_range_boundaries(
    df: DataFrame, sort_orders: Sequence[Sequence[str]]
) -> list[list[dict[str, Any]]]:
    """Return evenly spaced boundary rows for each sort order, from one fixed-size sample."""
    conf = df.sparkSession.conf
    num_rows = df.count()
    num_slices = min(
        int(conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_PARTITION,
        num_rows // get_min_slice_rows(df.sparkSession),
        MAX_SLICES,
    )
    if num_slices < 2:
        return [[] for _ in sort_orders]

    def select_boundaries(samples_col: str) -> Column:
        stride = F.ceil(F.size(samples_col) / num_slices)
        return F.to_json(
            F.filter(samples_col, lambda _, index: (index > 0) & (index % stride == 0))
        )

    sample_df = df.sample(min(1.0, num_slices * _SAMPLES_PER_SLICE / num_rows), seed=0)
    sorted_df = sample_df.agg(
        *[F.sort_array(F.collect_list(F.struct(*order_by))) for order_by in sort_orders]
    )
    sorted_df = sorted_df.toDF(*[f"draws_{i}" for i in range(len(sort_orders))])
    return [
        json.loads(boundaries)
        for boundaries in sorted_df.select(
            *map(select_boundaries, sorted_df.columns)
        ).first()
    ]


def _rows_to_array_literal(
    rows: Sequence[dict[str, Any]], schema: StructType
) -> Column:
    return F.from_json(F.lit(json.dumps(rows)), ArrayType(schema))


@dataclass(frozen=True)
class Slicing:
    """Fewer than ``MAX_SLICES`` range boundaries (``cuts``) over an ascending sort order."""

    schema: StructType
    keys: tuple[str, ...]
    cuts: tuple[dict[str, Any], ...]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Slicing:
        """Split each hot group of ``keys`` into ``order_by`` ranges, leaving other groups unsplit.

        A group is hot if it spans a full slice. Without keys, the DataFrame is a single group.
        """
        sort_keys_df = df.select(*keys, *order_by)
        (boundaries,) = _sample_range_boundaries(sort_keys_df, [sort_keys_df.columns])
        return cls(sort_keys_df.schema, tuple(keys), tuple(boundaries))._in_hot_groups()

    @classmethod
    def of_each(cls, df: DataFrame, keys: Sequence[str]) -> dict[str, Slicing]:
        """Detect the hot groups of each key column independently."""
        boundaries_per_key = (
            _sample_range_boundaries(df.select(*keys), [[key] for key in keys])
            if keys
            else []
        )
        return {
            key: cls(df.select(key).schema, (key,), tuple(boundaries))._in_hot_groups()
            for key, boundaries in zip(keys, boundaries_per_key, strict=True)
        }

    def _in_hot_groups(self) -> Slicing:
        boundary_counts = self.cuts_per_group()
        return replace(
            self,
            cuts=tuple(b for b in self.cuts if boundary_counts[self._group(b)] > 1),
        )

    def cuts_per_group(self) -> Counter:
        """Count the boundaries in each split group, keyed by the group's key values."""
        return Counter(self._group(boundary) for boundary in self.cuts)

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE``, the number of boundaries at or below the row's sort key.

        The binary search is unrolled into one projection per step so that it uses codegen. A
        higher-order function would be interpreted, at several times the cost of the scan.
        """
        boundaries = F.sort_array(_rows_to_array_literal(self.cuts, self.schema))
        sort_key = F.struct(*self.schema.names)
        slice_id = F.col(SLICE)
        df = df.withColumn(SLICE, F.lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            reaches_boundary = F.get(boundaries, slice_id + (2**bit - 1)) <= sort_key
            df = df.withColumn(
                SLICE, slice_id + F.when(reaches_boundary, 2**bit).otherwise(0)
            )
        return df

    def split_rows(self, df: DataFrame) -> DataFrame:
        """Filter to the rows of groups that are split. Keys must be non-null strings."""
        groups = [
            dict(zip(self.keys, group, strict=True)) for group in self.cuts_per_group()
        ]
        # Per-column filters can be pushed down to the scan; the composite key is checked last.
        for key in self.keys:
            df = df.filter(F.col(key).isin(*sorted({group[key] for group in groups})))
        key_schema = StructType([self.schema[key] for key in self.keys])
        hot_keys = _rows_to_array_literal(groups, key_schema)
        return df.filter(F.array_contains(hot_keys, F.struct(*self.keys)))

    def _group(self, boundary: dict[str, Any]) -> tuple:
        return tuple(boundary.get(key) for key in self.keys)
