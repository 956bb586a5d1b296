"""Skew-aware joins between order-level data and lookup tables of any size."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfil.primitives.sizes import is_broadcastable
from fulfil.primitives.slices import Slicing

_SALT = "_salt"
_COUNT_MAP_TYPE = "map<string,int>"


def join_lookup_tables(
    df: DataFrame, lookups: Mapping[str, DataFrame], how: str = "left"
) -> DataFrame:
    """Join each table in ``lookups``, keyed by its string join column, to ``df``.

    A table is broadcast only if Spark estimates it to be small. Otherwise each hot key, including
    null, is salted in proportion to its share of the rows, and only the lookup rows for hot keys
    are replicated. A single sample is used to detect skew for all join keys. ``df`` must have an
    ``order_id`` column, and ``how`` must be ``left`` or ``inner``.
    """
    slicings = Slicing.of_each(
        df,
        [key for key, lookup_df in lookups.items() if not is_broadcastable(lookup_df)],
    )
    joined_df = df
    for key, lookup_df in lookups.items():
        if key in slicings:
            boundary_counts = slicings[key].cuts_per_group()
            salt_counts = {
                value: count + 1 for (value,), count in boundary_counts.most_common()
            }
            joined_df = _salted_join(joined_df, lookup_df, key, salt_counts, how)
        else:
            joined_df = joined_df.join(F.broadcast(lookup_df), key, how)
    return joined_df


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_counts: Mapping[str | None, int],
    how: str,
) -> DataFrame:
    if not salt_counts:
        return df.join(lookup_df, key, how)
    hot_key_salts = {
        value: count for value, count in salt_counts.items() if value is not None
    }
    # Spark map lookups are linear scans, so a hash-based isin check skips them for non-hot keys.
    num_salts = (
        F.when(F.isnull(key), salt_counts.get(None, 1))
        .when(
            F.col(key).isin(*hot_key_salts),
            F.from_json(F.lit(json.dumps(hot_key_salts)), _COUNT_MAP_TYPE)[F.col(key)],
        )
        .otherwise(1)
    )
    salted_df = df.withColumn(_SALT, F.pmod(F.hash("order_id"), num_salts))
    replicated_df = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, _SALT], how).drop(_SALT)
