"""Join strategies for a large fact table against a lookup table.

The lookup side (the school directory) is small today but grows with every message,
so it is broadcast only after its size has been proven below a bound.  Beyond the
bound the join shuffles on the key; hot keys of the large side (one school can hold a
large share of all activity rows) are then split over several tasks by salting: each
hot-key row of the large side gets one of ``buckets`` salts, and the lookup rows of
that key are replicated once per salt.  Cold keys keep salt 0 and are not replicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast; larger ones are shuffled.
DEFAULT_BROADCAST_MAX_ROWS = 500_000
# A key holding at least this share of the large side is salted in the shuffle join.
DEFAULT_HOT_KEY_SHARE = 0.01
# Number of tasks a hot key is spread over.
DEFAULT_SALT_BUCKETS = 32


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def hot_keys(df: DataFrame, key: str, share: float) -> list:
    """Keys holding at least ``share`` of the rows of ``df`` (at most 1/share of them).

    One aggregation with map-side partial counts; only the few qualifying keys reach
    the driver.
    """
    total = df.count()
    if total == 0:
        return []
    threshold = max(1, int(share * total))
    rows = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= threshold)
        .select(key)
        .collect()
    )
    return [r[0] for r in rows]


def _salt(df: DataFrame, key: str, keys: list, buckets: int) -> Column:
    # Rows without a key match nothing: they spread over all salts and need no copies on the other side.
    hot = F.col(key).isNull() | F.col(key).isin(keys) if keys else F.col(key).isNull()
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    return F.when(hot, F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)).cast("int")


def left_lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    hot_key_share: float = DEFAULT_HOT_KEY_SHARE,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """``left`` LEFT OUTER JOIN ``right`` ON left_key = right_key (NULL never matches).

    Every left row appears once per matching right row, or once with NULL right
    columns.  Output columns: all of ``left``, then all of ``right``.
    """
    cond = F.col("_l." + left_key) == F.col("_r." + right_key)
    out_cols = [F.col("_l." + c) for c in left.columns] + [F.col("_r." + c) for c in right.columns]
    if fits_broadcast(right, broadcast_max_rows):
        return left.alias("_l").join(F.broadcast(right.alias("_r")), cond, "left").select(out_cols)

    keys = hot_keys(left.select(left_key), left_key, hot_key_share)
    salted_left = left.withColumn("_salt", _salt(left, left_key, keys, salt_buckets))
    is_hot = F.col(right_key).isin(keys) if keys else F.lit(False)
    replicas = F.when(is_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.withColumn("_salt", F.explode(replicas))
    cond = cond & (F.col("_l._salt") == F.col("_r._salt"))
    return salted_left.alias("_l").join(salted_right.alias("_r"), cond, "left").select(out_cols)
