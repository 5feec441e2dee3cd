"""Join a large table to a lookup table when the join keys may be arbitrarily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwright.operators.ordering import task_rows
from lapwright.sources.scratch import is_broadcast, stage_lookup

_KEY_HASH = "_key_hash"
_PARTS = "_parts"
_SALT = "_salt"
_SAMPLES_PER_PARTITION = 32
_MAX_HOT_KEYS = 100_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[Column | str],
    how: str = "inner",
    part_rows: int | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to a staged ``lookup_df``, salting hot keys to spread them across tasks.

    A lookup within Spark's broadcast threshold is broadcast. Otherwise the rows of each hot key, including null,
    are split into salt buckets of about ``part_rows`` rows by hashing ``salt_columns``, and the key's lookup rows
    are replicated to each bucket. Unlike a random salt, a hash is deterministic across task retries.
    Streaming DataFrames are joined without salting, since their micro-batches are bounded.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A {how} join would show the copies of the lookup's rows")
    if is_broadcast(lookup_df) or df.isStreaming:
        return df.join(lookup_df, list(join_keys), how)

    key_hash = F.xxhash64(
        *(F.col(key).cast(df.schema[key].dataType) for key in join_keys)
    )
    hot_keys = _estimate_hot_keys(
        df, key_hash, min(part_rows or task_rows(df), task_rows(df))
    )
    if hot_keys.isEmpty():
        return df.join(lookup_df, list(join_keys), how)

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        annotated_df = (
            side_df.withColumn(_KEY_HASH, key_hash)
            .join(F.broadcast(hot_keys), _KEY_HASH, "left")
            .fillna({_PARTS: 1})
        )
        return annotated_df.withColumn(_SALT, salt).drop(_KEY_HASH, _PARTS)

    salted_df = with_salt(
        df,
        F.when(
            F.col(_PARTS) > 1, F.pmod(F.xxhash64(*salt_columns), F.col(_PARTS))
        ).otherwise(0),
    )
    replicated_lookup_df = with_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), F.col(_PARTS) - 1))
    )
    return salted_df.join(replicated_lookup_df, [*join_keys, _SALT], how).drop(_SALT)


def _estimate_hot_keys(df: DataFrame, key_hash: Column, part_rows: int) -> DataFrame:
    """Return the hashes of the most frequent keys and the number of salt buckets each needs (at most 1.6 MB).

    The counts are estimated from a sample, which affects only the query plan and never the join result.
    """
    samples_per_bucket = min(_SAMPLES_PER_PARTITION, part_rows)
    counts = (
        df.sample(samples_per_bucket / part_rows, seed=0)
        .groupBy(key_hash.alias(_KEY_HASH))
        .count()
    )
    hot_keys = (
        counts.filter(F.col("count") > samples_per_bucket)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return stage_lookup(
        hot_keys.select(
            _KEY_HASH, F.ceil(F.col("count") / samples_per_bucket).alias(_PARTS)
        )
    )
