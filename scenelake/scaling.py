"""Shared helpers for parallelism, lineage truncation and join strategy."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.session import get_checkpoint_dir, new_scratch_path

# Assumes rows with a few key columns each, totalling about 100 MB on an executor.
MAX_BROADCAST_ROWS = 1_000_000
# Maximum number of 4 KB pages in a Bloom filter. The false positive rate is 1 in 110 at five million keys.
SIEVE_PAGES = 2000
# Only the most frequent keys are salted. Every other key then has under 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 20_000
ROWS_PER_SALT = 100

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` like :func:`checkpointed`, but as Parquet to allow column and partition pruning.

    Upstream shuffle files are cleaned up as soon as the write completes.
    """
    spark = df.sparkSession
    staging_path = new_scratch_path(spark, "stage")
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(staging_path, partitionBy=list(partition_by) or None)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
    return spark.read.schema(df.schema).parquet(staging_path)


def union_all(spark: SparkSession, frames: Sequence[DataFrame], ddl: str) -> DataFrame:
    """Union ``frames`` by column name, or return an empty DataFrame with schema ``ddl`` if there are none."""
    return (
        reduce(DataFrame.unionByName, frames)
        if frames
        else spark.createDataFrame([], ddl).limit(0)
    )


def split_into_batches(df: DataFrame, batch_number: Column) -> list[DataFrame]:
    """Split ``df`` by ``batch_number``, checkpointing first so that committing results cannot change the batches."""
    batched_df = checkpointed(df.withColumn("batch_number", batch_number))
    batch_numbers = sorted(
        number for (number,) in batched_df.select("batch_number").distinct().collect()
    )
    return [
        batched_df.where(f"batch_number = {number}").drop("batch_number")
        for number in batch_numbers
    ]


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism before a step that is expensive relative to its input size."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that ``df`` is not broadcast.

    Spark estimates the size of an exploded or decompressed input from its source files, so it would
    otherwise broadcast block grids and pixel arrays that are many times larger than its estimate.
    """
    return df.hint("merge")


def broadcast_if_small(keys: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Count a narrow DataFrame and hint a broadcast join if it is within the row limit, or sort-merge otherwise."""
    return (
        F.broadcast(keys)
        if keys.count() <= (max_rows or MAX_BROADCAST_ROWS)
        else prevent_broadcast(keys)
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``, plus some false positives, without shuffling ``df``.

    The keys are hashed into a Bloom filter of bounded size, which is broadcast. More keys raise the
    false positive rate but never change the query plan. Key column types must match on both sides.
    """
    return split_by_bloom_filter(df, keys_df, key)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches (see :func:`bloom_prefilter`) and definite non-matches."""
    key_hash = F.xxhash64(*key)
    page_col = unique_column_name(df, "page")
    bitmap_col = unique_column_name(df, "bitmap")
    page_index = F.pmod(F.shiftright(key_hash, 45), SIEVE_PAGES)
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(2**15 - 1) for shift in (0, 15, 30)
    ]
    bits_df = keys_df.select(
        page_index.alias(page_col), F.explode(F.array(*bit_positions)).alias("bit")
    )
    bloom_df = F.broadcast(
        bits_df.groupBy(page_col).agg(F.bitmap_construct_agg("bit").alias(bitmap_col))
    )

    might_contain = page_index == F.col(page_col)
    for bit in bit_positions:
        byte = F.conv(
            F.hex(F.substring(bitmap_col, (bit / 8).cast("int") + 1, 1)), 16, 10
        ).cast("int")
        might_contain &= F.getbit(byte, (bit % 8).cast("int")) == 1
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


class KeySalter:
    """Salts hot keys to spread their rows across tasks, given a row ``count`` for each key."""

    def __init__(
        self,
        key_counts: DataFrame,
        key: Sequence[str],
        column: str = "salt",
        rows_per_salt: int = ROWS_PER_SALT,
    ):
        self.key, self.column = list(key), column
        n_salts = F.least(
            F.ceil(F.col("count") / rows_per_salt),
            F.lit(get_shuffle_partitions(key_counts)),
        )
        hot_keys_df = (
            key_counts.where(F.col("count") > rows_per_salt)
            .orderBy(F.desc("count"), *key)
            .limit(MAX_HOT_KEYS)
        )
        self._hot = F.broadcast(hot_keys_df.select(*key, n_salts.alias(column)))
        self._n_salts = F.coalesce(column, F.lit(1))

    def dealt(self, df: DataFrame, *salt_by: str | Column) -> DataFrame:
        """Assign each row one of its key's salt values by hashing ``salt_by``."""
        salt = F.pmod(F.xxhash64(*salt_by), self._n_salts)
        return df.join(self._hot, self.key, "left").withColumn(self.column, salt)

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        salts = F.explode(F.sequence(F.lit(0), self._n_salts - 1))
        return df.join(self._hot, self.key, "left").withColumn(self.column, salts)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    salt_by: str | Column,
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to ``table``, salting the join key to handle any skew in ``df``.

    ``df`` is scanned a second time to count its keys, unless ``key_counts`` provides a ``count`` per key.
    """
    salter = KeySalter(
        df.groupBy(*key).count() if key_counts is None else key_counts,
        key,
        unique_column_name(df, "salt"),
    )
    return (
        salter.dealt(df, salt_by)
        .join(salter.copied(table), [*key, salter.column], how)
        .drop(salter.column)
    )


def with_columns_no_pushdown(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns from expensive SQL expressions without letting downstream filters re-evaluate them.

    Spark pushes a predicate below a projection by inlining the projected expression, but it
    leaves the predicate above a generator.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")
