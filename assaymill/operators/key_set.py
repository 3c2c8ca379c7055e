"""A large key set, hash-partitioned so that small lookups read only a few partitions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from assaymill.operators.joins import Lookup
from assaymill.sources.published import publish

_MAX_BUCKETS = 2**16


@dataclass(frozen=True)
class KeySet:
    """The distinct values of ``key``, partitioned on disk by hash ``bucket``."""

    rows: DataFrame
    key: str
    n_buckets: int

    @classmethod
    def store(
        cls, df: DataFrame, key: str, path: str, bucket_rows: int = 250_000
    ) -> "KeySet":
        """Write the distinct keys of ``df`` to ``path``, overwriting any existing set."""
        n_buckets = min(df.count() // bucket_rows + 1, _MAX_BUCKETS)
        keys_df = (
            df.select(key).distinct().withColumn("bucket", _bucket(key, n_buckets))
        )
        published_df = publish(
            keys_df.repartition("bucket"), path, partition_by="bucket"
        )
        return cls(published_df, key, n_buckets)

    def buckets_for(self, df: DataFrame) -> DataFrame:
        """Return the stored keys, pruned to the buckets that the keys of ``df`` hash to."""
        bucket_ids = df.agg(collect_set(_bucket(self.key, self.n_buckets))).first()[0]
        return self.rows.filter(
            f"bucket IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
        )

    def among(self, df: DataFrame) -> Lookup:
        """Return the keys of ``df`` that are in the set. Small inputs avoid shuffling the set."""
        probe_keys = Lookup.of(df.select(self.key).distinct())
        matched_df = probe_keys.attach(
            self.buckets_for(probe_keys.rows), [self.key], self.key, "left_semi"
        )
        return Lookup.of(matched_df.select(self.key))


def _bucket(key: str, n_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")
