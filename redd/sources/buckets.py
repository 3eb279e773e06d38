"""Tables in buckets of a key, of which a merge rewrites only those that its rows touch.

Every bucket has a version of its own. A merge writes the touched buckets as a
new version and then a manifest that names the version of each bucket. Readers
take the newest manifest, so a half-written merge is never read and nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from redd.operators.joins import anti_null_safe
from redd.sources import sinks

MANIFEST = "manifest string, bucket int, version string, buckets int"


class BucketedTable:
    """A Parquet table at ``base`` with the columns of ``schema``, in ``buckets`` buckets of ``keys``.

    The number of buckets is fixed by the first merge. A table of any size
    should have buckets of some hundred megabytes.
    """

    def __init__(self, spark: SparkSession, base: str, schema: StructType | str, keys: Sequence[str], buckets: int = 32):
        self.spark, self.base, self.keys = spark, base, list(keys)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.buckets = buckets

    def manifest(self) -> dict[int, str]:
        """The version of every bucket that holds rows."""
        newest = sinks.latest_version(self.spark, self.base)
        if newest is None:
            return {}
        rows = self.spark.read.schema(MANIFEST).json(f"{self.base}/manifests/{newest}").collect()
        if rows:
            self.buckets = rows[0].buckets
        return {r.bucket: r.version for r in rows}

    def _rows(self, versions: dict[int, str]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.base}/data/{v}/_b={b}" for b, v in sorted(versions.items())))

    def read(self) -> DataFrame:
        """All current rows."""
        return self._rows(self.manifest())

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Put ``combine(current rows, rows)`` in the place of the buckets that ``rows`` touches, and return their numbers.

        ``combine`` gets the current rows of these buckets only. It must keep rows with the keys that it is given.
        """
        versions = self.manifest()
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        rows = rows.select(*self.schema.names)
        touched = sorted(r[0] for r in rows.select(bucket.alias("_b")).distinct().collect())
        if not touched:
            return []
        merged = combine(self._rows({b: versions[b] for b in touched if b in versions}), rows)
        version = sinks.new_version()
        dealt = merged.select(*self.schema.names, bucket.alias("_b")).hint("rebalance", "_b")
        with sinks.open_partitions(self.spark):
            dealt.write.partitionBy("_b").parquet(f"{self.base}/data/{version}")
        versions.update((b, version) for b in touched)
        listed = self.spark.createDataFrame([(version, b, v, self.buckets) for b, v in sorted(versions.items())], MANIFEST)
        listed.coalesce(1).write.json(f"{self.base}/manifests/{version}")
        sinks.commit_version(self.spark, self.base, version)
        return touched


def replace_rows(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """For ``BucketedTable.merge``: new rows in the place of those with equal keys (NULL equals NULL)."""

    def combine(current: DataFrame, new: DataFrame) -> DataFrame:
        return anti_null_safe(current, new.select(*keys).distinct(), keys).unionByName(new)

    return combine
