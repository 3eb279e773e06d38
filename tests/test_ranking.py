"""Axis positions by global sort against a brute-force Python numbering."""

import random

import pytest
from pyspark.sql import functions as F

from redd.operators.ranking import reverse_position


def brute_force(rows):
    """ORDER = n - position + 1 inside each group, sorted by (bucket, name, key), NULL last."""
    def key(r):
        return tuple((v is None, v if v is not None else "") for v in (r[1], r[2])) + (r[3],)

    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for g, members in groups.items():
        ordered = sorted(members, key=key)
        n = len(ordered)
        for i, r in enumerate(ordered):
            out[r] = n - i
    return out


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_positions_match_brute_force_across_partitions(spark, coalesce):
    rng = random.Random(7)
    rows = set()
    # One hot group with most rows, two small ones and a NULL group; NULL
    # buckets and names mixed in.
    for g, n in (("hot", 1500), ("small", 40), ("tiny", 1), (None, 25)):
        for i in range(n):
            bucket = rng.choice(["A", "B", "C", None])
            name = rng.choice([None] + [f"name-{k:03d}" for k in range(60)])
            rows.add((g, bucket, name, i))
    rows = sorted(rows, key=repr)
    df = spark.createDataFrame(rows, "G string, B string, NAME string, K int").repartition(7)
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        within = [F.col("NAME").asc_nulls_last(), F.col("K").asc_nulls_last()]
        got = reverse_position(df, ["G"], "B", within, "ORDER").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    want = brute_force(rows)
    assert len(got) == len(rows)
    assert {(r["G"], r["B"], r["NAME"], r["K"]): r["ORDER"] for r in got} == want
