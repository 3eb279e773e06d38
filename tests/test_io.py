"""Ingest, versioned outputs, merges and the restartable stream."""

import os

from pyspark.sql import functions as F

from redd.plans import merge, preparation, summary, surveys
from redd.schemas import  SURVEY_SCHEMA
from redd.sources import ingest
from redd.sources.buckets import BucketedTable
from redd.sources.tables import read_members, read_surveys
from redd.streaming import summary as stream_summary
from tests.conftest import assert_rows_close, rows_of_spark


def test_survey_quarantine_has_each_reason(spark, tmp_path):
    """Made-up rows: one for each reason, and one with empty text as species."""
    good = {"POP_ID": 1, "ANALYSIS_YR": 2000, "SPECIES": "", "WATERBODY": "A CREEK"}
    bad = [{"POP_ID": None}, {"ANALYSIS_YR": None}, {"SPECIES": None}, {"WATERBODY": None}, {"ANALYSIS_YR": 1066}]
    rows = [tuple({**good, **change}.get(f.name) for f in SURVEY_SCHEMA) for change in [{}, *bad]]
    spark.createDataFrame(rows, SURVEY_SCHEMA).write.parquet(str(tmp_path / "in" / "survey_records.parquet"))
    accepted, quarantined = ingest.ingest_surveys(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert [(r.POP_ID, r.SPECIES) for r in accepted.collect()] == [(1, "")]
    assert len({r.REJECT_REASON for r in quarantined.collect()}) == len(bad) == quarantined.count()


def test_equal_returns_have_no_score(spark, tmp_path):
    """Returns that are all equal, in several files, whose partial spreads don't cancel out exactly."""
    groups = [("ONE CREEK", 0.1, 147), ("TWO CREEK", 250.0, 120)]
    rows = [
        tuple({"POP_ID": i, "ANALYSIS_YR": 2000, "SPECIES": "Coho", "WATERBODY": w, "NATURAL_ADULT_SPAWNERS": x}.get(f.name) for f in SURVEY_SCHEMA)
        for w, x, n in groups
        for i in range(n)
    ]
    spark.createDataFrame(rows, SURVEY_SCHEMA).repartition(7).write.parquet(str(tmp_path / "survey_records.parquet"))
    scored = surveys.standardised_surveys(spark, str(tmp_path)).select("ESCAPEMENT", "Z", "ESC_CAT").distinct().collect()
    assert sorted(tuple(r) for r in scored) == [(0.1, None, None), (250.0, None, None)]
    assert {r.SD for r in surveys.population_zscore(spark, str(tmp_path)).collect()} == {0.0}


def test_site_ingest_keeps_blank_text(spark, odd_dir, tmp_path):
    rows = ingest.site_ingest(spark, odd_dir, str(tmp_path / "sites"))
    raw = spark.read.parquet(f"{odd_dir}/system_sites.parquet")
    assert rows.count() == raw.count()
    assert rows.where(F.col("IS_INDICATOR").isNull()).count() == 0


def test_interest_key_law(spark, odd_dir, tmp_path):
    rows = ingest.interest_ingest(spark, odd_dir, str(tmp_path / "interest")).collect()
    for r in rows:
        assert r["WATERBODY_KEY"] == r["WATERBODY_KEY"].strip() and "  " not in r["WATERBODY_KEY"]
        assert r["WATERBODY_KEY"] == r["WATERBODY_KEY"].upper()


def test_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    rows = read_surveys(spark, odd_dir)
    a = rows.where(F.col("ANALYSIS_YR") < 1990)
    b = rows.where((F.col("ANALYSIS_YR") >= 1990) | F.col("ANALYSIS_YR").isNull())
    once = rows_of_spark(merge.merge_batch(spark, rows, str(tmp_path / "all")))
    merge.merge_batch(spark, a, str(tmp_path / "ab"))
    ab = rows_of_spark(merge.merge_batch(spark, b, str(tmp_path / "ab")))
    merge.merge_batch(spark, b, str(tmp_path / "ba"))
    merge.merge_batch(spark, a, str(tmp_path / "ba"))
    ba = rows_of_spark(merge.merge_batch(spark, a, str(tmp_path / "ba")))
    assert_rows_close(once, ab)
    assert_rows_close(once, ba)
    keys = rows.select("POP_ID", "ANALYSIS_YR").distinct().count()
    assert len(once) == keys


def test_a_small_merge_rewrites_only_its_buckets(spark, odd_dir, tmp_path):
    rows = read_surveys(spark, odd_dir)
    merge.merge_batch(spark, rows, str(tmp_path), buckets=16)
    table = merge.current_table(spark, str(tmp_path))
    before = table.manifest()
    some = [r[0] for r in rows.select("POP_ID").distinct().orderBy("POP_ID").limit(2).collect()]
    revised = rows.where(F.col("POP_ID").isin(some)).withColumn("CREATED_DTT", F.lit("2031-01-01").cast("timestamp"))
    after = merge.merge_batch(spark, revised, str(tmp_path))
    manifest = table.manifest()
    changed = {b for b in manifest if manifest[b] != before[b]}
    assert len(before) == len(manifest) > 2 >= len(changed) > 0
    newest = max(manifest.values())
    assert {int(d[3:]) for d in os.listdir(tmp_path / "data" / newest) if d.startswith("_b=")} == changed
    assert_rows_close(rows_of_spark(after), rows_of_spark(merge.current_versions(rows.unionByName(revised))))


def test_merge_picks_latest_created(spark, tmp_path):
    # Made-up revisions of one population-year: the later entry wins.
    old = {"POP_ID": 1, "ANALYSIS_YR": 2000, "SPECIES": "Coho", "WATERBODY": "A", "TOTAL_RETURN_TO_RIVER": 5.0}
    from datetime import datetime

    from tests.test_columns import survey_rows

    batch = survey_rows(
        spark,
        [
            dict(old, CREATED_DTT=datetime(2001, 1, 1)),
            dict(old, CREATED_DTT=datetime(2010, 1, 1), TOTAL_RETURN_TO_RIVER=7.0),
            dict(old, CREATED_DTT=None, TOTAL_RETURN_TO_RIVER=99.0),
        ],
    )
    got = merge.merge_batch(spark, batch, str(tmp_path / "t")).collect()
    assert len(got) == 1 and got[0]["TOTAL_RETURN_TO_RIVER"] == 7.0


def test_stream_restart_counts_each_row_once(spark, odd_dir, tmp_path):
    source = tmp_path / "incoming"
    rows = read_surveys(spark, odd_dir)
    parts = [
        rows.where(F.col("ANALYSIS_YR") < 1980),
        rows.where((F.col("ANALYSIS_YR") >= 1980) & (F.col("ANALYSIS_YR") < 2010)),
        rows.where((F.col("ANALYSIS_YR") >= 2010) | F.col("ANALYSIS_YR").isNull()),
    ]
    members = read_members(spark, odd_dir)
    state = str(tmp_path / "state")
    for part in parts[:2]:
        part.coalesce(1).write.mode("append").parquet(str(source))
    stream_summary.run_summary_stream(spark, str(source), members, state).count()
    # Old years arrive late, in a delivery subfolder: the third file holds rows of all windows.
    parts[2].coalesce(1).write.mode("append").parquet(str(source / "delivery=3"))
    after = stream_summary.run_summary_stream(spark, str(source), members, state)
    again = stream_summary.run_summary_stream(spark, str(source), members, state)
    want = rows_of_spark(summary.escapement_summary_df(rows, members))
    assert_rows_close(rows_of_spark(after), want)
    assert_rows_close(rows_of_spark(again), want)


def test_a_batch_writes_only_the_groups_that_it_changes(spark, odd_dir, tmp_path):
    source, state = str(tmp_path / "incoming"), str(tmp_path / "state")
    rows, members = read_surveys(spark, odd_dir), read_members(spark, odd_dir)
    rows.write.parquet(source)
    stream_summary.run_summary_stream(spark, source, members, state)
    partials = BucketedTable(spark, f"{state}/partials", stream_summary.PARTIALS_SCHEMA, stream_summary.PARTIALS_KEY)
    before = partials.manifest()
    late = rows.join(members, rows.WATERBODY == members.SYSTEM_SITE, "left_semi").limit(1).collect()
    late = spark.createDataFrame(late, SURVEY_SCHEMA)
    late.write.mode("append").parquet(source)
    got = stream_summary.run_summary_stream(spark, source, members, state)
    after = partials.manifest()
    assert len(after) > 1 and sum(after[b] != before[b] for b in after) == 1
    assert_rows_close(rows_of_spark(got), rows_of_spark(summary.escapement_summary_df(rows.unionByName(late), members)))


def test_all_species_tiles_holds_every_part(spark, mid_dir):
    df = preparation.all_species_tiles(spark, mid_dir)
    kinds = {r[0] for r in df.select("KIND").distinct().collect()}
    assert {"site", "axis", "pmax", "method", "label", "cut"} <= kinds
    p = preparation.TilePreparation.load(spark, mid_dir)
    assert df.where(F.col("KIND") == "pmax").count() == p.pmax_tiles.count()
    assert df.where(F.col("KIND") == "method").count() == p.method_tiles.count()


def test_lineage_cut_round_trip_under_checkpoint_folder(spark, odd_dir):
    from urllib.parse import urlparse

    from redd.session import checkpoint_dir, cut_lineage

    rows = read_members(spark, odd_dir)
    stored = cut_lineage(rows, "members")
    assert_rows_close(rows_of_spark(stored), rows_of_spark(rows))
    folder = urlparse(checkpoint_dir(spark)).path.rstrip("/")
    files = [urlparse(f).path for f in stored.inputFiles()]
    assert files and all(f.startswith(folder + "/members-") for f in files)
