"""Column rules on small hand-made rows, including the odd cases."""

from pyspark.sql import functions as F

from redd.functions import returns
from redd.functions.text import is_plain_number, slug, squish_upper
from redd.plans.surveys import standardise
from redd.schemas import SURVEY_SCHEMA


def survey_rows(spark, rows):
    """Survey rows from partial dicts; every other column NULL."""
    names = [f.name for f in SURVEY_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SURVEY_SCHEMA)


def test_return_from_parts(spark):
    df = survey_rows(
        spark,
        [
            {"NATURAL_ADULT_SPAWNERS": 10.0, "NATURAL_JACK_SPAWNERS": None, "OTHER_REMOVALS": 1.0},
            {"NATURAL_SPAWNERS_TOTAL": 7.0, "TOTAL_BROODSTOCK_REMOVALS": 2.0},
            {"TOTAL_RETURN_TO_RIVER": 99.0},
            {},
            {"NATURAL_ADULT_SPAWNERS": -99.0, "ADULT_BROODSTOCK_REMOVALS": 3.0, "JACK_BROODSTOCK_REMOVALS": 4.0},
        ],
    )
    got = [tuple(r) for r in df.select(returns.total_return_new(), returns.total_return_recalc()).collect()]
    assert got == [(11.0, 11.0), (9.0, 9.0), (None, 99.0), (None, None), (-92.0, -92.0)]


def test_zscore_groups_and_degenerate_spread(spark):
    base = {"WATERBODY": "A", "SPECIES": "Coho", "POPULATION": "p", "RUN_TYPE": "FALL"}
    rows = [dict(base, TOTAL_RETURN_TO_RIVER=v) for v in (1.0, 2.0, 3.0, None)]
    rows += [dict(base, WATERBODY="B", TOTAL_RETURN_TO_RIVER=5.0)] * 2  # zero spread
    rows += [dict(base, WATERBODY="C", TOTAL_RETURN_TO_RIVER=4.0)]  # single value
    out = standardise(survey_rows(spark, rows)).select("WATERBODY", "ESCAPEMENT", "Z", "ESC_CAT").collect()
    z = {(r[0], r[1]): (r[2], r[3]) for r in out}
    assert z[("A", 1.0)] == (-1.0, "Avg") and z[("A", 3.0)] == (1.0, "Avg") and z[("A", None)] == (None, None)
    assert z[("B", 5.0)] == (None, None) and z[("C", 4.0)] == (None, None)


def test_text_helpers(spark):
    # Made-up interest keys with tabs, doubled blanks and accents.
    df = spark.createDataFrame([("  nika\triver  ",), ("Sockeye (Lake)",), ("café  creek",)], "t string")
    got = df.select(squish_upper(F.col("t")), slug(F.col("t"))).collect()
    assert [r[0] for r in got] == ["NIKA RIVER", "SOCKEYE (LAKE)", "CAFÉ CREEK"]
    assert got[1][1] == "sockeye_lake"
    nums = spark.createDataFrame([("12",), ("-3.5",), ("1,204",), ("",), ("n/a",), (" 4",)], "t string")
    assert [r[0] for r in nums.select(is_plain_number(F.col("t"))).collect()] == [True, True, False, False, False, False]
