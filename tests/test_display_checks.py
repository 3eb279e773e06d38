"""Display checks of the tiles: they warn, or fail in strict mode."""

import warnings

import pytest
from pyspark.sql import functions as F

from redd.plans import tiles


def check_rows(spark, shown):
    master = spark.createDataFrame([("Coho", "Ada"), ("Coho", "Bear")], "FOCUS_GROUP string, DISPLAY_NAME string")
    made = spark.createDataFrame([("Coho", name) for name in shown], master.schema)
    return tiles.tile_coverage(master, made), F.col("N_DISPLAY") != F.col("N_MASTER")


def test_full_tiles_pass(spark):
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        tiles.enforce(*check_rows(spark, ["Ada", "Bear", "Bear"]), "missing", strict=True)


def test_missing_streams_warn_or_fail(spark):
    check = check_rows(spark, ["Ada"])
    with pytest.warns(UserWarning, match="'N_DISPLAY': 1"):
        tiles.enforce(*check, "missing", strict=False)
    with pytest.raises(tiles.DisplayCheckError):
        tiles.enforce(*check, "missing", strict=True)
