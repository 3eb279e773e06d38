import pytest

from redd.plans import summary
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("scale", ["small_dir", "mid_dir", "odd_dir"])
def test_escapement_summary_matches_sql(spark, scale, request):
    folder = request.getfixturevalue(scale)
    df = summary.escapement_summary(spark, folder)
    assert df.columns == summary.SUMMARY_COLUMNS
    assert_same_rows(df, folder, summary.ESCAPEMENT_SUMMARY_SQL)


def test_all_streams_window_means_matches_sql(spark, mid_dir):
    assert_same_rows(summary.all_streams_window_means(spark, mid_dir), mid_dir, summary.ALL_STREAMS_WINDOW_MEANS_SQL)
