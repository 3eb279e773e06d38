"""Stream axis, tiles and layout against the plain-Python reference."""

import pytest

from redd.functions.text import title_case
from redd.plans import enrichment, preparation, report_tables, tiles
from tests import tile_reference as ref
from tests.conftest import assert_rows_close, canon_rows, duck


def as_dicts(df):
    return [r.asDict() for r in df.collect()]


def canon(rows, cols):
    return canon_rows(rows, cols)


@pytest.fixture(scope="module", params=["mid_dir", "odd_dir"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    con = duck(folder)
    cur = con.execute(enrichment.ENRICHED_SURVEYS_SQL)
    names = [d[0] for d in cur.description]
    enriched = [dict(zip(names, row)) for row in cur.fetchall()]
    overrides = con.execute("SELECT NAME_TITLE, DISPLAY_NAME FROM display_overrides").fetchall()
    rows = ref.group_rows(enriched)
    master = ref.name_master(rows, overrides)
    return folder, rows, master


def test_name_master(spark, case):
    folder, _, master = case
    got = as_dicts(preparation.name_master(spark, folder))
    assert_rows_close(canon(got, tiles.NAME_MASTER_COLUMNS), canon(master, tiles.NAME_MASTER_COLUMNS))


def test_axis_order_is_a_permutation(spark, case):
    folder, _, _ = case
    got = as_dicts(preparation.stream_axis_order(spark, folder))
    by_group = {}
    for r in got:
        by_group.setdefault(r["FOCUS_GROUP"], []).append(r["ORDER"])
    for orders in by_group.values():
        assert sorted(orders) == list(range(1, len(orders) + 1))


def test_pmax_tiles(spark, case):
    folder, rows, master = case
    got = as_dicts(preparation.pmax_tiles(spark, folder))
    assert_rows_close(canon(got, tiles.PMAX_TILE_COLUMNS), canon(ref.pmax_tiles(rows, master), tiles.PMAX_TILE_COLUMNS))


def test_method_tiles(spark, case):
    folder, rows, master = case
    got = as_dicts(preparation.method_tiles(spark, folder))
    assert_rows_close(canon(got, tiles.METHOD_TILE_COLUMNS), canon(ref.method_tiles(rows, master), tiles.METHOD_TILE_COLUMNS))


def test_layout_and_cuts(spark, case):
    folder, _, master = case
    labels, cuts = ref.layout(master)
    cols = ["FOCUS_GROUP", "CU_INDEX", "CU_NAME", "MIDPOINT", "LABEL_POS", "BUFFER"]
    assert_rows_close(canon(as_dicts(preparation.group_layout(spark, folder)), cols), canon(labels, cols))
    assert_rows_close(
        canon(as_dicts(preparation.group_cuts(spark, folder)), ["FOCUS_GROUP", "CUT", "HEIGHT"]),
        canon(cuts, ["FOCUS_GROUP", "CUT", "HEIGHT"]),
    )


def test_display_coverage_counts(spark, case):
    folder, rows, master = case
    got = {r["FOCUS_GROUP"]: r for r in as_dicts(preparation.check_display_coverage(spark, folder))}
    pmax_names, n_master = {}, {}
    for m in master:
        n_master[m["FOCUS_GROUP"]] = n_master.get(m["FOCUS_GROUP"], 0) + 1
    for t in ref.pmax_tiles(rows, master):
        pmax_names.setdefault(t["FOCUS_GROUP"], set()).add(t["DISPLAY_NAME"])
    for g, n in n_master.items():
        assert got[g]["N_MASTER"] == n
        assert got[g]["N_PMAX"] == len(pmax_names[g])
        assert got[g]["OK"] == (got[g]["N_PMAX"] == n and got[g]["N_METHOD"] == n)


def test_title_case_word_rule(spark):
    # Made-up stream names covering hyphens, apostrophes, periods and digits.
    texts = ["LA-TESH CREEK", "O'KALO RIVER", "ST. MARY'S LAKE", "CREEK #2(UPPER)", "  TWO  BLANKS ", "éLAN-ÉTÉ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(title_case(df["t"])).collect()]
    assert got == [ref.title(t) for t in texts]
    assert got[0] == "La-Tesh Creek" and got[1] == "O'kalo River" and got[2] == "St. Mary's Lake"


def test_stream_display_names(spark, mid_dir):
    con = duck(mid_dir)
    wbs = [r[0] for r in con.execute("SELECT DISTINCT upper(WATERBODY) FROM survey_records").fetchall()]
    over = {}
    for name_title, display in con.execute("SELECT NAME_TITLE, DISPLAY_NAME FROM display_overrides").fetchall():
        over[name_title] = min(display, over.get(name_title, display))
    want = [{"WB": w, "TITLE": ref.title(w), "DISPLAY": over.get(ref.title(w), ref.title(w))} for w in wbs]
    got = as_dicts(preparation.stream_display_names(spark, mid_dir))
    assert_rows_close(canon(got, ["WB", "TITLE", "DISPLAY"]), canon(want, ["WB", "TITLE", "DISPLAY"]))


def test_display_unique_and_extent(spark, case):
    folder, _, master = case
    counts = {}
    for m in master:
        key = (m["FOCUS_GROUP"], m["DISPLAY_NAME"])
        counts[key] = counts.get(key, 0) + 1
    want = [{"FOCUS_GROUP": g, "DISPLAY_NAME": d, "N": n} for (g, d), n in counts.items() if n >= 2]
    got = as_dicts(preparation.check_display_unique(spark, folder))
    assert_rows_close(canon(got, ["FOCUS_GROUP", "DISPLAY_NAME", "N"]), canon(want, ["FOCUS_GROUP", "DISPLAY_NAME", "N"]))
    labels, _ = ref.layout(master)
    extent = {r["FOCUS_GROUP"]: r for r in as_dicts(preparation.layout_extent(spark, folder))}
    for g in {m["FOCUS_GROUP"] for m in master}:
        rows = [m for m in master if m["FOCUS_GROUP"] == g]
        e = extent[g]
        assert e["N_STREAMS"] == len(rows) == e["MAX_ORDER"]
        assert e["N_UNITS"] == len({m["CU_INDEX"] for m in rows})
        assert e["HEIGHT"] == pytest.approx(len(rows) * 0.2 + 2)
        lengths = [len(lb["CU_INDEX"]) for lb in labels if lb["FOCUS_GROUP"] == g and lb["CU_INDEX"] is not None]
        assert e["BUFFER"] == (max(lengths) if lengths else None)


def test_tile_counts(spark, case):
    folder, rows, master = case
    pmax = ref.pmax_tiles(rows, master)
    cells, years = {}, {}
    for t in pmax:
        key = (t["FOCUS_GROUP"], t["ANALYSIS_YR"], t["PMAX_CAT"])
        cells[key] = cells.get(key, 0) + 1
        years[key[:2]] = years.get(key[:2], 0) + 1
    want = [dict(FOCUS_GROUP=g, ANALYSIS_YR=y, PMAX_CAT=c, N=n, SHARE=n / years[(g, y)]) for (g, y, c), n in cells.items()]
    cols = ["FOCUS_GROUP", "ANALYSIS_YR", "PMAX_CAT", "N", "SHARE"]
    assert_rows_close(canon(as_dicts(preparation.pmax_category_counts(spark, folder)), cols), canon(want, cols))

    method = ref.method_tiles(rows, master)
    agg = {}
    for t in method:
        key = (t["FOCUS_GROUP"], t["ANALYSIS_YR"], t["STATUS_METHOD"])
        names, n = agg.get(key, (set(), 0))
        names.add(t["DISPLAY_NAME"])
        agg[key] = (names, n + t["N"])
    want = [
        dict(FOCUS_GROUP=g, ANALYSIS_YR=y, STATUS_METHOD=s, N_STREAMS=len(names), N_RECORDS=n,
             RANK=ref.LEGEND.index(s) + 1 if s else None)
        for (g, y, s), (names, n) in agg.items()
    ]
    cols = ["FOCUS_GROUP", "ANALYSIS_YR", "STATUS_METHOD", "N_STREAMS", "N_RECORDS", "RANK"]
    assert_rows_close(canon(as_dicts(preparation.status_method_year_counts(spark, folder)), cols), canon(want, cols))
    after = [t for t in method if t["ANALYSIS_YR"] > 1954]
    assert_rows_close(
        canon(as_dicts(preparation.method_tiles_after_year(spark, folder)), tiles.METHOD_TILE_COLUMNS),
        canon(after, tiles.METHOD_TILE_COLUMNS),
    )


def test_year_grid_law(spark, case):
    folder, _, _ = case
    grid = preparation.survey_year_grid(spark, folder)
    for g in [r[0] for r in grid.select("FOCUS_GROUP").distinct().collect()]:
        part = grid.where(grid["FOCUS_GROUP"] == g)
        product = (
            part.select("SPECIES").distinct().count()
            * part.select("ANALYSIS_YR").distinct().count()
            * part.select("DISPLAY_NAME").distinct().count()
        )
        assert part.count() >= product


def test_pink_group_tiles(spark, mid_dir):
    con = duck(mid_dir)
    sql = enrichment.ENRICHED_SURVEYS_SQL.replace(
        "WHERE SPECIES IN ('Chinook', 'Coho', 'Chum', 'Sockeye', 'Steelhead')", "WHERE SPECIES IN ('Pink')"
    )
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    enriched = [dict(zip(names, r)) for r in cur.fetchall()]
    rows = [
        dict(r, FOCUS_GROUP=r["SPP_GROUP"])
        for r in enriched
        if r["FOCUS_SPECIES"] == "Pink" and r["SPP_GROUP"] in ("Pink (even)", "Pink (odd)")
    ]
    overrides = con.execute("SELECT NAME_TITLE, DISPLAY_NAME FROM display_overrides").fetchall()
    master = ref.name_master(rows, overrides)
    want = ref.pmax_tiles(rows, master)
    got = as_dicts(preparation.pink_group_tiles(spark, mid_dir))
    assert want
    assert_rows_close(canon(got, tiles.PMAX_TILE_COLUMNS), canon(want, tiles.PMAX_TILE_COLUMNS))


def test_stream_methods_table(spark, case):
    folder, rows, master = case
    levels = ref.LEGEND
    cells = {}
    for t in ref.method_tiles(rows, master):
        yr = t["ANALYSIS_YR"]
        ep = "Historical" if yr < 1995 else "Transition" if yr < 2005 else "Recent"
        cell = cells.setdefault((t["FOCUS_GROUP"], t["DISPLAY_NAME"], ep), {"years": set(), "monitored": set()})
        cell["years"].add(yr)
        cell.setdefault(t["STATUS_METHOD"], set()).add(yr)
        if t["STATUS_METHOD"] in levels[:4]:
            cell["monitored"].add(yr)
    want = []
    for (g, d, ep), cell in cells.items():
        row = {"FOCUS_GROUP": g, "DISPLAY_NAME": d, "EPOCH": ep,
               "EPOCH_RANK": ["Historical", "Transition", "Recent"].index(ep) + 1,
               "N_YEARS": len(cell["years"]), "N_YEARS_MONITORED": len(cell["monitored"])}
        for label in levels:
            row[report_tables.legend_column(label)] = len(cell.get(label, ()))
        want.append(row)
    got = as_dicts(preparation.stream_methods_table(spark, folder))
    cols = report_tables.STREAM_METHOD_COLUMNS
    assert_rows_close(canon(got, cols), canon(want, cols))
