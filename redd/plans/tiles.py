"""Tile-figure datasets per focus group: stream axis, tiles and layout.

A focus group is a key column (FOCUS_GROUP); every group of the run is
prepared by the same plan. The stream axis ("name master") lists one entry
per distinct stream and population with a display name and a reverse
position; the relative-abundance and method tiles hang survey rows on that
axis; the layout gives the positions of unit boundaries and labels.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redd.functions import classify
from redd.functions.text import text_or_na, title_case
from redd.operators.grid import complete_grid
from redd.operators.joins import attach_group_aggregates, bounded_broadcast, join_null_safe
from redd.operators.ranking import reverse_position

ENTRY_KEYS = [
    "AREA",
    "WB",
    "GAZETTED_NAME",
    "LOCAL_NAME_1",
    "LOCAL_NAME_2",
    "SYSTEM_SITE",
    "RUN_TYPE",
    "POP_ID",
    "CU_INDEX",
    "CU_NAME",
    "SPECIES_QUALIFIED",
    "IS_INDICATOR",
]

MASTER_KEYS = ["AREA", "WB", "SYSTEM_SITE", "DISPLAY_NAME", "POP_ID", "IS_INDICATOR", "CU_INDEX", "CU_NAME", "ESC_AVAILABLE"]

NAME_MASTER_COLUMNS = [
    "FOCUS_GROUP",
    "AREA",
    "WB",
    "SYSTEM_SITE",
    "DISPLAY_NAME",
    "POP_ID",
    "IS_INDICATOR",
    "CU_INDEX",
    "CU_NAME",
    "ESC_AVAILABLE",
    "FONT_FACE",
    "LINE_WIDTH",
    "LINE_COLOR",
    "ORDER",
]

PMAX_TILE_COLUMNS = [
    "FOCUS_GROUP",
    "AREA",
    "WB",
    "POP_ID",
    "ANALYSIS_YR",
    "SPECIES",
    "DISPLAY_NAME",
    "ORDER",
    "CU_INDEX",
    "CU_NAME",
    "PMAX",
    "PMAX_CAT",
    "PMAX_CAT_RANK",
]

METHOD_TILE_COLUMNS = ["FOCUS_GROUP", "DISPLAY_NAME", "ANALYSIS_YR", "STATUS_METHOD", "SPECIES", "N"]


class DisplayCheckError(RuntimeError):
    """Raised in strict mode when a display check fails."""


def species_groups(enriched: DataFrame) -> DataFrame:
    """Rows of each species focus group: FOCUS_SPECIES = SPECIES = group."""
    return enriched.where(F.col("SPECIES") == F.col("FOCUS_SPECIES")).withColumn("FOCUS_GROUP", F.col("FOCUS_SPECIES"))


def pink_groups(enriched: DataFrame, groups=("Pink (even)", "Pink (odd)")) -> DataFrame:
    """Rows of the Pink parity groups: FOCUS_SPECIES Pink, group from the site code."""
    return enriched.where((F.col("FOCUS_SPECIES") == "Pink") & F.col("SPP_GROUP").isin(*groups)).withColumn(
        "FOCUS_GROUP", F.col("SPP_GROUP")
    )


def stream_entries(group_rows: DataFrame) -> DataFrame:
    """One entry per distinct stream-population key of a group, with
    ESC_AVAILABLE = some return above zero."""
    return group_rows.groupBy("FOCUS_GROUP", *ENTRY_KEYS).agg(
        F.bool_or(F.col("ESCAPEMENT") > 0).alias("ESC_AVAILABLE")
    )


def override_map(overrides: DataFrame) -> DataFrame:
    """Display-name override per title (several: the least name)."""
    return overrides.groupBy("NAME_TITLE").agg(F.min("DISPLAY_NAME").alias("__override"))


def with_display_name(entries: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add DISPLAY_NAME: override of the title-cased stream, else the title
    with a run suffix when the stream's entries carry several raw run types,
    else the title."""
    counted = attach_group_aggregates(
        entries, ["FOCUS_GROUP", "WB"], [F.size(F.collect_set(F.struct("RUN_TYPE"))).alias("__n_run_types")]
    )
    titled = counted.withColumn("__title", title_case(F.col("WB")))
    over = bounded_broadcast(override_map(overrides))
    named = titled.join(over, titled["__title"] == over["NAME_TITLE"], "left")
    suffixed = F.concat(F.col("__title"), F.lit(" (Run"), text_or_na(F.col("RUN_TYPE")), F.lit(")"))
    display = F.coalesce(
        F.col("__override"), F.when(F.col("__n_run_types") >= 2, suffixed), F.col("__title")
    )
    return named.withColumn("DISPLAY_NAME", display).drop("__title", "__override", "NAME_TITLE", "__n_run_types")


def stream_display_names(surveys: DataFrame, overrides: DataFrame) -> DataFrame:
    """Title and display name of every distinct upper-cased survey stream."""
    names = surveys.select(F.upper(F.col("WATERBODY")).alias("WB")).distinct()
    titled = names.withColumn("TITLE", title_case(F.col("WB")))
    over = bounded_broadcast(override_map(overrides))
    named = titled.join(over, titled["TITLE"] == over["NAME_TITLE"], "left")
    return named.select("WB", "TITLE", F.coalesce(F.col("__override"), F.col("TITLE")).alias("DISPLAY"))


def name_master(entries: DataFrame, overrides: DataFrame) -> DataFrame:
    """The stream axis of each group, with styling and reverse position ORDER.

    Sorted by CU_INDEX, DISPLAY_NAME, then the remaining columns, NULL last;
    numbered by a global sort, so no group or unit is numbered in one task.
    """
    distinct = with_display_name(entries, overrides).select("FOCUS_GROUP", *MASTER_KEYS).distinct()
    rest = [c for c in MASTER_KEYS if c not in ("CU_INDEX", "DISPLAY_NAME")]
    within = [F.col("DISPLAY_NAME").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]
    ordered = reverse_position(distinct, ["FOCUS_GROUP"], "CU_INDEX", within, "ORDER")
    face, width, colour = classify.indicator_style(F.col("IS_INDICATOR"))
    return ordered.withColumns({"FONT_FACE": face, "LINE_WIDTH": width, "LINE_COLOR": colour}).select(
        *NAME_MASTER_COLUMNS
    )


def on_axis(group_rows: DataFrame, master: DataFrame) -> DataFrame:
    """Group rows joined to their axis entries on (group, WB, POP_ID), NULLs
    equal; several entries give several rows, none gives NULL name."""
    axis = master.select("FOCUS_GROUP", "WB", "POP_ID", "DISPLAY_NAME", "ORDER")
    return join_null_safe(group_rows, axis, ["FOCUS_GROUP", "WB", "POP_ID"], "left")


def pmax_tiles(group_rows: DataFrame, master: DataFrame) -> DataFrame:
    """Relative-abundance tiles: each row under its display stream with its
    share-of-maximum category."""
    rows = on_axis(group_rows, master)
    cat = classify.pmax_category(F.col("PMAX"))
    return rows.withColumn("PMAX_CAT", cat).withColumn("PMAX_CAT_RANK", classify.pmax_rank(F.col("PMAX_CAT"))).select(
        *PMAX_TILE_COLUMNS
    )


def status_rows(group_rows: DataFrame, master: DataFrame) -> DataFrame:
    """Group rows on the axis with their monitoring status."""
    rows = on_axis(group_rows, master)
    esc = F.col("ESCAPEMENT")
    return rows.withColumn("AVAIL", classify.escapement_available(esc)).select(
        "FOCUS_GROUP",
        "SPECIES",
        "ANALYSIS_YR",
        "DISPLAY_NAME",
        classify.survey_status(F.col("AVAIL"), esc, F.col("ADULT_PRESENCE")).alias("STATUS"),
        classify.method_type(F.col("ESTIMATE_CLASSIFICATION")).alias("METHOD_TYPE"),
    )


def survey_year_grid(group_rows: DataFrame, master: DataFrame) -> DataFrame:
    """Status rows completed to the grid of each group's species, observed
    years and display names (plus NULL when a row has no name); each empty
    cell gets one No Record row."""
    rows = status_rows(group_rows, master)
    species_years = rows.select("FOCUS_GROUP", "SPECIES", "ANALYSIS_YR").distinct()
    names = master.select("FOCUS_GROUP", "DISPLAY_NAME").unionByName(
        rows.where(F.col("DISPLAY_NAME").isNull()).select("FOCUS_GROUP", "DISPLAY_NAME")
    ).distinct()
    return complete_grid(rows, ["FOCUS_GROUP"], species_years, names, {"STATUS": F.lit("No Record")})


def method_tiles(grid_rows: DataFrame) -> DataFrame:
    """Counts of grid rows per group, display stream, year, legend category and species."""
    sm = classify.status_method(F.col("STATUS"), F.col("METHOD_TYPE"))
    return (
        grid_rows.withColumn("STATUS_METHOD", sm)
        .groupBy("FOCUS_GROUP", "DISPLAY_NAME", "ANALYSIS_YR", "STATUS_METHOD", "SPECIES")
        .agg(F.count(F.lit(1)).alias("N"))
        .select(*METHOD_TILE_COLUMNS)
    )


def _boundaries(master: DataFrame) -> DataFrame:
    """First row of each unit in ORDER ascending (min ORDER per unit)."""
    return master.groupBy("FOCUS_GROUP", "CU_INDEX").agg(
        F.min("ORDER").alias("ORDER"), F.min_by("CU_NAME", "ORDER").alias("CU_NAME")
    )


def _group_sizes(master: DataFrame) -> DataFrame:
    """Axis length per group. One row per focus group, and the groups come
    from the run's fixed list, so the table is broadcast."""
    sizes = master.groupBy("FOCUS_GROUP").agg(F.count(F.lit(1)).alias("N"), F.max("ORDER").alias("MAX_ORDER"))
    return F.broadcast(sizes)


def group_cuts(master: DataFrame) -> DataFrame:
    """Axis positions of the lines between units, with the figure height."""
    firsts = _boundaries(master).where(F.col("ORDER") != 1)
    sizes = _group_sizes(master)
    out = firsts.join(sizes, "FOCUS_GROUP")
    return out.select(
        "FOCUS_GROUP",
        (F.col("ORDER") - 0.5).alias("CUT"),
        (F.col("N") * 0.2 + 2).alias("HEIGHT"),
    )


def group_layout(master: DataFrame, sockeye_group: str = "Sockeye") -> DataFrame:
    """Label position of each unit on the stream axis.

    Boundary rows are each unit's first row in ORDER ascending plus the row
    with the largest ORDER; a label sits midway to the next boundary. The
    boundary table holds one row per unit, so its window stays small.
    """
    sizes = _group_sizes(master)
    last = master.join(sizes, "FOCUS_GROUP").where(F.col("ORDER") == F.col("MAX_ORDER"))
    bounds = _boundaries(master).unionByName(last.select("FOCUS_GROUP", "CU_INDEX", "ORDER", "CU_NAME")).distinct()
    w = Window.partitionBy("FOCUS_GROUP").orderBy("ORDER")
    nxt = F.lead("ORDER").over(w)
    is_sockeye = F.col("FOCUS_GROUP") == F.lit(sockeye_group)
    mid = F.when(is_sockeye, F.coalesce((nxt + F.col("ORDER")) / 2 - 1, F.col("ORDER") - 0.5)).otherwise(
        (nxt + F.col("ORDER")) / 2 - 0.5
    )
    labels = bounds.withColumn("MIDPOINT", mid.cast("double")).where(F.col("MIDPOINT").isNotNull())
    labels = labels.join(sizes, "FOCUS_GROUP")
    m = F.col("MIDPOINT") * 2 - F.col("N")
    whole = Window.partitionBy("FOCUS_GROUP")
    return labels.select(
        "FOCUS_GROUP",
        "CU_INDEX",
        "CU_NAME",
        "MIDPOINT",
        (m + F.signum(m) * 0.5).alias("LABEL_POS"),
        F.max(F.length("CU_INDEX")).over(whole).alias("BUFFER"),
    )


def layout_extent(master: DataFrame, layout: DataFrame) -> DataFrame:
    """Per group: streams on the axis, highest order, units, label buffer, height."""
    base = master.groupBy("FOCUS_GROUP").agg(
        F.count(F.lit(1)).alias("N_STREAMS"),
        F.max("ORDER").alias("MAX_ORDER"),
        F.size(F.collect_set(F.struct("CU_INDEX"))).cast("bigint").alias("N_UNITS"),
    )
    buffer = layout.groupBy("FOCUS_GROUP").agg(F.max(F.length("CU_INDEX")).alias("BUFFER"))
    out = join_null_safe(base, buffer, ["FOCUS_GROUP"], "left")
    return out.select(
        "FOCUS_GROUP", "N_STREAMS", "MAX_ORDER", "N_UNITS", "BUFFER", (F.col("N_STREAMS") * 0.2 + 2).alias("HEIGHT")
    )


def _distinct_names(df: DataFrame, alias: str) -> DataFrame:
    """Distinct display names per group, a NULL name counted once."""
    return (
        df.select("FOCUS_GROUP", "DISPLAY_NAME")
        .distinct()
        .groupBy("FOCUS_GROUP")
        .agg(F.count(F.lit(1)).alias(alias))
    )


def display_coverage(master: DataFrame, pmax: DataFrame, method: DataFrame) -> DataFrame:
    """Per group: axis entries versus distinct display names of both tile sets."""
    n_master = master.groupBy("FOCUS_GROUP").agg(F.count(F.lit(1)).alias("N_MASTER"))
    out = join_null_safe(n_master, _distinct_names(pmax, "N_PMAX"), ["FOCUS_GROUP"], "left")
    out = join_null_safe(out, _distinct_names(method, "N_METHOD"), ["FOCUS_GROUP"], "left")
    out = out.select(
        "FOCUS_GROUP",
        "N_MASTER",
        F.coalesce("N_PMAX", F.lit(0)).alias("N_PMAX"),
        F.coalesce("N_METHOD", F.lit(0)).alias("N_METHOD"),
    )
    return out.withColumn("OK", (F.col("N_PMAX") == F.col("N_MASTER")) & (F.col("N_METHOD") == F.col("N_MASTER")))


def tile_coverage(master: DataFrame, tiles: DataFrame) -> DataFrame:
    """Per group: distinct display names of one tile set versus axis entries."""
    n_master = master.groupBy("FOCUS_GROUP").agg(F.count(F.lit(1)).alias("N_MASTER"))
    out = join_null_safe(n_master, _distinct_names(tiles, "N_DISPLAY"), ["FOCUS_GROUP"], "left")
    return out.select("FOCUS_GROUP", F.coalesce("N_DISPLAY", F.lit(0)).alias("N_DISPLAY"), "N_MASTER")


def display_unique(master: DataFrame) -> DataFrame:
    """Display names held by two or more axis entries of a group."""
    return (
        master.groupBy("FOCUS_GROUP", "DISPLAY_NAME")
        .agg(F.count(F.lit(1)).alias("N"))
        .where(F.col("N") >= 2)
    )


def enforce(check: DataFrame, failed: F.Column, message: str, strict: bool = True) -> None:
    """Raise, or warn if not ``strict``, when any row of ``check`` fails. The message names at most 20 of them."""
    bad = check.where(failed).limit(20).collect()
    if bad:
        message = f"{message}: {[r.asDict() for r in bad]}"
        if strict:
            raise DisplayCheckError(message)
        warnings.warn(message, stacklevel=3)


def duplicate_stream_names(entries: DataFrame) -> DataFrame:
    """Streams with two or more axis entries in a group."""
    return entries.groupBy("FOCUS_GROUP", "WB").agg(F.count(F.lit(1)).alias("N")).where(F.col("N") >= 2)


def multi_run_type_streams(entries: DataFrame) -> DataFrame:
    """Streams whose entries carry two or more raw run types (NULL a value)."""
    return (
        entries.select("FOCUS_GROUP", "WB", "RUN_TYPE")
        .distinct()
        .groupBy("FOCUS_GROUP", "WB")
        .agg(F.count(F.lit(1)).alias("N_RUN_TYPES"))
        .where(F.col("N_RUN_TYPES") >= 2)
    )


def name_mismatch_audit(entries: DataFrame) -> DataFrame:
    """Entries whose survey stream name differs from the matched site name."""
    wb, site = F.col("WB"), F.col("SYSTEM_SITE")
    return entries.where(wb.isNotNull() & site.isNotNull() & (wb != site)).select(
        "FOCUS_GROUP", "WB", "SYSTEM_SITE", "POP_ID", "RUN_TYPE"
    )


def status_method_year_counts(method: DataFrame) -> DataFrame:
    """Per group, year and legend category: display streams and records."""
    per_name = method.groupBy("FOCUS_GROUP", "ANALYSIS_YR", "STATUS_METHOD", "DISPLAY_NAME").agg(
        F.sum("N").alias("n")
    )
    out = per_name.groupBy("FOCUS_GROUP", "ANALYSIS_YR", "STATUS_METHOD").agg(
        F.count(F.lit(1)).alias("N_STREAMS"), F.sum("n").cast("bigint").alias("N_RECORDS")
    )
    return out.withColumn("RANK", classify.status_method_rank(F.col("STATUS_METHOD")))


def pmax_category_counts(pmax: DataFrame) -> DataFrame:
    """Per group and year: tiles per share-of-maximum category and their share."""
    counts = pmax.groupBy("FOCUS_GROUP", "ANALYSIS_YR", "PMAX_CAT").agg(F.count(F.lit(1)).alias("N"))
    year = Window.partitionBy("FOCUS_GROUP", "ANALYSIS_YR")
    return counts.withColumn("SHARE", F.col("N") / F.sum("N").over(year))
