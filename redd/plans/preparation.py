"""The tile preparation as one plan keyed by focus species and group.

``TilePreparation`` builds each intermediate DataFrame once (lazily) from the
input tables: survey returns, interest sites, enriched rows, stream
entries, the stream axis, tiles and layout. Every public job below is a
function of (spark, data_dir) that reads the tables and returns one
DataFrame of the preparation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redd.functions.text import slug
from redd.plans import enrichment, report_tables, sites, tiles
from redd.plans.surveys import with_returns
from redd.session import cut_lineage
from redd.schemas import EPOCH_CUTS, FOCUS_SPECIES, WINDOW_FROM_5, WINDOW_FROM_15
from redd.sources.tables import SurveyTables


class TilePreparation:
    """Lazily built DataFrames of the tile preparation for one set of tables.

    The enriched rows and the stream axis feed many joins and outputs; each
    is stored once as a Parquet table in the session's checkpoint folder, so
    every downstream plan starts from the stored rows instead of repeating the
    survey scan, the standard score and the joins.
    """

    def __init__(
        self,
        tables: SurveyTables,
        focus: Sequence[str] = FOCUS_SPECIES,
        epoch_cuts: Sequence[int] = EPOCH_CUTS,
    ):
        self.tables = tables
        self.focus = tuple(focus)
        self.epoch_cuts = tuple(epoch_cuts)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, **kwargs) -> "TilePreparation":
        return cls(SurveyTables.load(spark, data_dir), **kwargs)

    @cached_property
    def site_rows(self) -> int:
        """Row count of the site table: a proven bound of every site-derived
        side (one cheap job over the dimension table)."""
        return self.tables.sites.count()

    @cached_property
    def returns(self) -> DataFrame:
        """Survey rows with recomputed return and standard run type."""
        return with_returns(self.tables.surveys)

    @cached_property
    def distinct_sites(self) -> DataFrame:
        return sites.distinct_sites(self.tables.sites)

    @cached_property
    def interest_sites(self) -> DataFrame:
        return sites.interest_sites(self.tables.sites, self.tables.interest, self.focus)

    @cached_property
    def matched(self) -> DataFrame:
        """Interest-population rows with their site rows, for outputs that need neither score nor maxima."""
        bound = self.site_rows * len(self.focus)
        return enrichment.matched_rows(self.returns, self.interest_sites, self.epoch_cuts, bound)

    @cached_property
    def enriched_plan(self) -> DataFrame:
        """The enriched rows as a plan, for an output that reads them once."""
        bound = self.site_rows * len(self.focus)
        return enrichment.enrich(self.returns, self.interest_sites, self.epoch_cuts, bound)

    @cached_property
    def enriched(self) -> DataFrame:
        """The enriched rows stored once, for plans that read them several times."""
        return cut_lineage(self.enriched_plan, "enriched")

    @cached_property
    def missing(self) -> DataFrame:
        return enrichment.missing_streams(self.enriched, self.tables.interest, self.focus)

    @cached_property
    def group_rows(self) -> DataFrame:
        return tiles.species_groups(self.enriched)

    @cached_property
    def entries(self) -> DataFrame:
        return tiles.stream_entries(self.group_rows)

    @cached_property
    def name_master_plan(self) -> DataFrame:
        """The stream axis as a plan, for an output that reads it once."""
        return tiles.name_master(self.entries, self.tables.overrides)

    @cached_property
    def name_master(self) -> DataFrame:
        """The stream axis stored once: every tile set and layout joins it."""
        return cut_lineage(self.name_master_plan, "name-master")

    @cached_property
    def pmax_tiles(self) -> DataFrame:
        return tiles.pmax_tiles(self.group_rows, self.name_master)

    @cached_property
    def year_grid(self) -> DataFrame:
        return tiles.survey_year_grid(self.group_rows, self.name_master)

    @cached_property
    def method_tiles(self) -> DataFrame:
        return tiles.method_tiles(self.year_grid)

    @cached_property
    def layout(self) -> DataFrame:
        return tiles.group_layout(self.name_master)

    @cached_property
    def cuts(self) -> DataFrame:
        return tiles.group_cuts(self.name_master)


# --- jobs ------------------------------------------------------------------


def interest_sites(spark: SparkSession, data_dir: str, focus: Sequence[str] = FOCUS_SPECIES) -> DataFrame:
    """Per focus species, the distinct site rows of its interest streams."""
    return TilePreparation.load(spark, data_dir, focus=focus).interest_sites


def population_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population ids per interest site and qualified code, one column per code."""
    return sites.population_crosswalk(TilePreparation.load(spark, data_dir).interest_sites)


def code_group_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest site rows per unit name by qualified code."""
    return sites.code_group_crosstab(TilePreparation.load(spark, data_dir).interest_sites)


def indicator_status_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest sites with indicator status from the whole site list."""
    p = TilePreparation.load(spark, data_dir)
    return sites.indicator_status_join(p.interest_sites, p.tables.sites)


def site_species_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct site row with its species and species group."""
    return sites.site_species_groups(SurveyTables.load(spark, data_dir).sites)


def unmapped_site_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site codes that map to no species."""
    return sites.unmapped_site_codes(SurveyTables.load(spark, data_dir).sites)


def species_slugs(spark: SparkSession, data_dir: str, focus: Sequence[str] = FOCUS_SPECIES) -> DataFrame:
    """Output folder slug of every group name of the run."""
    names = sites.species_slug_names(SurveyTables.load(spark, data_dir).sites, focus)
    return names.select("GROUP_NAME", slug(F.col("GROUP_NAME")).alias("SLUG"))


def enriched_surveys(
    spark: SparkSession, data_dir: str, focus: Sequence[str] = FOCUS_SPECIES, epoch_cuts: Sequence[int] = EPOCH_CUTS
) -> DataFrame:
    """Interest-population survey rows per focus species with site, unit,
    epoch and share of the population's maximum."""
    return TilePreparation.load(spark, data_dir, focus=focus, epoch_cuts=epoch_cuts).enriched_plan


def population_qualifier_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveyed rows of the five species joined to the whole site list."""
    p = TilePreparation.load(spark, data_dir)
    return enrichment.population_qualifier_join(p.returns, sites.site_species_groups(p.tables.sites), p.site_rows)


def missing_streams(spark: SparkSession, data_dir: str, focus: Sequence[str] = FOCUS_SPECIES) -> DataFrame:
    """Interest streams of each focus species without enriched survey data."""
    return TilePreparation.load(spark, data_dir, focus=focus).missing


def population_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum return per stream, population, group and epoch."""
    return enrichment.population_maxima(TilePreparation.load(spark, data_dir).matched)


def epoch_mean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean return and shares of maximum per population and epoch."""
    return enrichment.epoch_mean_returns(enrichment.with_shares(TilePreparation.load(spark, data_dir).matched))


def epoch_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows per epoch for each stream and population, wide."""
    return enrichment.epoch_crosstab(TilePreparation.load(spark, data_dir).matched)


def cu_window_means(
    spark: SparkSession, data_dir: str, from5: int = WINDOW_FROM_5, from15: int = WINDOW_FROM_15
) -> DataFrame:
    """Recent-window mean recomputed return per unit and species group."""
    return enrichment.cu_window_means(TilePreparation.load(spark, data_dir).matched, from5, from15)


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitoring coverage per focus species, species group and epoch."""
    return enrichment.coverage_summary(TilePreparation.load(spark, data_dir).matched)


def infill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows plus placeholders for missing interest streams."""
    p = TilePreparation.load(spark, data_dir)
    return enrichment.infill_missing(p.enriched, p.missing)


def indicator_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figure styling of each indicator flag among enriched rows."""
    return enrichment.indicator_style(TilePreparation.load(spark, data_dir).matched)


def interest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site, survey and missing status of every interest entry."""
    p = TilePreparation.load(spark, data_dir)
    return enrichment.interest_coverage(p.tables.interest, p.distinct_sites, p.enriched, p.missing)


def name_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream axis of each focus group."""
    return TilePreparation.load(spark, data_dir).name_master_plan


def stream_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title case and display name of every distinct survey stream."""
    t = SurveyTables.load(spark, data_dir)
    return tiles.stream_display_names(t.surveys, t.overrides)


def stream_axis_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names of each group's axis with their positions."""
    master = TilePreparation.load(spark, data_dir).name_master_plan
    return master.select("FOCUS_GROUP", "DISPLAY_NAME", "CU_INDEX", "ORDER")


def pmax_tiles(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Relative-abundance tile data. Where a group's tiles do not show every
    axis entry, it warns, or fails in strict mode."""
    p = TilePreparation.load(spark, data_dir)
    return _checked(p.name_master, p.pmax_tiles, "relative-abundance tiles miss display streams", strict)


def _checked(master: DataFrame, made: DataFrame, message: str, strict: bool) -> DataFrame:
    """Tiles after their display check; they are stored, because the check reads them too."""
    stored = cut_lineage(made, "tiles")
    tiles.enforce(tiles.tile_coverage(master, stored), F.col("N_DISPLAY") != F.col("N_MASTER"), message, strict)
    return stored


def tile_display_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tile set (KIND) and group: display names shown, and entries of the axis."""
    p = TilePreparation.load(spark, data_dir)
    pmax, method = (tiles.tile_coverage(p.name_master, t) for t in (p.pmax_tiles, p.method_tiles))
    return pmax.withColumn("KIND", F.lit("pmax")).unionByName(method.withColumn("KIND", F.lit("method")))


def pink_group_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative-abundance tiles of the Pink even-year and odd-year groups."""
    p = TilePreparation.load(spark, data_dir, focus=("Pink",))
    rows = tiles.pink_groups(p.enriched)
    master = tiles.name_master(tiles.stream_entries(rows), p.tables.overrides)
    return tiles.pmax_tiles(rows, master)


def survey_year_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status rows of each group completed to its stream-by-year grid."""
    return TilePreparation.load(spark, data_dir).year_grid.select(
        "FOCUS_GROUP", "SPECIES", "ANALYSIS_YR", "DISPLAY_NAME", "STATUS"
    )


def method_tiles(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Monitoring-method tile data. Where a group's tiles do not show every
    axis entry, it warns, or fails in strict mode."""
    p = TilePreparation.load(spark, data_dir)
    return _checked(p.name_master, p.method_tiles, "method tiles miss display streams", strict)


def method_tiles_after_year(spark: SparkSession, data_dir: str, after_year: int = 1954) -> DataFrame:
    """Method tile data of the years after a lower bound (grid and counts unchanged)."""
    return TilePreparation.load(spark, data_dir).method_tiles.where(F.col("ANALYSIS_YR") > F.lit(after_year))


def status_method_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display streams per group, year and legend category."""
    return tiles.status_method_year_counts(TilePreparation.load(spark, data_dir).method_tiles)


def pmax_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiles per group, year and share-of-maximum category."""
    p = TilePreparation.load(spark, data_dir)
    return tiles.pmax_category_counts(tiles.pmax_tiles(p.group_rows, p.name_master_plan))


def group_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label positions of units on each group's stream axis."""
    return TilePreparation.load(spark, data_dir).layout


def group_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of the lines between units on each group's stream axis."""
    return TilePreparation.load(spark, data_dir).cuts


def layout_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figure extent figures per group."""
    p = TilePreparation.load(spark, data_dir)
    return tiles.layout_extent(p.name_master, p.layout)


def check_display_coverage(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Per group: every axis entry appears among both tile sets."""
    p = TilePreparation.load(spark, data_dir)
    check = tiles.display_coverage(p.name_master, p.pmax_tiles, p.method_tiles)
    if strict:
        tiles.enforce(check, ~F.col("OK"), "tiles miss display streams")
    return check


def check_display_unique(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Display names used by more than one axis entry of a group."""
    check = tiles.display_unique(TilePreparation.load(spark, data_dir).name_master)
    if strict:
        tiles.enforce(check, F.lit(True), "display names repeat on a stream axis")
    return check


def duplicate_stream_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams with several axis entries in a group."""
    return tiles.duplicate_stream_names(TilePreparation.load(spark, data_dir).entries)


def multi_run_type_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams whose entries carry several raw run types."""
    return tiles.multi_run_type_streams(TilePreparation.load(spark, data_dir).entries)


def name_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries whose survey stream name differs from the site name."""
    return tiles.name_mismatch_audit(TilePreparation.load(spark, data_dir).entries)


def cu_coverage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per focus species, group, unit and epoch: interest populations, how many
    were surveyed and monitored, survey effort and year range."""
    p = TilePreparation.load(spark, data_dir)
    return report_tables.cu_coverage_table(p.interest_sites, p.enriched)


def stream_methods_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per display stream of each focus group and epoch: years in each legend
    category of the method tiles."""
    return report_tables.stream_methods_table(TilePreparation.load(spark, data_dir).method_tiles)


ALL_TILES_COLUMNS = [
    "FOCUS_GROUP",
    "SLUG",
    "KIND",
    "NAME",
    "ANALYSIS_YR",
    "CATEGORY",
    "CATEGORY_RANK",
    "VALUE",
    "N",
    "ORDER",
    "POSITION",
    "CU_INDEX",
    "CU_NAME",
]


def _tagged(df: DataFrame, kind: str, **cols) -> DataFrame:
    """Project one output onto the common long layout of the whole run."""
    types = {
        "FOCUS_GROUP": "string",
        "NAME": "string",
        "ANALYSIS_YR": "int",
        "CATEGORY": "string",
        "CATEGORY_RANK": "int",
        "VALUE": "double",
        "N": "bigint",
        "ORDER": "int",
        "POSITION": "double",
        "CU_INDEX": "string",
        "CU_NAME": "string",
    }
    out = []
    for name, t in types.items():
        src = cols.get(name, F.col(name) if name in df.columns and name not in cols else None)
        out.append((src if src is not None else F.lit(None)).cast(t).alias(name))
    return (
        df.select(*out)
        .withColumn("KIND", F.lit(kind))
        .withColumn("SLUG", slug(F.col("FOCUS_GROUP")))
        .select(*ALL_TILES_COLUMNS)
    )


def all_species_tiles(spark: SparkSession, data_dir: str, focus: Sequence[str] = FOCUS_SPECIES) -> DataFrame:
    """The whole tile preparation for every focus species in one job.

    The enriched rows and the stream axis are stored once and feed every
    output; all outputs are keyed by group and returned in one long table:
    interest sites, the crosswalk of sites and codes to populations (VALUE is
    the population id), missing streams, the stream axis, both tile sets, unit
    labels and unit cuts (KIND tells them apart).
    """
    p = TilePreparation.load(spark, data_dir, focus=focus)
    isites = p.interest_sites.withColumnRenamed("FOCUS_SPECIES", "FOCUS_GROUP")
    crosswalk = isites.select("FOCUS_GROUP", "SYSTEM_SITE", "SPECIES_QUALIFIED", "POP_ID").distinct()
    missing = p.missing.withColumnRenamed("FOCUS_SPECIES", "FOCUS_GROUP")
    parts = [
        _tagged(isites, "site", NAME=F.col("SYSTEM_SITE"), CATEGORY=F.col("SPECIES_QUALIFIED")),
        _tagged(crosswalk, "crosswalk", NAME=F.col("SYSTEM_SITE"), CATEGORY=F.col("SPECIES_QUALIFIED"), VALUE=F.col("POP_ID")),
        _tagged(missing, "missing", NAME=F.col("WATERBODY")),
        _tagged(p.name_master, "axis", NAME=F.col("DISPLAY_NAME")),
        _tagged(
            p.pmax_tiles,
            "pmax",
            NAME=F.col("DISPLAY_NAME"),
            CATEGORY=F.col("PMAX_CAT"),
            CATEGORY_RANK=F.col("PMAX_CAT_RANK"),
            VALUE=F.col("PMAX"),
        ),
        _tagged(
            p.method_tiles,
            "method",
            NAME=F.col("DISPLAY_NAME"),
            CATEGORY=F.col("STATUS_METHOD"),
            CATEGORY_RANK=tiles.classify.status_method_rank(F.col("STATUS_METHOD")),
        ),
        _tagged(p.layout, "label", POSITION=F.col("LABEL_POS"), VALUE=F.col("MIDPOINT")),
        _tagged(p.cuts, "cut", POSITION=F.col("CUT"), VALUE=F.col("HEIGHT")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
