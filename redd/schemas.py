"""Fixed schemas and domain constants of the survey tables.

Every source is read under an explicit ``StructType``; nothing is inferred.
Category level lists fix the order of ranks, pivot columns and legends.
"""

from __future__ import annotations

from pyspark.sql import types as T

SURVEY_SCHEMA = T.StructType(
    [
        T.StructField("AREA", T.IntegerType()),
        T.StructField("WATERBODY", T.StringType()),
        T.StructField("GAZETTED_NAME", T.StringType()),
        T.StructField("LOCAL_NAME_1", T.StringType()),
        T.StructField("LOCAL_NAME_2", T.StringType()),
        T.StructField("POPULATION", T.StringType()),
        T.StructField("RUN_TYPE", T.StringType()),
        T.StructField("POP_ID", T.LongType()),
        T.StructField("ANALYSIS_YR", T.IntegerType()),
        T.StructField("SPECIES", T.StringType()),
        T.StructField("ADULT_PRESENCE", T.StringType()),
        T.StructField("ESTIMATE_CLASSIFICATION", T.StringType()),
        T.StructField("NATURAL_FEMALES", T.StringType()),
        T.StructField("NATURAL_MALES", T.StringType()),
        T.StructField("CREATED_DTT", T.TimestampType()),
        T.StructField("MAX_ESTIMATE", T.DoubleType()),
        T.StructField("NATURAL_ADULT_SPAWNERS", T.DoubleType()),
        T.StructField("NATURAL_JACK_SPAWNERS", T.DoubleType()),
        T.StructField("NATURAL_SPAWNERS_TOTAL", T.DoubleType()),
        T.StructField("ADULT_BROODSTOCK_REMOVALS", T.DoubleType()),
        T.StructField("JACK_BROODSTOCK_REMOVALS", T.DoubleType()),
        T.StructField("TOTAL_BROODSTOCK_REMOVALS", T.DoubleType()),
        T.StructField("OTHER_REMOVALS", T.DoubleType()),
        T.StructField("TOTAL_RETURN_TO_RIVER", T.DoubleType()),
    ]
)
SURVEY_COLUMNS = [f.name for f in SURVEY_SCHEMA.fields]

SITE_SCHEMA = T.StructType(
    [
        T.StructField("SYSTEM_SITE", T.StringType()),
        T.StructField("Y_LAT", T.DoubleType()),
        T.StructField("X_LONGT", T.DoubleType()),
        T.StructField("SPECIES_QUALIFIED", T.StringType()),
        T.StructField("POP_ID", T.LongType()),
        T.StructField("GFE_TYPE", T.StringType()),
        T.StructField("CU_NAME", T.StringType()),
        T.StructField("FULL_CU_IN", T.StringType()),
        T.StructField("JAZ_ACRO", T.StringType()),
        T.StructField("IS_INDICATOR", T.StringType()),
        T.StructField("WATERSHED_CDE", T.StringType()),
        T.StructField("FWA_WATERSHED_CDE", T.StringType()),
    ]
)
SITE_COLUMNS = [f.name for f in SITE_SCHEMA.fields]
SITE_TEXT_COLUMNS = [f.name for f in SITE_SCHEMA.fields if isinstance(f.dataType, T.StringType)]

INTEREST_SCHEMA = T.StructType(
    [
        T.StructField("WATERBODY", T.StringType()),
        T.StructField("SPECIES", T.StringType()),
        T.StructField("Interest", T.StringType()),
        T.StructField("DataQual", T.StringType()),
        T.StructField("Enhanced", T.StringType()),
        T.StructField("MarkPerc", T.IntegerType()),
        T.StructField("Average09", T.IntegerType()),
    ]
)

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("SYSTEM_SITE", T.StringType()),
        T.StructField("AREA", T.IntegerType()),
        T.StructField("Y_LAT", T.DoubleType()),
        T.StructField("X_LONGT", T.DoubleType()),
    ]
)

OVERRIDE_SCHEMA = T.StructType(
    [
        T.StructField("NAME_TITLE", T.StringType()),
        T.StructField("DISPLAY_NAME", T.StringType()),
    ]
)

# Raw return components, in extract order: three spawner columns, three
# broodstock columns and other removals. A return is "unknown" only when all
# seven are missing.
SPAWNER_PARTS = ["NATURAL_ADULT_SPAWNERS", "NATURAL_JACK_SPAWNERS"]
SPAWNER_TOTAL = "NATURAL_SPAWNERS_TOTAL"
BROODSTOCK_PARTS = ["ADULT_BROODSTOCK_REMOVALS", "JACK_BROODSTOCK_REMOVALS"]
BROODSTOCK_TOTAL = "TOTAL_BROODSTOCK_REMOVALS"
OTHER_REMOVALS = "OTHER_REMOVALS"
RETURN_COMPONENTS = [
    "NATURAL_ADULT_SPAWNERS",
    "NATURAL_JACK_SPAWNERS",
    "NATURAL_SPAWNERS_TOTAL",
    "ADULT_BROODSTOCK_REMOVALS",
    "JACK_BROODSTOCK_REMOVALS",
    "TOTAL_BROODSTOCK_REMOVALS",
    "OTHER_REMOVALS",
]

# Species the tile figures are drawn for, in run order.
FOCUS_SPECIES = ("Chinook", "Coho", "Chum", "Sockeye", "Steelhead")
# Species whose survey rows are enriched; Steelhead has no site code.
ENRICHED_SPECIES = ("Chinook", "Chum", "Coho", "Pink", "Sockeye")

# Qualified site codes with their species and species group.
SITE_CODES = ("CK", "CM", "CO", "PKE", "PKO", "SEL", "SER")
CODE_SPECIES = {
    "PKE": "Pink",
    "PKO": "Pink",
    "CM": "Chum",
    "CO": "Coho",
    "CK": "Chinook",
    "SEL": "Sockeye",
    "SER": "Sockeye",
}
CODE_GROUP = {
    "PKE": "Pink (even)",
    "PKO": "Pink (odd)",
    "SEL": "Sockeye (Lake)",
    "SER": "Sockeye (River)",
}
CODE_YEAR_TYPE = {"PKE": "Even", "PKO": "Odd"}

# Epoch cut years: before the first is Historical, from the second on Recent.
EPOCH_CUTS = (1995, 2005)
EPOCH_LEVELS = ("Historical", "Transition", "Recent")

# Recent-mean windows (first year of the 5- and 15-year windows).
WINDOW_FROM_5 = 2019
WINDOW_FROM_15 = 2009

# Standard-score categories, low to high.
ESC_CAT_LEVELS = ("Low", "Avg", "High")

# Share-of-maximum bins: upper bounds and labels (the third label is kept as
# written in the published figures).
PMAX_BINS = (
    (0.25, False, "Low [0, 0.25)"),
    (0.5, False, "Med/Low [0.25, 0.50)"),
    (0.75, False, "Med/High [50, 0.75)"),
    (1.0, True, "High [0.75, 1]"),
)

# Legend of the method tiles, in order.
STATUS_METHOD_LEVELS = (
    "True Abundance",
    "Relative Abundance",
    "Presence/Absence",
    "Unknown",
    "No Escapement",
    "Not Inspected/No Record",
)

# Run types of placeholder records, in order.
RUN_TYPE_LEVELS = ("Early and Summer", "Spring", "Summer", "Fall")

# Method type by estimate classification: first substring hit wins.
METHOD_PATTERNS = (
    ("TYPE-6", "Presence/Absence"),
    ("TYPE-5", "Relative Abundance"),
    ("TYPE-4", "Relative Abundance"),
    ("TYPE-3", "Relative Abundance"),
    ("TYPE-2", "True Abundance"),
    ("TYPE-1", "True Abundance"),
    ("RELATIVE", "Relative Abundance"),
    ("UNKNOWN", "Unknown"),
)

# Indicator styling of a stream row: flag "Y" versus any other text.
INDICATOR_STYLE = {"Y": ("bold", 0.5, "grey60")}
DEFAULT_STYLE = ("plain", 0.25, "grey92")

# Valid survey years for ingest.
YEAR_RANGE = (1900, 2100)
