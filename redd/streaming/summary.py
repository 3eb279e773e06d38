"""Window means kept current while survey rows arrive as a stream.

Survey files appended to a folder are read with Structured Streaming,
filtered to the member sites by a stream-static semi-join, and folded into
the per-(AREA, WATERBODY, SPECIES) partials of the window means (sums,
counts and has-rows flags, held in the state store). Each micro-batch hands
over only the groups that it changed, and they replace their rows in a
bucketed table, of which only the touched buckets are written; progress and state
live in the checkpoint folder, so a restart resumes where it stopped and no
row is counted twice or lost. Rows for old years simply update their
windows. The summary is the combine step over the current partials.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from redd.operators.joins import bounded_broadcast, semi_null_safe
from redd.plans.summary import combine_partials, member_site_names, window_partials
from redd.schemas import SURVEY_SCHEMA, WINDOW_FROM_5, WINDOW_FROM_15
from redd.session import cut_lineage
from redd.sources import sinks
from redd.sources.buckets import BucketedTable, replace_rows
from redd.sources.tables import read_members, table_path

PARTIALS_SCHEMA = (
    "AREA int, WATERBODY string, SPECIES string, s5 double, c5 bigint, h5 int, s15 double, c15 bigint, h15 int"
)
PARTIALS_KEY = ["AREA", "WATERBODY", "SPECIES"]


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``. The file source takes a plain path as
    the partition base folder, which fails for a single file; a glob path
    works for a file and for a folder of files alike."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def run_summary_stream(
    spark: SparkSession,
    survey_source: str,
    members: DataFrame,
    state_dir: str,
    from5: int = WINDOW_FROM_5,
    from15: int = WINDOW_FROM_15,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every survey file available at ``survey_source`` (a Parquet
    file, or a folder of them at any depth, such as one subfolder per delivery)
    and return the up-to-date window means, as written to the ``summary`` table
    in ``state_dir``. One batch takes all pending files unless
    ``max_files_per_trigger`` bounds it."""
    partials_dir, summary_dir = os.path.join(state_dir, "partials"), os.path.join(state_dir, "summary")
    bound = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": max_files_per_trigger}
    stream = (
        spark.readStream.schema(SURVEY_SCHEMA)
        .options(**bound)
        .option("recursiveFileLookup", "true")
        .parquet(exact_glob(survey_source))
        .select("AREA", "WATERBODY", "SPECIES", "ANALYSIS_YR", "TOTAL_RETURN_TO_RIVER")
    )
    names = bounded_broadcast(member_site_names(members).withColumnRenamed("SYSTEM_SITE", "WATERBODY"))
    partials = window_partials(semi_null_safe(stream, names, ["WATERBODY"]), from5, from15)

    table = BucketedTable(spark, partials_dir, PARTIALS_SCHEMA, PARTIALS_KEY)

    def publish(batch: DataFrame, _batch_id: int) -> None:
        # Update mode hands over the changed groups with their totals so far, so replaying a batch changes nothing.
        stored = cut_lineage(batch, "changed-partials")
        table.merge(stored, replace_rows(PARTIALS_KEY))

    query = (
        partials.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .foreachBatch(publish)
        .start()
    )
    query.awaitTermination()
    summary = combine_partials(table.read())
    return sinks.read_version(spark, summary_dir, sinks.write_versioned(summary, summary_dir), schema=summary.schema)


def streaming_escapement_summary(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Member-site window means maintained by a restartable stream over the
    survey extract of ``data_dir``."""
    state_dir = state_dir or sinks.shared_output_dir(spark, "summary_stream", data_dir)
    return run_summary_stream(
        spark, table_path(data_dir, "survey_records"), read_members(spark, data_dir), state_dir
    )
