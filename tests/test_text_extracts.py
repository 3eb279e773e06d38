"""Comma-separated extracts load with every value as it was written."""

from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from redd.schemas import SITE_COLUMNS, SURVEY_COLUMNS
from redd.sources import ingest
from redd.sources.tables import TABLE_SCHEMAS, read_table, read_text_fields, table_path


def blank_as_missing(df):
    return df.select(*[F.when(~F.col(c).isin("", "NA"), F.col(c)).alias(c) if t == "string" else c for c, t in df.dtypes])


def test_text_extracts_load_as_tables(spark, small_dir, tmp_path):
    text, data = tmp_path / "text", tmp_path / "data"
    text.mkdir()
    for name in TABLE_SCHEMAS:
        path = text / f"{name}.csv"
        duckdb.sql(f"COPY (SELECT 1 AS \"other\", * FROM '{table_path(small_dir, name)}') TO '{path}' (HEADER, NULLSTR 'NA')")
        path.write_bytes(b"\xef\xbb\xbf" + path.read_bytes())
    assert ingest.load_text_extracts(spark, str(text), str(data)) == {name: {} for name in TABLE_SCHEMAS}
    for name in TABLE_SCHEMAS:
        got, want = read_table(spark, str(data), name), read_table(spark, small_dir, name)
        assert got.schema == want.schema
        assert got.count() == want.count()
        want = want if name == "system_sites" else blank_as_missing(want)
        assert got.exceptAll(want).isEmpty(), name


# Fields made up for the test: as they stand in the file, and the text that they mean.
FIELDS = [
    ('"TWO\nLINES"', "TWO\nLINES"),
    ('"TWO\r\nLINES, AND ""QUOTES"""', 'TWO\r\nLINES, AND "QUOTES"'),
    ("  OUTER BLANKS ", "  OUTER BLANKS "),
    ('" QUOTED BLANKS "', " QUOTED BLANKS "),
    ("BACK\\SLASH\\", "BACK\\SLASH\\"),
    ("Été", "Été"),
    ("nA", "nA"),
    ("NA", None),
    ("", None),
    ('""', None),
]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_odd_survey_fields(spark, tmp_path, line_end):
    header = ["POP_ID", *(c for c in SURVEY_COLUMNS if c != "POP_ID")]
    places = {c: header.index(c) for c in ("WATERBODY", "NATURAL_FEMALES", "CREATED_DTT", "MAX_ESTIMATE")}
    lines = [",".join(header)]
    for i, (field, _) in enumerate(FIELDS):
        row = [str(i), *[""] * (len(header) - 1)]
        row[places["WATERBODY"]] = field
        row[places["NATURAL_FEMALES"]] = '"1,204"'
        row[places["CREATED_DTT"]] = "2020-03-29 02:30:00.123456"  # an hour that some time zones skip
        row[places["MAX_ESTIMATE"]] = "0.1" if i else "many"
        lines.append(",".join(row))
    (tmp_path / "survey_records.csv").write_bytes(("\ufeff" + line_end.join(lines) + line_end).encode())
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        unfit = ingest.load_text_extracts(spark, str(tmp_path), str(tmp_path / "data"), ["survey_records"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = read_table(spark, str(tmp_path / "data"), "survey_records").withColumn("MICROS", F.unix_micros("CREATED_DTT")).collect()
    assert unfit == {"survey_records": {"MAX_ESTIMATE": 1}}
    assert {r.POP_ID: r.WATERBODY for r in rows} == {
        i: text and text.replace(line_end, "\n") for i, (_, text) in enumerate(FIELDS)
    }
    assert {(r.NATURAL_FEMALES, r.MICROS) for r in rows} == {("1,204", int(datetime(2020, 3, 29, 2, 30, tzinfo=timezone.utc).timestamp()) * 10**6 + 123456)}
    assert [r.MAX_ESTIMATE for r in rows if r.POP_ID < 2] == [None, 0.1]


def test_site_text_tells_empty_from_missing(spark, tmp_path):
    lines = [",".join(SITE_COLUMNS), "A CREEK,,1.5,CO,7,NA,,CO-03,,Y,,", "NA" + "," * 11]
    (tmp_path / "system_sites.csv").write_text("\n".join(lines))
    ingest.load_text_extracts(spark, str(tmp_path), str(tmp_path / "data"), ["system_sites"])
    rows = sorted(map(tuple, read_table(spark, str(tmp_path / "data"), "system_sites").collect()), key=str)
    assert rows == [("A CREEK", None, 1.5, "CO", 7, None, "", "CO-03", "", "Y", "", ""), (None, None, None, "", None, "", "", "", "", "", "", "")]


@pytest.fixture
def small_parts(spark):
    """Files are cut into parts of 50 bytes, so that records go on in other parts."""
    sizes = {"spark.sql.files.maxPartitionBytes": "50b", "spark.sql.files.openCostInBytes": "1b"}
    before = {name: spark.conf.get(name) for name in sizes}
    for name, value in sizes.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_one_file_is_read_by_many_tasks(spark, tmp_path, small_parts):
    header = ",".join(c for c in TABLE_SCHEMAS["interest_streams"].fieldNames())
    names = [f"CREEK\n{i}" for i in range(40)]
    (tmp_path / "interest_streams.csv").write_text("\n".join([header, *(f'"{n}"' + "," * header.count(",") for n in names)]))
    rows = read_text_fields(spark, str(tmp_path), "interest_streams")
    assert rows.select("WATERBODY").where("WATERBODY is not null").rdd.getNumPartitions() > 1
    assert sorted(r.WATERBODY for r in rows.collect()) == sorted(names)
