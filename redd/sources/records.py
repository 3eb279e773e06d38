"""Records of comma-separated text whose fields may hold line breaks, read by many tasks.

Where a part of a file begins, it can't be told from the text there whether a
quoted field is open. So a first pass finds for each part in which state it
leaves the text, for either state at its start. Put together in order, these
give the true states, by which a second pass joins the lines of each record.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Whole fields, then a quoted one without an end.
_OPEN = re.compile(r'(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?,)*+"(?:[^"]++|"")*+')
_ENDS = "FILE string, START long, IF_CLOSED boolean, IF_OPEN boolean, CLOSES boolean, FIRST_CR int, LENGTH int"
_PARTS = "RECORD string, CHAIN int, PART int"
_BATCH = 10_000


def is_open(line: str, before: bool) -> bool:
    """Whether a quoted field is open after a line, given whether one was before it."""
    if '"' not in line:
        return before
    return _OPEN.fullmatch('"' + line if before else line) is not None


def _lines(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], str]]:
    for batch in batches:
        files, starts, values = (column.to_pylist() for column in batch.columns)
        yield from zip(zip(files, starts), values)


def _part_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part of a file: the states after it, and where its first line has a carriage return."""
    found, last = [], None
    for part, line in _lines(batches):
        if part != last:
            last = part
            found.append({"FILE": part[0], "START": part[1], "IF_CLOSED": False, "IF_OPEN": True, "CLOSES": False})
            found[-1] |= {"FIRST_CR": line.find("\r"), "LENGTH": len(line)}
        if '"' in line:
            row = found[-1]
            same = row["IF_CLOSED"] == row["IF_OPEN"]
            row["IF_CLOSED"] = is_open(line, row["IF_CLOSED"])
            row["IF_OPEN"] = row["IF_CLOSED"] if same else is_open(line, row["IF_OPEN"])
            row["CLOSES"] |= not row["IF_OPEN"]
    if found:
        types = {"FILE": pa.string(), "START": pa.int64(), "FIRST_CR": pa.int32(), "LENGTH": pa.int32()}
        yield pa.RecordBatch.from_pylist(found, pa.schema([(name, types.get(name, pa.bool_())) for name in found[0]]))


def _joined(batches: Iterable[pa.RecordBatch], parts: dict[tuple[str, int], tuple[int, int | None, bool]]) -> Iterator[pa.RecordBatch]:
    """The records of each part without the header. Pieces of one that goes on in another part share its CHAIN."""
    schema = pa.schema([("RECORD", pa.string()), ("CHAIN", pa.int32()), ("PART", pa.int32())])
    out, held, last, number, chain, returns, header, opened = [], [], None, 0, None, False, False, False
    for part, line in _lines(batches):
        if part != last:
            if held:
                out.append(("\n".join(held), number if chain is None else chain, number))
            last, held, header = part, [], part[1] == 0
            number, chain, returns = parts[part]
            opened = chain is not None
        if returns and line.endswith("\r"):
            line = line[:-1]
        opened = is_open(line, opened)
        held.append(line)
        if not opened:
            record = held[0] if len(held) == 1 else "\n".join(held)
            if record or chain is not None:
                if not header:
                    out.append((record, chain, number))
                header = False
            held, chain = [], None
        if len(out) >= _BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
            out = []
    if held:
        out.append(("\n".join(held), number if chain is None else chain, number))
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def read_records(spark: SparkSession, path: str, options: dict[str, str]) -> DataFrame:
    """The rows of comma-separated text with a header line, all columns as text, as ``spark.read.csv`` gives them with ``multiLine``."""
    whole = spark.read.options(**options).csv(path)
    text = spark.read.text(path, lineSep="\n")
    lines = text.select("_metadata.file_path", "_metadata.file_block_start", F.make_valid_utf8("value"))
    # One row for each part of a file, whatever its number of lines.
    ends = sorted(lines.mapInArrow(_part_ends, _ENDS).collect(), key=lambda r: (r.FILE, r.START))
    parts, chain, returns = {}, None, False
    for number, row in enumerate(ends):
        if row.START == 0:
            chain, returns = None, row.FIRST_CR >= 0
            if returns and row.FIRST_CR < row.LENGTH - 1:
                return whole  # Lines end with a carriage return alone, at which no file is split.
        parts[row.FILE, row.START] = (number, chain, returns)
        if not (row.IF_CLOSED if chain is None else row.IF_OPEN):
            chain = None
        elif chain is None or row.CLOSES:
            chain = number
    records = lines.mapInArrow(lambda batches: _joined(batches, parts), _PARTS)
    if any(begun is not None for _, begun, _ in parts.values()):
        pieces = F.array_sort(F.collect_list(F.struct("PART", "RECORD")))["RECORD"]
        split = records.where("CHAIN is not null").groupBy("CHAIN").agg(F.array_join(pieces, "\n").alias("RECORD"))
        records = records.where("CHAIN is null").select("RECORD").unionByName(split.select("RECORD"))
    kinds = ", ".join(f"c{i} string" for i in range(len(whole.columns)))
    fields = F.from_csv("RECORD", kinds, {**options, "header": "false", "lineSep": "\n"})
    return records.select(fields.alias("R")).select(*(F.col(f"R.c{i}").alias(name) for i, name in enumerate(whole.columns)))
