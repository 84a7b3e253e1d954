"""Read large CSV files whose fields may hold line breaks, with many tasks per file.

A line break ends a record if the quotes before it are even in number.  A first,
cheap pass counts the quotes in each part of a file, so that the second pass knows
for every part whether it begins inside of a quoted field.  Tasks then put the
records of their part together; only what crosses a border is joined afterwards.

Files follow the usual rules: fields with quotes, commas or line breaks are
quoted, and quotes inside are doubled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillgrid.operators.materialize import materialize

CSV_OPTIONS = {
    "sep": ",", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}

#: A record or a part of one: parts come from the borders of file parts, in order of ``part`` and ``place``.
_PIECES = "file string, part long, place int, record string, is_header boolean"


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each file part to records.

    ``place`` is 0 for what ends a record of an earlier part, 1 for whole records
    and 2 for a record that a later part ends.
    """
    here, open_quote, waiting, at_start = None, False, [], True

    def rest() -> Iterator[pa.RecordBatch]:
        if waiting:
            place = 0 if at_start and begun_inside else 2
            yield pieces([pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")[0].as_py() for lines in [pa.array(waiting, pa.string())]], place)

    def pieces(records: list[str] | pa.Array, place: int | np.ndarray, is_header: np.ndarray | None = None) -> pa.RecordBatch:
        n = len(records)
        return pa.record_batch([
            pa.array([here[0]] * n, pa.string()), pa.array([here[1]] * n, pa.int64()), pa.array(np.broadcast_to(place, n).astype(np.int32)),
            pa.array(records, pa.string()) if isinstance(records, list) else records, pa.array(np.zeros(n, bool) if is_header is None else is_header),
        ], names=["file", "part", "place", "record", "is_header"])

    for batch in batches:
        files, parts = batch.column("file"), batch.column("part").to_numpy()
        codes = files.dictionary_encode().indices.to_numpy()
        borders = [0, *(np.flatnonzero((np.diff(parts) != 0) | (np.diff(codes) != 0)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(borders, borders[1:]):
            if start == stop:
                continue
            if (part := (files[start].as_py(), int(parts[start]))) != here:
                yield from rest()
                here, begun_inside, waiting, at_start = part, batch.column("inside")[start].as_py(), [], True
                open_quote = begun_inside
            lines = batch.column("value").slice(start, stop - start)
            odd = pc.count_substring(lines, '"').to_numpy() % 2
            ends = np.flatnonzero((np.cumsum(odd) + open_quote) % 2 == 0)  # lines that end a record
            open_quote = bool((odd.sum() + open_quote) % 2)
            if not len(ends):
                waiting += lines.to_pylist()
                continue
            text = pa.concat_arrays([pa.array(waiting, pa.string()), lines.slice(0, int(ends[-1]) + 1)])
            records = pc.binary_join(pa.ListArray.from_arrays(np.concatenate([[0], ends + 1 + len(waiting)]).astype(np.int32), text), "\n")
            place, is_header = np.ones(len(records)), np.zeros(len(records), bool)
            if at_start:
                place[0] = 0 if begun_inside else 1
                is_header[0] = here[1] == 0
            yield pieces(records, place, is_header)
            waiting, at_start = lines.slice(int(ends[-1]) + 1).to_pylist(), False
    yield from rest()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record, is_header``: the text of every record of the files at ``path``; each file's first one is its header."""
    part = F.col("_metadata.file_block_start").alias("part")
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_path").alias("file"), part, "value")
    quotes = lines.groupBy("file", "part").agg(F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = materialize(quotes.select("file", "part", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside")), "file_parts")
    # One short row per file part, so that the lines stay where they were read
    known = lines.join(F.broadcast(inside), ["file", "part"])
    pieces = materialize(known.select("file", "part", "inside", "value").mapInArrow(_assemble, _PIECES), "csv_pieces")

    in_order = Window.partitionBy("file").orderBy("part", "place")
    torn = pieces.where("place <> 1").withColumn("number", F.count_if(F.col("place") == 2).over(in_order))
    ordered = F.array_sort(F.collect_list(F.struct("part", "place", "record")))
    joined = torn.groupBy("file", "number").agg(F.array_join(F.transform(ordered, lambda p: p["record"]), "\n").alias("record"), (F.min(F.struct("part", "place"))["part"] < 0).alias("is_header"))
    records = pieces.where("place = 1").select("record", "is_header").unionByName(joined.select("record", "is_header"))
    return records.select(F.regexp_replace("record", "\\r\\z", "").alias("record"), "is_header").where("record <> ''")


def read_csv_records(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """All fields of CSV files as text, by header name, empty ones null; records that don't fit the header go to ``quarantine``."""
    options = CSV_OPTIONS | {"multiLine": "true"}
    header = spark.read.options(**options, header="true").csv(path).columns
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*header, "_unfit"]])
    fields = F.from_csv("record", schema.toDDL(), options | {"columnNameOfCorruptRecord": "_unfit", "mode": "PERMISSIVE"})
    records = materialize(csv_records(spark, path).where("not is_header").select(fields.alias("r")).select("r.*"), "csv_records")
    records.where("_unfit is not null").select(F.col("_unfit").alias("record")).write.mode("overwrite").parquet(quarantine)
    return records.where("_unfit is null").select(*[F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in header])
