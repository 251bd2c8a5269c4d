"""CSV files held as rows of text: each file is parsed once, as a whole, into typed columns found by its own header."""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
FIELDS = pa.list_(pa.string())


def finite_number(text: Column) -> Column:
    """The number that ``text`` spells, NULL for anything else, NaN and infinities included."""
    number = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def whole_number(text: Column, kind: str = "int") -> Column:
    """The whole number that ``text`` spells (``400.0`` is 400), NULL for anything else or beyond the type's range."""
    number = F.when(text.rlike(NUMBER), text.try_cast("decimal(38,9)"))
    return F.when(number == F.floor(number), number.try_cast(kind))


def split_lines(lines: pa.Array) -> pa.Array:
    """The fields of each line. A quoted field ends with its line at the latest."""
    quoted = pc.match_substring(lines, '"')
    plain = pc.split_pattern(lines.filter(pc.invert(quoted)), ",").cast(FIELDS)
    csv.field_size_limit(2**31 - 1)
    return pa.concat_arrays([plain, pa.array([next(csv.reader([line])) for line in lines.filter(quoted).to_pylist()], FIELDS)])


def file_columns(text: str, names: list[str]) -> tuple[list[pa.Array], pa.Array, pa.Array] | None:
    """The columns below ``names``, whether each line has as many fields as the header, and all its fields; None without data lines."""
    lines = pc.split_pattern(pa.array([text.replace("\r\n", "\n").removesuffix("\r")]), "\n").flatten()
    lines = lines.filter(pc.not_equal(pc.utf8_trim_whitespace(lines), ""))
    if len(lines) < 2:
        return None
    header = split_lines(lines[:1]).to_pylist()[0]
    fields = split_lines(lines[1:])
    complete = pc.equal(pc.list_value_length(fields), len(header))
    good, bad = fields.filter(complete), fields.filter(pc.invert(complete))
    cells, missing = good.flatten(), pa.nulls(len(bad), pa.string())
    columns = [
        pa.concat_arrays([cells.take(np.arange(header.index(name), len(cells), len(header))), missing])
        if name in header
        else pa.nulls(len(fields), pa.string())
        for name in names
    ]
    return columns, pa.array(np.arange(len(fields)) < len(good)), pa.concat_arrays([good, bad])


def csv_rows(files: DataFrame, columns: dict[str, str], content: str = "content") -> DataFrame:
    """One row per data line of each file: the file's other columns, the wanted ones as text, ``complete`` and ``fields``.

    ``columns`` maps result names to header names; a column that a file lacks is NULL. ``complete`` is false for a
    line with more or fewer fields than its header, whose wanted columns are NULL. Lines end in LF or CRLF; blank lines
    are skipped; a null or empty file, or one with a header only, gives no rows.
    """
    keep = [f for f in files.schema.fields if f.name != content]
    made = [*[StructField(name, StringType()) for name in columns], StructField("complete", BooleanType()), StructField("fields", ArrayType(StringType()))]
    names, headers = [f.name for f in [*keep, *made]], list(columns.values())

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, text in enumerate(batch.column(len(keep))):
                if parsed := file_columns(text.as_py() or "", headers):
                    found, complete, fields = parsed
                    same = np.full(len(complete), k)
                    yield pa.RecordBatch.from_arrays([*[batch.column(i).take(same) for i in range(len(keep))], *found, complete, fields], names=names)

    return files.select(*[f.name for f in keep], content).mapInArrow(parse, StructType([*keep, *made]))
