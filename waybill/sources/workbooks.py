"""Spreadsheet (``.xlsx``) exports read on the executors.

An ``.xlsx`` file is a zip of XML parts and cannot be split, so each file is
one unit of work: ``binaryFile`` lists and loads the files, and an
Arrow-batched ``mapInArrow`` opens them in parallel with ``zipfile`` and a
streaming XML parser. Rows come out in long form -- (file, sheet, row number,
header -> value map) -- so workbooks with different layouts land in one
table and the caller selects the columns it knows.
"""

from __future__ import annotations

import io
import posixpath
import sys
import xml.etree.ElementTree as ET
import zipfile

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Functions of this module run on the executors (inside Arrow-batched
# map functions); pickling them by value lets the workers run them without
# the package being importable there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def sheet_names(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL_NS}Relationship")}
    out = []
    for s in wb.iter(f"{NS}sheet"):
        target = targets.get(s.get(f"{REL_NS}id"), "")
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
            posixpath.join("xl", target))
        out.append((s.get("name"), part))
    return out


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    for _, el in ET.iterparse(io.BytesIO(z.read("xl/sharedStrings.xml"))):
        if el.tag == f"{NS}si":
            out.append("".join(t.text or "" for t in el.iter(f"{NS}t")))
            el.clear()
    return out


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def iter_sheet_rows(z: zipfile.ZipFile, part: str, shared: list[str]):
    """Rows of a sheet as lists of strings (sparse cells filled with None)."""
    with z.open(part) as f:
        for _, el in ET.iterparse(f):
            if el.tag != f"{NS}row":
                continue
            cells: dict[int, str | None] = {}
            for c in el.iter(f"{NS}c"):
                kind = c.get("t")
                idx = _col_index(c.get("r", "")) if c.get("r") else len(cells)
                if kind == "inlineStr":
                    value = "".join(t.text or "" for t in c.iter(f"{NS}t"))
                else:
                    v = c.find(f"{NS}v")
                    value = None if v is None else v.text
                    if kind == "s" and value is not None:
                        value = shared[int(value)]
                cells[idx] = value
            el.clear()
            width = max(cells) + 1 if cells else 0
            yield [cells.get(i) for i in range(width)]


def workbook_inventory(files: DataFrame, expected_first_sheet: str | None = None) -> DataFrame:
    """Per file: sheet names and count, first sheet, and status ``OK``,
    ``FAIL`` (first sheet is not the expected one) or ``ERROR`` (unreadable).
    ``files`` is a ``binaryFile`` frame (path, content)."""
    import pyarrow as pa

    schema = "path string, sheets array<string>, sheet_count int, first_sheet string, error string"

    def inspect(batches):
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            rows = {"path": [], "sheets": [], "sheet_count": [], "first_sheet": [], "error": []}
            for p, content in zip(paths, contents):
                try:
                    with zipfile.ZipFile(io.BytesIO(content)) as z:
                        names = [n for n, _ in sheet_names(z)]
                    err = None
                except Exception as exc:  # a corrupt or foreign file is reported, not fatal
                    names, err = [], f"{type(exc).__name__}: {exc}"
                rows["path"].append(p)
                rows["sheets"].append(names)
                rows["sheet_count"].append(len(names))
                rows["first_sheet"].append(names[0] if names else None)
                rows["error"].append(err)
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
                ("path", pa.string()), ("sheets", pa.list_(pa.string())),
                ("sheet_count", pa.int32()), ("first_sheet", pa.string()),
                ("error", pa.string())]))

    out = files.select("path", "content").mapInArrow(inspect, schema)
    status = (F.when(F.col("error").isNotNull(), "ERROR")
              .when(F.lit(expected_first_sheet).isNull()
                    | (F.col("first_sheet") == F.lit(expected_first_sheet)), "OK")
              .otherwise("FAIL"))
    return out.withColumn("status", status).withColumn(
        "file", F.element_at(F.split("path", "/"), -1))


def scan_workbooks(files: DataFrame, sheets: str | list[str] | None = None,
                   header_row: int = 0, rows_per_batch: int = 10_000) -> DataFrame:
    """Long-form rows of the chosen sheets: ``None`` is the first sheet,
    ``'*'`` all sheets, else the named ones. The row at ``header_row`` holds
    the headers; each later row becomes a header -> value map. Rows leave the
    Python worker in Arrow batches of at most ``rows_per_batch``, so a task's
    memory holds its compressed files and one batch of rows, not every row
    of every file it reads."""
    import pyarrow as pa

    schema = "path string, sheet string, row_number int, cells map<string,string>"
    arrow_schema = pa.schema([("path", pa.string()), ("sheet", pa.string()),
                              ("row_number", pa.int32()),
                              ("cells", pa.map_(pa.string(), pa.string()))])

    def empty():
        return {"path": [], "sheet": [], "row_number": [], "cells": []}

    def read(batches):
        out = empty()
        for batch in batches:
            for p, content in zip(batch.column("path").to_pylist(),
                                  batch.column("content").to_pylist()):
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    listed = sheet_names(z)
                    if sheets is None:
                        chosen = listed[:1]
                    elif sheets == "*":
                        chosen = listed
                    else:
                        wanted = [sheets] if isinstance(sheets, str) else list(sheets)
                        chosen = [s for s in listed if s[0] in wanted]
                    shared = _shared_strings(z)
                    for name, part in chosen:
                        header = None
                        for i, values in enumerate(iter_sheet_rows(z, part, shared)):
                            if i < header_row:
                                continue
                            if header is None:
                                header = [(v or f"_c{j}").strip() for j, v in enumerate(values)]
                                continue
                            cells = [(header[j] if j < len(header) else f"_c{j}", v)
                                     for j, v in enumerate(values)]
                            out["path"].append(p)
                            out["sheet"].append(name)
                            out["row_number"].append(i)
                            out["cells"].append(cells)
                            if len(out["path"]) >= rows_per_batch:
                                yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)
                                out = empty()
        if out["path"]:
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return files.select("path", "content").mapInArrow(read, schema)


def read_workbook_files(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """``binaryFile`` listing with contents of the workbooks under ``path``;
    lock files (``~$``) are left out."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(path))
    return files.where(~F.element_at(F.split("path", "/"), -1).startswith("~$"))
