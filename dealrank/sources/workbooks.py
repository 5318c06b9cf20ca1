"""Deal workbooks of an inbox folder: file selection, first-sheet decoding and the combined deal table.

Input is a file listing with the columns of Spark's ``binaryFile`` source
(``path``, ``modification_time``, ``length``, ``content``), either a scan of
the inbox folder itself or a table holding such a scan.

Decoding runs on the executors in ``mapInPandas``: each workbook is opened
with ``zipfile`` and its first sheet read with ``xml.etree``, shared and
inline strings, sparse cells and date-formatted serial numbers included.  A
file never leaves the task that reads it; what comes out is one row per data
row (a map from column name to text) plus one status row per file.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealrank.session import ship_package

# Column names of the deal exports, in the order the combined table lists them.
KNOWN_COLUMNS = (
    "target_company",
    "announced_date",
    "completed_date",
    "acquirer",
    "deal_value_nokm",
    "deal_status",
    "stake",
    "target_country",
    "comment",
)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that show a date or time (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = frozenset((14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47))
_EXCEL_EPOCH = _dt.date(1899, 12, 30)
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("src_row", T.IntegerType()),
        T.StructField("values", T.MapType(T.StringType(), T.StringType())),
        T.StructField("status", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


# --- folder scans -------------------------------------------------------------------------------


def inbox_files(spark, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """The files of an inbox folder (not its subfolders) as a ``binaryFile`` table: path, time, length, content."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)


def inbox_file_stream(spark, folder: str, pattern: str = "*.xlsx", files_per_batch: int | None = None) -> DataFrame:
    """New files of an inbox folder as a stream with the ``binaryFile`` columns, oldest first.

    The stream's checkpoint remembers which files were taken, so each file
    is read once across restarts.
    """
    schema = T.StructType(
        [
            T.StructField("path", T.StringType(), False),
            T.StructField("modificationTime", T.TimestampType(), False),
            T.StructField("length", T.LongType(), False),
            T.StructField("content", T.BinaryType(), True),
        ]
    )
    reader = spark.readStream.format("binaryFile").schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


# --- selection --------------------------------------------------------------------------------


def selected_files(files: DataFrame, folder: str = "inbox", extension: str = ".xlsx", skip_prefix: str = "combined") -> DataFrame:
    """Files directly in ``folder`` (no subfolder), ending in ``extension``, name not starting with ``skip_prefix``."""
    path = F.col("path")
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    parent = F.regexp_extract(path, r"(?:^|/)([^/]*)/[^/]*$", 1)
    return files.where(
        (parent == F.lit(folder)) & F.lower(name).endswith(extension.lower()) & ~name.startswith(skip_prefix)
    )


# --- per-file decoding (runs on executors) ------------------------------------------------------


def column_name(header: str | None, position: int) -> str:
    """Lower-case, each run of non-alphanumerics to ``_``, ``_`` trimmed; blank gives ``unnamed_<position>``."""
    text = re.sub(r"[\W_]+", "_", (header or "").lower()).strip("_")
    return text or f"unnamed_{position}"


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def plain_number(text: str) -> str:
    """A numeric cell as plain decimal text without trailing zeros (``34.0`` -> ``34``)."""
    try:
        value = Decimal(repr(float(text))).normalize()
    except (ValueError, InvalidOperation):
        return text
    out = format(value, "f")
    return "0" if out in ("-0", "") else out


def serial_date(text: str) -> str | None:
    """A date-formatted serial number as ``yyyy-MM-dd`` (1900 date system)."""
    try:
        days = float(text)
    except ValueError:
        return None
    return (_EXCEL_EPOCH + _dt.timedelta(days=int(days // 1))).isoformat()


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = set()
    numfmts = root.find(f"{_MAIN}numFmts")
    if numfmts is not None:
        for nf in numfmts.findall(f"{_MAIN}numFmt"):
            code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", nf.get("formatCode", "")).lower()
            if re.search(r"[dy]|m+[^a-z]*[dy]|[dy][^a-z]*m+", code):
                custom.add(int(nf.get("numFmtId", "-1")))
    out = set()
    xfs = root.find(f"{_MAIN}cellXfs")
    if xfs is not None:
        for i, xf in enumerate(xfs.findall(f"{_MAIN}xf")):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or fid in custom:
                out.add(i)
    return out


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in root.findall(f"{_MAIN}si")]


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = book.find(f"{_MAIN}sheets")
    first = None if sheets is None else sheets.find(f"{_MAIN}sheet")
    if first is None:
        raise ValueError("workbook has no sheet")
    rid = first.get(f"{_REL}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall(f"{_PKG}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target", "")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError("first sheet has no part")


def _cell_text(cell: ET.Element, shared: list[str], date_styles: set[int]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return None if node is None else "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind in ("str", "e"):
        return v.text
    if kind == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    if int(cell.get("s", "0")) in date_styles:
        return serial_date(v.text)
    return plain_number(v.text)


def read_first_sheet(content: bytes) -> tuple[list[tuple[int, dict[str, str]]], str | None]:
    """(rows, error): data rows of the first sheet as (sheet row, {column name: text}); header is row 1.

    A damaged file can fail anywhere while it is unpacked or parsed; whatever
    it raises is returned as its error, so the other files are still read.
    """
    try:
        return _parse_first_sheet(content)
    except Exception as exc:
        return [], f"{type(exc).__name__}: {exc}" if str(exc) else type(exc).__name__


def _parse_first_sheet(content: bytes) -> tuple[list[tuple[int, dict[str, str]]], str | None]:
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(zf)
    dates = _date_styles(zf)
    sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))
    data = sheet.find(f"{_MAIN}sheetData")
    rows = [] if data is None else data.findall(f"{_MAIN}row")
    parsed: list[tuple[int, dict[int, str]]] = []
    next_row = 1
    for row in rows:
        number = int(row.get("r", next_row))
        next_row = number + 1
        cells: dict[int, str] = {}
        next_col = 0
        for cell in row.findall(f"{_MAIN}c"):
            m = _CELL_REF.match(cell.get("r", ""))
            col = _column_index(m.group(1)) if m else next_col
            next_col = col + 1
            text = _cell_text(cell, shared, dates)
            if text is not None and text != "":
                cells[col] = text
        parsed.append((number, cells))
    if not parsed or parsed[0][0] != 1:
        return [], "first sheet has no header row"
    header = parsed[0][1]
    names: dict[int, str] = {}
    width = max([*header.keys(), *[c for _, cells in parsed for c in cells]], default=-1) + 1
    taken: set[str] = set()
    for pos in range(width):
        name = first = column_name(header.get(pos), pos)
        repeat = 1
        while name in taken:  # a repeated header keeps its cells in a numbered column
            repeat += 1
            name = f"{first}_{repeat}"
        names[pos] = name
        taken.add(name)
    out = [(number, {names[c]: v for c, v in cells.items()}) for number, cells in parsed[1:]]
    return out, None


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        records = []
        for path, content in zip(batch["path"], batch["content"]):
            rows, error = read_first_sheet(bytes(content))
            for number, values in rows:
                records.append((path, "row", number, values, None, None, None))
            status = "ok" if error is None else "error"
            records.append((path, "file", None, None, status, len(rows), error))
        yield pd.DataFrame.from_records(records, columns=[f.name for f in DECODED_SCHEMA.fields])


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Per selected file: one ``row`` record per data row and one ``file`` status record."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInPandas(_decode_batches, DECODED_SCHEMA)


# --- combined table and report ------------------------------------------------------------------


def _value(name: str) -> Column:
    return F.col("values").getItem(name)


def combined_rows(decoded: DataFrame, extra_columns: list[str] | None = None) -> DataFrame:
    """The combined deal table from decoded records: src_file, src_row, known columns, then extras.

    ``extra_columns`` are header names beyond the known export columns (for
    example ``unnamed_3``); they follow in the order given.
    """
    extras = [c for c in (extra_columns or []) if c not in KNOWN_COLUMNS]
    rows = decoded.where(F.col("kind") == "row")
    return rows.select(
        F.col("path").alias("src_file"),
        F.col("src_row").cast("int").alias("src_row"),
        *[_value(c).alias(c) for c in (*KNOWN_COLUMNS, *extras)],
    )


def header_names(decoded: DataFrame) -> list[str]:
    """Distinct column names over all decoded rows, sorted (a small, bounded list: one per header)."""
    names = decoded.where(F.col("kind") == "row").select(F.explode(F.map_keys("values")).alias("c")).distinct()
    return sorted(r["c"] for r in names.collect())


def ingest_report(decoded: DataFrame) -> DataFrame:
    """One row per file: path, status (ok or error), data rows read, error text."""
    return decoded.where(F.col("kind") == "file").select(
        "path", "status", F.col("n_rows").cast("long").alias("n_rows"), "error"
    )
