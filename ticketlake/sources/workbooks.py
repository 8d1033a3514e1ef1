"""Draw-sales workbooks (.xlsx) as a Spark source.

Spark has no spreadsheet source, so a folder of workbooks is scanned with the
``binaryFile`` source and each file's first sheet is unpacked in
``mapInPandas`` with ``zipfile`` and ``xml.etree`` (one workbook per task;
a workbook is one game's draw history, bounded by the calendar). The result
has the same columns as the ``draw_sheets`` table, with every cell as text,
so ``operators.draws.parse_sheet_rows`` applies the same parsing rules.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ticketlake.session import ship_package

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Header text of the three sheet columns -> column name in the cells table.
HEADERS = {"Jackpot Date": "jackpot_date", "Draw Sales": "draw_sales", "Jackpot": "jackpot"}
CELLS_SCHEMA = "file_name string, sheet_row int, jackpot_date string, draw_sales string, jackpot string"
EXCEL_EPOCH = dt.date(1899, 12, 30)


def _column(ref: str) -> str:
    return re.match(r"[A-Z]+", ref).group(0)


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    rid = sheet.get(REL_NS) if sheet is not None else None
    if rid and "xl/_rels/workbook.xml.rels" in zf.namelist():
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _cell_text(cell, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{NS['m']}}}t"))
    v = cell.find("m:v", NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    return v.text


def sheet_rows(name: str, content: bytes) -> pd.DataFrame:
    """Data rows of a workbook's first sheet as text cells (row 1 is the header)."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")))
        sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))
    header: dict[str, str] = {}
    out = []
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        r = int(row.get("r"))
        cells = {_column(c.get("r")): _cell_text(c, shared) for c in row.findall("m:c", NS)}
        if r == 1:
            header = {col: HEADERS[text.strip()] for col, text in cells.items() if text and text.strip() in HEADERS}
            continue
        rec = {"file_name": name, "sheet_row": r, "jackpot_date": None, "draw_sales": None, "jackpot": None}
        for col, field in header.items():
            rec[field] = cells.get(col)
        date = rec["jackpot_date"]
        if date is not None and re.fullmatch(r"\d+(\.0+)?", date.strip()):
            rec["jackpot_date"] = (EXCEL_EPOCH + dt.timedelta(days=int(float(date)))).isoformat()
        out.append(rec)
    return pd.DataFrame(out, columns=["file_name", "sheet_row", "jackpot_date", "draw_sales", "jackpot"])


def read_workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the first sheet of every ``*.xlsx`` workbook in ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)

    def unpack(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(os.path.basename(path.replace("file:", "")), bytes(content))
                if not rows.empty:
                    rows["sheet_row"] = rows["sheet_row"].astype("int32")
                    yield rows

    ship_package(spark)
    return files.select("path", "content").mapInPandas(unpack, CELLS_SCHEMA)
