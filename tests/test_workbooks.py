"""Workbook source: cells of made-up .xlsx files reach the same ingest rules."""

import datetime as dt
import os
import tempfile
import zipfile

from ticketlake.plans.draws import ingest_workbook_folder

WB = (
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
)
RELS = (
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
)


def _cell(ref, value):
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
    return f'<c r="{ref}"><v>{value}</v></c>'


def _write_xlsx(path, rows):
    shared = ["Jackpot Date", "Draw Sales", "Jackpot"]
    header = "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABC"))
    body = [f'<row r="1">{header}</row>']
    for i, (d, s, j) in enumerate(rows, start=2):
        body.append(f'<row r="{i}">{_cell(f"A{i}", d)}{_cell(f"B{i}", s)}{_cell(f"C{i}", j)}</row>')
    sheet = (
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        + "".join(body)
        + "</sheetData></worksheet>"
    )
    sst = (
        '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        + "".join(f"<si><t>{t}</t></si>" for t in shared)
        + "</sst>"
    )
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", WB)
        zf.writestr("xl/_rels/workbook.xml.rels", RELS)
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
        zf.writestr("xl/sharedStrings.xml", sst)


def test_workbook_folder_ingest(spark):
    # Made-up workbooks: one known game with a serial date, text cells and bad numbers; one unknown file.
    folder = tempfile.mkdtemp(prefix="books-", dir="/tmp")
    serial = (dt.date(2024, 3, 5) - dt.date(1899, 12, 30)).days
    _write_xlsx(
        os.path.join(folder, "PowerBall_All.xlsx"),
        [("2024-03-02", 1500.5, 2000000), (serial, "1,234.50", "TBD"), (None, 99, 1), ("2024-03-07", "n/a", 5),
         (serial, 2500, None)],
    )
    _write_xlsx(os.path.join(folder, "Lucky Stars sales.xlsx"), [("week 3", 10, 10)])
    rows = sorted(ingest_workbook_folder(spark, folder).collect(), key=lambda r: r.sheet_row)
    assert [(r.game_name, r.sheet_row, r.draw_date, r.draw_sales, r.jackpot_amount) for r in rows] == [
        ("Powerball", 2, dt.date(2024, 3, 2), 1500.5, 2000000.0),
        ("Powerball", 6, dt.date(2024, 3, 5), 2500.0, None),
    ]
