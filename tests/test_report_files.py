"""Uploaded CSV and .xlsx reports: exact round trip of the cells, typed landing and stored ingest."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import os
import tempfile
import time
import tracemalloc
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from railmart.plans import ingest, upload

# Names, orders and references below are made up for the test.
SALES_ROWS = [
    ["Daily ticket sales report", "", ""],
    ["", "", ""],
    ["Order No.", "Ticket No.", "Purchase Date", "Purchase Time", "Passenger Name", "After Tax Price", "Seq No",
     "PlatTrade No", "Payment Gateway"],
    ["ORD-1", "T-1", "2026-01-05", "8:05", "Ayu, \"Tester\"\nsecond line", "1,250,000.00", "7", "REF-A", "xendit"],
    ["ORD-1", "T-2", "46027", "10:00:00", "Budi", "300000", "8", "REF-B", ""],
    ["ORD-2", "T-1", "05/01/2026", "", "Citra", "12.5", "", "", "Finnet"],
    ["", "T-9", "2026-01-05", "", "no order number", "1", "1", "", ""],
]


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _sheet_xml(cells: dict[tuple[int, int], object], shared: list[str]) -> str:
    rows = {}
    for (r, c), v in sorted(cells.items()):
        ref = f"{_col(c)}{r + 1}"
        if isinstance(v, bool):
            xml = f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
        elif isinstance(v, (int, float)):
            xml = f'<c r="{ref}"><v>{v}</v></c>'
        elif r % 2:
            xml = f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>'
        else:
            if v not in shared:
                shared.append(v)
            xml = f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>'
        rows.setdefault(r, []).append(xml)
    body = "".join(f'<row r="{r + 1}">{"".join(x)}</row>' for r, x in sorted(rows.items()))
    return ('<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/'
            f'spreadsheetml/2006/main"><sheetData>{body}</sheetData></worksheet>')


def write_xlsx(path: str, sheets: list[tuple[str, dict[tuple[int, int], object]]]) -> None:
    """A minimal workbook: shared and inline strings, numbers, booleans, gaps between cells."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared: list[str] = []
    sheet_xml = [_sheet_xml(cells, shared) for _, cells in sheets]
    with zipfile.ZipFile(path, "w") as z:
        entries = "".join(f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                          for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{rel}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                   '</Relationships>')
        for i, xml in enumerate(sheet_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)
        items = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{items}</sst>')


XENDIT_SHEET = {
    (1, 1): "Settlement export", (3, 1): "Transaction ID", (3, 2): "Reference", (3, 3): "Status",
    (3, 4): "Settlement Status", (3, 5): "Amount", (3, 6): "Net Amount", (3, 7): "Payment Date",
    (4, 1): "X-1", (4, 2): "REF-A", (4, 3): "SUCCEEDED", (4, 4): "SETTLED", (4, 5): 1250000, (4, 6): 1245000.5,
    (4, 7): 46027.5,
    (6, 1): "X-2", (6, 2): "REF-B", (6, 3): "PENDING", (6, 5): 300000, (6, 7): "2026-01-05 09:30",
    (7, 1): "X-3", (7, 3): True,
}
NOTES_SHEET = {(0, 0): "free text", (2, 3): 42}


@pytest.fixture(scope="module")
def uploads():
    folder = tempfile.mkdtemp(prefix="uploads-")
    with open(os.path.join(folder, "sales_0105.csv"), "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows(SALES_ROWS)
    write_xlsx(os.path.join(folder, "xendit_0105.xlsx"), [("Notes", NOTES_SHEET), ("Xendit", XENDIT_SHEET)])
    with open(os.path.join(folder, "readme.txt"), "w") as f:
        f.write("not a report\n")
    return folder


def _rows(cells_df, name):
    return [(r.sheet_name, r.row_idx, r.file_row, list(r.cells))
            for r in cells_df.filter(F.col("source_file") == name).orderBy("file_row").collect()]


def test_uploaded_files_ingest_and_replay(spark, uploads):
    store = tempfile.mkdtemp(prefix="store-")
    audit = upload.ingest_uploaded_files(spark, uploads, store)
    by_file = {r.source_file: r for r in audit.collect()}
    assert set(by_file) == {"sales_0105.csv", "xendit_0105.xlsx"}

    def tables():
        sales = upload.current_view(spark, store, ingest.SALES)
        xendit = upload.current_view(spark, store, ingest.XENDIT)
        return (sorted((r.order_no, r.ticket_no, str(r.after_tax_price)) for r in sales.collect()),
                sorted((r.transaction_id, r.settlement_status) for r in xendit.collect()))

    first = tables()
    assert first[0] == [("ORD-1", "T-1", "1250000.00"), ("ORD-1", "T-2", "300000.00"), ("ORD-2", "T-1", "12.50")]
    assert [t for t, _ in first[1]] == ["X-1", "X-2", "X-3"]
    upload.ingest_uploaded_files(spark, uploads, store)
    assert tables() == first
