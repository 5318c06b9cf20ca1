"""Workbook decoding: shared and inline strings, sparse cells, serial dates, bad files, folder selection."""

from __future__ import annotations

import io
import zipfile

from dealrank.sources import workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _xlsx(rows_xml: str, shared: list[str]) -> bytes:
    """A minimal made-up workbook: sheet 1 holds ``rows_xml``, a second sheet is ignored."""
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
        '<sheet name="Deals" sheetId="1" r:id="rId1"/><sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PKG}">'
        '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">{sst}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>notes</t></is></c></row></sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return buf.getvalue()


ROWS = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="s"><v>2</v></c></row>'
    '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2" s="1"><v>43538</v></c><c r="C2"><v>7</v></c>'
    '<c r="D2"><v>34.0</v></c></row>'
    '<row r="4"><c r="A4" t="inlineStr"><is><t>Beta AS</t></is></c><c r="D4"><v>0.5</v></c></row>'
)
SHARED = ["Target Company", "Announced Date", "Deal Value (NOKm)", "Alfa AS"]


def test_read_first_sheet():
    rows, error = workbooks.read_first_sheet(_xlsx(ROWS, SHARED))
    assert error is None
    assert rows == [
        (2, {"target_company": "Alfa AS", "announced_date": "2019-03-14", "unnamed_2": "7", "deal_value_nokm": "34"}),
        (4, {"target_company": "Beta AS", "deal_value_nokm": "0.5"}),
    ]


def test_unreadable_file_is_reported():
    content = _xlsx(ROWS, SHARED)
    rows, error = workbooks.read_first_sheet(content[: len(content) // 2])
    assert rows == [] and error


def test_decode_and_combine(spark):
    good = _xlsx(ROWS, SHARED)
    files = spark.createDataFrame(
        [
            ("file:/x/inbox/a.xlsx", good),
            ("file:/x/inbox/bad.xlsx", good[:100]),
            ("file:/x/inbox/combined_old.xlsx", good),
            ("file:/x/inbox/archive/b.xlsx", good),
            ("file:/x/inbox/c.txt", b"text"),
        ],
        "path string, content binary",
    )
    decoded = workbooks.decode_workbooks(workbooks.selected_files(files)).cache()
    report = {r.path.rsplit("/", 1)[-1]: (r.status, r.n_rows) for r in workbooks.ingest_report(decoded).collect()}
    assert report == {"a.xlsx": ("ok", 2), "bad.xlsx": ("error", 0)}
    combined = workbooks.combined_rows(decoded, workbooks.header_names(decoded))
    got = sorted((r.src_row, r.target_company, r.announced_date) for r in combined.collect())
    assert got == [(2, "Alfa AS", "2019-03-14"), (4, "Beta AS", None)]


def test_inbox_folder_scan_and_stream(spark):
    import os
    import tempfile

    from dealrank.streaming import jobs

    root = tempfile.mkdtemp(prefix="inbox-")
    inbox = os.path.join(root, "inbox")
    os.makedirs(os.path.join(inbox, "archive"))
    for name in ("a.xlsx", "combined_2024.xlsx", os.path.join("archive", "b.xlsx")):
        with open(os.path.join(inbox, name), "wb") as fh:
            fh.write(_xlsx(ROWS, SHARED))
    with open(os.path.join(inbox, "notes.txt"), "w") as fh:
        fh.write("not a workbook")
    files = workbooks.inbox_files(spark, inbox)
    decoded = workbooks.decode_workbooks(workbooks.selected_files(files))
    combined = workbooks.combined_rows(decoded, workbooks.header_names(decoded))
    assert sorted(r.target_company for r in combined.collect()) == ["Alfa AS", "Beta AS"]

    out, checkpoint = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    jobs.workbook_inbox_stream(workbooks.inbox_file_stream(spark, inbox), out, checkpoint).awaitTermination()
    streamed, report = jobs.read_inbox(spark, out)
    assert sorted(r.target_company for r in streamed.collect()) == ["Alfa AS", "Beta AS"]
    assert [r.status for r in report.collect()] == ["ok"]
