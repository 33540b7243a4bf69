"""Decoding uploaded CSV and XLSX files, per-source validation and the upload job.

All file contents here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal

import pytest

from salescope.plans import uploads as jobs

CSV_TEXT = (
    "Invoice, StockCode ,Description,Quantity,InvoiceDate,Price,Customer ID,Country,Extra\r\n"
    '1001,k1,"Kettle, large",2,2024-01-02 09:00:00,20.00,7.0,Norway,x\r\n'
    '1001,k1,"Kettle, large",2,2024-01-02 09:00:00,20.00,7.0,Norway,x\r\n'
    '1002,L2,"Lamp ""Deluxe""",N/A,2024-01-03 10:00,10,,Chile,y\r\n'
    "\r\n"
    "1003,T3,Tray,1,5/19/2025 9:07,2.5,NULL,Japan,z\r\n"
)

PRECLEANED_CSV = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,IsReturn,Revenue\n"
    "2001,post,Postage,1,2024-02-01 09:00:00,5.00,,Norway,False,5.0\n"
    "2002,K1,Kettle,-1,2024-02-02 09:00:00,20.00,8,Japan,TRUE,-20.0\n"
)

NO_COUNTRY_CSV = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID\n3001,K1,Kettle,1,2024-03-01 09:00:00,20,9\n"


def _cell(ref: str, value, style: int | None = None) -> str:
    if isinstance(value, str):
        return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
    s = f' s="{style}"' if style is not None else ""
    return f'<c r="{ref}"{s}><v>{value}</v></c>'


def make_xlsx(sheets: dict[str, list[list]], date_col: int | None = None) -> bytes:
    """A minimal workbook: inline strings, numbers, and one date-formatted column (style 1)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", f"<workbook {ns}><sheets>{entries}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets))
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        z.writestr(
            "xl/styles.xml",
            '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><cellXfs count="2">'
            '<xf numFmtId="0"/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>',
        )
        for i, rows in enumerate(sheets.values()):
            xml_rows = []
            for r, row in enumerate(rows, start=1):
                cells = []
                for c, value in enumerate(row):
                    if value is None:
                        continue
                    ref = f"{chr(65 + c)}{r}"
                    style = 1 if (date_col == c and r > 1 and not isinstance(value, str)) else None
                    cells.append(_cell(ref, value, style))
                xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f'<worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
    return buf.getvalue()


HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
GOOD_BOOK = make_xlsx(
    {
        "Year 2024": [HEADER, [4001, 20702, "Mug", 3, 45292.5, 1.25, 12345.0, "France"], [4002, "K1", "Kettle", 1.5, 45293.0000058, 20, None, "France"]],
        "Year 2025": [HEADER, [4003, "L2", "Lamp", 2, 45658.25, 10, 777.0, "Spain"]],
    },
    date_col=4,
)
BAD_BOOK = make_xlsx(
    {
        "Year 2024": [HEADER, [5001, "K1", "Kettle", 1, 45292.5, 20, 1.0, "Italy"]],
        "Notes": [["Comment"], ["checked by hand"]],
    },
    date_col=4,
)


@pytest.fixture(scope="module")
def files(spark):
    rows = [
        ("/in/2024-01/a.CSV", dt.datetime(2024, 1, 5), CSV_TEXT.encode()),
        ("/in/2024-02/pre.csv", dt.datetime(2024, 2, 5), PRECLEANED_CSV.encode()),
        ("/in/2024-03/nocountry.csv", dt.datetime(2024, 3, 5), NO_COUNTRY_CSV.encode()),
        ("/in/2024-04/good.xlsx", dt.datetime(2024, 4, 5), GOOD_BOOK),
        ("/in/2024-05/bad.xlsx", dt.datetime(2024, 5, 5), BAD_BOOK),
        ("/in/2024-06/old.xls", dt.datetime(2024, 6, 5), b"\xd0\xcf\x11\xe0"),
        ("/in/2024-07/notes.txt", dt.datetime(2024, 7, 5), b"Invoice\n1\n"),
    ]
    return spark.createDataFrame(
        [(p, m, len(c), c) for p, m, c in rows], "path string, modificationTime timestamp, length long, content binary"
    )


def test_upload_job_publishes_clean_rows(spark, files, tmp_path):
    out = jobs.run_upload_ingest(files, str(tmp_path / "run"))
    clean = spark.read.parquet(out["clean"])
    rows = clean.collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.SourceFile, []).append(r)
    # a.CSV: the repeated line is kept once, the N/A quantity is dropped.
    assert len(by_file["/in/2024-01/a.CSV"]) == 2
    # The earlier cleaned export passes through untouched (no filtering), Guest filled in.
    pre = sorted(by_file["/in/2024-02/pre.csv"], key=lambda r: r.Invoice)
    assert [r.CustomerID for r in pre] == ["Guest", "8"]
    assert [r.IsReturn for r in pre] == [False, True]
    assert pre[0].IsProduct is False and pre[1].Revenue == Decimal("-20")
    good = [r for r in rows if r.SourceFile == "/in/2024-04/good.xlsx"]
    assert {r.SourceSheet for r in good} == {"Year 2024", "Year 2025"} and len(good) == 3
    assert not [r for r in rows if r.SourceFile in ("/in/2024-05/bad.xlsx", "/in/2024-03/nocountry.csv")]
    assert {"YearMonth"}.issubset(set(spark.read.parquet(out["clean"]).columns))
    findings = spark.read.parquet(out["findings"])
    assert findings.filter("check = 'unsupported_type'").count() == 2
    # A rerun replaces the outputs instead of appending.
    jobs.run_upload_ingest(files, str(tmp_path / "run"))
    assert spark.read.parquet(out["clean"]).count() == len(rows)


def test_previews_leave_out_what_a_source_lacks(spark, files, tmp_path):
    no_price = b"Invoice,Quantity,Customer ID\n9,-1,5\n9,many,5\n"
    no_invoice = b"Quantity,Price,Customer ID\n2,3,5\n"
    nothing_clean = b"Invoice,Quantity,Price,Customer ID\n9,1,0,5\n"
    more = [("/in/p.csv", no_price), ("/in/i.csv", no_invoice), ("/in/z.csv", nothing_clean), ("/in/broken.xlsx", b"no workbook")]
    extra = spark.createDataFrame([(p, dt.datetime(2024, 9, 1), len(c), c) for p, c in more], files.schema)
    files.unionByName(extra).write.parquet(str(tmp_path / "upload_files.parquet"))
    found = {r.source: tuple(r)[1:] for r in jobs.preview_uploads(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert found["/in/2024-01/a.CSV"] == (True, 4, 42.5, 2, 21.25, 1, "Norway", "Kettle, large", 0.0)
    assert found["/in/2024-02/pre.csv"] == (True, 2, -15.0, 2, -7.5, 1, "Norway", None, 50.0)
    assert found["/in/2024-03/nocountry.csv"] == (False, 1, 20.0, 1, 20.0, 1, None, "Kettle", 0.0)
    assert found["/in/2024-05/bad.xlsx#Notes"] == (False, 1) + (None,) * 7
    assert found["/in/p.csv"] == (False, 2, None, 1, None, 1, None, None, 100.0)
    assert found["/in/i.csv"] == (False, 1, 6.0, None, None, 1, None, None, 0.0)
    assert found["/in/z.csv"] == (False, 1, 0.0, 0, None, 0, None, None, None)
    assert found["/in/broken.xlsx#"] == (False, 0) + (None,) * 7
    assert len(found) == 3 + 2 + 2 + 4
    values = spark.read.parquet(str(tmp_path / "out" / "customer_values")).filter("source in ('/in/p.csv', '/in/i.csv')")
    assert sorted(tuple(r) for r in values.collect()) == [("/in/i.csv", "5", Decimal(6), None, None), ("/in/p.csv", "5", None, 1, None)]


def test_profiles_of_sources_that_lack_columns(spark, files, tmp_path):
    returned = b"Quantity,Price,Customer ID,InvoiceDate,Country\n-2,3,5,2024-03-01 09:00,Peru\n-1,3,6,2024-05-01 09:00,\n4,1,,2024-05-01 09:00,Peru\n"
    no_price = b"Quantity,Customer ID\n-1,5\n"
    nothing_clean = b"Quantity,Price,Customer ID\n1,0,5\n"
    nothing_known = b"Remark\nsame\nsame\n"
    more = [("/in/r.csv", returned), ("/in/p.csv", no_price), ("/in/z.csv", nothing_clean), ("/in/n.csv", nothing_known), ("/in/broken.xlsx", b"no workbook")]
    extra = spark.createDataFrame([(p, dt.datetime(2024, 9, 1), len(c), c) for p, c in more], files.schema)
    files.unionByName(extra).write.parquet(str(tmp_path / "upload_files.parquet"))
    found = {r.source: tuple(r)[1:] for r in jobs.profile_uploads(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert found["/in/r.csv"] == (False, 3, "Mar 2024", "May 2024", Decimal(-5), 2, 2, 2, 66.67, 9.0)
    assert found["/in/p.csv"] == (False, 1, "N/A", "N/A", Decimal(0), 1, 0, None, None, None)
    assert found["/in/z.csv"] == (False, 0, "N/A", "N/A", Decimal(0), 0, 0, 0, None, 0.0)
    assert found["/in/n.csv"] == (False, 2, "N/A", "N/A", Decimal(0), 0, 0, None, None, None)
    assert found["/in/broken.xlsx#"] == (False, 0, "N/A", "N/A", Decimal(0), 0, 0, None, None, None)
    assert found["/in/2024-02/pre.csv"] == (True, 2, "Feb 2024", "Feb 2024", Decimal(-15), 1, 2, 1, 50.0, 20.0)
    customers = {tuple(r) for r in spark.read.parquet(str(tmp_path / "out" / "returning_customers")).collect()}
    assert customers == {("/in/r.csv", "5", 1, Decimal(6)), ("/in/r.csv", "6", 1, Decimal(3)), ("/in/2024-02/pre.csv", "8", 1, Decimal(20))}


def test_first_clean_rows_of_accepted_sources(spark, files, tmp_path):
    files.write.parquet(str(tmp_path / "upload_files.parquet"))
    shown = jobs.preview_upload_rows(spark, str(tmp_path), n=2).collect()
    places = [(r.source, r.position, r.record, r.Invoice) for r in shown]
    # Record 2 repeats record 1, and record 3 has no quantity.
    assert places[:2] == [("/in/2024-01/a.CSV", 1, 1, "1001"), ("/in/2024-01/a.CSV", 2, 4, "1003")]
    assert places[2:4] == [("/in/2024-02/pre.csv", 1, 1, "2001"), ("/in/2024-02/pre.csv", 2, 2, "2002")]
    assert [p[1:] for p in places[4:]] == [(1, 2, "4001"), (2, 3, "4002"), (1, 2, "4003")]
    assert [r.record for r in jobs.preview_upload_rows(spark, str(tmp_path), n=1).collect()] == [1, 1, 2, 2]


def test_jobs_over_a_stored_listing(spark, files, tmp_path):
    files.write.parquet(str(tmp_path / "upload_files.parquet"))
    findings = jobs.validate_by_source(spark, str(tmp_path), str(tmp_path / "findings"))
    assert findings.count() == spark.read.parquet(str(tmp_path / "findings")).count() > 0
    assert jobs.union_sources(spark, str(tmp_path)).count() == 4 + 2 + 3
    assert jobs.read_csv_uploads(spark, str(tmp_path)).count() == 4 + 2 + 1
    assert jobs.read_workbooks(spark, str(tmp_path)).select("path").distinct().count() == 2
