"""Folder readers on small hand-built files: header order, quoting, nulls, workbooks."""

import io
import os
import tempfile
import zipfile

import pytest
from gudang.sources.tables import read_table
from gudang.operators.requests import SALES_COLUMNS

SALES = list(SALES_COLUMNS)


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def _workbook(rows, date_cols=()):
    """A tiny workbook with shared strings, numbers and a date-formatted column."""
    strings, sheet = [], []
    for r, values in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(values):
            ref = chr(65 + c) + str(r)
            if v is None:
                continue
            if isinstance(v, str):
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                style = ' s="1"' if c in date_cols and r > 1 else ""
                cells.append(f'<c r="{ref}"{style}><v>{v}</v></c>')
        sheet.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/><sheet name="T" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId2" Target="worksheets/other.xml"/><Relationship Id="rId1" Target="worksheets/first.xml"/></Relationships>')
        z.writestr("xl/worksheets/first.xml", f'<worksheet {ns}><sheetData>{"".join(sheet)}</sheetData></worksheet>')
        z.writestr("xl/worksheets/other.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
    return buf.getvalue()


def test_unreachable_table_is_not_empty(spark):
    with pytest.raises(Exception, match="nowhere"):
        read_table(spark, "nowhere://host/tables", "dim_store")


def test_file_addresses_and_paths_read_alike(spark, sf0001):
    assert read_table(spark, f"file:{sf0001}", "dim_store").count() == read_table(spark, sf0001, "dim_store").count() > 0
