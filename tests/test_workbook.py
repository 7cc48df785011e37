"""Workbook exports read in parallel with a declared schema.

The workbooks are written by the test itself, with the cell forms real
exports use: shared strings, inline strings, empty cells and serial dates.
"""

from __future__ import annotations

import zipfile
from datetime import datetime

import pytest
from pyspark.sql import types as T

from blendscope.sources.workbook import read_workbook_sheet, read_workbook_tables

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

SCHEMA = T.StructType(
    [
        T.StructField("LOT_NUM", T.LongType()),
        T.StructField("Name", T.StringType()),
        T.StructField("ACTUAL", T.DoubleType()),
        T.StructField("END_TIME", T.TimestampNTZType()),
    ]
)


def write_workbook(path, sheets):
    """sheets: {name: xml rows}; a shared-string table holds 'LOT_NUM', 'Name', 'alpha'."""
    shared = ["LOT_NUM", "Name", "alpha"]
    with zipfile.ZipFile(path, "w") as zf:
        names = list(sheets)
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names)) + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                    'relationships">' + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml"/>'
                                                for i in range(len(names))) + "</Relationships>")
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        for i, n in enumerate(names):
            zf.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheets[n]}</sheetData></worksheet>')


HEADER = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
          '<c r="C1" t="inlineStr"><is><t>ACTUAL</t></is></c><c r="D1" t="inlineStr"><is><t>END_TIME</t></is></c></row>')
# 43525.5 is 2019-03-01 12:00:00 as an Excel serial date
ROWS = ('<row r="2"><c r="A2"><v>7</v></c><c r="B2" t="s"><v>2</v></c><c r="C2"><v>91.25</v></c><c r="D2"><v>43525.5</v></c></row>'
        '<row r="3"><c r="A3"><v>8</v></c><c r="D3" t="str"><v>2019-03-02T10:01:00</v></c></row>')


def test_sheet_read_with_declared_types(spark, tmp_path):
    for k in range(3):
        write_workbook(tmp_path / f"wb{k}.xlsx", {"Adds": HEADER + ROWS, "Other": HEADER})
    df = read_workbook_sheet(spark, str(tmp_path), "Adds", SCHEMA)
    rows = sorted((r["LOT_NUM"], r["Name"], r["ACTUAL"], r["END_TIME"], r["_row"]) for r in df.collect())
    assert rows[0] == (7, "alpha", 91.25, datetime(2019, 3, 1, 12, 0, 0), 2)
    assert rows[-1] == (8, None, None, datetime(2019, 3, 2, 10, 1, 0), 3)
    assert len(rows) == 6


def test_whole_numbers_stay_exact_beside_empty_cells(spark, tmp_path):
    rows = "".join(f'<row r="{n}">{cell}</row>' for n, cell in ((2, '<c r="A2"><v>9007199254740993</v></c>'), (3, '<c r="C3"><v>1</v></c>'), (4, '<c r="A4"><v>7.0</v></c>')))
    for k, part in enumerate((rows, rows[:rows.index('<row r="4"')])):  # with and without a number in another notation
        write_workbook(tmp_path / f"wb{k}.xlsx", {"Adds": HEADER + part})
    found = read_workbook_sheet(spark, str(tmp_path), "Adds", SCHEMA).collect()
    assert sorted((r["_row"], r["LOT_NUM"]) for r in found if r["LOT_NUM"]) == [(2, 9007199254740993)] * 2 + [(4, 7)]
    assert len(found) == 5


def test_tables_in_one_pass(spark, tmp_path):
    write_workbook(tmp_path / "wb.xlsx", {"Adds": HEADER + ROWS, "Other": HEADER + ROWS[:ROWS.index("</row>") + 6]})
    tables = read_workbook_tables(spark, str(tmp_path), {"Adds": SCHEMA, "Other": SCHEMA},
                                  landing=str(tmp_path / "landed"))
    assert tables["Adds"].count() == 2 and tables["Other"].count() == 1


def test_missing_declared_column_fails(spark, tmp_path):
    write_workbook(tmp_path / "wb.xlsx", {"Adds": '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'})
    with pytest.raises(Exception, match="lacks column"):
        read_workbook_sheet(spark, str(tmp_path), "Adds", SCHEMA).collect()
