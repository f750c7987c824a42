"""Reading ``.xlsx`` files into cells on executors, then extracting snapshot scores."""

from __future__ import annotations

import os
import posixpath
import zipfile
from xml.sax.saxutils import escape

from tessera.sources.workbooks import read_workbook_cells, snapshot_scores


def _sheet_xml(rows):
    out = ['<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>']
    for r, cells in enumerate(rows, start=1):
        out.append(f'<row r="{r}">')
        for c, text in enumerate(cells):
            if text is None:
                continue
            ref = f"{chr(65 + c)}{r}"
            out.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(text)}</t></is></c>')
        out.append("</row>")
    out.append("</sheetData></worksheet>")
    return "".join(out)


def _write_xlsx(path, sheet_name, rows):
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml",
                    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                    f'<sheets><sheet name="{sheet_name}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml", _sheet_xml(rows))


def test_xlsx_to_cells_to_scores(spark, scratch_dir):
    # A made-up snapshot workbook: one coded row, one row resolved by name, one unresolvable row.
    folder = posixpath.join(scratch_dir, "books")
    os.makedirs(folder, exist_ok=True)
    _write_xlsx(posixpath.join(folder, "env_snapshot_001.xlsx"), "EPI2024", [
        ["code", "country", "EPI score", "Air quality", "Ecosystem vitality", "Water & sanitation"],
        ["aaa", "Aland", "61.5", "..", "40", "nan"],
        [None, "Borduria", "55", "50", "45", "44"],
        ["N/A", "Nowhere", "1", "1", "1", "1"],
    ])
    cells = read_workbook_cells(spark, posixpath.join(folder, "*.xlsx"))
    assert cells.where("row = 0").count() == 6
    aliases = spark.createDataFrame([("Borduria", "BBB")], "alias string, code string")
    got = {r["entity"]: r for r in snapshot_scores(cells, aliases).collect()}
    assert set(got) == {"AAA", "BBB"}
    assert got["AAA"]["epi_score"] == 61.5 and got["AAA"]["air_quality_score"] is None
    assert got["AAA"]["water_sanitation_score"] is None and got["BBB"]["year"] == 2024
