"""Workbooks and JSON as other programs write them: date cells, formatted text, sheet order, numeric times."""

from __future__ import annotations

import datetime as dt
import json
import zipfile

from roadtrace.sources import files

NOON = dt.datetime(2026, 3, 1, 12, 0, 0)
SCHEMA = "traj_id STRING, timestamp TIMESTAMP, latitude DOUBLE"
MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def test_workbook_with_date_cells_formatted_text_and_moved_sheets(spark, tmp_path):
    """The workbook is made up for the test; its first sheet is in the file sheet2."""
    sheet = f"""<worksheet {MAIN}><sheetData>
        <row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>
        <row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2"><v>46082.5</v></c><c r="C2"><v>-34.5</v></c></row>
        </sheetData></worksheet>"""
    shared = f"""<sst {MAIN}><si><t>traj_id</t></si><si><t>timestamp</t></si><si><t>latitude</t></si>
        <si><r><t>bus </t></r><r><t>7</t></r></si></sst>"""
    with zipfile.ZipFile(tmp_path / "points.xlsx", "w") as book:
        book.writestr("xl/workbook.xml", f"""<workbook {MAIN} xmlns:r="{RELATIONS}"><sheets>
            <sheet name="points" sheetId="2" r:id="rId2"/><sheet name="notes" sheetId="1" r:id="rId1"/>
            </sheets></workbook>""")
        book.writestr("xl/_rels/workbook.xml.rels", """<Relationships>
            <Relationship Id="rId1" Target="worksheets/sheet1.xml"/>
            <Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>""")
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData/></worksheet>")
        book.writestr("xl/worksheets/sheet2.xml", sheet)
        book.writestr("xl/sharedStrings.xml", shared)
    got = files.read_xlsx(spark, str(tmp_path), SCHEMA).selectExpr("traj_id", "string(timestamp)", "latitude")
    assert [tuple(r) for r in got.collect()] == [("bus 7", str(NOON), -34.5)]


def test_json_by_column_with_times_in_milliseconds(spark, tmp_path):
    millis = int(NOON.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    (tmp_path / "points.json").write_text(json.dumps({
        "traj_id": {"0": "a", "1": "b", "2": "c"}, "latitude": {"0": 1.5, "1": 2.5, "2": None},
        "timestamp": {"0": millis, "1": "2026-03-01T12:00:00.000000Z", "2": "soon"}}))
    got = files.read_json_columns(spark, str(tmp_path), SCHEMA).selectExpr("traj_id", "string(timestamp)", "latitude")
    assert sorted(tuple(r) for r in got.collect()) == [("a", str(NOON), 1.5), ("b", str(NOON), 2.5), ("c", None, None)]
