"""Date cells and senseless cells of workbooks, in a small workbook written by hand for the test."""

import io
import zipfile

import pytest

from salescope.sources.workbooks import workbook_rows

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINK = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


@pytest.mark.parametrize("setting, day", [("", "2024-03-05"), ('<workbookPr date1904="1"/>', "2028-03-06")])
def test_dates_become_iso_text(setting, day):
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{LINK}">{setting}<sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/>'
                         '<numFmt numFmtId="165" formatCode="0.00&quot; days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
                         '<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet {MAIN}><sheetData><row r="1"><c r="A1" s="1"><v>45356</v></c><c r="B1" s="2"><v>45356.5</v></c>'
                                    '<c r="C1" s="3"><v>45356</v></c><c r="D1"><v>7.5</v></c><c r="E1" s="1"><v>99999999</v></c>'
                                    '<c r="F1" t="s"><v>12</v></c><c r="G1" t="s"/></row></sheetData></worksheet>',
    }
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    assert workbook_rows(file.getvalue()) == [[day, f"{day} 12:00:00", "45356", "7.5", "99999999", None, None]]
