"""A builder for small workbooks and a slow reference reader independent of the library's parser."""

import io
import string
import zipfile
from datetime import date, timedelta
from xml.dom import minidom
from xml.sax.saxutils import escape

from lessonledger.schemas import LESSON_COLUMNS

HEADER = list(LESSON_COLUMNS)

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """Raw XML inserted after the cell address, for cells that plain values cannot represent."""


def make_workbook(
    grid, shared=True, date1904=False, include_addresses=True, part_overrides=None
):
    """Build an ``.xlsx`` file with ``grid`` as its first sheet and a decoy sheet stored before it.

    None skips a row or a cell. ``part_overrides`` replaces members of the ZIP archive.
    """
    shared_strings = []

    def render_cell(address, value):
        tag_prefix = f'<c r="{address}"' if include_addresses else "<c"
        if isinstance(value, RawCell):
            return f"{tag_prefix} {value}</c>"
        if not isinstance(value, str):
            return f"{tag_prefix}><v>{value}</v></c>"
        text_xml = f'<t xml:space="preserve">{escape(value, {"\r": "&#13;"})}</t>'
        if not shared:
            return f'{tag_prefix} t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(f"<si>{text_xml}</si>")
        return f'{tag_prefix} t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_sheet(rows):
        body = "".join(
            (f'<row r="{row_no}">' if include_addresses else "<row>")
            + "".join(
                render_cell(f"{c}{row_no}", v)
                for c, v in zip(_column_letters(), row)
                if v is not None
            )
            + "</row>"
            for row_no, row in enumerate(rows, start=1)
            if row is not None
        )
        return f"<worksheet {_MAIN_XMLNS}><sheetData>{body}</sheetData></worksheet>"

    members = {
        "xl/worksheets/sheet1.xml": render_sheet(
            [HEADER, [999, "2020-01-01", "decoy", "Decoy"]]
        ),
        "xl/worksheets/sheet2.xml": render_sheet(grid),
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(date1904)}"/><sheets>'
            '<sheet name="Lessons" sheetId="2" r:id="b"/><sheet name="Old" sheetId="1" r:id="a"/>'
            "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
            "</Relationships>"
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in (members | (part_overrides or {})).items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _column_letters():
    return [
        prefix + letter for prefix in ("", "A") for letter in string.ascii_uppercase
    ]


def is_workbook(path):
    return path.count("/") == 1 and path.endswith(".xlsx") and "/~$" not in path


def read_workbook_reference(content):
    """Return a workbook's header and its lesson rows as text, or None if it is not a ZIP archive."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        if part not in archive.namelist():
            return []
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def extract_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    sheet_path = next(
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == sheet_rel_id
    )
    shared_strings = [
        extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    date1904_flag = find_elements("xl/workbook.xml", "workbookPr")[0].getAttribute(
        "date1904"
    )
    epoch = date(1904, 1, 1) if date1904_flag in ("1", "true") else date(1899, 12, 30)

    grid = {}
    for cell in find_elements("xl/" + sheet_path.removeprefix("/xl/"), "c"):
        address = cell.getAttribute("r")
        cell_type = cell.getAttribute("t")
        value = extract_text(cell, "v") or extract_text(cell, "t")
        if value and cell_type in ("", "s"):
            value = shared_strings[int(value)] if cell_type == "s" else float(value)
        if value != "":
            grid[address[0], int(address[1:])] = value

    header = [grid.get((letter, 1)) for letter in string.ascii_uppercase]

    def get_cell_text(column, row_no):
        value = (
            grid.get((_column_letters()[header.index(column)], row_no))
            if column in header
            else None
        )
        if not isinstance(value, float):
            return value
        return (
            str(epoch + timedelta(int(value)))
            if column == "lesson_date"
            else f"{value:.15g}"
        )

    row_numbers = range(2, max(row_no for _, row_no in grid) + 1)
    return header, [
        tuple(get_cell_text(column, row_no) for column in HEADER)
        for row_no in row_numbers
    ]
