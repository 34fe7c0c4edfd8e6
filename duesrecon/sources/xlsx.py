"""Small spreadsheet (.xlsx) helpers used inside Spark tasks to decode and build one file.

Only what club exports need: sheet lookup by name, shared and inline strings, sparse cells,
numbers kept as written, cells that show a date.  Each call handles one file; Spark spreads the files over tasks.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from decimal import Decimal
from itertools import chain
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_M = "{%s}" % MAIN_NS

# Cell texts read as missing values, matched exactly.
MISSING_TEXTS = frozenset(["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "#N/A", "<NA>"])

# Largest number of rows one worksheet can hold.
MAX_SHEET_ROWS = 1_048_576

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


# Built-in number formats that show a date; the others of that range show a time only.
DATE_FORMATS = frozenset([14, 15, 16, 17, 22, 27, 28, 29, 30, 31, 36, 50, 51, 52, 53, 54, 57, 58])

# Characters that XML cannot hold, or that its readers change, are written as _xHHHH_.
_UNSAFE = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_ESCAPED = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


class Number(str):
    """Text of a numeric cell exactly as stored, so money keeps its written digits."""


class DateNumber(Number):
    """A numeric cell that shows a date; ``shown`` is its year, month and day."""

    shown: tuple[int, int, int]


def shows_date(code: str) -> bool:
    """Whether a custom number format shows a date, judged by its part for positive numbers.

    Quoted and escaped characters, colours, conditions and locales do not count.  ``m`` is the minute
    next to hours or seconds and the month elsewhere.
    """
    code = re.sub(r'"[^"]*"|[\\_*].', "", code)
    code = re.sub(r"\[(?:h+|m+|s+)\]", "h", code, flags=re.IGNORECASE)
    code = re.sub(r"\[[^\]]*\]|AM/PM|A/P|General", "", code, flags=re.IGNORECASE).split(";")[0].lower()
    parts = [m.group()[0] if len(m.group()) < 3 else m.group() for m in re.finditer(r"y+|m+|d+|h+|s+", code)]
    for i, part in enumerate(parts):
        minute = part == "m" and (parts[i - 1 : i] == ["h"] or parts[i + 1 : i + 2] == ["s"])
        if part[0] in "ymd" and not minute:
            return True
    return False


def shown_date(number: str, from_1904: bool) -> tuple[int, int, int] | None:
    """Year, month and day that a day number shows; None for numbers that no date stands for.

    Counting from 1900, spreadsheets show two days that never were: number 0 as 0 January and
    number 60 as 29 February 1900.
    """
    try:
        days = int(Decimal(number) // 1)
    except ArithmeticError:
        return None
    if days < 0 or Decimal(number) < 0:
        return None
    if not from_1904 and days in (0, 60):
        return (1900, 1, 0) if days == 0 else (1900, 2, 29)
    first = dt.date(1904, 1, 1) if from_1904 else dt.date(1899, 12, 31 if days < 60 else 30)
    try:
        day = first + dt.timedelta(days)
    except OverflowError:
        return None
    return day.year, day.month, day.day


def column_index(letters: str) -> int:
    """0-based column index of a column name such as ``A`` or ``AB``."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def column_letters(index: int) -> str:
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def _text_of(elem: ET.Element) -> str:
    """Text of a string item: its ``<t>`` or the ``<t>`` of each rich-text run, without
    phonetic runs."""
    parts = []
    for child in elem:
        if child.tag == _M + "t":
            parts.append(child.text or "")
        elif child.tag == _M + "r":
            t = child.find(_M + "t")
            if t is not None:
                parts.append(t.text or "")
    return _unescape("".join(parts))


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


class Workbook:
    """One opened workbook: its sheets in workbook order and the shared strings."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        names = set(self.zip.namelist())
        wb = ET.fromstring(self.zip.read("xl/workbook.xml"))
        rels_path = "xl/_rels/workbook.xml.rels"
        targets = {}
        if rels_path in names:
            for rel in ET.fromstring(self.zip.read(rels_path)):
                target = rel.get("Target", "")
                target = target.lstrip("/") if target.startswith("/") else "xl/" + target
                targets[rel.get("Id")] = target
        self.sheets: list[tuple[str, str]] = []
        for sheet in wb.iter(_M + "sheet"):
            rid = sheet.get("{%s}id" % REL_NS)
            self.sheets.append((sheet.get("name"), targets.get(rid, "")))
        self.shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            for si in ET.fromstring(self.zip.read("xl/sharedStrings.xml")).iter(_M + "si"):
                self.shared.append(_text_of(si))
        properties = wb.find(_M + "workbookPr")
        self.from_1904 = properties is not None and properties.get("date1904") in ("1", "true")
        self.date_styles = self._date_styles(ET.fromstring(self.zip.read("xl/styles.xml"))) if "xl/styles.xml" in names else frozenset()

    @staticmethod
    def _date_styles(styles: ET.Element) -> frozenset[str]:
        """Numbers of the cell styles that show a date."""
        custom = {f.get("numFmtId"): shows_date(f.get("formatCode", "")) for f in styles.iterfind(f"{_M}numFmts/{_M}numFmt")}
        used = [xf.get("numFmtId", "0") for xf in styles.iterfind(f"{_M}cellXfs/{_M}xf")]
        return frozenset(str(i) for i, f in enumerate(used) if custom.get(f, int(f) in DATE_FORMATS))

    def sheet_names(self) -> list[str]:
        return [name for name, _ in self.sheets]

    def rows(self, sheet_name: str) -> Iterator[tuple[int, dict[int, object]]]:
        """``(row_number, {column_index: value})`` for every ``<row>`` of a sheet.

        Values are ``str`` for text, :class:`Number` for numbers (:class:`DateNumber` where the cell
        shows a date), ``bool`` for booleans and ``None`` for error cells.  Absent cells are absent from the dict.
        """
        path = dict(self.sheets).get(sheet_name)
        if path is None:
            raise KeyError(sheet_name)
        with self.zip.open(path) as stream:
            row_no = 0
            for _, elem in ET.iterparse(stream, events=("end",)):
                if elem.tag != _M + "row":
                    continue
                r = elem.get("r")
                row_no = int(r) if r else row_no + 1
                cells: dict[int, object] = {}
                col_no = -1
                for c in elem.iter(_M + "c"):
                    ref = c.get("r")
                    m = _CELL_REF.match(ref) if ref else None
                    col_no = column_index(m.group(1)) if m else col_no + 1
                    kind = c.get("t", "n")
                    v = c.find(_M + "v")
                    vtext = v.text if v is not None else None
                    if kind == "s":
                        value: object = self.shared[int(vtext)] if vtext is not None else None
                    elif kind == "inlineStr":
                        is_ = c.find(_M + "is")
                        value = _text_of(is_) if is_ is not None else ""
                    elif kind == "str":
                        value = _unescape(vtext or "")
                    elif kind == "b":
                        value = None if vtext is None else vtext.strip() in ("1", "true", "TRUE")
                    elif kind == "e":
                        value = None
                    else:
                        value = Number(vtext.strip()) if vtext is not None else None
                        if value is not None and c.get("s") in self.date_styles:
                            shown = shown_date(value, self.from_1904)
                            if shown:
                                value = DateNumber(value)
                                value.shown = shown
                    if value is not None or kind == "e":
                        cells[col_no] = value
                yield row_no, cells
                elem.clear()


def as_text(value: object) -> str | None:
    """Cell as text, exactly as written; missing-value texts give None."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    text = str(value)
    return None if text in MISSING_TEXTS else text


def as_short_date(value: object) -> str | None:
    """Cell as text; one that shows a date gives ``d.M.yyyy``, as people type it."""
    if isinstance(value, DateNumber):
        year, month, day = value.shown
        return f"{day}.{month}.{year:04}"
    return as_text(value)


def as_padded_date(value: object) -> str | None:
    """Cell as text; one that shows a date gives ``dd.MM.yyyy``."""
    if isinstance(value, DateNumber):
        year, month, day = value.shown
        return f"{day:02}.{month:02}.{year:04}"
    return as_text(value)


def as_decimal(value: object) -> Decimal | None:
    """Cell as an exact number; missing-value texts and non-numbers give None."""
    if value is None or isinstance(value, bool):
        return None
    text = str(value).strip()
    if text in MISSING_TEXTS:
        return None
    try:
        d = Decimal(text)
    except ArithmeticError:
        return None
    return d if d.is_finite() else None


def as_integer(value: object) -> int | None:
    d = as_decimal(value)
    if d is None or d != d.to_integral_value():
        return None
    return int(d)


def as_money(value: object) -> Decimal | None:
    d = as_decimal(value)
    return None if d is None else d.quantize(Decimal("0.01"))


# ---------------------------------------------------------------------------------------
# Writing


def _text_xml(text: str) -> str:
    return escape(_UNSAFE.sub(lambda m: f"_x{ord(m.group()):04X}_", text))


def _cell_xml(ref: str, value: object) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{1 if value else 0}</v></c>'
    if isinstance(value, (int, float, Decimal)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        days = (value - dt.date(1899, 12, 30)).days
        if days > 1:  # earlier days have no number and are written as text
            return f'<c r="{ref}" s="1"><v>{days if days > 60 else days - 1}</v></c>'
        value = f"{value.day}.{value.month}.{value.year:04}"
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_text_xml(str(value))}</t></is></c>'


def build_workbook(sheet_name: str, headers: Sequence[str], rows: Iterator[Sequence[object]]) -> tuple[bytes, int]:
    """A one-sheet workbook: header row, then one row per item of ``rows``.

    Text goes in as inline strings, dates as cells that show a date, numbers and booleans as such, None
    as an absent cell.  Rows are compressed as they come, so only the finished file is held in memory.
    Returns ``(content, data_rows)``; more rows than a sheet holds raise.
    """
    letters = [column_letters(i) for i in range(len(headers))]

    content_types = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
        '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
        '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
        '<Override PartName="/xl/styles.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
        "</Types>"
    )
    root_rels = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
        f'<Relationships xmlns="{PKG_REL_NS}">'
        '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
        "</Relationships>"
    )
    workbook = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
        f'<workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheets>'
        f'<sheet name="{escape(sheet_name)}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    workbook_rels = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
        f'<Relationships xmlns="{PKG_REL_NS}">'
        '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" Target="styles.xml"/>'
        "</Relationships>"
    )
    styles = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
        f'<styleSheet xmlns="{MAIN_NS}"><numFmts count="1"><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/></numFmts>'
        '<fonts count="1"><font/></fonts><fills count="2"><fill><patternFill patternType="none"/></fill>'
        '<fill><patternFill patternType="gray125"/></fill></fills><borders count="1"><border/></borders>'
        '<cellStyleXfs count="1"><xf/></cellStyleXfs><cellXfs count="2"><xf numFmtId="0" xfId="0"/>'
        '<xf numFmtId="164" xfId="0" applyNumberFormat="1"/></cellXfs></styleSheet>'
    )
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", content_types)
        z.writestr("_rels/.rels", root_rels)
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", workbook_rels)
        z.writestr("xl/styles.xml", styles)
        n = 0
        with z.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as sheet:
            sheet.write(f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<worksheet xmlns="{MAIN_NS}"><sheetData>'.encode())
            for r, row in enumerate(chain([headers], rows), start=1):
                if r > MAX_SHEET_ROWS:
                    raise ValueError(f"more than {MAX_SHEET_ROWS - 1} data rows do not fit in one sheet")
                sheet.write((f'<row r="{r}">' + "".join(_cell_xml(f"{letters[i]}{r}", v) for i, v in enumerate(row)) + "</row>").encode())
                n = r - 1
            sheet.write(b"</sheetData></worksheet>")
    return out.getvalue(), n
