"""Minimal single-sheet workbook (xlsx) encoding and decoding.

Only what the workbook jobs need: one sheet of plain cell values -- text,
numbers, booleans, dates and date-times (as serial numbers with a date
style).  Used inside tasks by the workbook reader and the report writer; a
workbook is never split, so those jobs parallelise across files.  Long sheets are
written and read in blocks of rows, a column at a time.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import html
import io
import re
import zipfile
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_EPOCH = _dt.datetime(1899, 12, 30)

# Number formats treated as dates: the built-in date/time ids 14-22 and
# 45-47, plus custom formats with day/month/year or hour codes.
_BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '<Override PartName="/xl/styles.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<Relationships xmlns="{_PKG_REL_NS}">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
    "</Relationships>"
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<Relationships xmlns="{_PKG_REL_NS}">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
    '<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" Target="styles.xml"/>'
    "</Relationships>"
)
# Style 0: general; 1: date-time (format 22); 2: date (format 14).
_STYLES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<styleSheet xmlns="{_NS}">'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="1"><fill><patternFill patternType="none"/></fill></fills>'
    '<borders count="1"><border/></borders>'
    '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
    '<cellXfs count="3"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
    '<xf numFmtId="22" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>'
    '<xf numFmtId="14" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/></cellXfs>'
    "</styleSheet>"
)


def _column_letters(index: int) -> str:
    letters = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        letters = chr(65 + rem) + letters
    return letters


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


_DAY_MICROS = decimal.Decimal(86_400_000_000)
_EXACT = decimal.Context(prec=40)


def _serial(value) -> str:
    """Day serial as exact decimal text, so microseconds survive a round trip
    (a double carries about 15.9 significant digits, one short)."""
    if isinstance(value, _dt.datetime):
        delta = value.replace(tzinfo=None) - _EPOCH
    else:
        delta = _dt.datetime.combine(value, _dt.time()) - _EPOCH
    micros = decimal.Decimal(delta.seconds * 1_000_000 + delta.microseconds)
    serial = _EXACT.add(decimal.Decimal(delta.days), _EXACT.divide(micros, _DAY_MICROS))
    return format(serial.normalize(_EXACT), "f")


_DAY = int(_DAY_MICROS)
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
_EPOCH_DAYS = (_dt.datetime(1970, 1, 1) - _EPOCH).days


def _serials(times: pa.Array) -> pa.Array:
    """Day serials of a column of times, to 14 places: far below a microsecond."""
    days, rest = np.divmod(times.cast(pa.timestamp("us")).cast(pa.int64()).fill_null(0).to_numpy(), _DAY)
    if len(days) and days.min() < -_EPOCH_DAYS:
        return pa.array([None if v is None else _serial(v) for v in times.to_pylist()], pa.string())
    high, rest = np.divmod(rest * 10**7, _DAY)
    places = pc.utf8_lpad(pa.array(high * 10**7 + rest * 10**7 // _DAY).cast(pa.string()), 14, "0")
    text = pc.binary_join_element_wise(pa.array(days + _EPOCH_DAYS).cast(pa.string()), places, ".")
    return pc.if_else(times.is_valid(), pc.utf8_rtrim(pc.utf8_rtrim(text, "0"), "."), None)


def _column_cells(letters: str, numbers: pa.Array, values: pa.Array) -> pa.Array:
    """The cells of one column, as :func:`_cell` writes them."""
    kind, before, after = values.type, "><v>", "</v></c>"
    if pa.types.is_boolean(kind):
        before, text = ' t="b"><v>', values.cast(pa.int8()).cast(pa.string())
    elif pa.types.is_timestamp(kind):
        before, text = ' s="1"><v>', _serials(pc.local_timestamp(values) if kind.tz else values)
    elif pa.types.is_date(kind):
        before, text = ' s="2"><v>', _serials(values)
    elif pa.types.is_integer(kind) or pa.types.is_decimal(kind):
        text = values.cast(pa.string())
    elif pa.types.is_floating(kind):
        text = pc.if_else(pc.is_nan(values), None, values).cast(pa.string())
    else:
        before, after = ' t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>"
        text = values if pa.types.is_string(kind) else pa.array([None if v is None else str(v) for v in values.to_pylist()], pa.string())
        for plain, escaped in _ESCAPES:
            text = pc.replace_substring(text, plain, escaped)
    return pc.fill_null(pc.binary_join_element_wise(f'<c r="{letters}', numbers, f'"{before}', text, after, ""), "")


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float, decimal.Decimal)) and not (isinstance(value, float) and value != value):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, _dt.datetime):
        return f'<c r="{ref}" s="1"><v>{_serial(value)}</v></c>'
    if isinstance(value, _dt.date):
        return f'<c r="{ref}" s="2"><v>{_serial(value)}</v></c>'
    text = escape(str(value))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


class SheetWriter:
    """Writes a one-sheet workbook to a stream as its rows come, and keeps none of them.

    ``written`` counts the rows, the header not included.
    """

    def __init__(self, out, header=None, sheet_name: str = "Sheet1"):
        self.written, self._row = 0, 0
        self._book = zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED, compresslevel=1)  # higher levels take most of the time
        self._book.writestr("[Content_Types].xml", _CONTENT_TYPES)
        self._book.writestr("_rels/.rels", _ROOT_RELS)
        self._book.writestr("xl/workbook.xml", (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<workbook xmlns="{_NS}" xmlns:r="{_REL_NS}"><sheets>'
            f'<sheet name="{escape(sheet_name)}" sheetId="1" r:id="rId1"/></sheets></workbook>'))
        self._book.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        self._book.writestr("xl/styles.xml", _STYLES)
        self._sheet = self._book.open("xl/worksheets/sheet1.xml", "w")
        self._text(f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{_NS}"><sheetData>')
        if header is not None:
            self._cells(header)

    def _text(self, text: str) -> None:
        self._sheet.write(text.encode())

    def _cells(self, values) -> None:
        self._row += 1
        cells = "".join(_cell(f"{_column_letters(i)}{self._row}", v) for i, v in enumerate(values))
        self._text(f'<row r="{self._row}">{cells}</row>')

    def add(self, values) -> None:
        """Write the next row."""
        self._cells(values)
        self.written += 1

    def add_rows(self, rows: pa.RecordBatch) -> None:
        """Write many rows at once."""
        numbers = pa.array(np.arange(self._row + 1, self._row + 1 + len(rows))).cast(pa.string())
        cells = [_column_cells(_column_letters(i), numbers, column) for i, column in enumerate(rows.columns)]
        lines = pc.binary_join_element_wise('<row r="', numbers, '">', *cells, "</row>", "")
        self._text("".join(lines.to_pylist()))
        self._row += len(rows)
        self.written += len(rows)

    def __enter__(self) -> SheetWriter:
        return self

    def __exit__(self, *error) -> None:
        self._text("</sheetData></worksheet>")
        self._sheet.close()
        self._book.close()


def write_workbook(rows, header=None, sheet_name: str = "Sheet1") -> bytes:
    """Encode rows (sequences of cell values) as a one-sheet workbook."""
    out = io.BytesIO()
    with SheetWriter(out, header, sheet_name) as sheet:
        for values in rows:
            sheet.add(values)
    return out.getvalue()


def _q(tag: str) -> str:
    return f"{{{_NS}}}{tag}"


def _date_styles(z: zipfile.ZipFile) -> set:
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    fmts = root.find(_q("numFmts"))
    if fmts is not None:
        for f in fmts.findall(_q("numFmt")):
            code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", ""))
            custom[int(f.get("numFmtId"))] = bool(re.search(r"[dmyhs]", code, re.I))
    xfs = root.find(_q("cellXfs"))
    dates = set()
    if xfs is not None:
        for i, xf in enumerate(xfs.findall(_q("xf"))):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _BUILTIN_DATE_FORMATS or custom.get(fid, False):
                dates.add(i)
    return dates


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find(_q("sheets")).find(_q("sheet"))
    rid = sheet.get(f"{{{_REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


TEXT, NUMBER, BOOLEAN, TIME = range(4)
_KINDS = {"inlineStr": TEXT, "s": TEXT, "str": TEXT, "e": TEXT, "b": BOOLEAN}
_BLOCK = 1 << 22  # characters of a sheet that are taken apart at once


class Cells(NamedTuple):
    """The cells with a value in a block of ``height`` rows; ``text`` is what stands in them."""

    height: int
    row: np.ndarray
    column: np.ndarray
    kind: np.ndarray
    text: pa.Array


def _row_blocks(sheet) -> Iterator[str]:
    """The rows of a sheet as XML text without prefixes, comments and CDATA, some thousand rows at a time."""
    wide = sheet.peek(2)[:2] in (b"\xff\xfe", b"\xfe\xff")
    reader = io.TextIOWrapper(sheet, "utf-16" if wide else "utf-8-sig")
    text, head = "", None
    while head is None:
        more = reader.read(_BLOCK)
        if not more:
            return
        text += more
        head = re.search(r"<(\w+:)?sheetData\b[^>]*>", text)
    prefix, text = head[1] or "", text[head.end():]
    while True:
        more = reader.read(_BLOCK)
        end = text.rfind(f"</{prefix}row>") if more else text.find(f"</{prefix}sheetData>")
        if end >= 0:
            block, text = text[:end], text[end:]
            if "<!" in block:
                block = re.sub(r"(?s)<!--.*?-->|<!\[CDATA\[(.*?)\]\]>", lambda m: escape(m[1] or ""), block)
            yield block.replace(f"<{prefix}", "<").replace(f"</{prefix}", "</") if prefix else block
        if not more:
            return
        text += more


def _cells(block: str, shared: pa.Array, dates: set) -> Cells:
    # Each piece is a tag without its "<", and the text after it.
    pieces = pc.split_pattern(pa.array([block]), "<").values[1:]
    tag = pc.utf8_slice_codeunits(pieces, 0, 2).cast(pa.binary()).to_numpy(zero_copy_only=False).astype("S2")
    rows, cells = np.cumsum(tag == b"ro"), np.flatnonzero(np.isin(tag, (b"c ", b"c>", b"c/")))
    inline = np.isin(tag, (b"t ", b"t>", b"t/"))
    values = np.flatnonzero(inline | (tag == b"v>"))
    text = pc.list_element(pc.split_pattern(pieces.take(pa.array(values)), ">", max_splits=1), 1)
    filled = inline[values] | (pc.binary_length(text).to_numpy() > 0)
    values, text = values[filled], text.filter(pa.array(filled))
    if "&#" in block:
        text = pa.array([html.unescape(t) if "&" in t else t for t in text.to_pylist()], pa.string())
    elif "&" in block:
        for plain, escaped in (*_ESCAPES[1:], ('"', "&quot;"), ("'", "&apos;"), _ESCAPES[0]):
            text = pc.replace_substring(text, escaped, plain)
    owner = np.searchsorted(cells, values) - 1
    if (np.diff(owner) == 0).any():  # formatted text comes in several parts
        owner, first = np.unique(owner, return_index=True)
        parts = text.to_pylist()
        text = pa.array(["".join(parts[a:b]) for a, b in zip(first, [*first[1:], len(parts)])], pa.string())
    # Without row numbers, few different tags are left to be looked at.
    tags = pc.replace_substring_regex(pieces.take(pa.array(cells)), "([A-Za-z])[0-9]+", r"\1").dictionary_encode()
    found = [dict(re.findall(r"""(\w+)\s*=\s*["']([^"']*)""", t)) for t in tags.dictionary.to_pylist()]
    kinds = [_KINDS.get(a.get("t"), TIME if int(a.get("s", "0")) in dates else NUMBER) for a in found]
    code = tags.indices.to_numpy()
    column = np.array([_column_index(a.get("r", "")) for a in found], int)[code]
    row = rows[cells] - 1
    column = np.where(column < 0, np.arange(len(cells)) - np.searchsorted(row, row), column)[owner]
    at = np.array([a.get("t") == "s" for a in found], bool)[code][owner]
    if at.any():
        text = pc.replace_with_mask(text, pa.array(at), shared.take(text.filter(pa.array(at)).cast(pa.int64())))
    return Cells(int(rows[-1]) if len(rows) else 0, row[owner], column, np.array(kinds, int)[code][owner], text)


def read_cells(data: bytes) -> Iterator[Cells]:
    """The cells of the first sheet in blocks of rows."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall(_q("si")):
                shared.append("".join(t.text or "" for t in si.iter(_q("t"))))
        shared, dates = pa.array(shared, pa.string()), _date_styles(z)
        with z.open(_first_sheet_path(z)) as sheet:
            for block in _row_blocks(sheet):
                yield _cells(block, shared, dates)


def cell_value(kind: int, text: str):
    """Text cells give ``str``, numbers ``float``, booleans ``bool`` and cells with a date style ``datetime``."""
    if kind == TEXT:
        return text
    if kind == BOOLEAN:
        return text == "1"
    if kind == NUMBER:
        return float(text)
    micros = _EXACT.multiply(decimal.Decimal(text), _DAY_MICROS)
    return _EPOCH + _dt.timedelta(microseconds=int(micros.to_integral_value()))


def times_of(serials: pa.Array) -> pa.Array:
    """Times of day serials such as ``45658.25``; other ways to write a number are an error."""
    days = pc.replace_substring_regex(serials, r"\..*", "").cast(pa.uint32()).to_numpy().astype("int64")
    part = pc.replace_substring_regex(serials, r"^\d+", "0").cast(pa.float64()).to_numpy()
    return pa.array((days - _EPOCH_DAYS) * _DAY + np.rint(part * _DAY).astype("int64")).cast(pa.timestamp("us"))


def read_first_sheet(data: bytes):
    """Yield the rows of the first sheet as lists of Python values (see :func:`cell_value`); empty cells are ``None``."""
    for cells in read_cells(data):
        rows = [{} for _ in range(cells.height)]
        for row, column, kind, text in zip(cells.row, cells.column, cells.kind, cells.text.to_pylist()):
            rows[row][column] = cell_value(kind, text)
        for values in rows:
            yield [values.get(i) for i in range(max(values, default=-1) + 1)]
