"""File round trips for every supported format, and the error cases."""

import csv
import io
import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from basketry.operators.cleaning import REQUIRED_COLUMNS, typed_lines
from basketry.sources import files, sinks

# Made-up lines: a quoted comma and doubled quote, a missing-value token,
# a number written without decimals, non-ASCII text and a trailing space.
ROWS = [
    ["1001", "A1", 'MUG, "BIG"', "2", "2011-01-07 23:00:00", "2.5", "17850.0", "United Kingdom"],
    ["C1002", "B2", "CAFÉ CUP", "1", "1/8/2011 1:05", "NaN", "17850", "Spain "],
    ["1003", "C3", "", "x", "2011-01-09T10:00", "1.25", "N/A", "France"],
]
EXPECTED = [
    ("1001", "A1", 'MUG, "BIG"', 2, "2011-01-07 23:00:00", 2.5, 17850.0, "United Kingdom"),
    ("C1002", "B2", "CAFÉ CUP", 1, "1/8/2011 1:05", None, 17850.0, "Spain "),
    ("1003", "C3", None, None, "2011-01-09T10:00", 1.25, None, "France"),
]


def delimited(sep: str, header=REQUIRED_COLUMNS, rows=ROWS, bom=False, crlf=False) -> bytes:
    out = io.StringIO()
    w = csv.writer(out, delimiter=sep, lineterminator="\r\n" if crlf else "\n")
    w.writerow(header)
    w.writerows(rows)
    data = out.getvalue().encode()
    return (b"\xef\xbb\xbf" + data) if bom else data


def xlsx_bytes(header=REQUIRED_COLUMNS, rows=ROWS, top=1) -> bytes:
    """A minimal two-sheet workbook with shared strings and a date cell, from row ``top`` on."""
    strings = []

    def sid(text):
        if text not in strings:
            strings.append(text)
        return strings.index(text)

    def cell(ref, value, col):
        if value == "":
            return ""                      # skipped cell
        if col == "InvoiceDate" and value.startswith("2011-01-07"):
            return f'<c r="{ref}" s="1"><v>40550.9583333333</v></c>'
        if col in ("Quantity", "UnitPrice") and value.replace(".", "").isdigit():
            return f'<c r="{ref}"><v>{value}</v></c>'
        return f'<c r="{ref}" t="s"><v>{sid(value)}</v></c>'

    letters = "ABCDEFGH"
    xml_rows = [f'<row r="{top}">' + "".join(
        f'<c r="{letters[i]}{top}" t="s"><v>{sid(h)}</v></c>' for i, h in enumerate(header)) + "</row>"]
    for r, row in enumerate(rows, start=top + 1):
        xml_rows.append(f'<row r="{r}">' + "".join(
            cell(f"{letters[i]}{r}", v, header[i]) for i, v in enumerate(row)) + "</row>")
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet1 = f'<worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    sheet2 = f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>notes</t>' \
             f'</is></c></row></sheetData></worksheet>'
    sst = f'<sst {ns}>' + "".join(f"<si><t>{s.replace('&', '&amp;').replace('<', '&lt;')}</t></si>"
                                  for s in strings) + "</sst>"
    workbook = (f'<workbook {ns} {rns}><sheets><sheet name="Lines" sheetId="1" r:id="rId1"/>'
                f'<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="ws"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="ws"/></Relationships>')
    styles = (f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/>'
              '</cellXfs></styleSheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/worksheets/sheet2.xml", sheet2)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/styles.xml", styles)
    return buf.getvalue()


def zip_bytes(members) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def landed(spark, files_):
    rows = [(p, None, len(b), bytearray(b)) for p, b in files_.items()]
    return spark.createDataFrame(
        rows, "path string, modification_time timestamp, length bigint, content binary")


def scanned(df):
    return sorted(tuple(r) for r in df.select(*REQUIRED_COLUMNS).collect())


def test_read_dataset_paths(spark, workdir):
    good = os.path.join(workdir, "lines.csv")
    with open(good, "wb") as f:
        f.write(delimited(","))
    lines, profile = files.read_dataset(spark, good)
    assert scanned(lines) == sorted(EXPECTED)
    with pytest.raises(FileNotFoundError):
        files.read_dataset(spark, os.path.join(workdir, "absent.csv"))
    txt = os.path.join(workdir, "lines.txt")
    with open(txt, "wb") as f:
        f.write(delimited(","))
    with pytest.raises(ValueError):
        files.read_dataset(spark, txt)
    short = os.path.join(workdir, "short", "s.csv")
    os.makedirs(os.path.dirname(short))
    with open(short, "wb") as f:
        f.write(delimited(",", header=REQUIRED_COLUMNS[:3] + ("Extra",) + REQUIRED_COLUMNS[4:7],
                          rows=[r[:7] for r in ROWS]))
    with pytest.raises(ValueError, match=r"\['Country', 'Quantity'\]"):
        files.read_dataset(spark, short)


def test_csv_files_hold_a_bounded_number_of_rows(spark, workdir, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_FILE_ROWS", 10)
    out = os.path.join(workdir, "parts.csv")
    sinks.write_csv(spark.range(35).select(F.concat(F.lit("two\nlines "), "id").alias("text")).coalesce(1), out)
    assert len([name for name in os.listdir(out) if name.endswith(".csv")]) == 4
    back = sinks.read_csv_strings(spark, out, ["text"])
    assert sorted(r["text"] for r in back.collect()) == sorted(f"two\nlines {i}" for i in range(35))
