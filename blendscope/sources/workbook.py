"""Plant workbook exports (.xlsx) read in parallel with a declared schema.

Workbooks are listed with Spark's ``binaryFile`` source and decoded inside
tasks (``mapInPandas``) with the standard library's ``zipfile`` and XML
parser: shared strings, inline strings, empty cells, booleans and Excel
serial dates are handled; the first row of a sheet names its columns. A
workbook is one unit of work, so scale comes from many files; multi-sheet
reads decode every file once and land the sheets as Parquet for later jobs.

The decoding functions are defined inside the readers so they travel to the
executors by value and need nothing there but pandas and Arrow. Cells are gathered
by column and converted a column at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendscope.session import fresh_folder

POSITION_FIELDS = [T.StructField("_file", T.StringType()), T.StructField("_row", T.LongType())]


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "int"
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return "float"
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return "time"
    if isinstance(dtype, T.DateType):
        return "date"
    if isinstance(dtype, T.BooleanType):
        return "bool"
    return "str"


def _sheet_decoder(sheets: dict[str, T.StructType], tag_sheet: bool):
    """A mapInPandas function turning (path, content) rows into sheet rows."""
    plan = {name: [(f.name, _kind(f.dataType)) for f in schema.fields] for name, schema in sheets.items()}
    all_columns = []
    for fields in plan.values():
        for name, _ in fields:
            if name not in all_columns:
                all_columns.append(name)

    def decode(batches):
        import io
        import zipfile
        import xml.etree.ElementTree as ET
        from datetime import datetime, timedelta

        import pandas as pd
        import pyarrow as pa
        import pyarrow.compute as pc

        ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
        rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
        epoch = datetime(1899, 12, 30)

        def text_of(node):
            return "".join(t.text or "" for t in node.iter(f"{{{ns['m']}}}t"))

        def convert(value, kind, is_text):
            if value is None or value == "":
                return None
            if kind == "int":
                try:
                    return int(value)
                except ValueError:
                    return int(float(value))
            if kind == "float":
                return float(value)
            if kind == "bool":
                return value in ("1", "true", "TRUE", "True")
            if kind in ("time", "date"):
                if is_text:
                    stamp = datetime.fromisoformat(value)
                else:
                    millis = round(float(value) * 86400000.0)
                    stamp = epoch + timedelta(milliseconds=millis)
                return stamp.date() if kind == "date" else stamp
            return value

        def typed(values, kind, texts):
            """A column's cells in its declared kind; ``texts`` holds the positions of times written as text."""
            if kind not in ("str", "bool") and not texts:
                try:
                    numbers = pa.array(values, pa.string()).cast(pa.int64() if kind == "int" else pa.float64())
                    if kind in ("time", "date"):
                        millis = pc.round(pc.multiply(numbers, 86400000.0), round_mode="half_to_even").cast(pa.int64())
                        numbers = pc.subtract(millis, 25569 * 86400000).cast(pa.timestamp("ms"))  # 25569 days from Excel's epoch to 1970
                        numbers = numbers.cast(pa.date32() if kind == "date" else pa.timestamp("us"))
                    return pa.table({"c": numbers}).to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)["c"]
                except pa.ArrowInvalid:
                    pass  # a number in another notation, such as 7.0 for an integer
            return pd.Series([convert(v, kind, at in texts) for at, v in enumerate(values)], dtype=object)

        def workbook_sheets(zf):
            book = ET.fromstring(zf.read("xl/workbook.xml"))
            rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
            targets = {r.get("Id"): r.get("Target") for r in rels}
            out = {}
            for s in book.find("m:sheets", ns):
                target = targets[s.get(f"{{{rel_ns}}}id")].lstrip("/")
                out[s.get("name")] = target if target.startswith("xl/") else "xl/" + target
            return out

        def shared_strings(zf):
            if "xl/sharedStrings.xml" not in zf.namelist():
                return []
            root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            return [text_of(si) for si in root.findall("m:si", ns)]

        def cell_value(c, strings):
            """A cell's text, and whether it was stored as text."""
            kind = c.get("t")
            if kind == "inlineStr":
                return text_of(c), True
            value = c.findtext(value_tag)
            if kind == "s" and value is not None:
                return strings[int(value)], True
            return value, kind == "str"

        def letters(c):
            return c.get("r").rstrip("0123456789")

        def sheet_frame(zf, member, strings, fields, where):
            """The declared columns of a sheet, with each row's number."""
            rows = ET.fromstring(zf.read(member)).find("m:sheetData", ns).findall("m:row", ns)
            if not rows:
                return None
            header = {str(cell_value(c, strings)[0]).strip(): letters(c) for c in rows[0].findall(cell_tag)}
            missing = [name for name, _ in fields if name not in header]
            if missing:
                raise ValueError(f"{where} lacks column(s): {', '.join(missing)}")
            columns = {header[name]: ([None] * (len(rows) - 1), set()) for name, _ in fields}
            for at, row in enumerate(rows[1:]):
                for c in row.findall(cell_tag):
                    column = columns.get(letters(c))
                    if column:
                        value, is_text = cell_value(c, strings)
                        column[0][at] = value or None
                        if is_text:
                            column[1].add(at)
            timed = ("time", "date")
            frame = {name: typed(columns[header[name]][0], kind, columns[header[name]][1] if kind in timed else ()) for name, kind in fields}
            return pd.DataFrame({**frame, "_row": [int(row.get("r")) for row in rows[1:]]})

        value_tag, cell_tag = (f"{{{ns['m']}}}{tag}" for tag in "vc")
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                zf = zipfile.ZipFile(io.BytesIO(bytes(content)))
                members = workbook_sheets(zf)
                strings = shared_strings(zf)
                for sheet, fields in plan.items():
                    if sheet not in members:
                        raise ValueError(f"{path} has no sheet {sheet!r}")
                    out = sheet_frame(zf, members[sheet], strings, fields, f"{path} sheet {sheet!r}")
                    if out is None or out.empty:
                        continue
                    out = out.assign(_file=path, _sheet=sheet, **{name: None for name in all_columns if name not in out.columns})
                    yield out[all_columns + ["_file", "_row"] + (["_sheet"] if tag_sheet else [])]

    return decode


def _workbook_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )


def read_workbook_sheet(spark: SparkSession, path: str, sheet: str, schema: T.StructType) -> DataFrame:
    """Rows of sheet ``sheet`` of every workbook below ``path``, typed by
    ``schema``, with their workbook (``_file``) and sheet row (``_row``).
    A workbook lacking the sheet or a declared column fails the read."""
    out_schema = T.StructType(list(schema.fields) + POSITION_FIELDS)
    return _workbook_files(spark, path).mapInPandas(_sheet_decoder({sheet: schema}, False), out_schema)


def read_workbook_tables(spark: SparkSession, path: str, sheets: dict[str, T.StructType],
                         landing: str | None = None) -> dict[str, DataFrame]:
    """Several related sheets of the same workbooks, decoded in one pass.

    Every workbook is opened once; all sheets are landed together as Parquet
    partitioned by sheet under ``landing`` (a fresh folder below the
    checkpoint root by default), and one DataFrame per sheet reads back its
    partition with the declared types.
    """
    columns: list[T.StructField] = []
    for schema in sheets.values():
        for f in schema.fields:
            if f.name not in [c.name for c in columns]:
                columns.append(f)
    union = T.StructType(columns + POSITION_FIELDS + [T.StructField("_sheet", T.StringType())])
    decoded = _workbook_files(spark, path).mapInPandas(_sheet_decoder(sheets, True), union)
    target = landing or fresh_folder(spark, "workbooks")
    decoded.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("_sheet").parquet(target)
    landed = spark.read.schema(union).parquet(target)
    return {
        name: landed.where(F.col("_sheet") == F.lit(name)).select(*schema.fieldNames(), "_file", "_row")
        for name, schema in sheets.items()
    }
