"""Ingest of an analytics export folder: CSV files and workbook sheets.

The folder is described by two tables:

* files - one row per file: file_id, folder, file_name, extension,
  size_bytes, modified_at, sheet_names (sheet names of a readable workbook);
* lines - file content: (file_id, sheet_name, line_no, text, cells); a text
  file is one row per physical line (`text`), a workbook sheet one row per
  sheet row (`cells`, row 0 the header).

Every source (a CSV file or a workbook sheet) becomes rows of
(file_id, sheet_key, record_no, fields) plus one header row per source, so
that sources with different headers are aligned by name in a single pass
(`map_from_arrays` of the source's column names and the record's fields).
No step groups a whole file (see `trafficscope.sources.csv_records`), and
nothing is stored on the way: what a report needs of a file's records, such as
their number, is one aggregate per file.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficscope.constants import MISSING_TOKENS, PROVENANCE_COLUMNS
from trafficscope.functions.numbers import PLAIN_NUMBER, is_plain_number
from trafficscope.functions.text import normalize_name_expr, strip_ws
from trafficscope.operators.sequence import global_positions
from trafficscope.sources.csv_records import clean_lines, csv_records, split_csv_fields

# Folder the loader reads (not its sub-folders) and the file kinds it reads,
# in reading order.
EXPORT_FOLDER = "exports"
READ_ORDER = ("xlsx", "xls", "csv")

# Sheet key of CSV sources in join keys (sheet_name is null for them).
CSV_SHEET_KEY = ""
CSV_SHEET_LABEL = "N/A"
ERROR_SHEET_LABEL = "Unknown"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(value: Column, tokens=MISSING_TOKENS) -> Column:
    """Null when the text equals one of the missing-value tokens."""
    return F.when(~value.isin(list(tokens)), value)


def discover_sources(files: DataFrame, folder: str = EXPORT_FOLDER,
                     kinds=READ_ORDER) -> DataFrame:
    """Files the loader reads, with their 1-based reading position.

    Only files directly in `folder` whose extension is exactly one of
    `kinds`; workbooks first, then legacy workbooks, then CSV, each by file
    name (binary order), ties by file_id.  Finding none is an error.
    """
    listed = listed_files(files, folder, kinds)
    return global_positions(listed, [F.col("file_order")]).drop("file_order")


def listed_files(files: DataFrame, folder: str = EXPORT_FOLDER, kinds=READ_ORDER) -> DataFrame:
    """Files the loader reads, with `file_order`, a struct that sorts in reading order.

    Finding none is an error (one small job checks it).
    """
    listed = files.where((F.col("folder") == folder) & F.col("extension").isin(list(kinds)))
    if listed.isEmpty():
        raise ValueError(f"no {', '.join(kinds)} files in folder {folder!r}")
    kind_rank = F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("extension"))
    return listed.withColumn("file_order", F.struct(kind_rank.alias("kind"), "file_name", "file_id"))


def csv_lines(listed: DataFrame, lines: DataFrame) -> DataFrame:
    """Physical lines of the listed CSV files, cleaned."""
    csv_ids = listed.where(F.col("extension") == "csv").select("file_id")
    return clean_lines(lines.where(F.col("cells").isNull()).join(csv_ids, on="file_id", how="left_semi"))


# ---------------------------------------------------------------- sources

@dataclass
class ExportSources:
    """Parsed export folder.

    sources: one row per listed file, or per sheet of a readable workbook:
      file_id, sheet_name, sheet_key, file_name, file_order, sheet_no,
      headers (raw), names (normalised, unique), rows, failed, reason.
    records: data records as read: file_id, sheet_key, record_no, fields,
      `text`, a CSV record that is not cut into fields yet (see `cut_fields`),
      and `days`, the dates of date cells by field (null where there are none).
    """

    sources: DataFrame
    records: DataFrame


def _unique_names(headers: Column) -> Column:
    """Normalised, de-duplicated column names of a header array.

    Empty or missing header cells are named 'Unnamed: i' (0-based), as the
    common readers do.  Repeated names get '_2', '_3', ... in field order,
    without names that the header holds already.
    """
    base = F.transform(headers, lambda h, i: normalize_name_expr(F.when(
        h.isNull() | (h == ""), F.concat(F.lit("Unnamed: "), i.cast("string"))).otherwise(h)))
    def add(names: Column, name: Column) -> Column:
        numbered = F.transform(F.sequence(F.lit(2), F.size(base) + 1), lambda k: F.concat(name, F.lit("_"), k))
        free = F.filter(numbered, lambda n: ~F.array_contains(names, n) & ~F.array_contains(base, n))
        return F.concat(names, F.array(F.when(F.array_contains(names, name), free[0]).otherwise(name)))

    return F.when(F.size(base) > 0, F.aggregate(base, F.array().cast("array<string>"), add)).otherwise(base)


def cut_fields(records: DataFrame) -> DataFrame:
    """`records` with the fields of those that are still text."""
    return records.withColumns({"fields": F.coalesce("fields", split_csv_fields(F.col("text"))),
                                "text": F.lit(None).cast("string")})


def loaded_records(parsed: ExportSources, *more: Column) -> DataFrame:
    """Data records of the sources that load, each with its source's columns and `more`, worked out once a source.

    Fields are cut or padded with nulls to the header; missing tokens are null.
    CSV records are brought to their sources as text, which is shorter than an array of fields.
    """
    src = parsed.sources.where(~F.col("failed")).select(
        "file_id", "sheet_key", "sheet_name", "file_name", "headers", "names", *more)
    no_fields = F.array_repeat(F.lit(None).cast("string"), F.size("headers"))
    padded = F.slice(F.concat(F.coalesce("fields", no_fields), no_fields), F.lit(1), F.size("headers"))
    rows = cut_fields(parsed.records.join(src, on=["file_id", "sheet_key"], how="inner")).drop("text")
    return rows.withColumn("fields", F.transform(padded, lambda value: missing_to_null(value)))


def read_exports(files: DataFrame, lines: DataFrame, folder: str = EXPORT_FOLDER,
                 keep: Callable[[DataFrame], DataFrame] | None = None) -> ExportSources:
    """Parse every listed export file into sources and data records.

    Both need the records of the CSV files.  With `keep` (see `scratch_tables`)
    these are parsed and written once, otherwise each reader parses them.
    """
    listed = listed_files(files, folder)
    meta = listed.select("file_id", "file_name", "extension", "file_order", "sheet_names")
    no_text, no_days = F.lit(None).cast("string"), F.lit(None).cast("array<date>")

    # CSV files: one small row per file says all that the reports need of its records.
    records = csv_records(csv_lines(listed, lines))
    text, fields = F.col("text"), F.lit(None).cast("array<string>")
    if keep:
        records, text, fields = keep(records.drop("text")), no_text, F.col("fields")
    is_header = F.col("rec_idx") == 1
    stats = (records.select("file_id", "closed", F.when(is_header, F.col("fields")).alias("header"),
                            F.when(~is_header, F.size("fields")).alias("width"))
             .groupBy("file_id").agg(F.max("header").alias("headers"), F.count("width").alias("rows"),
                                     F.max("width").alias("widest"), F.every("closed").alias("closed")))
    csv_src = (meta.where(F.col("extension") == "csv").join(stats, on="file_id", how="left")
               .select("file_id", no_text.alias("sheet_name"), F.lit(CSV_SHEET_KEY).alias("sheet_key"), "file_name",
                       "file_order", F.lit(0).alias("sheet_no"), "headers", F.coalesce("rows", F.lit(0)).alias("rows"),
                       F.when(F.col("headers").isNull(), "empty").when(~F.col("closed"), "unclosed_quote")
                        .when(F.col("widest") > F.size("headers"), "surplus_field").alias("reason")))

    # Workbooks: one source per named sheet; unreadable ones fail as a file.
    sheet_lines = lines.where(F.col("sheet_name").isNotNull())
    sheets = (meta.where((F.col("extension") == "xlsx") & F.col("sheet_names").isNotNull())
              .select("file_id", "file_name", "file_order", F.posexplode("sheet_names").alias("sheet_no", "sheet_name")))
    in_sheet = (sheet_lines.select("file_id", "sheet_name", F.when(F.col("line_no") == 0, F.col("cells")).alias("header"),
                                   (F.col("line_no") > 0).alias("is_data"))
                .groupBy("file_id", "sheet_name").agg(F.max("header").alias("headers"),
                                                      F.count_if("is_data").alias("rows")))
    sheet_src = (sheets.join(in_sheet, on=["file_id", "sheet_name"], how="left")
                 .select("file_id", "sheet_name", F.col("sheet_name").alias("sheet_key"), "file_name", "file_order",
                         (F.col("sheet_no") + 1).alias("sheet_no"),
                         F.coalesce("headers", F.array().cast("array<string>")).alias("headers"),
                         F.coalesce("rows", F.lit(0)).alias("rows"), no_text.alias("reason")))
    bad_books = (meta.where((F.col("extension") == "xls")
                            | (F.col("extension") == "xlsx") & F.col("sheet_names").isNull())
                 .select("file_id", no_text.alias("sheet_name"), F.lit(CSV_SHEET_KEY).alias("sheet_key"), "file_name",
                         "file_order", F.lit(0).alias("sheet_no"), F.lit(None).cast("array<string>").alias("headers"),
                         F.lit(0).cast("bigint").alias("rows"),
                         F.when(F.col("extension") == "xls", "unsupported_format")
                          .otherwise("unreadable_workbook").alias("reason")))

    csv_data = records.where(~is_header).select(
        "file_id", F.lit(CSV_SHEET_KEY).alias("sheet_key"), (F.col("rec_idx") - 1).alias("record_no"),
        text.alias("text"), fields.alias("fields"), no_days.alias("days"))
    sheet_data = sheet_lines.where(F.col("line_no") > 0).select(
        "file_id", F.col("sheet_name").alias("sheet_key"), F.col("line_no").cast("bigint").alias("record_no"),
        no_text.alias("text"), F.col("cells").alias("fields"), no_days.alias("days"))
    return ExportSources(with_names(csv_src.unionByName(sheet_src).unionByName(bad_books)),
                         csv_data.unionByName(sheet_data))


def stored_sources(parsed: ExportSources, keep: Callable[[DataFrame], DataFrame]) -> ExportSources:
    """`parsed` written once with `keep` (see `scratch_tables`), for jobs that read it several times.

    Fails if no source loads.
    """
    sources = keep(parsed.sources)
    if sources.where(~F.col("failed")).isEmpty():
        raise ValueError("export files were found but none could be loaded")
    return ExportSources(sources, keep(cut_fields(parsed.records)))


def with_names(sources: DataFrame) -> DataFrame:
    """`sources` with `failed` (they have a reason) and the column names of those that load."""
    failed = F.col("reason").isNotNull()
    return sources.withColumns({"failed": failed, "names": F.when(~failed, _unique_names(F.col("headers")))})


# ---------------------------------------------------------------- reports

def load_inventory(sources: DataFrame, include_errors: bool = True,
                   with_failed: bool = True) -> DataFrame:
    """One row per loaded CSV file or sheet, and one error row per failed file.

    columns counts the header fields plus the provenance columns added on
    load (source_file; plus source_sheet for sheets).
    """
    is_sheet = F.col("sheet_name").isNotNull()
    rows = sources if include_errors else sources.where(~F.col("failed"))
    out = rows.select(
        F.col("file_name").alias("file"),
        F.when(F.col("failed"), F.lit(ERROR_SHEET_LABEL))
         .when(is_sheet, F.col("sheet_name")).otherwise(F.lit(CSV_SHEET_LABEL)).alias("sheet"),
        F.when(F.col("failed"), F.lit(0)).otherwise(F.col("rows")).cast("bigint").alias("rows"),
        F.when(F.col("failed"), F.lit(0))
         .otherwise(F.size("headers") + F.when(is_sheet, 2).otherwise(1)).cast("bigint")
         .alias("columns"),
        F.col("failed"),
        F.when(F.col("failed"), F.concat(F.lit("Error: "), error_message(F.col("reason"))))
         .otherwise(F.lit("Loaded")).alias("status"),
        "file_order", "sheet_no")
    out = out.orderBy("file_order", "sheet_no").drop("file_order", "sheet_no")
    return out if with_failed else out.drop("failed")


def error_message(reason: Column) -> Column:
    """Readable text for a load failure reason."""
    return (F.when(reason == "empty", F.lit("file has no lines"))
            .when(reason == "surplus_field", F.lit("a data record has more fields than the header"))
            .when(reason == "unclosed_quote", F.lit("a quoted field never ends"))
            .when(reason == "unsupported_format", F.lit("legacy .xls workbooks are not supported"))
            .when(reason == "unreadable_workbook", F.lit("workbook could not be read"))
            .otherwise(reason))


def isolate_bad_sources(sources: DataFrame) -> DataFrame:
    """Every listed file that cannot be read, with its reason."""
    return (sources.where(F.col("failed"))
            .select(F.col("file_name").alias("file"), F.lit(ERROR_SHEET_LABEL).alias("sheet"),
                    F.lit(0).cast("bigint").alias("rows"), F.lit(0).cast("bigint").alias("columns"),
                    F.concat(F.lit("Error: "), error_message(F.col("reason"))).alias("status"),
                    "reason"))


def normalize_headers(sources: DataFrame) -> DataFrame:
    """One row per header field of each loaded source, with its column name."""
    return (sources.where(~F.col("failed"))
            .select("file_id", "sheet_name",
                    F.posexplode(F.arrays_zip(F.col("headers").alias("header"),
                                              F.col("names").alias("column_name"))))
            .select("file_id", "sheet_name", (F.col("pos") + 1).cast("int").alias("field_no"),
                    F.col("col.header").alias("header"), F.col("col.column_name").alias("column_name")))


def scan_long(parsed: ExportSources, sheets: bool) -> DataFrame:
    """Long form of the data records of all CSV files, or all sheets: one row per header field of each record."""
    of_kind = F.col("sheet_key") != CSV_SHEET_KEY if sheets else F.col("sheet_key") == CSV_SHEET_KEY
    rows = loaded_records(ExportSources(parsed.sources.where(of_kind), parsed.records.where(of_kind)))
    exploded = rows.select("file_id", "sheet_name", "record_no", F.posexplode(
        F.arrays_zip(F.col("headers").alias("header"), F.col("fields").alias("value"))))
    return exploded.select("file_id", "sheet_name", "record_no",
                           (F.col("pos") + 1).cast("int").alias("field_no"),
                           F.col("col.header").alias("header"), F.col("col.value").alias("value"))


def union_column_order(sources: DataFrame) -> list[str]:
    """Distinct column names of the loaded sources in first-seen order.

    Only the distinct names reach the driver (one row each).
    """
    names = (sources.where(~F.col("failed"))
             .select("file_order", "sheet_no", F.posexplode("names").alias("field", "name"))
             .groupBy("name").agg(F.min(F.struct("file_order", "sheet_no", "field")).alias("first"))
             .orderBy("first").collect())
    return [r["name"] for r in names]


def union_sources(parsed: ExportSources, columns: list[str] | None = None) -> DataFrame:
    """All data records aligned by column name (strings), plus provenance.

    Absent columns are null, repeated rows are kept, columns keep their
    first-seen order; source_file and source_sheet are added last and
    replace columns of the same name.
    """
    columns = columns if columns is not None else union_column_order(parsed.sources)
    columns = [c for c in columns if c not in ("source_file", "source_sheet")]
    rows = loaded_records(parsed).withColumn("_row", F.map_from_arrays("names", "fields"))
    return rows.select(*[F.try_element_at("_row", F.lit(c)).alias(c) for c in columns],
                       F.col("file_name").alias("source_file"),
                       F.col("sheet_name").alias("source_sheet"))


def tagged_fields(parsed: ExportSources) -> DataFrame:
    """Long form of all data records with the columns that say where they come from.

    Every record gets source_file and, in sheets, source_sheet.  A column of
    that name is overwritten in its place, otherwise the tag follows the last
    column; a CSV file's own source_sheet column stays as it is.
    """
    of_sheet = F.col("sheet_name").isNotNull()
    tags = F.when(of_sheet, F.array(*map(F.lit, PROVENANCE_COLUMNS))).otherwise(F.array(F.lit(PROVENANCE_COLUMNS[0])))
    rows = loaded_records(parsed).withColumn("names", F.concat("names", F.array_except(tags, "names")))
    cells = F.transform("names", lambda name, i: F.struct(name.alias("column_name"), F.when(
        name == PROVENANCE_COLUMNS[0], F.col("file_name")).when(
        of_sheet & (name == PROVENANCE_COLUMNS[1]), F.col("sheet_name")).otherwise(F.get("fields", i)).alias("value")))
    return rows.select("file_id", "sheet_name", "record_no", F.posexplode(cells).alias("place", "cell")).select(
        "file_id", "sheet_name", "record_no", (F.col("place") + 1).alias("position"), "cell.column_name", "cell.value")


def passes_numeric_vote(parseable: Column, non_null: Column, rows: Column, threshold: float = 0.25) -> Column:
    """Whether a column becomes numeric: enough of all rows parse, or some do and every value does."""
    return (parseable >= F.lit(threshold) * rows) | ((parseable > 0) & (parseable == non_null))


def numeric_vote(parsed: ExportSources, threshold: float = 0.25) -> DataFrame:
    """Per unioned column: total rows, parseable values and whether it becomes numeric.

    A column becomes numeric when parseable values are at least `threshold`
    of all unioned rows (nulls and absent columns included), or when some
    value parses and every non-null value does.  One pass in long form: each
    record's fields are exploded with their column names and counted per
    name, so the aggregate has a handful of keys and combines map-side; the
    first field of each record counts the record.
    """
    cells = loaded_records(parsed).select(F.posexplode_outer(F.arrays_zip(
        F.col("names").alias("name"), F.col("fields").alias("value"))).alias("place", "cell")).select(
        F.col("cell.name").alias("column_name"), F.col("cell.value").alias("value"),
        (F.coalesce("place", F.lit(0)) == 0).alias("first"))
    # Columns of sources without records count too.
    named = parsed.sources.where(~F.col("failed")).select(
        F.explode("names").alias("column_name"), F.lit(None).cast("string").alias("value"), F.lit(False).alias("first"))
    number, parses = strip_ws("value").try_cast("double"), is_plain_number("value")
    counted = cells.unionByName(named).groupBy("column_name").agg(
        F.count_if("first").alias("records"), F.count_if(parses).alias("parseable"), F.count("value").alias("non_null"),
        F.count_if(parses & (number != F.floor(number))).alias("fractional"))
    # The window holds one row per column name.
    out = counted.withColumn("total_rows", F.sum("records").over(Window.partitionBy())).where("column_name IS NOT NULL")
    return out.select("column_name", "total_rows", "parseable", "non_null", "fractional", passes_numeric_vote(
        F.col("parseable"), F.col("non_null"), F.col("total_rows"), threshold).alias("numeric"))


def coerce_numeric(union: DataFrame, vote_rows) -> DataFrame:
    """Cast the columns the vote made numeric; other values become null.

    Columns whose parsed values are all integral become bigint, others double.
    """
    decided = {r["column_name"]: r for r in vote_rows}
    out = []
    for c in union.columns:
        r = decided.get(c)
        col = F.col(f"`{c}`")
        if r is not None and r["numeric"]:
            parsed = F.when(strip_ws(col).rlike(PLAIN_NUMBER), strip_ws(col).try_cast("double"))
            whole = F.coalesce(strip_ws(col).try_cast("bigint"), parsed.try_cast("bigint"))
            out.append((whole if r["fractional"] == 0 else parsed).alias(c))
        else:
            out.append(col.alias(c))
    return union.select(*out)
