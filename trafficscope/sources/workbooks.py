"""Workbooks given cell by cell, with each cell's type and number format.

A spreadsheet stores a date as the days since its epoch and shows it by the
cell's number format, so the format tells dates from other numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficscope.sources.exports import ExportSources, with_names

#: Day zero of the two date systems that workbooks use.
EPOCH_1900, EPOCH_1904 = "1899-12-30", "1904-01-01"


def _by_place(cells: str) -> Column:
    """What the (place, content) pairs in `cells` hold at each place up to `width`, null where there is no cell."""
    return F.transform(F.sequence(F.lit(1), "width"), lambda k: F.try_element_at(F.map_from_entries(cells), k))


def read_workbook_cells(workbooks: DataFrame, cells: DataFrame) -> ExportSources:
    """Sources and data records of workbooks: row 0 of a sheet is its header, every higher row present a record.

    `workbooks` has file_id, file_name and date_1904; `cells` has file_id,
    sheet_name, row_no, column_no (from 1), cell_type ('number', 'text' or
    'error'), value and number_format.  Error cells are null.  A number whose
    format shows a year is a date: it is in `days`, its fraction dropped, and
    `fields` keeps the stored value.  A sheet is as wide as its last cell.
    """
    epoch = F.when(F.col("date_1904"), EPOCH_1904).otherwise(EPOCH_1900).cast("date")
    is_date = (F.col("cell_type") == "number") & F.contains(F.lower("number_format"), F.lit("y"))
    days = F.floor(F.col("value").try_cast("double")).try_cast("int")
    typed = cells.join(workbooks.select("file_id", "date_1904"), "file_id").select(
        "file_id", "sheet_name", F.col("row_no").cast("bigint").alias("row_no"), F.col("column_no").cast("int").alias("place"),
        F.when(F.col("cell_type") != "error", F.col("value")).alias("value"),
        F.when(is_date, F.date_add(epoch, days)).alias("day"))
    is_header = F.col("row_no") == 0
    width, value = F.max("place").alias("width"), F.struct("place", "value")
    # What is known of a sheet comes from its header and from counts, so only its records are put together row by row.
    sheets = (typed.groupBy("file_id", "sheet_name")
              .agg(width, F.collect_set(F.when(is_header, value)).alias("header"),
                   F.count_distinct(F.when(~is_header, F.col("row_no"))).alias("rows"))
              .join(workbooks.select("file_id", "file_name"), "file_id"))
    rows = (typed.where(~is_header).groupBy("file_id", "sheet_name", "row_no")
            .agg(width, F.collect_set(value).alias("values"),
                 F.collect_set(F.when(F.col("day").isNotNull(), F.struct("place", "day"))).alias("days")))
    sources = sheets.select(
        "file_id", "sheet_name", F.col("sheet_name").alias("sheet_key"), "file_name",
        F.struct(F.lit(1).alias("kind"), "file_name", "file_id").alias("file_order"), F.lit(1).alias("sheet_no"),
        _by_place("header").alias("headers"), "rows", F.lit(None).cast("string").alias("reason"))
    records = rows.select(
        "file_id", F.col("sheet_name").alias("sheet_key"), F.col("row_no").alias("record_no"),
        F.lit(None).cast("string").alias("text"), _by_place("values").alias("fields"), _by_place("days").alias("days"))
    return ExportSources(with_names(sources), records)


def all_sources(*folders: ExportSources) -> ExportSources:
    """Several parsed folders as one."""
    first, *rest = folders
    for more in rest:
        first = ExportSources(first.sources.unionByName(more.sources), first.records.unionByName(more.records))
    return first
