"""Export-folder ingest jobs over the export_files and export_lines tables.

`ingest_traffic_exports` is the full load: list, parse, normalise headers,
union by name, vote columns numeric, parse the date column, write the typed
traffic table and the load inventory.  The other jobs expose its stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficscope.functions.date_columns import parse_date_column
from trafficscope.plans.tables import read_table
from trafficscope.sources import exports as ex
from trafficscope.sources.roles import bind_roles as bind_role_names
from trafficscope.sources.conform import conformed_traffic, source_headlines
from trafficscope.sources.roles import role_columns
from trafficscope.sources.sinks import output_folder, scratch_tables, write_table
from trafficscope.sources.workbooks import all_sources, read_workbook_cells


def export_tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The folder listing and the file content tables."""
    return read_table(spark, base_dir, "export_files"), read_table(spark, base_dir, "export_lines")


def parsed_exports(spark: SparkSession, base_dir: str,
                   keep: Callable[[DataFrame], DataFrame] | None = None) -> ex.ExportSources:
    files, lines = export_tables(spark, base_dir)
    return ex.read_exports(files, lines, keep=keep)


def discover_sources(spark, base_dir):
    """Files the loader reads, in reading order."""
    files, _ = export_tables(spark, base_dir)
    return ex.discover_sources(files).select("file_id", "file_name", "extension", "position")


def scan_csv(spark, base_dir):
    """Data fields of every loadable CSV file, long form."""
    parsed = parsed_exports(spark, base_dir)
    return ex.scan_long(parsed, sheets=False).select(
        "file_id", "record_no", "field_no", "header", "value")


def scan_workbooks(spark, base_dir):
    """Data cells of every readable workbook sheet, long form."""
    parsed = parsed_exports(spark, base_dir)
    return ex.scan_long(parsed, sheets=True).select(
        "file_id", "sheet_name", F.col("record_no").alias("row_no"), "field_no", "header", "value")


def load_inventory(spark, base_dir):
    """Row and column counts of each CSV file and sheet that loads."""
    parsed = parsed_exports(spark, base_dir)
    return ex.load_inventory(parsed.sources, include_errors=False, with_failed=False)


def isolate_bad_sources(spark, base_dir):
    """Listed files that cannot be read, with the reason."""
    return ex.isolate_bad_sources(parsed_exports(spark, base_dir).sources)


def normalize_headers(spark, base_dir):
    """Raw headers of every loaded source and their normalised column names."""
    return ex.normalize_headers(parsed_exports(spark, base_dir).sources)


def bind_roles(spark, base_dir):
    """For every loaded source, the column bound to each of the 13 roles."""
    sources = parsed_exports(spark, base_dir).sources.where(~F.col("failed"))
    return (sources.select("file_id", "sheet_name", F.explode(role_columns(F.col("names"))).alias("r"))
            .select("file_id", "sheet_name", "r.role", "r.column_name"))


def union_sources(spark, base_dir):
    """All data records aligned by column name, as text, with provenance."""
    parsed = parsed_exports(spark, base_dir)
    return ex.union_sources(parsed)


def coerce_numeric(spark, base_dir):
    """Numeric vote per unioned column."""
    parsed = parsed_exports(spark, base_dir)
    return ex.numeric_vote(parsed).select("column_name", "total_rows", "parseable", "numeric")


def typed_traffic(parsed: ex.ExportSources) -> DataFrame:
    """Union, numeric coercion and date parsing of parsed export sources."""
    union = ex.union_sources(parsed)
    typed = ex.coerce_numeric(union, ex.numeric_vote(parsed).collect())
    date_col = bind_role_names(typed.columns)["date"]
    return parse_date_column(typed, date_col) if date_col else typed


def ingest_traffic_exports(spark, base_dir, output_dir: str | None = None):
    """Load the whole export folder; write the typed table and the inventory.

    Writes Parquet tables `traffic/` and `inventory/` under `output_dir` (a
    fresh folder under the checkpoint folder by default) and returns the
    inventory: one row per loaded CSV file or sheet and one error row per
    unreadable file.  Fails only when nothing loads.
    """
    output_dir = output_dir or output_folder(spark, "ingest")
    with scratch_tables(spark) as keep:
        parsed = ex.stored_sources(parsed_exports(spark, base_dir), keep)
        write_table(typed_traffic(parsed), output_dir, "traffic")
        return write_table(ex.load_inventory(parsed.sources), output_dir, "inventory")


def ingested_traffic_conformed(spark, base_dir):
    """Every data record of the export folder in the canonical traffic table, each source read on its own."""
    return conformed_traffic(parsed_exports(spark, base_dir))


def whole_folder(spark: SparkSession, base_dir: str,
                 keep: Callable[[DataFrame], DataFrame] | None = None) -> ex.ExportSources:
    """All exports, and the workbooks whose cells are stored with their types."""
    typed = read_workbook_cells(read_table(spark, base_dir, "workbook_files"), read_table(spark, base_dir, "workbook_cells"))
    return all_sources(parsed_exports(spark, base_dir, keep), typed)


def folder_traffic_rows(spark, base_dir, output_dir: str | None = None):
    """The canonical traffic table of CSV files and workbooks, with sheet dates as the spreadsheet shows them.

    Writes the Parquet table `traffic/` under `output_dir` (a fresh folder
    under the checkpoint folder by default) and returns it.  Files that can't
    be read are left out.  The files are parsed once.
    """
    with scratch_tables(spark) as keep:
        parsed = whole_folder(spark, base_dir, keep)
        parsed = ex.ExportSources(keep(parsed.sources), parsed.records)
        rows = conformed_traffic(parsed).drop("file_id")
        return write_table(rows, output_dir or output_folder(spark, "folder"), "traffic")


def tag_provenance(spark, base_dir):
    """Every loaded record in long form, with the columns that name its file and sheet."""
    return ex.tagged_fields(whole_folder(spark, base_dir))


#: Columns that mean page titles and users for sure, whatever other columns come before them.
HEADLINE_COLUMNS = {"page": ("page_title", "title"), "users": ("active_users", "total_users", "users")}


def export_headlines(spark, base_dir):
    """Headline figures of each export by itself, without the filters and figures that its columns don't allow."""
    return source_headlines(parsed_exports(spark, base_dir), HEADLINE_COLUMNS)
