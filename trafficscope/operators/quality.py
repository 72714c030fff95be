"""Data-quality reports: column profiles, repeated rows, copied files, title variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from trafficscope.functions.text import strip_ws
from trafficscope.sources.roles import ROLE_REPORT, bind_roles


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def _present(df: DataFrame, c: str) -> Column:
    """The value when it is neither null nor NaN, else null."""
    col = F.col(f"`{c}`")
    return F.when(~F.isnan(col), col) if _is_float(df, c) else col


def _missing(df: DataFrame, c: str) -> Column:
    col = F.col(f"`{c}`")
    return (col.isNull() | F.isnan(col)) if _is_float(df, c) else col.isNull()


def profile_columns(df: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """One row per column, in table order: position, dtype, missing count and
    rate (null and NaN count as missing), and distinct non-missing values.

    Each cell becomes a narrow (column, value) row and equal ones combine
    before the shuffle, so a column costs what its distinct values take,
    whatever the others hold.  With exact=False the distinct
    count is a HyperLogLog++ estimate (relative standard deviation `rsd`),
    see `approx_profile`.
    """
    if not exact:
        return approx_profile(df, rsd)
    cells = df.select(F.posexplode(F.array(*(_present(df, c).cast("string") for c in df.columns)))
                      .alias("place", "value"))
    values = cells.groupBy("place", "value").agg(F.count("*").alias("rows"))
    found = values.groupBy("place").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("missing"),
        F.count("value").alias("unique"))
    columns = df.sparkSession.createDataFrame(
        [(c, k + 1, df.schema[c].dataType.simpleString()) for k, c in enumerate(df.columns)],
        "column string, position int, dtype string")
    return (columns.join(found, F.col("position") == F.col("place") + 1, "left").select(
        "column", "position", "dtype", F.coalesce("missing", F.lit(0)).alias("missing_values"),
        (F.col("missing") / F.col("rows")).alias("missing_rate"), F.coalesce("unique", F.lit(0)).alias("unique_values"))
        .orderBy("position"))


def approx_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Profile with exact missing counts and HyperLogLog++ distinct estimates.

    Cells are turned into (column, 64-bit value hash, missing) rows and
    aggregated per column: each cell updates one sketch, partial sketches
    combine on the map side, and only one small sketch per column and
    partition is shuffled.  (A single wide aggregate of many high-precision
    sketches would carry every sketch's registers through every row.)
    """
    cols = df.columns
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"),
                 F.xxhash64(_present(df, c)).alias("hash"),
                 _missing(df, c).alias("missing"))
        for i, c in enumerate(cols)])).alias("x")).select("x.*")
    stats = cells.groupBy("position").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("missing").alias("missing_values"),
        F.approx_count_distinct(F.when(~F.col("missing"), F.col("hash")), rsd)
         .cast("double").alias("unique_values"))
    names = df.sparkSession.createDataFrame(
        [(i, c, df.schema[c].dataType.simpleString()) for i, c in enumerate(cols)],
        "position int, column string, dtype string")
    return (names.join(stats, on="position", how="left")
            .select("column", (F.col("position") + 1).cast("int").alias("position"), "dtype",
                    F.coalesce("missing_values", F.lit(0)).alias("missing_values"),
                    F.when(F.col("_rows") > 0, F.col("missing_values") / F.col("_rows"))
                     .alias("missing_rate"),
                    F.coalesce("unique_values", F.lit(0.0)).alias("unique_values"))
            .orderBy("position"))


def role_report(columns) -> list[tuple[str, str | None, int, str]]:
    """(role, bound column, report order, purpose) for a list of column names."""
    bound = bind_roles(columns)
    return [(role, bound[role], i + 1, purpose) for i, (role, purpose) in enumerate(ROLE_REPORT)]


def repeated_row_report(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per file: rows, distinct rows and rows repeating another row exactly.

    Rows are compared on every column (nulls equal, NaN equal), by 128 bits of
    hash, so that a row costs the shuffle the same however wide it is.
    Repeats collapse in the map-side partial aggregate, so even one row
    repeated a billion times is cheap.
    """
    counted = _counted_rows(df, file_col, df.columns)
    return (counted.groupBy("_file")
            .agg(F.sum("_n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
            .select(F.col("_file").alias(file_col), "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")))


def _row_hashes(df: DataFrame, cols: list[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row, with its null pattern included."""
    null_mask = F.lit(0).cast("bigint")
    for i, c in enumerate(cols):
        null_mask = null_mask + F.when(F.col(f"`{c}`").isNull(), F.lit(1 << (i % 62))).otherwise(0)
    values = [F.col(f"`{c}`") for c in cols]
    return (F.xxhash64(F.lit("content-a"), null_mask, *values),
            F.xxhash64(F.lit("content-b"), null_mask, *values))


def _counted_rows(df: DataFrame, file_col: str, cols: list[str]) -> DataFrame:
    """Each file's distinct rows as (_file, _h1, _h2), and `_n`, how often each occurs."""
    h1, h2 = _row_hashes(df, cols)
    return (df.select(F.col(f"`{file_col}`").alias("_file"), h1.alias("_h1"), h2.alias("_h2"))
            .groupBy("_file", "_h1", "_h2").agg(F.count(F.lit(1)).alias("_n")))


def duplicate_exports(df: DataFrame, file_col: str = "source_file",
                      skip=("source_file", "source_sheet")) -> DataFrame:
    """Pairs of files whose sets of distinct rows are equal and non-empty.

    Each file's content is summarised by a 128-bit order-independent
    fingerprint (XOR of two 64-bit hashes over its distinct rows) plus its
    distinct-row count; files with equal summaries are grouped (one entry per
    file, never per row) and paired within their group, so no pair of files
    is compared row by row.  Only the hashes are shuffled.  Rows are
    de-duplicated per file first (nulls equal, NaN equal), so repeats do not
    change the content.
    """
    content = [c for c in df.columns if c not in skip]
    per_file = (_counted_rows(df, file_col, content).groupBy("_file")
                .agg(F.sum("_n").cast("bigint").alias("rows"),
                     F.count(F.lit(1)).alias("distinct_rows"),
                     F.bit_xor("_h1").alias("fp1"), F.bit_xor("_h2").alias("fp2")))
    groups = (per_file.where(F.col("distinct_rows") > 0)
              .groupBy("distinct_rows", "fp1", "fp2")
              .agg(F.array_sort(F.collect_list(F.struct(F.col("_file").alias("file"),
                                                        F.col("rows")))).alias("files"))
              .where(F.size("files") >= 2))
    # Each file paired with every later file (binary order) of its group.
    pairs = F.flatten(F.transform("files", lambda a, i: F.transform(
        F.slice("files", i + 2, F.size("files")), lambda b: F.struct(
            a["file"].alias("file_a"), b["file"].alias("file_b"),
            a["rows"].alias("rows_a"), b["rows"].alias("rows_b")))))
    return groups.select(F.explode(pairs).alias("p")).select("p.*")


def title_variants(df: DataFrame, title_col: str = "page_title") -> DataFrame:
    """Titles that differ only by case or edge white space.

    Rows are first counted per raw title (map-side combined), so the
    variant lists hold distinct titles only, never rows.
    """
    per_title = (df.where(F.col(title_col).isNotNull())
                 .groupBy(title_col).agg(F.count(F.lit(1)).alias("_rows")))
    norm = F.lower(strip_ws(F.col(title_col)))
    return (per_title.groupBy(norm.alias("normalized_title"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("_rows").cast("bigint").alias("rows"),
                 F.sort_array(F.collect_list(title_col)).alias("variant_list"))
            .where(F.col("variants") >= 2))


def bounce_rate_scale(df: DataFrame, file_col: str = "source_file",
                      rate_col: str = "bounce_rate") -> DataFrame:
    """Per file: whether the bounce rate is written as a fraction or a percentage.

    Exports disagree: some write 0.42, others 42.0.  A file whose largest
    rate exceeds 1 is taken as percentages ('percent'); one whose rates all
    lie in [0, 1] as 'fraction'; a file with no rate values as 'unknown'.
    Values outside [0, 100] are counted as out_of_range.
    """
    rate = F.col(rate_col).cast("double")
    valid = F.when(rate.isNotNull() & ~F.isnan(rate), rate)
    stats = df.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(valid).alias("rated_rows"),
        F.max(valid).alias("max_rate"),
        F.count_if((valid < 0) | (valid > 100)).alias("out_of_range"))
    scale = (F.when(F.col("rated_rows") == 0, F.lit("unknown"))
             .when(F.col("max_rate") > 1, F.lit("percent")).otherwise(F.lit("fraction")))
    return stats.select(file_col, "rows", "rated_rows", "max_rate", "out_of_range",
                        scale.alias("scale"))


def export_lag_report(df: DataFrame, late_after_days: int = 14,
                      file_col: str = "source_file") -> DataFrame:
    """Per export file: how long after the traffic day the file was exported.

    lag = days from a row's traffic day to its file's export date.  Rows
    lagging more than `late_after_days` are late: they revise days that
    earlier exports already reported, so totals for those days move after
    the fact.  Expects the parsed `day` column.
    """
    lag = F.datediff(F.to_date(F.col("exported_at")), F.col("day"))
    stats = df.groupBy(file_col).agg(
        F.max("exported_at").alias("exported_at"),
        F.count("day").alias("dated_rows"),
        F.min(lag).alias("min_lag_days"),
        F.max(lag).alias("max_lag_days"),
        F.count_if(lag > late_after_days).alias("late_rows"))
    return stats.withColumn("late_share", F.when(F.col("dated_rows") > 0,
                                                 F.col("late_rows") / F.col("dated_rows")))
