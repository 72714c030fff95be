"""Records of CSV files whose lines are rows of a table.

No step groups a whole file: files are cut into blocks of line numbers, and
whether a block begins inside a quoted field follows from running sums of
quote states, so one large file is parsed by many tasks.  Lines that come
straight from a file are already in order: these are cut where they are read,
and only records that cross from one part of a file to the next are moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficscope.operators.sequence import DEFAULT_BLOCK

# One CSV field after its separator: a quoted field with doubled quotes inside,
# or unquoted text.  Records get a leading ',' so that every match consumes a
# separator (an empty match would make the matcher skip a character).
# Possessive quantifiers keep Java's regex engine from recursing per character.
_CSV_FIELD = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
_QUOTED_FIELD = r'^"((?:[^"]++|"")*+)"([^,]*+)\z'

# Complete fields and then a quoted one that the line does not close.
_OPENS = r'(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+'
_OPEN_FROM_OUTSIDE = rf"^{_OPENS}\z"
_OPEN_FROM_INSIDE = rf'^(?:[^"]++|"")*+(?:"[^,]*+,{_OPENS})?+\z'


def clean_lines(lines: DataFrame) -> DataFrame:
    """(file_id, line_no, text) without byte-order marks and trailing \\r; null text is an empty line."""
    text = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), "\r$", "")
    text = F.when(F.col("line_no") == 0, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    return lines.select("file_id", F.col("line_no").cast("bigint").alias("line_no"), text.alias("text"))


def split_csv_fields(record: Column) -> Column:
    """Fields of one CSV record: comma separated, double-quote quoting.

    A quote opens a field only at its start; such a field loses its outer
    quotes, a doubled quote inside becomes one, and text after the closing
    quote is kept.  A field whose quote never closes is plain text.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CSV_FIELD), 1)
    return F.transform(raw, lambda f: F.when(f.rlike(_QUOTED_FIELD), F.concat(
        F.regexp_replace(F.regexp_extract(f, _QUOTED_FIELD, 1), '""', '"'),
        F.regexp_extract(f, _QUOTED_FIELD, 2))).otherwise(f))


def _with_quote_state(rows: DataFrame, window) -> DataFrame:
    """`rows` plus `_s0` and `_s1`: does the row start inside quotes if its window starts outside, or inside, them?

    `_o` and `_i` say whether each row ends inside quotes from either start.
    The last earlier row that ends the same way from both settles the state;
    rows that swap it since then flip it.
    """
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    upto = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swaps = (F.col("_o") & ~F.col("_i")).cast("int")
    rows = rows.withColumn("_settled", F.when(F.col("_o") == F.col("_i"), F.struct(
        F.col("_o").cast("int").alias("state"), F.sum(swaps).over(upto).alias("swaps"))))
    rows = (rows.withColumn("_last", F.last("_settled", ignorenulls=True).over(before))
            .withColumn("_swapped", F.coalesce(F.sum(swaps).over(before), F.lit(0))))
    known = (F.col("_last.state") + F.col("_swapped") - F.col("_last.swaps")) % 2 != 0
    free = F.col("_swapped") % 2 == 1
    return (rows.withColumn("_s0", F.coalesce(known, free)).withColumn("_s1", F.coalesce(known, ~free))
            .drop("_settled", "_swapped", "_last"))


def _with_line_ends(lines: DataFrame) -> DataFrame:
    """`lines` plus `_o` and `_i`, does each end inside quotes if it starts outside, or inside, them, and `_full`: not blank."""
    quoted = F.contains("text", F.lit('"'))
    return (lines.withColumn("_o", quoted & F.col("text").rlike(_OPEN_FROM_OUTSIDE))
            .withColumn("_i", ~quoted | F.col("text").rlike(_OPEN_FROM_INSIDE))
            .withColumn("_full", F.btrim("text", F.lit(" \t")) != ""))


def _settled_blocks(blocks: DataFrame, *kept: str) -> DataFrame:
    """Per block (file_id, _blk): does it begin `_inside` quotes, the records that start `_before` it, and is its file `closed`?"""
    in_file = Window.partitionBy("file_id").orderBy("_blk")
    whole = in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = _with_quote_state(blocks, in_file).withColumnRenamed("_s0", "_inside")
    starts = F.when(F.col("_inside"), F.col("_n1")).otherwise(F.col("_n0"))
    return blocks.select(
        "file_id", "_blk", "_inside",
        F.coalesce(F.sum(starts).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        (~F.last(F.when(F.col("_inside"), F.col("_i")).otherwise(F.col("_o"))).over(whole)).alias("closed"), *kept)


def csv_records(lines: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """CSV records of each file: (file_id, rec_idx, first_line, text, fields, closed), rec_idx 1 the header.

    A line starts a record unless it begins inside a quoted field; outside
    quotes, lines of nothing but spaces and tabs are skipped.  `closed` is
    false in all records of a file whose last quoted field never ends.

    Lines are cut into blocks of `block` line numbers, so no task ever sees
    more than one block of one file.  One window pass per block finds each
    line's state and the running count of record starts for both states in
    which the block may begin; the small table of blocks then settles which
    it is.  Only lines of records that span several lines are grouped.
    """
    d = _with_line_ends(lines).withColumn("_blk", F.floor(F.col("line_no") / F.lit(block)))
    in_block = Window.partitionBy("file_id", "_blk").orderBy("line_no")
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = _with_quote_state(d, in_block)
    d = (d.withColumn("_n0", F.count_if(~F.col("_s0") & F.col("_full")).over(upto))
         .withColumn("_n1", F.count_if(~F.col("_s1") & F.col("_full")).over(upto)))

    # Per block, for both states in which it may begin: the state at its end, and its record starts.
    def end(start: str) -> Column:
        return F.max_by(F.when(F.col(start), F.col("_i")).otherwise(F.col("_o")), "line_no")

    blocks = d.groupBy("file_id", "_blk").agg(end("_s0").alias("_o"), end("_s1").alias("_i"),
                                              F.max("_n0").alias("_n0"), F.max("_n1").alias("_n1"))
    blocks = _settled_blocks(blocks)
    starts = F.when(F.col("_inside"), F.col("_n1")).otherwise(F.col("_n0"))

    d = d.join(blocks, on=["file_id", "_blk"], how="inner")
    d = (d.withColumn("_start", ~F.when(F.col("_inside"), F.col("_s1")).otherwise(F.col("_s0")))
         .where(~F.col("_start") | F.col("_full"))
         .withColumn("rec_idx", F.col("_before") + starts))
    one_line = F.col("_start") & ~F.col("_o")
    single = d.where(one_line).select("file_id", "rec_idx", F.col("line_no").alias("first_line"), "text", "closed")
    return _with_fields(single, d.where(~one_line).withColumnRenamed("line_no", "first_line"))


def _with_fields(whole: DataFrame, pieces: DataFrame) -> DataFrame:
    """Records with their fields, from whole ones and from pieces that hold one or more lines of a record."""
    joined = (pieces.groupBy("file_id", "rec_idx")
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list(
                      F.struct("first_line", "text"))), lambda x: x["text"]), "\n").alias("text"),
                   F.min("first_line").alias("first_line"),
                   F.every("closed").alias("closed")))
    return whole.unionByName(joined).select(
        "file_id", "rec_idx", "first_line", "text", split_csv_fields(F.col("text")).alias("fields"), "closed")


def _states(opens: np.ndarray, stays: np.ndarray, inside: bool) -> np.ndarray:
    """Before each line, and after the last: inside quotes?  `opens` and `stays` are the ends from outside and inside."""
    at = np.arange(1, len(opens) + 1)
    swaps = np.concatenate([[0], np.cumsum(opens & ~stays)])
    # The last line that ends the same way from both settles the state; lines that swap it since then flip it.
    settled = np.concatenate([[0], np.maximum.accumulate(np.where(opens == stays, at, 0))])
    state = np.concatenate([[inside], opens])[settled]
    return (state + swaps - swaps[settled]) % 2 == 1


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of the batches that belong to one block of one file each."""
    for batch in batches:
        file, block = batch["file_id"].dictionary_encode().indices.to_numpy(), batch["_blk"].to_numpy()
        cuts = np.flatnonzero((file[1:] != file[:-1]) | (block[1:] != block[:-1])) + 1
        for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if end > begin:
                yield batch.slice(begin, end - begin)


def _flags(run: pa.RecordBatch) -> list[np.ndarray]:
    return [run[name].to_numpy(zero_copy_only=False) for name in ("_o", "_i", "_full")]


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block its lines and, for a start outside and inside quotes, the state at its end and its record starts."""
    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"file_id": block[0], "_blk": block[1], "_lines": lines, "_o": ends[0],
                                            "_i": ends[1], "_n0": starts[0], "_n1": starts[1]}])

    block, lines, ends, starts = None, 0, [False, True], [0, 0]
    for run in _runs(batches):
        here = run["file_id"][0].as_py(), run["_blk"][0].as_py()
        if here != block:
            if block:
                yield row()
            block, lines, ends, starts = here, 0, [False, True], [0, 0]
        opens, stays, full = _flags(run)
        lines += run.num_rows
        for k in (0, 1):
            states = _states(opens, stays, ends[k])
            starts[k] += int((~states[:-1] & full).sum())
            ends[k] = bool(states[-1])
    if block:
        yield row()


def _cut_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records, and pieces of those that go on in another batch or block, which are not `whole`."""
    block = None
    for run in _runs(batches):
        here = run["file_id"][0].as_py(), run["_blk"][0].as_py()
        if here != block:
            block = here
            inside, record, line = (run[name][0].as_py() for name in ("_inside", "_before", "_line"))
        opens, stays, full = _flags(run)
        states = _states(opens, stays, inside)
        kept = np.flatnonzero(states[:-1] | full)
        first = np.flatnonzero(~states[kept])
        if len(kept) and states[0]:
            first = np.concatenate([[0], first])
        whole = np.ones(len(first), bool)
        if len(first):
            whole[0] = not states[0]
            whole[-1] &= not states[-1]
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(kept)), pa.int32()), run["text"].take(pa.array(kept)))
            numbers = record + np.cumsum(~states[kept[first]])
            yield pa.RecordBatch.from_pydict({
                "file_id": pa.repeat(run["file_id"][0], len(first)), "rec_idx": numbers, "first_line": line + kept[first],
                "text": pc.binary_join(lists, "\n"), "closed": run["closed"].take(pa.array(kept[first])),
                "whole": whole})
            record = int(numbers[-1])
        inside, line = bool(states[-1]), line + run.num_rows


def csv_records_in_order(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of `csv_records`, and those with rec_idx 1 alone, from lines (file_id, _blk, text) as a scan reads them.

    `_blk` orders the parts of a file; each part must lie in one task, its
    lines in the file's order.  The lines are read twice and not shuffled.
    """
    lines = _with_line_ends(lines)
    ends = lines.select("file_id", "_blk", "_o", "_i", "_full").mapInArrow(
        _block_ends, "file_id string, _blk bigint, _lines bigint, _o boolean, _i boolean, _n0 bigint, _n1 bigint")
    earlier = Window.partitionBy("file_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = _settled_blocks(ends.withColumn("_line", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))), "_line")

    def records(blocks: DataFrame) -> DataFrame:
        # One row for each part of a file; a broadcast leaves the lines in their order.
        cut = lines.join(F.broadcast(blocks), ["file_id", "_blk"]).mapInArrow(
            _cut_records, "file_id string, rec_idx bigint, first_line bigint, text string, closed boolean, whole boolean")
        return _with_fields(cut.where("whole").drop("whole"), cut.where("not whole").drop("whole"))

    # The first record ends before a second one starts.
    return records(blocks), records(blocks.where("_before <= 1")).where("rec_idx = 1")
