"""Split large CSV files on record boundaries without shuffling or copying their contents.

A newline ends a record only outside a quoted field, but a task that starts mid-file doesn't know
the quote state. A first pass therefore scans each block speculatively under both states, and a
window over one row per block resolves the correct one (Ge et al., 2019). Any task can then read
any split by its byte range.

Quote handling matches whole-file parsing. An even-length run of quotes leaves the state unchanged.
An odd-length run closes a quoted field; outside one, it opens a quoted field if it is at the start
of the field and is not the file's last odd-length run. All other quotes are literal characters.
"""

import codecs
import io
import re
import string
import sys
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs as arrow_files
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.scratch import materialize

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Files up to this many bytes are parsed by one task each; larger ones are split.
WHOLE_FILE_SETTING = "spark.orderlens.csv.wholeFileBytes"
WHOLE_FILE_BYTES = 16 << 20

Batches = Iterator[pa.RecordBatch]

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'


def compute_splits(
    files: DataFrame, block_bytes: int, num_partitions: int
) -> DataFrame:
    """Compute splits of about ``block_bytes`` for files described by ``uri`` and ``length``.

    Each split covers the byte range ``[start, stop)`` and contains ``record_count`` records.
    ``first_number`` is the index of its first record within the file.
    """
    blocks = files.selectExpr(
        "uri", "length", f"explode(sequence(0, length - 1, {block_bytes})) AS start"
    ).withColumn("stop", F.least(F.col("start") + block_bytes, "length"))
    block_stats = materialize(
        blocks.repartition(num_partitions).mapInArrow(
            _scan_blocks,
            "uri string, length bigint, start bigint, stop bigint, "
            "odd_runs bigint, settles boolean, flips bigint, "
            "first_starts array<bigint>, record_counts array<bigint>",
        )
    )
    file_window = Window.partitionBy("uri").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    toggles_at_reset = F.max(F.when(F.col("settles"), F.col("flips_before"))).over(
        preceding_window
    )
    remaining_runs = F.sum("odd_runs").over(
        Window.partitionBy("uri").orderBy(F.desc("start"))
    )
    state_index = F.expr(
        "int(runs_left > 0 AND flips_since % 2 = 1) + 2 * int(runs_left = odd_runs)"
    )
    block_states = block_stats.withColumns(
        {
            "flips_before": F.sum("flips").over(file_window) - F.col("flips"),
            "runs_left": remaining_runs,
        }
    ).withColumn(
        "flips_since", F.col("flips_before") - F.coalesce(toggles_at_reset, F.lit(0))
    )
    splits = block_states.select(
        "uri",
        "length",
        F.get("first_starts", state_index).alias("start"),
        F.get("record_counts", state_index).alias("record_count"),
    ).filter("record_count > 0")
    return splits.select(
        "uri",
        "start",
        F.coalesce(F.lead("start").over(file_window), "length").alias("stop"),
        (F.sum("record_count").over(file_window) - F.col("record_count")).alias(
            "first_number"
        ),
        "record_count",
    )


def read_splits(splits: DataFrame, num_partitions: int) -> DataFrame:
    """Add each split's bytes as ``content`` and its file's text through the header as ``opening``."""

    def read_content(batches: Batches) -> Batches:
        for batch in batches:
            for index, split in enumerate(batch.to_pylist()):
                with _open(split["uri"]) as file:
                    content = file.read_at(
                        split["stop"] - split["start"], split["start"]
                    )
                yield batch.slice(index, 1).append_column(
                    "content", pa.array([content])
                )

    schema = f"{splits.schema.toDDL()}, content binary, opening string"
    return splits.repartition(num_partitions).mapInArrow(
        lambda batches: _add_file_heads(read_content(batches)), schema
    )


def read_file_heads(files: DataFrame) -> DataFrame:
    """Read each ``uri`` through the end of its first record into the ``opening`` column."""
    return files.select("uri").mapInArrow(_add_file_heads, "uri string, opening string")


def _open(uri: str) -> pa.NativeFile:
    """Open a Spark file URI with Arrow, which requires ASCII URIs and ``s3`` instead of ``s3a``."""
    scheme, rest = quote(uri, safe=string.punctuation).split(":", 1)
    fs, path = arrow_files.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{rest}"
    )
    return fs.open_input_file(path)


def _add_file_heads(batches: Batches) -> Batches:
    for batch in batches:
        file_heads = [_read_file_head(uri) for uri in batch["uri"].to_pylist()]
        yield batch.append_column("opening", pa.array(file_heads, pa.string()))


def _read_file_head(uri: str) -> str:
    """Read a file through its first record. An unclosed quote does not extend the record."""
    with io.TextIOWrapper(
        _open(uri), "utf-8-sig", errors="replace", newline="\n"
    ) as stream:
        in_quotes, chars_read, record_end = False, 0, 0
        for line in stream:
            chars_read += len(line)
            odd_runs = [
                run.start() for run in re.finditer('"+', line) if len(run[0]) % 2
            ]
            if odd_runs or not in_quotes:
                record_end = chars_read
            for start in odd_runs:
                in_quotes = not in_quotes and (start == 0 or line[start - 1] == ",")
            if not in_quotes and line not in ("\n", "\r\n"):
                break
        stream.seek(0)
        return stream.read(record_end)


def _scan_blocks(batches: Batches) -> Batches:
    for batch in batches:
        for block in batch.to_pylist():
            stats = _scan_block(block["uri"], block["start"], block["stop"])
            yield pa.RecordBatch.from_pylist([{**block, **stats}])


def _scan_block(uri: str, start: int, stop: int) -> dict[str, object]:
    """Scan a block for quote state changes and for records that start after its newlines.

    ``settles`` is true if an odd-length quote run occurs mid-field, which resets the state to
    unquoted. ``flips`` counts the odd-length runs after the last reset. ``first_starts`` and
    ``record_counts`` each have four entries: the block starts outside quotes, it starts inside
    quotes, and the same two cases when no later block has an odd-length run.
    """
    data, base_offset = _read_block_with_context(uri, start, stop)
    buffer = np.frombuffer(data + b"\0\0", np.uint8)
    bounds = range(1, stop - base_offset)
    run_starts, run_ends = (
        np.flatnonzero(np.diff(buffer == _QUOTE, prepend=False)).reshape(-1, 2).T
    )
    run_starts = run_starts[
        ((run_ends - run_starts) % 2 == 1)
        & (run_starts >= bounds.start)
        & (run_starts < bounds.stop)
    ]
    line_starts = (
        np.flatnonzero(buffer[bounds.start : bounds.stop] == _LF) + bounds.start + 1
    )
    is_empty = (buffer[line_starts] == _LF) | (
        (buffer[line_starts] == _CR) & (buffer[line_starts + 1] == _LF)
    )
    line_starts = line_starts[~is_empty & (line_starts < len(data))]

    run_counts = np.arange(len(run_starts) + 1)
    is_mid_field = np.append(False, ~np.isin(buffer[run_starts - 1], [_COMMA, _LF]))
    last_reset = np.maximum.accumulate(run_counts * is_mid_field)
    runs_before = np.searchsorted(run_starts, line_starts)
    toggles = (run_counts - last_reset)[runs_before]
    inherits_state = last_reset[runs_before] == 0
    record_starts = [
        line_starts[
            ((toggles + inherits_state * in_quotes) % 2 == 0)
            | (no_later_runs & (runs_before == len(run_starts)))
        ]
        for no_later_runs in (False, True)
        for in_quotes in (0, 1)
    ]
    return {
        "odd_runs": len(run_starts),
        "settles": bool(last_reset[-1]),
        "flips": int(len(run_starts) - last_reset[-1]),
        "first_starts": [
            base_offset + int(offsets[0]) if len(offsets) else stop
            for offsets in record_starts
        ],
        "record_counts": [len(offsets) for offsets in record_starts],
    }


def _read_block_with_context(uri: str, start: int, stop: int) -> tuple[bytes, int]:
    """Read a block with its preceding byte and lookahead; return the data and its file offset."""
    base_offset = max(start - 1, 0)
    with _open(uri) as file:
        data = file.read_at(stop - base_offset + len(b"\r\n"), base_offset)
        # A quote run belongs to the block it starts in, so read ahead until the run ends.
        while (
            not data[stop - base_offset :].strip(b'"')
            and base_offset + len(data) < file.size()
        ):
            data += file.read_at(len(data), base_offset + len(data))
    if start == 0:
        # No newline precedes the header, so add a synthetic one to detect it as a record.
        raw_data = data
        data = b"\n\n" + data.removeprefix(codecs.BOM_UTF8)
        base_offset = len(raw_data) - len(data)
    return data, base_offset
