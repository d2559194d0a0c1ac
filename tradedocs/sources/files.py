"""Folders of documents: real files and listings as tables, names and folders from paths."""

from __future__ import annotations

import json
import re
import sys
from datetime import timezone
from fnmatch import translate
from typing import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tradedocs.functions.text import document_name, folder_name, glob_regex

# Ship this module's source by value, so executors read files without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING = "path string, modification_time timestamp, length bigint, content binary"

# Bytes and files that one task reads, and bytes that it holds at a time.
_TASK_BYTES, _TASK_FILES, _BATCH_BYTES = 128 << 20, 10_000, 32 << 20


class _Files(InputPartition):
    def __init__(self, files: list[tuple]):
        self.files = files


class _FolderReader(DataSourceReader):
    def __init__(self, options: dict):
        # "file:/folder" is how Spark writes local paths; Arrow wants the longer form
        self.store, self.root = fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", options["path"]))
        self.shown = options["path"].rstrip("/")
        flags = re.IGNORECASE if options["ignorecase"] == "true" else 0
        self.names = [re.compile(translate(g), flags) for g in json.loads(options["globs"])]
        self.recursive = options["recursive"] == "true"

    def partitions(self) -> Sequence[InputPartition]:
        """List the files on the driver, and deal them out by size."""
        parts, held = [[]], 0
        listed = self.store.get_file_info(fs.FileSelector(self.root, recursive=self.recursive))
        for info in sorted(listed, key=lambda i: i.path):
            if info.type != fs.FileType.File or not any(n.match(info.base_name) for n in self.names):
                continue
            if held > _TASK_BYTES or len(parts[-1]) >= _TASK_FILES:
                parts.append([])
                held = 0
            held += info.size
            parts[-1].append((info.path, info.mtime, info.size))
        return [_Files(p) for p in parts]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for path, changed, size in partition.files:
            with self.store.open_input_stream(path) as f:
                rows.append((self.shown + path[len(self.root.rstrip("/")) :], changed.astimezone(timezone.utc), size, f.read()))
            held += size
            if held >= _BATCH_BYTES:
                yield self.batch(rows)
                rows, held = [], 0
        if rows:
            yield self.batch(rows)

    def batch(self, rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.string(), pa.timestamp("us", "UTC"), pa.int64(), pa.binary())
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays(columns, ["path", "modification_time", "length", "content"])


class FolderSource(DataSource):
    """Whole files of a folder, also those that Spark's own sources skip: empty ones and names with a leading ``_``."""

    @classmethod
    def name(cls) -> str:
        return "document_folder"

    def schema(self) -> str:
        return _LISTING

    def reader(self, schema) -> DataSourceReader:
        return _FolderReader(self.options)


def scan_documents(
    spark: SparkSession, path: str, globs: str | Sequence[str], recursive: bool = False, ignore_case: bool = False
) -> DataFrame:
    """Files of a folder as ``path, modification_time, length, content``.

    A file is listed when its name matches one of ``globs`` in full.  Every file gives a
    row, also an empty one.  The folder may lie in any store that Arrow's file systems
    reach; only listed files are read, each whole.
    """
    spark.dataSource.register(FolderSource)
    wanted = [globs] if isinstance(globs, str) else list(globs)
    options = {"globs": json.dumps(wanted), "recursive": recursive, "ignorecase": ignore_case}
    return spark.read.format(FolderSource.name()).options(**options).load(path)


def listing_in_folder(listing: DataFrame, folder: str, glob: str, ignore_case: bool = False) -> DataFrame:
    """Files of ``listing`` whose parent folder is ``folder`` and whose name matches ``glob`` in full."""
    named = listing.select(
        "path",
        document_name(F.col("path")).alias("pdf_name"),
        "modification_time",
        "length",
        "content",
    )
    return named.filter(
        (folder_name(F.col("path")) == F.lit(folder)) & F.col("pdf_name").rlike(glob_regex(glob, ignore_case))
    )
