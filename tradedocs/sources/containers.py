"""Opening containers (archives standing in for protected PDFs) into their files.

This is the one step that needs a per-document library call, so it runs as
``mapInArrow``: Spark hands each task Arrow batches of ``(name, bytes)``
and the task writes one row per embedded file.  Nothing is collected; a
container is read whole inside its task, which bounds memory by the largest
single container.  A container that cannot be opened, or whose members cannot
all be read, becomes one row with ``error = 'container'`` instead of failing
the job.  The password travels inside the task closure only, never in a
column.
"""

from __future__ import annotations

import sys

import io
import zipfile
from typing import Callable, Iterator, Optional, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark import cloudpickle

# Ship this module's task functions by value, so executors run them without
# having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SCHEMA = "parent_name string, member_pos int, file_name string, content binary, error string"

_ARROW_SCHEMA = pa.schema(
    [
        ("parent_name", pa.string()),
        ("member_pos", pa.int32()),
        ("file_name", pa.string()),
        ("content", pa.binary()),
        ("error", pa.string()),
    ]
)

Opener = Callable[[bytes, Optional[bytes]], list]

# Rows and bytes from which an Arrow batch is written, so a task never holds many containers' members.
_BATCH_ROWS, _BATCH_BYTES = 256, 64 << 20


def open_zip(data: bytes, password: Optional[bytes]) -> list[tuple[str, bytes]]:
    """Members of a ZIP archive in archive order; raises if any cannot be read."""
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        if password:
            archive.setpassword(password)
        return [(info.filename, archive.read(info)) for info in archive.infolist()]


def or_itself(opener: Opener) -> Opener:
    """An opener that gives a file that isn't a container as its own, nameless member.

    Of members with equal names only the last is given.
    """

    def run(data: bytes, password: Optional[bytes]) -> list:
        try:
            return list(dict(opener(data, password)).items())
        except Exception:
            return [(None, data)]

    return run


def _members(opener: Opener, password: Optional[bytes], carry: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, held = None, 0
        cols: dict[str, list] = {}

        def flush():
            batch = pa.RecordBatch.from_pydict(cols, schema=schema)
            for v in cols.values():
                v.clear()
            return batch

        for batch in batches:
            if schema is None:
                schema = pa.schema(list(_ARROW_SCHEMA) + [batch.schema.field(c) for c in carry])
                cols = {f.name: [] for f in schema}
            names = batch.column(0).to_pylist()
            blobs = batch.column(1).to_pylist()
            carried = [batch.column(c).to_pylist() for c in carry]
            for i, (name, data) in enumerate(zip(names, blobs)):
                try:
                    if data is None:
                        raise ValueError("no content")
                    members = opener(data, password)
                except Exception:
                    rows = [(None, None, None, "container")]
                else:
                    rows = [(j, fname, content, None) for j, (fname, content) in enumerate(members)]
                for pos, fname, content, error in rows:
                    cols["parent_name"].append(name)
                    cols["member_pos"].append(pos)
                    cols["file_name"].append(fname)
                    cols["content"].append(content)
                    held += len(content or b"")
                    cols["error"].append(error)
                    for c, values in zip(carry, carried):
                        cols[c].append(values[i])
                    if len(cols["parent_name"]) >= _BATCH_ROWS or held >= _BATCH_BYTES:
                        yield flush()
                        held = 0
        if cols.get("parent_name"):
            yield flush()

    return run


def unwrap_containers(
    containers: DataFrame,
    password: Optional[bytes] = None,
    opener: Opener = open_zip,
    name_col: str = "pdf_name",
    carry: Sequence[str] = (),
) -> DataFrame:
    """``parent_name, member_pos, file_name, content, error`` for each embedded file.

    ``opener(bytes, password)`` returns ``[(file_name, bytes), ...]`` and may
    raise; the default reads ZIP archives.  Pass a PDF library's opener to
    read real protected PDFs.  ``carry`` columns of the container (such as
    the mail item it came in) are repeated on each of its members.
    """
    src = containers.select(name_col, "content", *carry)
    extra = "".join(
        f", `{f.name}` {f.dataType.simpleString()}" for f in src.schema.fields if f.name in carry
    )
    return src.mapInArrow(_members(opener, password, tuple(carry)), MEMBER_SCHEMA + extra)


def select_advices(members: DataFrame) -> DataFrame:
    """Embedded files whose name contains ``ADV.pdf`` (case-sensitive)."""
    return members.filter(members.error.isNull() & members.file_name.contains("ADV.pdf"))
