"""Tariff (HS) codes and the trade mode each one is aligned to.

Codes and modes are collected line by line and aligned by position, not by
line: after each line the list of modes is padded to the length of the list of
codes with its last mode (``GENERAL`` when there is none yet).  A line with
more modes than codes leaves the surplus for the codes of later lines, and any
two capitals before ``PORT`` count as a mode, so ``AIRPORT`` gives ``IRPORT``,
which is neither import nor export.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradedocs.functions.text import FLAGS, commas, rx

CODE = "[0-9]{8}"
MODE = "[A-Z]{2}PORT"
IMPORT, EXPORT, GENERAL = "IMPORT", "EXPORT", "GENERAL"


def _empty() -> Column:
    return F.array().cast("array<string>")


def aligned_codes(tariff_lines: Column) -> Column:
    """Fold qualifying lines into ``struct<codes array<string>, modes array<string>>``."""

    def step(acc: Column, line: Column) -> Column:
        codes = F.concat(acc["codes"], F.regexp_extract_all(line, F.lit(CODE), 0))
        modes = F.concat(acc["modes"], F.regexp_extract_all(line, F.lit(MODE), 0))
        pad = F.greatest(F.size(codes) - F.size(modes), F.lit(0))
        filler = F.coalesce(F.get(modes, F.size(modes) - 1), F.lit(GENERAL))
        modes = F.concat(modes, F.array_repeat(filler, pad))
        return F.struct(codes.alias("codes"), modes.alias("modes"))

    start = F.struct(_empty().alias("codes"), _empty().alias("modes"))
    return F.aggregate(F.coalesce(tariff_lines, _empty()), start, step)


def codes_by_mode(aligned: Column, group: str) -> Column:
    """One group of codes joined by ``', '``: ``importer``, ``exporter`` or ``general``."""
    modes = aligned["modes"]

    def keep(code: Column, i: Column) -> Column:
        mode = F.get(modes, i)
        if group == "importer":
            return mode == F.lit(IMPORT)
        if group == "exporter":
            return mode == F.lit(EXPORT)
        return ~mode.isin(IMPORT, EXPORT)

    return commas(F.filter(aligned["codes"], keep))


def code_rows(aligned: Column) -> Column:
    """``array<struct<idx int, code string, mode string>>`` with ``idx`` from 1."""
    modes = aligned["modes"]
    return F.transform(
        aligned["codes"],
        lambda code, i: F.struct(
            (i + 1).cast("int").alias("idx"), code.alias("code"), F.get(modes, i).alias("mode")
        ),
    )


def first_code_line(segment: Column) -> Column:
    """The first line of a segment that holds an 8-digit run, or NULL."""
    return rx(segment, "(?m)^.*" + CODE + ".*")


def has_code(line: Column, prefix: str = "") -> Column:
    """Whether a line holds an 8-digit run, after ``prefix`` when given."""
    return line.rlike(FLAGS + prefix + ".*" + CODE if prefix else CODE)
