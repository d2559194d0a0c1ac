"""The layout rule engine: a list of ``(field, Column, miss policy)`` rules.

A layout is plain data.  Each rule builds a ``Column`` from the document text
(``ref("raw")``) and from earlier rules (``ref(name)``); names starting with
``_`` are intermediate values that never reach the record.  The miss policy
says what a NULL means:

* ``reject``  the document fails and the field name goes into ``errors``;
* ``null``    NULL is a valid value;
* ``empty``   the rule yields ``''`` rather than NULL when nothing is found;
* ``-``       the rule cannot miss once its inputs exist.

Rules are evaluated in dependency stages, one ``select`` per stage, so a text
view used by many fields is computed once per document and Catalyst does not
inline it into every consumer.  Several layouts can run in one pass over a
table that mixes banks: each layout's columns are guarded by its bank key, so
a row only pays for the rules of its own layout, and there is one scan and no
shuffle however many layouts there are.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Ref = Callable[[str], Column]

MISS_POLICIES = ("reject", "null", "empty", "-")


@dataclass(frozen=True)
class Rule:
    """One field: its name, how to compute it and what a miss means."""

    field: str
    build: Callable[[Ref], Column]
    miss: str = "-"

    def __post_init__(self) -> None:
        if self.miss not in MISS_POLICIES:
            raise ValueError(f"unknown miss policy {self.miss!r} for {self.field}")


@dataclass(frozen=True)
class Layout:
    """A named list of rules and the record columns it produces, in order."""

    name: str
    rules: tuple[Rule, ...]
    columns: tuple[str, ...]
    constants: Mapping[str, object] = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        return [r.field for r in self.rules if r.miss == "reject"]


def _stages(layout: Layout) -> list[list[tuple[Rule, set[str]]]]:
    """Group rules into stages: a rule runs one stage after its latest input."""
    level: dict[str, int] = {"raw": 0}
    stages: list[list[tuple[Rule, set[str]]]] = []
    for rule in layout.rules:
        used: set[str] = set()

        def probe(name: str, _used: set[str] = used) -> Column:
            if name not in level:
                raise KeyError(f"rule {rule.field!r} of {layout.name} uses {name!r} before it is defined")
            _used.add(name)
            return F.lit(None)

        rule.build(probe)
        lvl = 1 + max(level[n] for n in used) if used else 1
        level[rule.field] = lvl
        while len(stages) < lvl:
            stages.append([])
        stages[lvl - 1].append((rule, used))
    return stages


def _column_name(layout: Layout, name: str, multi: bool) -> str:
    return f"__{layout.name}__{name}" if multi else f"__{name}"


class _Compiled:
    """The Column expressions of a set of layouts, built once and reused.

    Column expressions are immutable descriptions, so the same objects can
    serve every DataFrame the layouts are applied to; building them costs
    thousands of calls into the JVM, which a job would otherwise pay again
    each time it extracts.
    """

    def __init__(self, layouts: Mapping[str, Layout], key_col: str) -> None:
        self.layouts = dict(layouts)
        self.key_col = key_col
        self.multi = len(layouts) > 1
        multi = self.multi
        # Stage i of every layout goes into one select: a rule only reads rules
        # of earlier stages of its own layout, and fewer, wider selects keep
        # the plan shallow for the analyzer.
        staged = {key: _stages(layout) for key, layout in layouts.items()}
        depth = max((len(st) for st in staged.values()), default=0)
        self.levels: list[tuple[list[Column], list[str]]] = []
        for level in range(depth):
            new_cols, new_names = [], []
            for key, layout in layouts.items():
                if level >= len(staged[key]):
                    continue
                guard = F.col(key_col) == F.lit(key)

                def ref(name: str, _layout: Layout = layout) -> Column:
                    return F.col("__raw") if name == "raw" else F.col(_column_name(_layout, name, multi))

                for rule, _ in staged[key][level]:
                    expr = rule.build(ref)
                    if multi:
                        expr = F.when(guard, expr)
                    name = _column_name(layout, rule.field, multi)
                    new_cols.append(expr.alias(name))
                    new_names.append(name)
            self.levels.append((new_cols, new_names))
        self.columns: list[str] = []
        for layout in layouts.values():
            for c in layout.columns:
                if c not in self.columns:
                    self.columns.append(c)
        self._picked: dict[str, Column] = {}
        self._exposed: dict[str, Column] = {}
        self.errors = self._errors()

    def _when_chain(self, branches: list[tuple[str, Column]]) -> Column:
        expr = None
        for key, value in branches:
            cond = F.col(self.key_col) == F.lit(key)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return expr

    def pick(self, c: str) -> Column:
        if c not in self._picked:
            branches = []
            for key, layout in self.layouts.items():
                if c in {r.field for r in layout.rules}:
                    value = F.col(_column_name(layout, c, self.multi))
                elif c in layout.constants:
                    value = F.lit(layout.constants[c]).cast("string")
                else:
                    value = F.lit(None).cast("string")
                branches.append((key, value))
            expr = branches[0][1] if not self.multi else self._when_chain(branches)
            self._picked[c] = expr.cast("string").alias(c)
        return self._picked[c]

    def _errors(self) -> Column:
        parts = []
        for key, layout in self.layouts.items():
            flags = [
                F.when(F.col(_column_name(layout, f, self.multi)).isNull(), F.lit(f)) for f in layout.required
            ]
            arr = F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")
            parts.append((key, arr))
        expr = parts[0][1] if not self.multi else self._when_chain(parts)
        return expr.alias("errors")

    def exposed(self, c: str) -> Column:
        if c not in self._exposed:
            branches = [
                (key, F.col(_column_name(layout, c, self.multi)))
                for key, layout in self.layouts.items()
                if c in {r.field for r in layout.rules}
            ]
            if not branches:
                expr = F.lit(None)
            elif not self.multi:
                expr = branches[0][1]
            else:
                expr = self._when_chain(branches)
            self._exposed[c] = expr.alias(c)
        return self._exposed[c]


_COMPILED: dict[tuple, _Compiled] = {}


def _compiled(layouts: Mapping[str, Layout], key_col: str) -> _Compiled:
    """The compiled expressions of ``layouts``, cached per JVM and layout objects."""
    from pyspark import SparkContext

    key = (id(SparkContext._gateway), key_col, tuple((k, id(v)) for k, v in layouts.items()))
    hit = _COMPILED.get(key)
    if hit is None or any(hit.layouts[k] is not v for k, v in layouts.items()):
        hit = _COMPILED[key] = _Compiled(layouts, key_col)
    return hit


def apply_layouts(
    df: DataFrame,
    layouts: Mapping[str, Layout],
    text_col: str = "text",
    key_col: str = "bank",
    keep: Sequence[str] = ("pdf_name",),
    expose: Sequence[str] = (),
) -> DataFrame:
    """Run one or more layouts over ``df`` in a single pass.

    ``layouts`` maps a value of ``key_col`` to the layout for those rows.  The
    result has ``keep`` columns, ``key_col``, the union of the layouts' record
    columns (in the order of the first layout, then new ones) and ``errors``:
    the failed required rules of the row's layout, in rule order.  ``expose``
    names intermediate rule values (such as ``_aligned``) to return as they
    are, after ``errors``; a layout without such a rule gives NULL.
    """
    compiled = _compiled(layouts, key_col)
    carried = list(keep) + [key_col]
    out = df.select(*[F.col(c) for c in carried], F.col(text_col).alias("__raw"))
    carried.append("__raw")
    for new_cols, new_names in compiled.levels:
        out = out.select(*[F.col(c) for c in carried], *new_cols)
        carried.extend(new_names)
    record = [compiled.pick(c) for c in compiled.columns if c not in keep and c != key_col]
    return out.select(
        *[F.col(c) for c in keep],
        *record,
        F.col(key_col),
        compiled.errors,
        *[compiled.exposed(c) for c in expose],
    )


def extract_with_layout(
    df: DataFrame, layout: Layout, text_col: str = "text", key_col: str = "bank"
) -> DataFrame:
    """Run a caller's own layout over every row of ``df``.

    ``df`` needs ``pdf_name``, ``key_col`` and ``text_col``.  Returns the
    layout's record columns and ``errors``; see ``accepted`` and ``rejected``.
    """
    keyed = df if key_col in df.columns else df.withColumn(key_col, F.lit(layout.name))
    return apply_layouts(keyed, {layout.name: layout}, text_col=text_col, key_col=key_col)


def unreadable_as_rejects(
    extracted: DataFrame,
    fields: Sequence[str],
    keep: Sequence[str] = ("pdf_name",),
    error_col: str = "error",
    key_col: str = "bank",
) -> DataFrame:
    """Give documents that could not be read NULL fields and their reading error as ``errors``.

    Layouts run over every document, readable or not (a NULL text only
    yields NULL rules), so one pass covers both and the plan has no union of
    two copies of the document pipeline.
    """
    ok = F.col(error_col).isNull()
    return extracted.select(
        *[F.col(c) for c in keep],
        *[F.when(ok, F.col(c)).alias(c) for c in fields],
        F.col(key_col),
        F.when(ok, F.col("errors")).otherwise(F.array(F.col(error_col))).alias("errors"),
    )


def settle(extracted: DataFrame) -> DataFrame:
    """Fix every rule result in place before rows are split by ``errors``.

    Without this, Catalyst pushes a filter on ``errors`` below the projection
    and evaluates the required rules once in the filter and again in the
    projection.  Generating each row from a one-element array is a boundary
    filters do not cross, so each rule runs once per document.
    """
    cols = extracted.columns
    return extracted.select(F.inline(F.array(F.struct(*[F.col(c) for c in cols]))))


def accepted(extracted: DataFrame) -> DataFrame:
    """Rows that passed every required rule, without ``errors``."""
    return extracted.filter(F.size("errors") == 0).drop("errors")


def rejected(extracted: DataFrame) -> DataFrame:
    """``bank, pdf_name, errors`` of rows that failed a required rule."""
    return extracted.filter(F.size("errors") > 0).select("bank", "pdf_name", "errors")
