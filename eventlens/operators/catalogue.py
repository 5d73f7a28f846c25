"""Declared queries and the metric catalogue.

Both are plain data (dicts, as loaded from YAML) that are validated up front
and then turned into one DataFrame plan: known tables and columns, known
aggregate functions, unique ids and resolvable ``$event(id)`` /
``$segment(id)`` / metric references. Enum names are case-blind.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import predicates as P
from eventlens.operators import metrics as M

_REF = re.compile(r"\$(event|segment)\(\s*([A-Za-z0-9_\-]+)\s*\)")


def _load(spec):
    if isinstance(spec, str):
        import yaml

        return yaml.safe_load(spec)
    return spec


# --- declared queries ------------------------------------------------------


@dataclass(frozen=True)
class Agg:
    function: str
    column: str | None
    label: str


@dataclass(frozen=True)
class Sort:
    column: str
    descending: bool = False
    nulls_first: bool | None = None


def resolve_input(source, tables: dict[str, DataFrame]) -> DataFrame:
    """The DataFrame a declared ``from`` names.

    ``source`` is a table name, or one of ``{"sql": text}`` (run over the
    tables registered as temporary views), ``{"query": spec}`` (another
    declared query), ``{"join": {"left", "right", "using", "how"}}`` or
    ``{"union": [inputs]}`` (by column name).
    """
    if isinstance(source, str):
        if source not in tables:
            raise ValueError(f"unknown table {source!r}")
        return tables[source]
    if not isinstance(source, dict) or len(source) != 1:
        raise ValueError(f"unknown input {source!r}")
    kind, arg = next(iter(source.items()))
    if kind == "sql":
        spark = next(iter(tables.values())).sparkSession
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(arg)
    if kind == "query":
        return DeclaredQuery.from_spec(arg).run(tables)
    if kind == "join":
        left = resolve_input(arg["left"], tables)
        right = resolve_input(arg["right"], tables)
        return left.join(right, list(arg["using"]), arg.get("how", "inner"))
    if kind == "union":
        parts = [resolve_input(a, tables) for a in arg]
        if not parts:
            raise ValueError("a union needs at least one input")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    raise ValueError(f"unknown input kind {kind!r}")


@dataclass(frozen=True)
class DeclaredQuery:
    """``from`` a table, ``filter``, ``group`` by columns with aggregates,
    ``sorts`` and ``limit`` (0 means none). ``rank`` numbers the output rows
    in sort order when ``rank_column`` is set. ``constants`` are columns that
    hold the same value in every output row.

    With ``select`` in place of ``group`` the query hands on the rows themselves, repeated
    ones included, and a constant may take the place of a selected column. A constant
    is a plain value or ``{"type": ..., "value": ...}``."""

    table: object
    filter: object
    group: tuple[str, ...]
    aggs: tuple[Agg, ...]
    sorts: tuple[Sort, ...] = ()
    limit: int = 0
    rank_column: str | None = "rank"
    constants: tuple[tuple[str, object], ...] = ()
    select: tuple[str, ...] = ()

    @staticmethod
    def from_spec(spec) -> "DeclaredQuery":
        spec = _load(spec)
        group = spec.get("group", {}) or {}
        if "constants" in spec and not spec["constants"]:
            raise ValueError("the list of constants is empty")
        aggs = tuple(
            Agg(a["function"].upper(), a.get("column"), a.get("as") or a["function"].lower())
            for a in group.get("aggs", [])
        )
        sorts = tuple(
            Sort(s["column"], str(s.get("order", "ASC")).upper() == "DESC", s.get("nulls_first"))
            for s in group.get("sorts", spec.get("sorts", [])) or []
        )
        return DeclaredQuery(
            table=spec["from"],
            filter=P.from_spec(spec.get("filter")),
            group=tuple(group.get("columns", [])),
            aggs=aggs,
            sorts=sorts,
            limit=int(spec.get("limit", 0) or 0),
            constants=tuple((spec.get("constants") or {}).items()),
            select=tuple(spec.get("select", [])),
        )

    def validate(self, tables: dict[str, DataFrame]) -> DataFrame:
        df = resolve_input(self.table, tables)
        cols = set(df.columns)
        for c in self.group:
            if c not in cols:
                raise ValueError(f"unknown column {c!r} in group")
        if self.select:
            unknown = set(self.select) - cols
            if unknown or self.group or self.aggs:
                raise ValueError(f"unknown columns {sorted(unknown)}" if unknown else "a query either selects or groups")
            missing = {s.column for s in self.sorts} - set(self.select)
            if missing:
                raise ValueError(f"sort columns {sorted(missing)} are not selected")
            return df
        if not self.aggs:
            raise ValueError("a declared query needs at least one aggregate")
        labels = set()
        for a in self.aggs:
            if a.function not in M.FUNCTIONS:
                raise ValueError(f"unknown aggregate function {a.function!r}")
            if a.column not in (None, "*") and a.column not in cols:
                raise ValueError(f"unknown column {a.column!r} in aggregate")
            labels.add(a.label)
        for s in self.sorts:
            if s.column not in labels and s.column not in self.group:
                raise ValueError(f"sort column {s.column!r} is neither a group column nor a metric")
        for name, _ in self.constants:
            if name in labels or name in self.group or name == self.rank_column:
                raise ValueError(f"constant {name!r} has the name of another column")
        if self.limit < 0:
            raise ValueError("limit must not be negative")
        return df

    def _constants(self) -> dict[str, Column]:
        typed = {name: value if isinstance(value, dict) else {"value": value} for name, value in self.constants}
        return {name: F.lit(c["value"]).cast(c["type"]) if "type" in c else F.lit(c["value"]) for name, c in typed.items()}

    def _order(self) -> list[Column]:
        order = []
        for s in self.sorts:
            c = F.col(s.column)
            nulls_first = (not s.descending) if s.nulls_first is None else s.nulls_first
            if s.descending:
                order.append(c.desc_nulls_first() if nulls_first else c.desc_nulls_last())
            else:
                order.append(c.asc_nulls_first() if nulls_first else c.asc_nulls_last())
        return order

    def _selected(self, df: DataFrame) -> DataFrame:
        """The selected columns in their order; sorting and limit see the values as stored."""
        out = df.select(*self.select)
        out = out.orderBy(*self._order()) if self.sorts else out
        return (out.limit(self.limit) if self.limit else out).withColumns(self._constants())

    def run(self, tables: dict[str, DataFrame]) -> DataFrame:
        df = P.apply(self.validate(tables), self.filter)
        if self.select:
            return self._selected(df)
        metric_cols = [
            M.Metric(a.label, a.function, a.column).to_column() for a in self.aggs
        ]
        out = df.groupBy(*self.group).agg(*metric_cols).withColumns(self._constants())
        order = self._order()
        # Group keys break remaining ties so that the limit is deterministic.
        sorted_cols = {s.column for s in self.sorts}
        order += [F.col(g).asc_nulls_first() for g in self.group if g not in sorted_cols]
        if not self.rank_column:
            out = out.orderBy(*order) if order else out
            return out.limit(self.limit) if self.limit else out
        ranked = out.withColumn(self.rank_column, F.row_number().over(Window.orderBy(*order)))
        if self.limit:
            ranked = ranked.where(F.col(self.rank_column) <= self.limit)
        return ranked.select(self.rank_column, *self.group, *[a.label for a in self.aggs], *[name for name, _ in self.constants])


# --- the metric catalogue --------------------------------------------------


class Catalogue:
    """Named events, segments, metrics and charts.

    Spec keys: ``actor`` (the column a visitor count of ``*`` means),
    ``events`` and ``segments`` (lists of ``{id, filter}``), ``metrics``
    (``{id, label, function, column, event | filter}``) and ``charts``
    (``{id, metrics: [ids], filter, days | range}``).
    """

    def __init__(self, spec) -> None:
        spec = _load(spec)
        self.actor = spec.get("actor")
        self.events = self._index(spec.get("events", []), "event")
        self.segments = self._index(spec.get("segments", []), "segment")
        self.metrics = self._index(spec.get("metrics", []), "metric")
        self.charts = self._index(spec.get("charts", []), "chart")
        self._validate()

    @staticmethod
    def _index(items, kind):
        out = {}
        for item in items:
            key = str(item["id"])
            if key in out and out[key] != item:
                raise ValueError(f"conflicting definitions of {kind} {key!r}")
            out[key] = item
        return out

    def expand(self, text: str, seen: tuple = ()) -> str:
        """SQL text with ``$event(id)`` and ``$segment(id)`` references inlined."""

        def sub(m):
            kind, key = m.group(1), m.group(2)
            table = self.events if kind == "event" else self.segments
            if key not in table:
                raise ValueError(f"unknown {kind} reference {key!r}")
            if (kind, key) in seen:
                raise ValueError(f"circular reference through {kind} {key!r}")
            return "(" + self.expand(table[key]["filter"], seen + ((kind, key),)) + ")"

        return _REF.sub(sub, text)

    def _validate(self) -> None:
        for table in (self.events, self.segments):
            for item in table.values():
                self.expand(item["filter"])
        for key, m in self.metrics.items():
            fn = str(m.get("function", "COUNT")).upper()
            if fn not in M.FUNCTIONS:
                raise ValueError(f"metric {key!r}: unknown function {fn!r}")
            if m.get("event") is not None and str(m["event"]) not in self.events:
                raise ValueError(f"metric {key!r}: unknown event {m['event']!r}")
            if m.get("filter"):
                self.expand(m["filter"])
        for key, c in self.charts.items():
            for mid in c.get("metrics", []):
                if str(mid) not in self.metrics:
                    raise ValueError(f"chart {key!r}: unknown metric {mid!r}")
            if c.get("filter"):
                self.expand(c["filter"])

    def metric(self, key: str) -> M.Metric:
        m = self.metrics[key]
        conds = []
        if m.get("event") is not None:
            conds.append(self.expand(self.events[str(m["event"])]["filter"]))
        if m.get("filter"):
            conds.append(self.expand(m["filter"]))
        cond = " AND ".join(f"({c})" for c in conds) if conds else None
        return M.Metric(
            label=m.get("label", key),
            function=str(m.get("function", "COUNT")).upper(),
            column=m.get("column"),
            filter=cond,
        )

    def chart(self, events: DataFrame, key: str, *, time_col="eventTime", date_col=None) -> DataFrame:
        if key not in self.charts:
            raise ValueError(f"unknown chart {key!r}")
        c = self.charts[key]
        metrics = [self.metric(str(mid)) for mid in c["metrics"]]
        flt = self.expand(c["filter"]) if c.get("filter") else None
        if "days" in c:
            days = [d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d)) for d in c["days"]]
            return M.on_days(
                events, metrics, days, time_col=time_col, date_col=date_col,
                actor=self.actor, extra_filter=flt,
            )
        first, last = (
            d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d)) for d in c["range"]
        )
        return M.chart(
            events, metrics, first, last, time_col=time_col, date_col=date_col,
            grain=c.get("grain", "DAY"), actor=self.actor, extra_filter=flt,
        )
