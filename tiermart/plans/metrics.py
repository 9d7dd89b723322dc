"""A metric layer: measures defined once, evaluated at any grain.

A ``MetricModel`` names a source table, a tree of many-to-one left joins, a
filter applied to every query, dimensions (which may build on each other) and
measures. ``query`` turns a request for measures by dimensions into one
DataFrame plan:

    source -> filter -> only the joins the request needs -> dimensions
           -> one grouped aggregate of the base measures
           -> trailing-window measures joined on -> ratios -> sort / limit

Non-additive measures (distinct counts, ratios, trailing distinct counts) are
always computed from base rows at the requested grain, never by combining
finer results. Ratios are ratios of totals, and a zero denominator gives NULL.

The layer has no SQL parser: dimensions and filters are SQL expressions or
Columns evaluated by Spark, and each field declares the joins it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermart.functions.columns import format_measure
from tiermart.operators.trailing import trailing_distinct

SUM, COUNT_DISTINCT, APPROX_COUNT_DISTINCT, MAX, RATIO, TRAILING = (
    "sum",
    "count_distinct",
    "approx_count_distinct",
    "max",
    "ratio",
    "trailing_distinct",
)


class UnknownField(KeyError):
    """A requested term names no field, or more than one."""


@dataclass(frozen=True)
class JoinNode:
    """A many-to-one left join from ``parent`` (None: the model source)."""

    name: str
    source: DataFrame
    left_on: str
    right_on: str
    parent: str | None = None


@dataclass(frozen=True)
class Dimension:
    name: str
    expr: str | Callable[[], Column]
    display_name: str = ""
    synonyms: tuple[str, ...] = ()
    joins: tuple[str, ...] = ()
    uses: tuple[str, ...] = ()

    def column(self) -> Column:
        return F.expr(self.expr) if isinstance(self.expr, str) else self.expr()


@dataclass(frozen=True)
class Format:
    kind: str = "number"  # number or currency (US dollars)
    places: int = 0
    compact: bool = False


@dataclass(frozen=True)
class Measure:
    name: str
    kind: str
    column: str | None = None
    where: str | None = None  # SQL predicate filtering the aggregated rows
    inputs: tuple[str, ...] = ()  # for ratios: numerator, denominator
    scale: float = 1.0  # multiplier for ratios (100 for a percentage)
    order_dimension: str | None = None  # for trailing windows
    days: int = 7
    include_current: bool = False
    rsd: float = 0.02  # relative standard deviation of approximate distinct counts
    display_name: str = ""
    synonyms: tuple[str, ...] = ()
    joins: tuple[str, ...] = ()
    uses: tuple[str, ...] = ()
    format: Format = field(default_factory=Format)


@dataclass
class MetricModel:
    name: str
    source: DataFrame
    joins: Sequence[JoinNode] = ()
    filter: str | None = None
    dimensions: Sequence[Dimension] = ()
    measures: Sequence[Measure] = ()
    # Columns unique per row of the joined model (many-to-one joins keep the
    # source's key unique): a distinct count over them is a plain count.
    unique_columns: Sequence[str] = ()

    # ----------------------------------------------------------- lookups
    def _dim(self, name: str) -> Dimension:
        for d in self.dimensions:
            if d.name == name:
                return d
        raise UnknownField(f"unknown dimension {name!r} in model {self.name}")

    def _measure(self, name: str) -> Measure:
        for m in self.measures:
            if m.name == name:
                return m
        raise UnknownField(f"unknown measure {name!r} in model {self.name}")

    def resolve(self, term: str, kind: str | None = None) -> str:
        """Field name for a name, display name or synonym, ignoring case and
        surrounding spaces. Unknown or ambiguous terms raise UnknownField."""
        wanted = term.strip().lower()
        fields = []
        if kind in (None, "dimension"):
            fields += list(self.dimensions)
        if kind in (None, "measure"):
            fields += list(self.measures)
        hits = {
            f.name
            for f in fields
            if wanted in {f.name.lower(), f.display_name.strip().lower()}
            | {s.strip().lower() for s in f.synonyms}
        }
        if not hits:
            raise UnknownField(f"unknown term {term!r} in model {self.name}")
        if len(hits) > 1:
            raise UnknownField(f"ambiguous term {term!r} in model {self.name}: {sorted(hits)}")
        return hits.pop()

    # ----------------------------------------------------------- planning
    def _dims_closure(self, names: Sequence[str]) -> list[str]:
        needed: set[str] = set()
        stack = list(names)
        while stack:
            n = stack.pop()
            if n in needed:
                continue
            needed.add(n)
            stack.extend(self._dim(n).uses)
        return [d.name for d in self.dimensions if d.name in needed]

    def _base_measures(self, names: Sequence[str]) -> list[str]:
        out: list[str] = []
        stack = list(names)
        seen: set[str] = set()
        while stack:
            n = stack.pop()
            if n in seen:
                continue
            seen.add(n)
            m = self._measure(n)
            if m.kind == RATIO:
                stack.extend(m.inputs)
            out.append(n)
        return [m.name for m in self.measures if m.name in out]

    def _joins_needed(self, dims: Sequence[str], measures: Sequence[str]) -> list[JoinNode]:
        wanted: set[str] = set()
        for d in dims:
            wanted.update(self._dim(d).joins)
        for m in measures:
            wanted.update(self._measure(m).joins)
        by_name = {j.name: j for j in self.joins}
        closure: set[str] = set()
        for w in wanted:
            node = by_name.get(w)  # absent once the model is materialized
            while node is not None and node.name not in closure:
                closure.add(node.name)
                node = by_name.get(node.parent) if node.parent else None
        return [j for j in self.joins if j.name in closure]

    def base_rows(self, dims: Sequence[str], measures: Sequence[str] = ()) -> DataFrame:
        """Filtered source with the needed joins and dimension columns."""
        dims = self._dims_closure(dims)
        measure_dims = [d for m in measures for d in self._measure(m).uses]
        dims = self._dims_closure(list(dims) + measure_dims)
        df = self.source
        if self.filter:
            df = df.where(F.expr(self.filter))
        for j in self._joins_needed(dims, measures):
            df = df.join(j.source, df[j.left_on] == j.source[j.right_on], "left")
        for d in dims:
            df = df.withColumn(d, self._dim(d).column())
        return df

    def _agg_expr(self, m: Measure) -> Column:
        col = F.col(m.column)
        if m.where:
            col = F.when(F.expr(m.where), col)
        if m.kind == SUM:
            return F.sum(col)
        if m.kind == MAX:
            return F.max(col)
        if m.kind == COUNT_DISTINCT:
            if m.column in self.unique_columns and not m.where:
                return F.count(col)
            return F.count_distinct(col)
        if m.kind == APPROX_COUNT_DISTINCT:
            return F.approx_count_distinct(col, m.rsd)
        raise ValueError(f"measure {m.name}: {m.kind} is not a base aggregate")

    def _date_derived(self, dim: str, order_dim: str) -> bool:
        return order_dim in self._dims_closure([dim])

    def query(
        self,
        measures: Sequence[str],
        by: Sequence[str] = (),
        order_by: Sequence[Column | str] = (),
        limit: int | None = None,
        where: str | Column | None = None,
    ) -> DataFrame:
        """Evaluate ``measures`` grouped by the dimensions ``by``.

        ``where`` filters the grouped result (after aggregation). Groups keep
        NULL dimension values as their own group.
        """
        by = list(by)
        for d in by:
            self._dim(d)
        base_names = self._base_measures(measures)
        plain = [n for n in base_names if self._measure(n).kind not in (RATIO, TRAILING)]
        windowed = [n for n in base_names if self._measure(n).kind == TRAILING]
        ratios = [n for n in base_names if self._measure(n).kind == RATIO]

        rows = self.base_rows(by, base_names)
        aggs = [self._agg_expr(self._measure(n)).alias(n) for n in plain]
        # A trailing measure reported without its date in the grouping is
        # anchored at each group's last date, found in the same aggregate.
        for n in windowed:
            order_dim = self._measure(n).order_dimension
            if order_dim not in by:
                aggs.append(F.max(F.col(order_dim)).alias(f"_anchor_{n}"))
        if aggs:
            out = rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)
        else:
            out = rows.select(*by).distinct()

        for n in windowed:
            out = self._join_trailing(out, rows, self._measure(n), by)

        out = self._with_ratios(out, ratios).select(*by, *measures)
        if where is not None:
            out = out.where(F.expr(where) if isinstance(where, str) else where)
        if order_by:
            out = out.orderBy(*order_by)
        if limit is not None:
            out = out.limit(limit)
        return out

    def _with_ratios(self, out: DataFrame, names: Sequence[str]) -> DataFrame:
        for n in names:
            m = self._measure(n)
            num, den = (F.col(i).cast("double") for i in m.inputs)
            value = F.try_divide(num, den)
            if m.scale != 1.0:
                value = value * F.lit(m.scale)
            out = out.withColumn(n, value)
        return out

    def cube(self, measures: Sequence[str], by: Sequence[str]) -> DataFrame:
        """``query`` at every grain, from all of ``by`` down to the grand total,
        in one pass over the rows; without rows there are no groups.

        ``grain`` names the dimensions that a row is grouped by, joined by
        commas. The others are NULL, as is a group whose own value is NULL.
        """
        names = self._base_measures(measures)
        if any(self._measure(n).kind == TRAILING for n in names):
            raise ValueError("trailing measures have no subtotals")
        plain = [self._measure(n) for n in names if self._measure(n).kind != RATIO]
        grain = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in by])
        out = self.base_rows(by, names).cube(*by).agg(grain.alias("grain"), *[self._agg_expr(m).alias(m.name) for m in plain])
        ratios = [n for n in names if self._measure(n).kind == RATIO]
        return self._with_ratios(out, ratios).select("grain", *by, *measures)

    def _join_trailing(self, out: DataFrame, rows: DataFrame, m: Measure, by: list[str]) -> DataFrame:
        """Attach a trailing measure to the grouped result ``out``.

        Dimensions derived from the date choose the anchor day but do not cut
        the range; the other grouping dimensions partition it.
        """
        order_dim = m.order_dimension
        parts = [d for d in by if not self._date_derived(d, order_dim)]
        anchor = F.col(order_dim) if order_dim in by else F.col(f"_anchor_{m.name}")
        out = out.withColumn("_anchor", anchor)
        counts = trailing_distinct(
            rows,
            date_col=order_dim,
            value_col=m.column,
            anchors=out.select(*parts, "_anchor"),
            anchor_col="_anchor",
            days=m.days,
            include_current=m.include_current,
            partition_cols=parts,
            out_col=m.name,
        )
        c = counts.select(*[F.col(p).alias(f"_c_{p}") for p in parts], F.col("_anchor").alias("_c_anchor"), m.name)
        cond = F.col("_anchor").eqNullSafe(F.col("_c_anchor"))
        for p in parts:
            cond = cond & F.col(p).eqNullSafe(F.col(f"_c_{p}"))
        joined = out.join(c, cond, "left")
        return joined.withColumn(m.name, F.coalesce(F.col(m.name), F.lit(0)).cast("bigint")).drop(
            "_anchor", "_c_anchor", f"_anchor_{m.name}", *[f"_c_{p}" for p in parts]
        )

    def query_terms(
        self,
        measures: Sequence[str],
        by: Sequence[str] = (),
        order_by: Sequence[Column | str] = (),
        limit: int | None = None,
    ) -> DataFrame:
        """``query`` with fields named by display names or synonyms."""
        ms = [self.resolve(t, "measure") for t in measures]
        ds = [self.resolve(t, "dimension") for t in by]
        return self.query(ms, ds, order_by, limit)

    def materialize(self, path: str) -> MetricModel:
        """Write the filtered source with every join applied, once, to
        ``path`` and return the same model over that table.

        Queries against the returned model scan the written rows instead of
        re-deriving and re-joining the source each time, which is what a
        dashboard with many widgets over one model wants. The write also cuts
        the lineage, so a lost executor never recomputes the source.
        """
        df = self.source
        if self.filter:
            df = df.where(F.expr(self.filter))
        for j in self.joins:
            df = df.join(j.source, df[j.left_on] == j.source[j.right_on], "left")
        # Joined tables may share column names (for example their change
        # sequence); keep the first and suffix the others.
        seen: dict[str, int] = {}
        names = []
        for c in df.columns:
            seen[c] = seen.get(c, 0) + 1
            names.append(c if seen[c] == 1 else f"{c}_{seen[c]}")
        df.toDF(*names).write.mode("overwrite").parquet(path)
        return MetricModel(
            name=self.name,
            source=df.sparkSession.read.parquet(path),
            joins=(),
            filter=None,
            dimensions=self.dimensions,
            measures=self.measures,
            unique_columns=self.unique_columns,
        )

    def format(self, df: DataFrame, suffix: str = "_text") -> DataFrame:
        """Add a text rendering of every measure column by its declared format."""
        out = df
        for m in self.measures:
            if m.name in df.columns:
                f = m.format
                out = out.withColumn(
                    m.name + suffix, format_measure(F.col(m.name), f.kind, f.places, f.compact)
                )
        return out
