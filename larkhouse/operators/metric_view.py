"""Named dimensions and measures, defined once and queried at any grain."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from larkhouse.functions.sql import exprs, literal, quote

TOTAL = "total"


@dataclass(frozen=True)
class MetricView:
    """A metric layer over one table. Every definition is a Spark SQL expression.

    Rates, means and distinct counts are not additive across groups. A measure defined over additive
    ``amounts`` gives the same value on the table's rows and on their subtotals, so coarser grains can be
    rolled up from the finest one.

    Attributes:
        dimensions: Expressions over the table's columns to group and filter by.
        amounts: Additive row-level expressions over the table's columns.
        measures: Aggregates built from sums of amounts and distinct counts of dimensions.
    """

    dimensions: Mapping[str, str]
    amounts: Mapping[str, str]
    measures: Mapping[str, str]

    def query(
        self,
        df: DataFrame,
        dimensions: Sequence[str] = (),
        measures: Sequence[str] | None = None,
        where: Column | str | None = None,
    ) -> DataFrame:
        """Return measures (all by default) grouped by ``dimensions``, after an optional filter on any dimension."""
        measures = list(self.measures) if measures is None else measures
        unknown_names = (set(dimensions) - set(self.dimensions)) | (
            set(measures) - set(self.measures)
        )
        if unknown_names:
            raise ValueError(
                f"the metric view defines no {', '.join(sorted(unknown_names))}"
            )
        base = self._base(df)
        return (
            (base if where is None else base.filter(where))
            .groupBy(*dimensions)
            .agg(*self._measures(measures))
        )

    def all_grains(self, df: DataFrame) -> DataFrame:
        """Return every measure for every subset of the dimensions, identified by the ``grain`` column.

        The table is pre-aggregated to the finest grain, so the cube only expands those subtotals.
        """
        sum_exprs = exprs(
            *(f"sum({quote(name)}) AS {quote(name)}" for name in self.amounts)
        )
        subtotals = self._base(df).groupBy(*self.dimensions).agg(*sum_exprs)
        grain_names_sql = ", ".join(
            f"IF(grouping({quote(name)}) = 0, {literal(name)}, NULL)"
            for name in self.dimensions
        )
        measures = self._measures(self.measures)
        cubed = subtotals.cube(*self.dimensions).agg(
            *exprs(f"concat_ws(',', {grain_names_sql}) AS grain"), *measures
        )
        # A cube over empty input has no grand total row, whereas a global aggregate always returns one.
        grand_total = subtotals.agg(*exprs(f"'{TOTAL}' AS grain"), *measures)
        return (
            cubed.filter("grain != ''")
            .unionByName(grand_total, allowMissingColumns=True)
            .select("grain", *self.dimensions, *self.measures)
        )

    def _base(self, df: DataFrame) -> DataFrame:
        definitions = {**self.dimensions, **self.amounts}
        return df.selectExpr(
            *(
                f"{definition} AS {quote(name)}"
                for name, definition in definitions.items()
            )
        )

    def _measures(self, names: Iterable[str]) -> list[Column]:
        return exprs(*(f"{self.measures[name]} AS {quote(name)}" for name in names))
