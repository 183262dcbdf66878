"""Exact medians of columns of any size, by rank.

A median is the value at a known rank.  Each pass counts the rows at and between
two values of a column, and draws the two together around that rank by
approximate quantiles.  Only when few rows lie between them are those sorted,
so no task ever keeps more than that, however many different values there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SORTED_ROWS = 4096
EDGES = 128


@dataclass
class Search:
    """The values at some ranks of a column; those not found yet lie from `low` to `high` (NULL: no limit)."""
    value: Column
    ranks: list[int]
    low: float | None = None
    high: float | None = None
    margin: int = 1
    found: dict[int, float] = field(default_factory=dict)

    def between(self) -> Column:
        above = F.lit(True) if self.low is None else self.value > F.lit(self.low)
        return F.when(above & (F.lit(True) if self.high is None else self.value < F.lit(self.high)), self.value)

    def counts(self) -> list[Column]:
        """Rows below `low`, at it, between, and at `high`."""
        none = F.lit(0).cast("long")
        ends = [none, none] if self.low is None else [F.count_if(self.value < F.lit(self.low)), F.count_if(self.value == F.lit(self.low))]
        return [*ends, F.count(self.between()), none if self.high is None or self.high == self.low else F.count_if(self.value == F.lit(self.high))]

    def settle(self, below: int, at_low: int, between: int, at_high: int) -> list[int]:
        """Take the ranks that fall on `low` or `high`; returns where the others are among the rows between."""
        left = [r for r in self.ranks if r not in self.found]
        if any(not 0 <= r - below < at_low + between + at_high for r in left):
            # an approximate quantile fell beyond a rank: start again with more room
            self.low, self.high, self.margin = None, None, 4 * self.margin
            return []
        self.found |= {r: self.low for r in left if r < below + at_low} | {r: self.high for r in left if r >= below + at_low + between}
        return [r - below - at_low for r in left if r not in self.found]

    def narrow(self, places: list[int], between: int, edges: list[float]) -> None:
        low = min(places) * EDGES // between - self.margin
        high = max(places) * EDGES // between + 1 + self.margin
        self.low, self.high = edges[max(low, 0)], edges[min(high, EDGES)]


def exact_medians(df: DataFrame, cols: Sequence[str], sorted_rows: int = SORTED_ROWS) -> dict[str, float | None]:
    """The median of each column (the mean of the middle two for even counts, NULL without values), as `median` gives it."""
    value = {c: F.col(c).cast("double") for c in cols}
    sizes = dict(zip(cols, df.agg(*[F.count(value[c]) for c in cols]).first()))
    searches = {c: Search(value[c], sorted({(n - 1) // 2, n // 2})) for c, n in sizes.items() if n}
    while open_ := {c: s for c, s in searches.items() if len(s.found) < len(s.ranks)}:
        counts = df.agg(*[F.array(*s.counts()) for s in open_.values()]).first()
        places = {c: (s.settle(*n), n[2]) for (c, s), n in zip(open_.items(), counts)}
        wanted = {c: p for c, p in places.items() if p[0]}
        final = [F.sort_array(F.collect_list(open_[c].between())) if n <= sorted_rows else
                 F.percentile_approx(open_[c].between(), [i / EDGES for i in range(EDGES + 1)], 100 * EDGES) for c, (_, n) in wanted.items()]
        for (c, (at, n)), values in zip(wanted.items(), df.agg(*final).first() if final else ()):
            search = open_[c]
            if n <= sorted_rows:
                left = [r for r in search.ranks if r not in search.found]
                search.found |= {r: values[k] for r, k in zip(left, at)}
            else:
                search.narrow(at, n, values)
    return {c: sum(searches[c].found[r] for r in ((n - 1) // 2, n // 2)) / 2 if n else None for c, n in sizes.items()}
