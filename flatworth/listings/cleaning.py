"""Clean raw listings to produce the apartment table.

Three row-level checks run first: scope, required fields and sanity limits. Price outliers are then
trimmed in two steps, with the second threshold computed on the rows that pass the first. Finally,
rare locations are collapsed into a single district.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.listings.parsing import parse_listings, price_per_m2
from flatworth.listings.terms import (
    FEATURES,
    NEW_BUILDING,
    OLD_BUILDING,
    OTHER_DISTRICT,
)
from flatworth.operators.categories import collapse_rare_values, get_frequent_values
from flatworth.operators.quantiles import quantile_values
from flatworth.operators.rules import first_violation, funnel, filter_valid_rows
from flatworth.runtime import cached


@dataclass(frozen=True)
class CleaningPolicy:
    """Validation rules and thresholds for apartment listings. All bounds are inclusive."""

    categories: tuple[str, ...] = (NEW_BUILDING, OLD_BUILDING)
    required: tuple[str, ...] = (
        "price",
        "area_m2",
        "floor",
        "total_floors",
        "rooms",
        "lat",
        "lng",
        "location",
    )
    area_m2: tuple[float, float] = (15, 500)
    rooms: tuple[float, float] = (1, 8)
    ratio_quantiles: tuple[float, float] = (0.01, 0.99)
    price_quantile: float = 0.995
    exact_quantiles: bool = True
    min_district_rows: int = 150

    def in_scope(self) -> Column:
        """Return whether the row has an apartment category, or null if the category is null."""
        return F.col("category").isin(*self.categories)

    def sanity_rules(self) -> dict[str, Column]:
        """Return the rejection rules for an implausible floor, area or room count."""
        return {
            "floor": F.col("floor") > F.col("total_floors"),
            "area": ~F.col("area_m2").between(*self.area_m2),
            "rooms": ~F.col("rooms").between(*self.rooms),
        }

    def row_rules(self) -> dict[str, Column]:
        """Return the row-level rejection rules for parsed listings, in evaluation order."""
        return {
            "out_of_scope": ~F.coalesce(self.in_scope(), F.lit(False)),
            "missing": F.array_contains(F.array(*map(F.isnull, self.required)), True),
            **self.sanity_rules(),
        }

    def detailed_rules(self) -> dict[str, Column]:
        """Return the required-field and sanity checks as one rule per field and bound."""
        rules = {f"missing_{name}": F.isnull(name) for name in self.required}
        rules["floor_above_total"] = self.sanity_rules()["floor"]
        for label, name, (low, high) in (
            ("area", "area_m2", self.area_m2),
            ("rooms", "rooms", self.rooms),
        ):
            rules[f"{label}_below_{low:g}"] = F.col(name) < low
            rules[f"{label}_above_{high:g}"] = F.col(name) > high
        return rules

    def plausible(self, parsed: DataFrame) -> DataFrame:
        """Return the rows that pass all row-level rules. Scope is filtered separately to allow predicate pushdown."""
        return filter_valid_rows(parsed.filter(self.in_scope()), self.row_rules())


POLICY = CleaningPolicy()


@dataclass(frozen=True)
class PriceLimits:
    """Inclusive limits on price per square metre and on price. A limit is None if computed from no rows."""

    ratio_low: float | None
    ratio_high: float | None
    price_high: float | None

    @classmethod
    def from_quantiles(
        cls, valid_rows: DataFrame, policy: CleaningPolicy = POLICY
    ) -> PriceLimits:
        """Compute the `price_per_m2` limits, then the price limit from the rows within them."""
        low, high = quantile_values(
            valid_rows, "price_per_m2", policy.ratio_quantiles, policy.exact_quantiles
        )
        inliers = valid_rows.filter(F.col("price_per_m2").between(low, high))
        return cls(
            low,
            high,
            *quantile_values(
                inliers, "price", [policy.price_quantile], policy.exact_quantiles
            ),
        )

    @classmethod
    def spanning(cls, apartments: DataFrame) -> PriceLimits:
        """Return the tightest limits that include every row of an existing clean table."""
        return cls(
            *apartments.agg(
                F.min(price_per_m2()), F.max(price_per_m2()), F.max("price")
            ).first()
        )

    def rules(self) -> dict[str, Column]:
        """Return the rejection rules for price outliers."""
        return {
            "ratio_low": F.col("price_per_m2") < self.ratio_low,
            "ratio_high": F.col("price_per_m2") > self.ratio_high,
            "price_high": F.col("price") > self.price_high,
        }


STEPS = {
    "scope": ["out_of_scope"],
    "required": ["missing"],
    "sanity": ["floor", "area", "rooms"],
    "ratio_trim": ["ratio_low", "ratio_high"],
    "price_trim": ["price_high"],
}


@dataclass(frozen=True)
class CleaningRun:
    """The result of cleaning a raw table, created by `cleaning`. All outputs share the same price limits."""

    policy: CleaningPolicy
    limits: PriceLimits
    parsed: DataFrame
    screened: DataFrame

    def apartments(self, carry: Sequence[str] = ("row_id",)) -> DataFrame:
        """Return the clean table: the passthrough columns in `carry`, the 15 features and the price."""
        districts = get_frequent_values(
            self.kept_prices(), "location", self.policy.min_district_rows
        )
        return to_apartments(
            filter_valid_rows(self.policy.plausible(self.parsed), self.limits.rules()),
            districts,
            carry,
        )

    def kept_prices(self) -> DataFrame:
        """Return only `price`, `price_per_m2` and `location` for the clean rows, read from the cache."""
        return self.screened.filter(self._reason(F.col("row_reason")).isNull()).drop(
            "row_reason"
        )

    def rejected(self) -> DataFrame:
        """Return the rejected rows, with the first violated rule as `reason`."""
        reason = self._reason(first_violation(self.policy.row_rules()))
        return self.parsed.withColumn("reason", reason).filter(
            F.col("reason").isNotNull()
        )

    def funnel(self) -> DataFrame:
        """Return input, dropped and output row counts per step, with the limits used to trim price outliers."""
        step = F.col("step")
        is_ratio_trim = step == "ratio_trim"
        high = F.when(is_ratio_trim, self.limits.ratio_high).when(
            step == "price_trim", self.limits.price_high
        )
        return funnel(
            self.screened, self._reason(F.col("row_reason")), STEPS
        ).withColumns(
            {
                "cut_low": F.when(is_ratio_trim, self.limits.ratio_low).cast("double"),
                "cut_high": high.cast("double"),
            }
        )

    def _reason(self, row_reason: Column) -> Column:
        return F.coalesce(row_reason, first_violation(self.limits.rules()))


@contextmanager
def cleaning(raw: DataFrame, policy: CleaningPolicy = POLICY) -> Iterator[CleaningRun]:
    """Compute the price limits for a raw table and yield a `CleaningRun`.

    Four narrow columns are cached inside the context, so the limits, district counts and funnel share
    a single scan and parse of the raw table. The returned DataFrames remain usable after it exits.
    """
    parsed = parse_listings(raw)
    row_reason = first_violation(policy.row_rules()).alias("row_reason")
    with cached(
        parsed.select(row_reason, "price", "price_per_m2", "location")
    ) as screened:
        limits = PriceLimits.from_quantiles(
            screened.filter(F.col("row_reason").isNull()), policy
        )
        yield CleaningRun(policy, limits, parsed, screened)


def clean_listings(
    raw: DataFrame, carry: Sequence[str] = ("row_id",), policy: CleaningPolicy = POLICY
) -> DataFrame:
    """Clean raw listings and return the apartment table."""
    with cleaning(raw, policy) as run:
        return run.apartments(carry)


def to_apartments(
    parsed: DataFrame, districts: DataFrame, carry: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Project parsed rows to the clean schema, mapping locations not in `districts` to `OTHER_DISTRICT`."""
    return collapse_rare_values(
        parsed, "district", "location", districts, OTHER_DISTRICT
    ).select(*carry, *FEATURES, "price")
