"""Price regime definitions and expressions for per-regime probability arrays."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    forall,
    greatest,
    lit,
    log,
    size,
    when,
)

from spotband.functions.values import ColumnLike, as_column, zero_fill

SPIKE_PRICE = 300.0
MIN_PROBABILITY = 1e-16


@dataclass(frozen=True)
class Regimes:
    """Price bands in ascending order. Each cut is the inclusive lower bound of the band above it."""

    cuts: tuple[float, ...]
    names: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.cuts or len(self.names) != len(self.cuts) + 1:
            raise ValueError(
                "Regimes need at least one cut, and one more name than cuts"
            )
        if any(lower >= upper for lower, upper in pairwise(self.cuts)):
            raise ValueError(f"Regime cuts must rise: {self.cuts}")

    @property
    def count(self) -> int:
        return len(self.names)

    @property
    def top(self) -> int:
        """The label of the highest price band."""
        return len(self.cuts)

    def label(self, price: ColumnLike) -> Column:
        """Return the 0-based index of the price's band, treating a missing price as 0."""
        price = zero_fill(price)
        return sum((price >= cut).cast("int") for cut in self.cuts)

    def to_json(self) -> dict:
        return {"cuts": self.cuts, "regimes": self.names}

    @classmethod
    def from_json(cls, data: dict) -> "Regimes":
        return cls(tuple(data["cuts"]), tuple(data["regimes"]))


# Supported regime schemes. Cuts are prices per MWh.
THREE_REGIMES = Regimes((117.0, SPIKE_PRICE), ("Normal", "High", "Spike"))
SIX_REGIMES = Regimes(
    (-70.0, 0.0, 50.0, 100.0, 320.0),
    ("Floor", "Discount", "Low-Neutral", "High-Neutral", "High", "Super-Spike"),
)
SCHEMES = (THREE_REGIMES, SIX_REGIMES)


def scheme_label(num_classes: ColumnLike, price: ColumnLike) -> Column:
    """Return the price's label in the scheme with ``num_classes`` bands."""
    num_classes = as_column(num_classes)
    return coalesce(
        *(when(num_classes == scheme.count, scheme.label(price)) for scheme in SCHEMES)
    )


def scheme_names(num_classes: ColumnLike) -> Column:
    """Return the band names of the scheme with ``num_classes`` bands."""
    num_classes = as_column(num_classes)
    return coalesce(
        *(
            when(num_classes == scheme.count, lit(list(scheme.names)))
            for scheme in SCHEMES
        )
    )


def is_valid_probability(probability: ColumnLike) -> Column:
    """Check that the array length matches a scheme and all values are in [0, 1]. Never returns null."""
    has_valid_size = size(probability).isin([scheme.count for scheme in SCHEMES])
    in_range = forall(probability, lambda value: value.between(0, 1))
    return coalesce(has_valid_size & in_range, lit(False))


def argmax_probability(probability: ColumnLike) -> Column:
    """Return the 0-based index of the highest probability, breaking ties by lowest index."""
    return (array_position(probability, array_max(probability)) - 1).cast("int")


def log_loss(label_probability: ColumnLike) -> Column:
    """Return the negative log of the true label's probability, clipped to stay finite at 0."""
    return -log(greatest(label_probability, lit(MIN_PROBABILITY)))
