"""Configuration for a warehouse load run."""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal


@dataclass(frozen=True)
class PayTier:
    """Courier pay tier starting at average rating `min_rating`: `share` of each order total, at least `minimum`."""

    min_rating: Decimal
    share: Decimal
    minimum: Decimal


@dataclass(frozen=True)
class Tariff:
    """The platform's order fee, the couriers' share of tips, and courier pay tiers in ascending rating order."""

    fee_share: Decimal = Decimal("0.25")
    tip_share: Decimal = Decimal("0.95")
    tiers: tuple[PayTier, ...] = (
        PayTier(min_rating=Decimal("0"), share=Decimal("0.05"), minimum=Decimal("100")),
        PayTier(min_rating=Decimal("4"), share=Decimal("0.07"), minimum=Decimal("150")),
        PayTier(
            min_rating=Decimal("4.5"), share=Decimal("0.08"), minimum=Decimal("175")
        ),
        PayTier(
            min_rating=Decimal("4.9"), share=Decimal("0.10"), minimum=Decimal("200")
        ),
    )

    def __post_init__(self):
        ratings = [tier.min_rating for tier in self.tiers]
        if not ratings or ratings != sorted(set(ratings)):
            raise ValueError(
                "A tariff needs at least one tier, and tiers in rising order of rating"
            )


@dataclass(frozen=True)
class Settings:
    """Options shared by all loads in a run.

    Attributes:
        strict: Fail the load on an invalid row instead of quarantining the row.
        batch_cap: Maximum rows per run for staging loads with an id or timestamp cursor.
        lookback: Skip delivery records whose order predates the latest stored order by more than this.
            By default, all late-arriving records are accepted.
        full_refresh: Recompute the marts for all periods. Required after a tariff change.
        compact_after: Batch count above which a load compacts any of its tables.
    """

    strict: bool = False
    batch_cap: int | None = None
    lookback: timedelta | None = None
    full_refresh: bool = False
    compact_after: int | None = None
    tariff: Tariff = Tariff()
