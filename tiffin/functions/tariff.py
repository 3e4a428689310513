"""The courier tariff: a share of the order total with a minimum payout, both set by the customer's rating."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, when


@dataclass(frozen=True)
class TariffBand:
    """Ratings under ``below`` earn ``share`` of the order total, at least ``floor``. The top band is unbounded."""

    below: Decimal | None
    share: Decimal
    floor: Decimal

    def pay(self, order_sum: Column) -> Column:
        """Return the band's share of the order total or its floor, whichever is greater."""
        return greatest(order_sum * lit(self.share), lit(self.floor))


Tariff = Sequence[TariffBand]

# The current tariff bands, in ascending order of rating.
COURIER_TARIFF: Tariff = (
    TariffBand(below=Decimal("4"), share=Decimal("0.05"), floor=Decimal("100")),
    TariffBand(below=Decimal("4.5"), share=Decimal("0.07"), floor=Decimal("150")),
    TariffBand(below=Decimal("4.9"), share=Decimal("0.08"), floor=Decimal("175")),
    TariffBand(below=None, share=Decimal("0.10"), floor=Decimal("200")),
)


def delivery_reward(
    rating: Column,
    order_sum: Column,
    tariff: Tariff = COURIER_TARIFF,
    *,
    inclusive: bool = False
) -> Column:
    """Compute the courier's unrounded reward for one delivery.

    In the default mode, used for actual payouts, a bounded band is skipped when its share of the order exactly
    equals its floor, and the next bounded band is tried. With ``inclusive``, the band applies in that case too.
    A delivery that matches no band, or has a null rating or order total, earns the top band's floor.
    """
    *bounded_bands, top_band = tariff
    cases = []
    for band in bounded_bands:
        applies = (
            order_sum.isNotNull()
            if inclusive
            else order_sum * lit(band.share) != lit(band.floor)
        )
        cases.append(when((rating < lit(band.below)) & applies, band.pay(order_sum)))
    in_top_band = (
        rating >= lit(bounded_bands[-1].below) if bounded_bands else rating.isNotNull()
    )
    return coalesce(
        *cases, when(in_top_band, top_band.pay(order_sum)), lit(top_band.floor)
    )


def mean_rating_band(
    rating_sum: Column, rating_count: Column, tariff: Tariff = COURIER_TARIFF
) -> Column:
    """Return the 1-based band number for a mean rating, computed without division."""
    cases = [
        when(rating_sum < rating_count * lit(band.below), band_number)
        for band_number, band in enumerate(tariff[:-1], start=1)
    ]
    return coalesce(*cases, lit(len(tariff)))
