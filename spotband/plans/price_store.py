"""Maintain a table with the latest price for each interval."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spotband.operators.intervals import current_prices, has_interval_key
from spotband.session import concurrently
from spotband.sources.store import Store
from spotband.sources.tables import PRICES

CURRENT, QUARANTINE = "prices", "quarantine"


class PriceStore(Store):
    """``prices`` holds the row with the highest ``price_seq`` per interval, regardless of batch
    order. ``quarantine`` holds rows with a missing region or timestamp.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(
            spark, root, dict.fromkeys((CURRENT, QUARANTINE), PRICES.schema)
        )

    def upsert(self, batch_name: str, prices: DataFrame) -> bool:
        """Upsert a named batch into the affected partitions. Return False if already applied."""
        prices = PRICES.declared(prices)
        jobs = [partial(self._merge, prices), partial(self._quarantine, prices)]
        return self.apply_once(batch_name, partial(concurrently, self.spark, jobs))

    def _merge(self, prices: DataFrame) -> None:
        existing_df = self.read(
            CURRENT, self.cells_of(prices.filter(has_interval_key()))
        )
        self.replace(CURRENT, current_prices(existing_df.union(prices)))

    def _quarantine(self, prices: DataFrame) -> None:
        quarantined_df = self.read(QUARANTINE)
        self.append(
            QUARANTINE,
            prices.filter(~has_interval_key()).join(
                quarantined_df, "price_seq", "left_anti"
            ),
        )
