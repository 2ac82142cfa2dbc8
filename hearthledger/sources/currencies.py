"""Currency settings, persisted in the store so that all jobs use the same ones."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql.functions import lit

from hearthledger.settings import BASE_CURRENCY, FOREIGN_CURRENCIES
from hearthledger.sources.store import Store
from hearthledger.sources.tables import CURRENCY_SETTINGS, Table, rates_in


class CurrencyMismatchError(ValueError):
    """Raised when a job is given incompatible currency settings."""


@dataclass(frozen=True)
class Currencies:
    """The ``base`` for rates, other ``listed`` currencies, and that of ``quotes`` and dividends."""

    base: str = BASE_CURRENCY
    listed: tuple[str, ...] = FOREIGN_CURRENCIES
    quotes: str = BASE_CURRENCY

    def __post_init__(self) -> None:
        if self.quotes not in (self.base, *self.listed):
            raise CurrencyMismatchError(
                f"quotes are in {self.quotes}, so that currency must be listed"
            )

    @property
    def rates(self) -> Table:
        """The exchange rate table for the base currency."""
        return rates_in(self.base)

    @property
    def restates(self) -> bool:
        """Whether reports must convert quotes as well as company financials."""
        return not self.base == self.quotes == BASE_CURRENCY


EURO_BASE = Currencies("EUR", ("CZK", "USD", "GBP", "CHF"))


def resolve_currencies(
    store: Store, base: str | None = None, listed: Sequence[str] = ()
) -> Currencies:
    """Return the store's currencies with any ``listed`` override. Raise if ``base`` differs."""
    stored = Currencies()
    if store.has_written(CURRENCY_SETTINGS):
        row = store.read(CURRENCY_SETTINGS).first()
        stored = Currencies(
            row.base_currency, tuple(row.currencies), row.quote_currency
        )
    if base not in (None, stored.base):
        raise CurrencyMismatchError(
            f"the store's base is {stored.base}, not {base}; run rebase_store"
        )
    return replace(stored, listed=tuple(listed) or stored.listed)


def save_currencies(store: Store, currencies: Currencies) -> None:
    """Persist ``currencies`` for all subsequent jobs on the store."""
    if currencies != resolve_currencies(store):
        base, listed, quotes = astuple(currencies)
        settings_df = store.spark.range(0, 1, 1, 1).select(
            *map(lit, (base, list(listed), quotes))
        )
        store.replace(
            CURRENCY_SETTINGS, settings_df.toDF(*CURRENCY_SETTINGS.schema.names)
        )
