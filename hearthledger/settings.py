"""Default business settings, passed as arguments to the loads, marts and daily run."""

from datetime import date

# Jobs never read the system clock, so runs are reproducible. This is the as-of date used when the
# caller provides none; scheduled runs pass their own.
DEFAULT_AS_OF = date(2016, 6, 15)

# Backfill start date for incremental loads whose target table is empty.
HISTORY_START = date(2007, 1, 1)

# A new store's currency for ledgers, quotes and rates, and the others allowed in company reports.
BASE_CURRENCY = "CZK"
FOREIGN_CURRENCIES = ("EUR", "USD", "GBP")

# Price lists identify a share by this prefix followed by its ticker.
SHARE_CODE_PREFIX = "BAA"

# Annual return thresholds that select the historical days used for a stock's buy and sell levels.
BUY_MAX_RETURN = 0.2
SELL_MIN_RETURN = 0.0
