"""Read downloaded price pages, exchange rates and economic series, and load them into the store."""
