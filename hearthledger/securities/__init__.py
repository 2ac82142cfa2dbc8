"""Stock prices, company financials, valuations and risk metrics shared by all households."""
