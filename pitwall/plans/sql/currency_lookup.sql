-- currency_lookup
SELECT ticker, currency FROM currencies
