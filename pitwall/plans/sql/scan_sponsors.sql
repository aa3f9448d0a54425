-- scan_sponsors
SELECT constructor, sponsor, ticker, exchange, quote_ticker, currency FROM sponsor_links
