"""Column expressions: business-day windows, trading days and price changes."""
