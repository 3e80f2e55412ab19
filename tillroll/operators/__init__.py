"""DataFrame -> DataFrame operators: reshaping, enrichment, flags, star schema,
stock-out runs, quality reports, contracts, forecasts and inventory analysis."""
