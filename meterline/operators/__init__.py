"""DataFrame -> DataFrame operators: cleaning, derivation, enrichment,
reports, quality checks, approximate summaries, graph and model jobs."""
