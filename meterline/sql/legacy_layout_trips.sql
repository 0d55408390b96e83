SELECT * FROM legacy_enriched
