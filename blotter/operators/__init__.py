"""DataFrame-to-DataFrame operators: enrichment, filters, aggregates, profiles,
sampling, report extraction, classification, map layers and versioning."""
