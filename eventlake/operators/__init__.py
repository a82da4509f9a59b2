"""DataFrame-to-DataFrame operators: versions, filters, aggregates, joins and models."""
