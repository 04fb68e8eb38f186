"""DataFrame -> DataFrame operators: extraction, filters, joins, aggregates."""
