"""DataFrame operators: cleaning, aggregation, joins, sampling, encoding, models, clustering."""
