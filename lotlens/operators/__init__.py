"""DataFrame operators: filters, aggregations, top-k, pivots, audits."""
