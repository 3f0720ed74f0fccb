"""DataFrame operators of the reports: filters, rankings, aggregates and graph ranks."""
