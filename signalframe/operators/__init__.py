"""DataFrame operators: ingest, balancing, channel features, models, metrics, tuning."""
