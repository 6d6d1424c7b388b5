"""Writers: per-app routed tables, by-name appends, schema evolution, idempotent batches."""
