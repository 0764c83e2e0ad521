"""DataFrame operators: ingest, warehouse build, snapshots and analytics."""
