"""Bronze layer: exactly-once ingestion of exports and maintenance of the ledger and raw store."""
