"""Sources and sinks: export-folder ingest and CSV export."""
