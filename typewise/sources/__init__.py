"""Sources and sinks: stored tables, export files, CSV backfills, the raw store and reports."""
