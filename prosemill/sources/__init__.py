"""Sources and sinks: corpus tables, folders of named files, CSV and restart-safe stored tables."""
