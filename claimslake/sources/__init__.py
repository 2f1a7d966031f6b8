"""Sources and sinks: delivered tables, CSV exports, zip archives and the table store."""
