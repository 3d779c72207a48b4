"""Sources and sinks: raw tables, files, the warehouse and the serving store."""
