"""Sources and sinks: raw tables, CSV feeds, landing lines and versioned table storage."""
