"""Sources and sinks: source snapshots, date-partitioned zones, staging and the warehouse."""
