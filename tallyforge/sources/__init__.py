"""Data sources and sinks: raw tables, landing zone files, CSV deliveries and the warehouse."""
