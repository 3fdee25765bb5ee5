"""Jobs that load, audit, profile and export the raw event table."""
