"""Jobs that build the published chart tables from saved API responses and report exports."""
