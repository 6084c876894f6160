"""Exact analyses of the latest data by state, expansion cohort and county."""
