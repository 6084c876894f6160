"""Storage for results: CSV folders, Parquet tables and the cluster's shared work folder."""

from statpanel.storage.csv import read_csv, sink_csv

__all__ = ["read_csv", "sink_csv"]
