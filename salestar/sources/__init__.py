"""Sources and sinks: Parquet tables, the table store and the landing-file stage."""

from salestar.sources import csv_files, tables

__all__ = ["csv_files", "tables"]
