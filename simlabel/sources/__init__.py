"""Readers and writers for the labelled-report tables and CSV exports."""

from simlabel.sources.csv import read_csv_corpus, write_csv_corpus
from simlabel.sources.tables import read_table

__all__ = ["read_csv_corpus", "read_table", "write_csv_corpus"]
