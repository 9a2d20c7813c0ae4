"""Readers and writers: the landed tables, review-line parsing, the CSV
hand-off and the KPI tables."""
