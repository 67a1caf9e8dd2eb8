"""Data sources for readings: landing folders, message logs and the tables of a data folder."""
