"""Readers and writers: the lead tables, CSV, JDBC, SQL files and lake snapshots."""
