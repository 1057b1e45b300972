"""Readers and writers: the feed, CSV files, warehouse tables, the flat extract, JDBC, SQL views."""
