"""Ingestion of intake lines uploaded by offices: table loads, merges and name matching."""
