"""Readers, writers and stored tables. A path may be any URI that Spark can open."""
