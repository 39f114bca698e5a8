"""Readers and writers: the staging feed, the published warehouse tables, the feed ingest."""
