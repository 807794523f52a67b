"""Readers and writers: raw tables, CSV, warehouse tables and manifests."""
