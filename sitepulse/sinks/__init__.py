"""Sinks: the event and order lakes, lake compaction, and report upserts."""
