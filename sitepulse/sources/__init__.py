"""Sources: warehouse tables, landing batches, lake partitions, stream topics and the report."""
