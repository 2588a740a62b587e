"""Readers and writers for source deliveries, monthly partitions, the zone CSV and warehouse tables."""
