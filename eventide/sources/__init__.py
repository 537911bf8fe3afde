"""Readers: log tables with declared schemas, text and landing-folder streams, Kafka, a sharded source."""
