"""Sources and sinks: CSV exports, row batches, request payloads, stored tables and models."""
