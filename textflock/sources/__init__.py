"""Sources and sinks: declared schemas, batch and stream readers, writers."""
