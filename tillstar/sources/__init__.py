"""Sources and sinks: declared schemas, input tables, stored tables and the shared scratch directory."""
