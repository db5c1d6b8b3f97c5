"""Sources and sinks: input tables, archives, staged tables."""
