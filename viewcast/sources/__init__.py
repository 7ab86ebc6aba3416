"""Sources and sinks: log lines, title lists, model text and the stored model."""
