"""Sources and sinks: segmented key-value stores and text part files."""
