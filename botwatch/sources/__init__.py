"""Sources and sinks: archive tables, the raw feed, CSV logs, filter artifacts, replay files."""
