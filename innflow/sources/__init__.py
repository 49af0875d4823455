"""Sources and sinks: warehouse tables, landed files, the hotel system and outbound services."""
