"""Jobs and query plans composed from sources, operators and sinks."""
