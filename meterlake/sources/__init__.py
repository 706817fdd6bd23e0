"""Readers: input tables, raw-folder discovery, drifting layouts, the processed lake and CSV exports."""
