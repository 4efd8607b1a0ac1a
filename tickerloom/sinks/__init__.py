"""Writers for stored tables, CSV pages and per-asset history files."""
