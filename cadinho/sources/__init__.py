"""Data sources and sinks: paginated APIs, page files and table stores."""
