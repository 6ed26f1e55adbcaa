"""Sources and sinks: cohort tables, the JSON data dictionary and release files."""
