"""cohortforge: Spark DataFrame operators for preparing longitudinal cohort releases.

The library cleans and deduplicates visit-level extracts, links them, reshapes
multi-wave surveys, maps everything to one harmonized schema, derives clinical
measures from their documented formulas, summarizes overnight sleep recordings,
checks tables against a JSON data dictionary, and writes and compares
versioned CSV releases.  Every operator takes and returns a DataFrame, so the
whole release is one lazy plan that Catalyst and adaptive execution optimize.
"""

__version__ = "0.1.0"
