"""DuckDB statements of what some jobs return, collected from the job modules."""

from __future__ import annotations

from lares.jobs import geocoding, parsing, serving

REFERENCE_SQL: dict[str, str] = {
    "best_geocode_candidate": geocoding.BEST_CANDIDATE_SQL,
    "furnished_label": serving.FURNISHED_LABEL_SQL,
    "drop_repeated_headers": parsing.HEADER_FREE_LANDING_SQL,
    "parse_snapshot_date": parsing.SNAPSHOT_DAY_SQL,
    "distinct_snapshot_dates": parsing.LOADED_DAYS_SQL,
}
