"""Query plans: the ETL, analyses, reports, profiles, quality checks, the video store and jobs."""
