"""Statistical models fitted on the whole cohort."""
