"""The pipelines: cohort report, mapping audit and meter jobs."""
