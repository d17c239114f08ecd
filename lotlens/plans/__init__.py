"""Reports and pipelines composed from the operators, and runnable jobs."""
