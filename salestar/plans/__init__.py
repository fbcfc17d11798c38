"""Star-schema builders, reports, saved views and runnable jobs."""
