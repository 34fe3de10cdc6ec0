"""Plans: the analytics catalogue, extra reports and runnable jobs."""
