"""Generic distributed operators used by several jobs."""
