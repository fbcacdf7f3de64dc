"""Jobs that persist their results. Each is safe to rerun after an interruption."""
