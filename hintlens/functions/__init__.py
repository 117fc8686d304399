"""Column expressions for event flags, timestamps, durations and submitted arithmetic."""
