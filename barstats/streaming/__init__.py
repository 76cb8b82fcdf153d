"""Streaming versions of the roll-ups, verdicts and forecast answers."""
