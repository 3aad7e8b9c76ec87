"""Reading and writing topic logs, JSON payloads, console lines and sinks."""
