"""Multi-step jobs that read, validate and write data: analysis, exports and table maintenance."""
