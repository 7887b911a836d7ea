"""Structured Streaming jobs that keep bronze, silver and the live views
current as data arrives. Each uses a checkpoint, so a restart neither loses
nor repeats input; file sinks commit through their metadata log, and
foreachBatch sinks are written so that replaying a batch changes nothing."""
