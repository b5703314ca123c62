"""The main job: compute each service's per-second span rate from trace messages."""
