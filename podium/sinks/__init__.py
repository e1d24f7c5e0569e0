"""Writing reports as key/value text, spread over files by key, and saving
per-athlete stages that a rerun can resume from."""
