"""Models that are fitted on game logs or settled quotes and can be saved for later scoring."""
