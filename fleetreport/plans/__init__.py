"""Report layouts, the manifest, sinks and the job that runs them together."""
