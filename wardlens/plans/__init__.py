"""Multi-step batch jobs that build, validate, update and publish warehouse tables."""
