"""Ready-to-run jobs and pipelines built from the operators."""
