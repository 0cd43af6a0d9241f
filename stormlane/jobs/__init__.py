"""Batch jobs that read inputs, run plans, write outputs and report results. An error in any step fails the job."""
