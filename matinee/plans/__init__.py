"""End-to-end batch jobs that read inputs, run operators and models, and publish the output."""
