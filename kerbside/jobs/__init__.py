"""End-to-end batch jobs that read CSV inputs and print or export the results."""
