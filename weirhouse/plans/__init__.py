"""Batch jobs that move data from archives through the raw zone and staging to the warehouse."""
