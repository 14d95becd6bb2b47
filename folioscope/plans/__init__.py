"""Pipelines composed from the operators: the plan for a batch date, incremental loads and batch orchestration."""
