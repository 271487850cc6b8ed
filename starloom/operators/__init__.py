"""Generic operators: ordered keys, distributed prefix aggregates, SCD, checks, hierarchies."""
