"""Generic table operators: defect injection, merging copies, profiling, auditing, ranking, reconciliation."""
