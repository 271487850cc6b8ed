"""Jobs composed from the operators: the warehouse load, organisation analytics, audits."""
