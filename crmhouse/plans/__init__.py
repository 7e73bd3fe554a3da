"""Pure DataFrame plans: one per warehouse table and per report."""
