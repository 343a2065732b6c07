"""Models trained on past reconciliations: break risk, record linkage, break clustering and volume forecasting."""
