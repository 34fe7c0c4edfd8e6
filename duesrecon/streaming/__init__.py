"""The reconciliation run continuously over an arriving payment feed."""
