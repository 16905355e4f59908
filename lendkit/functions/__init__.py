"""Column expressions for loan fields (all native Spark functions)."""
