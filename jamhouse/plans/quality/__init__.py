"""Data quality audits for the inputs and the warehouse tables."""
