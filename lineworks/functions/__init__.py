"""Shared column expressions for the machine-state log: names, states, validation rules and timestamps."""
